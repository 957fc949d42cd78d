WITH dated AS (
    SELECT customer_id, amount, date_trunc('month', transaction_time)::DATE AS month,
        date_trunc('month', min(transaction_time) OVER (PARTITION BY customer_id))::DATE
            AS cohort_month
    FROM retail_sales WHERE customer_id IS NOT NULL AND transaction_time IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention,
    sum(coalesce(amount, 0))::DECIMAL(20, 2) AS total_amount
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
