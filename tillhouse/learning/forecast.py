"""Top-down forecast of next month's demand per product.

Most products' sales are too sparse to estimate seasonality. Chain-wide units are therefore
forecast from last year's, then allocated to products by their exponentially smoothed share.
"""

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_number
from tillhouse.functions.measures import sum_or_zero
from tillhouse.model.retail import SALES
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.warehouse import Warehouse

FORECAST_MONTH = date(2023, 12, 1)

# Candidate decay factors: the weight of a month relative to the following month.
DECAYS = (0.5, 0.7, 0.85, 0.95, 1.0)

# Number of recent months used to measure year-over-year growth.
GROWTH_MONTHS = 6


def forecast_demand(sales: DataFrame, month: date) -> DataFrame:
    """Forecast each product's units in ``month`` from the sales before it.

    The decay factor is selected by backtesting on the previous month. Actual units for that month
    and for ``month`` itself are included for evaluating the forecast.
    """
    age = month_number(F.lit(month)) - month_number("transaction_time")
    monthly_units = materialize(
        sales.where("product_id IS NOT NULL AND quantity > 0")
        .where(age >= 0)
        .groupBy("product_id", age.alias("age"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = monthly_units.where("age > 0")
    totals = dict(history.groupBy("age").agg(F.sum("units")).collect())
    forecast = _decay_weighted_share(
        totals, _select_best_decay(history, totals), older_than=0
    ) * _forecast_next_total(totals)
    return (
        monthly_units.groupBy("product_id")
        .agg(
            _units_at_age(1).alias("previous_quantity"),
            _units_at_age(0).alias("actual_quantity"),
            forecast.alias("forecast_quantity"),
            F.max("age").alias("oldest"),
        )
        .where("oldest > 0")
        .drop("oldest")
    )


def _units_at_age(age: int) -> Column:
    return sum_or_zero(F.expr(f"if(age = {age}, units, 0)"))


def _decay_weighted_share(
    totals: Mapping[int, int], decay: float, older_than: int
) -> Column:
    """Return a product's exponentially weighted share of units where ``age > older_than``."""
    total_units = sum(
        units * decay**age for age, units in totals.items() if age > older_than
    )
    product_units = F.sum(
        F.expr(f"if(age > {older_than}, units * pow({decay}D, age), 0)")
    )
    return product_units / (total_units or 1.0)


def _select_best_decay(history: DataFrame, totals: Mapping[int, int]) -> float:
    absolute_errors = history.groupBy("product_id").agg(
        *(
            F.abs(
                _decay_weighted_share(totals, decay, 1) * totals.get(1, 0)
                - _units_at_age(1)
            ).alias(f"miss_{index}")
            for index, decay in enumerate(DECAYS)
        )
    )
    total_errors = absolute_errors.agg(
        *map(sum_or_zero, absolute_errors.columns[1:])
    ).first()
    return min(zip(total_errors, DECAYS))[1]


def _forecast_next_total(totals: Mapping[int, int]) -> float:
    """Scale the same month last year by YoY growth, or use the latest month if history is short."""
    yoy_ages = [
        age for age in range(1, GROWTH_MONTHS + 1) if {age, age + 12} <= totals.keys()
    ]
    if 12 not in totals or not yoy_ages:
        return float(totals[min(totals)]) if totals else 0.0
    growth = median(totals[age] / totals[age + 12] for age in yoy_ages)
    return totals[12] * growth


@scratch_scope()
def forecast_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each product's forecast and actual demand for December 2023."""
    forecasts = forecast_demand(
        SourceFolder(spark, source_dir).table(SALES), FORECAST_MONTH
    )
    return Warehouse.fresh(spark).models.table("demand_forecast").replace(forecasts)
