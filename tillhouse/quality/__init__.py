"""Jobs that check source data quality and account for rows excluded from a load."""
