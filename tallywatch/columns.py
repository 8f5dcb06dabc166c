"""Column names, data types and schemas shared across the library."""

ORDER_COL = "orderservice"
TIMESTAMP_COL = "transaction_timestamp"
DATE_COL = "transaction_date"
COUNT_COL = "txn_count"

ORDER_DAY_KEYS = (ORDER_COL, DATE_COL)

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"

COUNTS_SCHEMA = f"{ORDER_COL} bigint, {DATE_COL} date, {COUNT_COL} bigint"
ANOMALY_SCHEMA = f"{COUNTS_SCHEMA}, mean_count double, std_count double, days_observed bigint, z_score double"
