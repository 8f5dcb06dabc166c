"""Build numeric model features for each order-day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, ORDER_COL, ORDER_DAY_KEYS, TIMESTAMP_COL
from tallywatch.functions.values import normalize_label
from tallywatch.operators.detect import score
from tallywatch.operators.scope import drop_null_order_or_date

# Averaged per order-day. All but log_amount are 0/1 indicators, so their mean is a share of rows.
TRANSACTION_FEATURES = (
    "log_amount",
    "round_amounts",
    "refunds",
    "at_night",
    "remote",
    "at_counter",
    "by_card",
    "in_cash",
)


def build_transaction_features() -> dict[str, Column]:
    """Return the per-transaction column expression for each of ``TRANSACTION_FEATURES``."""
    channel = normalize_label("channel")
    method = normalize_label("payment_method")
    amount = F.col("amount")
    hour = F.hour(TIMESTAMP_COL)
    flags = {
        "round_amounts": (amount > 0) & (amount.cast("double") % 10 == 0),
        "refunds": F.col("refund_of").isNotNull(),
        "at_night": (hour < 6) | (hour >= 22),
        "remote": channel.isin("web", "phone"),
        "at_counter": channel == "counter",
        "by_card": method == "card",
        "in_cash": method == "cash",
    }
    return {
        "log_amount": F.log1p(F.abs(amount.cast("double"))),
        **{
            name: F.when(condition, 1.0).otherwise(0.0)
            for name, condition in flags.items()
        },
    }


def _round_mean(mean: Column) -> Column:
    """Round to six decimals to remove row-order-dependent float noise, and replace null with 0."""
    return F.coalesce(F.rint(mean * 1e6) / 1e6, F.lit(0.0))


def _all_equal(column: Column) -> Column:
    """Return 1 if a group has multiple non-null values and all are equal, otherwise 0.

    Comparing min and max is cheaper than a distinct count.
    """
    return F.when(
        (F.count(column) > 1) & (F.min(column) == F.max(column)), 1.0
    ).otherwise(0.0)


def build_daily_features(transactions: DataFrame) -> DataFrame:
    """Build one feature row per order-day, using one aggregation and one window.

    Rows with a null order or date are dropped, and the output contains no nulls. In addition to the
    detector's columns, it has ``log_count``, ``count_shift`` (``log_count`` minus its mean for the
    order), ``one_technician``, ``one_card``, ``log_gap`` (log1p of the mean seconds between
    transactions), and each of ``TRANSACTION_FEATURES`` with a ``_shift`` column holding its
    deviation from the order's daily mean.
    """
    card_hash = F.when(F.col("card_token").isNotNull(), F.xxhash64("card_token"))
    span_seconds = (F.max(TIMESTAMP_COL) - F.min(TIMESTAMP_COL)).cast("long")
    daily_features = (
        drop_null_order_or_date(transactions)
        .groupBy(*ORDER_DAY_KEYS)
        .agg(
            F.count("*").alias(COUNT_COL),
            F.log(F.count("*")).alias("log_count"),
            _all_equal(F.col("technician_id")).alias("one_technician"),
            _all_equal(card_hash).alias("one_card"),
            F.log1p(
                F.coalesce(F.try_divide(span_seconds, F.count("*") - 1), F.lit(86_400))
            ).alias("log_gap"),
            *[
                _round_mean(F.avg(expr)).alias(name)
                for name, expr in build_transaction_features().items()
            ],
        )
    )

    def subtract_order_mean(column: str) -> Column:
        return _round_mean(
            F.col(column) - F.avg(column).over(Window.partitionBy(ORDER_COL))
        )

    centered_features = {
        "count_shift": subtract_order_mean("log_count"),
        **{
            f"{feature}_shift": subtract_order_mean(feature)
            for feature in TRANSACTION_FEATURES
        },
    }
    return score(daily_features).withColumns(centered_features)
