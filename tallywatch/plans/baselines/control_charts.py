"""Control charts: stateful detectors that process each order's active days sequentially.

Window functions cannot express these recurrences, so each order's days are collected into an array
and folded with ``F.aggregate``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.folds import append_if, empty_array, record
from tallywatch.operators.detect import collect_order_days, score
from tallywatch.plans.detection.daily import read_order_days

# Running sums accumulate floating-point error, so thresholds are compared at nine decimals.
_ROUNDING_TOLERANCE = 0.5e-9


def detect_with_ewma(
    daily_counts: DataFrame,
    alpha: float = 0.1,
    z_threshold: float = 3.0,
    warm_up_days: int = 10,
) -> DataFrame:
    """Detect anomalies against the exponentially weighted mean and variance of preceding days.

    After scoring, each day updates the baseline with smoothing factor ``alpha``, even if flagged.
    """

    def update_state(state: Column, day: Column) -> Column:
        mean, variance = state["mean"], state["variance"]
        deviation = day[COUNT_COL] - mean
        z_score = F.try_divide(deviation, F.sqrt(variance))
        is_anomaly = (state["seen"] >= warm_up_days) & (
            F.abs(z_score) >= z_threshold - _ROUNDING_TOLERANCE
        )
        anomaly = record(
            transaction_date=day[DATE_COL],
            txn_count=day[COUNT_COL],
            ewma_mean=mean,
            ewma_std=F.sqrt(variance),
            z_score=z_score,
        )
        return record(
            seen=state["seen"] + 1,
            mean=mean + alpha * deviation,
            variance=(1 - alpha) * (variance + alpha * deviation * deviation),
            found=append_if(state["found"], is_anomaly, anomaly),
        )

    initial_state = record(
        seen=0,
        mean=F.col("days")[0][COUNT_COL].cast("double"),
        variance=0.0,
        found=empty_array(
            f"{DATE_COL} date, {COUNT_COL} bigint, ewma_mean double, ewma_std double, z_score double"
        ),
    )
    orders = collect_order_days(daily_counts, COUNT_COL, min_days=warm_up_days + 1)
    return orders.select(
        ORDER_COL, F.inline(F.aggregate("days", initial_state, update_state)["found"])
    )


def detect_with_cusum(
    daily_counts: DataFrame,
    slack: float = 0.5,
    control_limit: float = 5.0,
    min_days: int = 10,
) -> DataFrame:
    """Apply two-sided CUSUM (Page, Biometrika 1954) to each order's z-scores.

    The upper sum accumulates deviations above ``slack`` and the lower sum those below ``-slack``.
    When either exceeds ``control_limit``, an alarm is emitted and both sums reset to 0.
    """

    def update_state(state: Column, day: Column) -> Column:
        upper_sum = F.greatest(F.lit(0.0), state["up"] + day["z_score"] - slack)
        lower_sum = F.greatest(F.lit(0.0), state["down"] - day["z_score"] - slack)
        max_sum = F.greatest(upper_sum, lower_sum)
        exceeds_limit = max_sum >= control_limit + _ROUNDING_TOLERANCE
        alarm = record(
            transaction_date=day[DATE_COL],
            direction=F.when(upper_sum >= lower_sum, "up").otherwise("down"),
            cusum=max_sum,
        )
        return record(
            up=F.when(exceeds_limit, 0.0).otherwise(upper_sum),
            down=F.when(exceeds_limit, 0.0).otherwise(lower_sum),
            alarms=append_if(state["alarms"], exceeds_limit, alarm),
        )

    initial_state = record(
        up=0.0,
        down=0.0,
        alarms=empty_array(f"{DATE_COL} date, direction string, cusum double"),
    )
    orders = collect_order_days(score(daily_counts), "z_score", min_days=min_days)
    return orders.select(
        ORDER_COL, F.inline(F.aggregate("days", initial_state, update_state)["alarms"])
    )


def ewma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against an EWMA baseline that weights each order's recent days most."""
    return detect_with_ewma(read_order_days(spark, data_dir))


def cusum_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small, sustained shifts in an order's volume that single-day scores would miss."""
    return detect_with_cusum(read_order_days(spark, data_dir))
