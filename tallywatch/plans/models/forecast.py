"""Forecast each workshop's daily volume as a recent level times a weekday seasonality."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.values import divide_or_zero
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize

FORECAST_FROM = date(2024, 6, 17)
LEVEL_HALF_LIFE = 7.0
PATTERN_HALF_LIFE = 182.0

# Longer gaps without any transactions are treated as missing data and are not zero-filled.
_MAX_GAP_DAYS = 28
# A date whose total deviates by this factor from what nearby dates predict gets half weight, since
# it is likely a holiday or a sale.
_OUTLIER_FACTOR = 1.3
# A workshop's own seasonality outweighs the global one above this many expected transactions.
_SEASONALITY_PRIOR = 100.0
# A Poisson count's median, which minimises the absolute error, lies about this far below its mean.
_MEDIAN_OFFSET = 1 / 3


def _compute_date_weights(history: DataFrame, last_day: date) -> DataFrame:
    """Return each date's ``total``, ``age`` in days, and outlier weight ``trust`` (at most 1).

    Each total is divided by the rolling median for its weekday, and that ratio is compared with
    those of adjacent days. This downweights a one-day outlier but not a level shift that has
    lasted a few days. The windows hold one row per calendar date.
    """
    age_window = Window.orderBy("age")
    age = F.col("age")
    end_date = F.lit(last_day)
    # Zero-fill the short gaps after each date. A trailing gap is always filled, up to the limit.
    prev_age = F.lag(age, default=-1).over(age_window)
    should_fill = (age - prev_age - 1 <= _MAX_GAP_DAYS) | (prev_age < 0)
    fill_days = F.when(
        should_fill, F.least(age - prev_age - 1, F.lit(_MAX_GAP_DAYS))
    ).otherwise(0)
    ages = F.array_append(
        F.slice(F.sequence(prev_age + 1, prev_age + _MAX_GAP_DAYS), 1, fill_days), age
    )

    smoothed_total = F.col("total") + 1
    weekday_window = Window.partitionBy("weekday").orderBy("age").rangeBetween(-28, 28)
    log_deviation = F.log(
        F.col("ratio") / F.percentile("ratio", 0.5).over(age_window.rangeBetween(-4, 4))
    )
    return (
        history.groupBy(F.datediff(end_date, DATE_COL).alias("age"))
        .agg(F.sum(COUNT_COL).alias("total"))
        .select(age.alias("active"), "total", ages.alias("ages"))
        .withColumn("age", F.explode("ages"))
        .withColumn(
            "total", F.when(age == F.col("active"), F.col("total")).otherwise(0)
        )
        .withColumn(DATE_COL, F.date_sub(end_date, age))
        .withColumn("weekday", F.weekday(DATE_COL))
        .withColumn(
            "ratio",
            smoothed_total / F.percentile(smoothed_total, 0.5).over(weekday_window),
        )
        .withColumn("trust", 1 / (1 + (log_deviation / math.log(_OUTLIER_FACTOR)) ** 4))
        .select(DATE_COL, "weekday", "age", "total", "trust")
    )


def fit_weekday_volumes(
    history: DataFrame,
    last_day: date,
    level_half_life: float = LEVEL_HALF_LIFE,
    pattern_half_life: float = PATTERN_HALF_LIFE,
) -> DataFrame:
    """Fit a ``forecast_count`` per workshop and weekday from the daily counts up to ``last_day``.

    Weights decay exponentially, halving every ``level_half_life`` days for the level and every
    ``pattern_half_life`` days for the weekday seasonality.
    """
    level_weight, pattern_weight = (
        F.col("trust") * F.pow(0.5, F.col("age") / half_life)
        for half_life in (level_half_life, pattern_half_life)
    )
    date_weights = materialize(_compute_date_weights(history, last_day), "dates")
    exposure = F.sum(F.col("total") * pattern_weight)
    global_stats = date_weights.groupBy("weekday").agg(
        divide_or_zero(exposure, F.sum(pattern_weight)).alias("usual"),
        exposure.alias("exposure"),
        F.sum(level_weight).alias("weight"),
    )
    workshop_stats = (
        history.join(date_weights, DATE_COL)
        .groupBy("workshop_id", "weekday")
        .agg(
            F.sum(F.col(COUNT_COL) * pattern_weight).alias("seen"),
            F.sum(F.col(COUNT_COL) * level_weight).alias("weighted"),
        )
    )
    workshop_weekdays = (
        history.select("workshop_id")
        .distinct()
        .withColumn("weekday", F.explode(F.lit(list(range(7)))))
    )

    def sum_by_workshop(column):
        return F.sum(column).over(Window.partitionBy("workshop_id"))

    expected = F.col("exposure") * divide_or_zero(
        sum_by_workshop("seen"), sum_by_workshop("exposure")
    )
    pattern = (
        F.col("usual")
        * (F.col("seen") + _SEASONALITY_PRIOR)
        / (expected + _SEASONALITY_PRIOR)
    )
    level = divide_or_zero(
        sum_by_workshop("weighted"), sum_by_workshop(F.col("pattern") * F.col("weight"))
    )
    forecast = F.greatest(level * F.col("pattern") - _MEDIAN_OFFSET, F.lit(0.0))
    return (
        workshop_weekdays.join(global_stats, "weekday", "left")
        .join(workshop_stats, ["workshop_id", "weekday"], "left")
        .fillna(0)
        .withColumn("pattern", pattern)
        .select("workshop_id", "weekday", F.round(forecast, 6).alias("forecast_count"))
    )


def forecast_volumes(
    daily_counts: DataFrame,
    orders: DataFrame,
    start_date: date,
    days: int = 14,
    **half_lives: float
) -> DataFrame:
    """Return actual and forecast counts per workshop for ``days`` days from ``start_date``.

    The model is fitted on earlier dates. Extra keyword arguments go to :func:`fit_weekday_volumes`.
    """
    volumes = materialize(
        daily_counts.join(orders.select(ORDER_COL, "workshop_id").dropna(), ORDER_COL)
        .groupBy("workshop_id", DATE_COL)
        .agg(F.sum(COUNT_COL).alias(COUNT_COL)),
        "workshop-days",
    )
    model = fit_weekday_volumes(
        volumes.filter(F.col(DATE_COL) < start_date),
        start_date - timedelta(days=1),
        **half_lives
    )
    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=days - 1))
    )
    return (
        model.withColumn(
            DATE_COL,
            F.explode(
                F.filter(horizon, lambda day: F.weekday(day) == F.col("weekday"))
            ),
        )
        .join(volumes, ["workshop_id", DATE_COL], "left")
        .select(
            "workshop_id",
            DATE_COL,
            F.coalesce(COUNT_COL, F.lit(0)).alias(COUNT_COL),
            "forecast_count",
        )
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_FROM
) -> DataFrame:
    """Return each workshop's actual and forecast daily volume for a two-week holdout period."""
    orders = read_table(spark, data_dir, "service_orders")
    return forecast_volumes(read_order_days(spark, data_dir), orders, start_date)
