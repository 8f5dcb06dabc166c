"""Group related anomalies across consecutive days or across a customer's orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.operators.detect import collect_order_days
from tallywatch.operators.skew import MAX_SALT_BUCKETS, balanced_join
from tallywatch.plans.detection.daily import detect_anomalies
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize

_BLOCKING_KEYS = ["customer_id", "first_date", "second_date"]


def merge_into_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge anomalies on consecutive dates into episodes, by order and direction (spike or dip)."""
    direction = F.when(F.col("z_score") > 0, "spike").otherwise("dip")
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    row_num = F.row_number().over(
        Window.partitionBy(ORDER_COL, "direction").orderBy(DATE_COL)
    )
    return (
        anomalies.withColumn("direction", direction)
        .withColumn("run", F.unix_date(DATE_COL) - row_num)
        .groupBy(ORDER_COL, "direction", "run")
        .agg(
            F.min(DATE_COL).alias("start_date"),
            F.max(DATE_COL).alias("end_date"),
            F.count("*").alias("episode_days"),
            F.sum(COUNT_COL).alias(COUNT_COL),
            F.max_by("z_score", F.abs("z_score")).alias("peak_z"),
        )
        .select(
            ORDER_COL,
            "start_date",
            "end_date",
            "direction",
            "episode_days",
            COUNT_COL,
            "peak_z",
        )
    )


def find_co_spiking_orders(
    anomalies: DataFrame, orders: DataFrame, orders_per_task: int = 500
) -> DataFrame:
    """Find pairs of orders from the same customer that share at least two spike dates.

    Orders are self-joined on a blocking key of the customer and two spike dates, so only qualifying
    orders match. Pairs are deduplicated by keeping the match on their first two shared dates. Large
    blocks are salted to spread them across tasks.
    """
    dates = F.col("dates")
    keyed_orders = materialize(
        collect_order_days(anomalies.filter(F.col("z_score") > 0), min_days=2)
        .join(orders.select(ORDER_COL, "customer_id").dropna(), ORDER_COL)
        .select(ORDER_COL, "customer_id", F.col("days")[DATE_COL].alias("dates"))
        .withColumn("first_date", F.explode(dates))
        .withColumn(
            "second_date",
            F.explode(F.filter(dates, lambda day: day > F.col("first_date"))),
        ),
        "signatures",
    )
    num_salts = F.least(
        F.ceil(F.col("count") / orders_per_task), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
    shared_blocks = (
        keyed_orders.groupBy(_BLOCKING_KEYS).count().filter(F.col("count") > 1)
    )
    candidates = balanced_join(
        keyed_orders,
        shared_blocks.select(*_BLOCKING_KEYS, num_salts.alias("slices")),
        _BLOCKING_KEYS,
    )

    def build_join_side(suffix: str, salt):
        return candidates.select(
            *_BLOCKING_KEYS,
            F.col(ORDER_COL).alias(f"order_{suffix}"),
            dates.alias(f"dates_{suffix}"),
            salt.alias("task"),
        )

    hashed_salt = F.pmod(F.hash(ORDER_COL), "slices")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    shared_dates = F.array_intersect("dates_a", "dates_b")
    return (
        build_join_side("a", hashed_salt)
        .join(build_join_side("b", exploded_salts), [*_BLOCKING_KEYS, "task"])
        .filter(
            (F.col("order_a") < F.col("order_b"))
            & (F.get(shared_dates, 1) == F.col("second_date"))
        )
        .select(
            "order_a",
            "order_b",
            "customer_id",
            F.size(shared_dates).cast("long").alias("shared_days"),
            "first_date",
            F.array_max(shared_dates).alias("last_date"),
            (F.size(shared_dates) / F.size(F.array_union("dates_a", "dates_b"))).alias(
                "overlap"
            ),
        )
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge anomalies on consecutive days into episodes so that each incident is reviewed once."""
    return merge_into_episodes(detect_anomalies(spark, data_dir))


def co_spiking_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a customer's orders that repeatedly spike together, a sign of coordinated billing."""
    orders = read_table(spark, data_dir, "service_orders")
    return find_co_spiking_orders(detect_anomalies(spark, data_dir), orders)
