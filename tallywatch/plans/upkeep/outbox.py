"""Generate workshop alerts, with a per-order cooldown to suppress repeated alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.folds import append_if
from tallywatch.operators.detect import collect_order_days
from tallywatch.plans.detection.daily import detect_anomalies
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import make_unique_path
from tallywatch.storage.tables import KeyedTable

_OUTBOX_SCHEMA = (
    f"{ORDER_COL} bigint, {DATE_COL} date, workshop_id bigint, {COUNT_COL} bigint, z_score double, "
    "suppressed bigint, posting bigint"
)


def generate_alerts(
    anomalies: DataFrame,
    orders: DataFrame,
    cooldown_days: int = 7,
    sent_alerts: DataFrame | None = None,
) -> DataFrame:
    """Return the alerts, each with its workshop and the number of anomalies it suppresses.

    An alert suppresses its order's anomalies for the next ``cooldown_days`` days. Suppressed
    anomalies do not extend the cooldown. ``sent_alerts`` are retained even if their day is no longer
    anomalous. They also suppress anomalies that late-arriving rows reveal in the preceding days, so
    no two alerts for an order fall within one cooldown period.
    """
    candidates = anomalies.select(
        *ORDER_DAY_KEYS, COUNT_COL, "z_score", F.lit(True).alias("is_current")
    )
    if sent_alerts is not None:
        candidates = candidates.union(
            sent_alerts.select(*ORDER_DAY_KEYS, COUNT_COL, "z_score", F.lit(False))
        )
    candidates = candidates.filter(F.col(ORDER_COL).isNotNull()).repartition(ORDER_COL)
    candidates = candidates.groupBy(*ORDER_DAY_KEYS).agg(
        *(F.max_by(name, "is_current").alias(name) for name in (COUNT_COL, "z_score")),
        F.bool_or("is_current").alias("is_anomaly"),
        F.bool_or(~F.col("is_current")).alias("was_sent"),
    )

    def has_alert_in_window(alerts: Column, day: Column, days_after: int) -> Column:
        return F.exists(
            alerts,
            lambda alert: F.datediff(alert[DATE_COL], day[DATE_COL]).between(
                -cooldown_days, days_after
            ),
        )

    def accumulate_alerts(alerts: Column, day: Column) -> Column:
        return append_if(
            alerts, ~has_alert_in_window(alerts, day, days_after=cooldown_days), day
        )

    def is_suppressed(day: Column) -> Column:
        days_since_alert = F.datediff(day[DATE_COL], F.col(DATE_COL))
        belongs_to_alert = (days_since_alert > 0) | ~has_alert_in_window(
            F.col("alerts"), day, days_after=0
        )
        return (
            day["is_anomaly"]
            & (F.abs(days_since_alert) <= cooldown_days)
            & belongs_to_alert
        )

    alerts = F.aggregate(
        "days", F.filter("days", lambda day: day["was_sent"]), accumulate_alerts
    )
    return (
        collect_order_days(candidates, COUNT_COL, "z_score", "is_anomaly", "was_sent")
        .join(orders.select(ORDER_COL, "workshop_id"), ORDER_COL, "left")
        .withColumn("alerts", alerts)
        .select("*", F.inline("alerts"))
        .select(
            ORDER_COL,
            DATE_COL,
            "workshop_id",
            COUNT_COL,
            "z_score",
            F.size(F.filter("days", is_suppressed)).cast("long").alias("suppressed"),
        )
    )


class Outbox:
    """Alerts queued for delivery. Each is enqueued once; later batches only update it."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.alerts = KeyedTable(
            spark, f"{base_path}/outbox", _OUTBOX_SCHEMA, ORDER_DAY_KEYS
        )

    def post(
        self, anomalies: DataFrame, orders: DataFrame, cooldown_days: int = 7
    ) -> DataFrame:
        """Sync the outbox with the current anomalies and return the new alerts to deliver."""
        batch_id = self.alerts.next_batch()
        sent_alerts = self.alerts.read()
        alerts = (
            generate_alerts(anomalies, orders, cooldown_days, sent_alerts)
            .join(
                sent_alerts.select(*ORDER_DAY_KEYS, "posting"),
                list(ORDER_DAY_KEYS),
                "left",
            )
            .fillna({"posting": batch_id})
        )
        self.alerts.replace(batch_id, sent_alerts, alerts)
        return self.alerts.written_by(batch_id).filter(F.col("posting") == batch_id)


def alert_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue anomaly alerts with a seven-day cooldown per order and return the stored outbox."""
    outbox = Outbox(spark, output_dir or make_unique_path(spark, "alerts"))
    outbox.post(
        detect_anomalies(spark, data_dir), read_table(spark, data_dir, "service_orders")
    )
    return outbox.alerts.read().drop("posting")
