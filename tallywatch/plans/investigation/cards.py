"""Payment card analysis: duplicate charges, customer rings and risk propagation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.times import micros_between
from tallywatch.functions.values import sum_or_zero
from tallywatch.operators.detect import detect
from tallywatch.operators.graph import connected_components
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.operators.sequence import add_sequence_columns
from tallywatch.operators.skew import HotKeys, balanced_join, salted_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize

CARD = "card_token"


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find charges at most ``within_seconds`` after another with the same order, card and amount.

    Redelivered records are deduplicated first so that they are not mistaken for a second charge.
    """
    purchase_keys = [ORDER_COL, CARD, "amount"]
    raw_charges = (
        transactions.select("transaction_id", *purchase_keys, TIMESTAMP_COL)
        .filter((F.col("amount") > 0) & F.col(CARD).isNotNull())
        .dropna()
    )
    hot_keys = HotKeys.find(raw_charges, purchase_keys)
    charges = add_sequence_columns(
        raw_charges.distinct(), hot_keys, [TIMESTAMP_COL, "transaction_id"]
    )
    previous = F.col("previous")
    return charges.select(
        *raw_charges.columns,
        previous["transaction_id"].alias("previous_id"),
        micros_between(previous[TIMESTAMP_COL], F.col(TIMESTAMP_COL)).alias(
            "gap_micros"
        ),
    ).filter(
        (F.col("previous_id") != F.col("transaction_id"))
        & (F.col("gap_micros") <= within_seconds * 1_000_000)
    )


def card_links(transactions: DataFrame) -> DataFrame:
    """Return the distinct non-null (order, card) pairs."""
    return transactions.select(ORDER_COL, CARD).dropna().distinct()


def find_customer_rings(
    links: DataFrame, orders: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return each customer who shares a card, with their ring's ID, size and anomaly count.

    Each user of a card is linked only to the user with the lowest customer ID. This gives the same
    connected components as linking all pairs, with one edge per user even for widely shared cards.
    """
    order_customers = orders.select(ORDER_COL, "customer_id").dropna()
    links = materialize(links, "card-links")
    card_customers = materialize(
        balanced_join(links, order_customers, [ORDER_COL]).drop(ORDER_COL).distinct(),
        "card-uses",
    )
    shared_cards = (
        card_customers.groupBy(CARD)
        .agg(F.min("customer_id").alias("anchor"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = (
        balanced_join(card_customers, shared_cards, [CARD])
        .select("customer_id", "anchor")
        .toDF("a", "b")
    )

    anomaly_counts = (
        anomalies.join(order_customers, ORDER_COL)
        .groupBy("customer_id")
        .agg(F.count("*").alias("anomalies"))
    )
    members = materialize(
        connected_components(edges)
        .toDF("customer_id", "ring")
        .join(anomaly_counts, "customer_id", "left"),
        "ring-members",
    )
    rings = members.groupBy("ring").agg(
        F.min("customer_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        sum_or_zero("anomalies").alias("ring_anomaly_days"),
    )
    return balanced_join(members, rings, ["ring"]).drop("ring", "anomalies")


def propagate_risk(
    links: DataFrame, seeds: DataFrame, steps: int = 10, damping: float = 0.5
) -> DataFrame:
    """Propagate risk from the ``seeds`` orders and return each linked order's ``risk``.

    Each step sets a node's risk to ``1 - damping`` times its seed value plus ``damping`` times its
    neighbours' mean risk. The order-card graph is bipartite, so order risks at an even step depend
    only on card risks at the preceding odd step, and only that half of the values is computed.
    """
    if steps < 2 or steps % 2:
        raise ValueError("Risk returns to the orders after an even number of steps.")
    seeds = seeds.select(ORDER_COL).distinct().withColumn("seed", F.lit(1.0))
    links = materialize(links, "card-links")
    hot_orders = HotKeys.find(links, [ORDER_COL])
    hot_cards = HotKeys.find(links, [CARD])
    links = materialize(
        salted_join(links, seeds, hot_orders, "left").fillna({"seed": 0.0}), "seeded"
    )

    links_with_risk = links.withColumn("risk", F.col("seed"))
    for _ in range(steps // 2):
        card_risks = links_with_risk.groupBy(CARD).agg(
            (damping * F.avg("risk")).alias("risk")
        )
        order_risks = (
            salted_join(links, card_risks, hot_cards)
            .groupBy(ORDER_COL)
            .agg(
                (F.max("seed") > 0).alias("is_seed"),
                F.count("*").alias("card_count"),
                ((1 - damping) * F.max("seed") + damping * F.avg("risk")).alias("risk"),
            )
        )
        links_with_risk = salted_join(
            links, order_risks.select(ORDER_COL, "risk"), hot_orders
        )
    return order_risks


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat charges with the same card, order and amount within ten minutes."""
    return find_duplicate_charges(read_transactions(spark, data_dir))


def card_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers connected through shared cards, with their ring's anomaly count."""
    transactions = read_transactions(spark, data_dir)
    orders = read_table(spark, data_dir, "service_orders")
    return find_customer_rings(
        card_links(transactions), orders, detect(drop_null_order_or_date(transactions))
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order by its proximity, through shared cards, to orders with a fraud verdict."""
    fraud_cases = read_table(spark, data_dir, "case_reviews").filter(
        F.col("verdict") == "fraud"
    )
    return propagate_risk(card_links(read_transactions(spark, data_dir)), fraud_cases)
