"""Model the expected amount of each charge to help detect overbilling.

The model is ``quantity * base unit price * service factor * workshop factor * quantity factor``,
fitted in log space by one sweep of median polish (Tukey, Exploratory Data Analysis, 1977). Medians
are robust to mistyped and fraudulent amounts. They are computed from histograms, which allow partial
aggregation before every shuffle and make the model independent of row order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, ORDER_COL
from tallywatch.operators.scope import keep_dates
from tallywatch.operators.skew import HotKeys, balanced_join, salted_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize

PRICING_START_DATE = date(2024, 5, 1)

FEATURE_COLUMNS = ("service_code", "workshop_id", "quantity")

# Log prices are counted in bins of 1%.
_BIN_WIDTH = 0.01
# The effect of a level with n observations is scaled by n / (n + _SHRINKAGE).
_SHRINKAGE = 0.5


def _log_quantity() -> Column:
    return F.log(F.greatest("quantity", F.lit(1)))


def _null_safe_key(column: str) -> Column:
    """Wrap a join key in a struct so that nulls match like any other value."""
    return F.struct(column)


def _median_residual(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of ``charges`` and their ``median`` residual (in bins) per key.

    The window holds one row per bin, and all possible amounts span a few thousand bins.
    """
    key_window = Window.partitionBy(*keys)
    return (
        histogram.groupBy(*keys, "residual")
        .agg(F.sum("charges").alias("in_bin"))
        .withColumns(
            {
                "up_to_bin": F.sum("in_bin").over(key_window.orderBy("residual")),
                "charges": F.sum("in_bin").over(key_window),
            }
        )
        .filter(2 * F.col("up_to_bin") >= F.col("charges"))
        .groupBy(*keys, "charges")
        .agg(F.min("residual").alias("median"))
    )


def _with_effect(df: DataFrame, column: str, effects: DataFrame) -> DataFrame:
    """Add the ``effect`` of each row's level, defaulting to 0 for levels unseen in training."""
    keyed_df = df.withColumn("level", _null_safe_key(column))
    return (
        salted_join(keyed_df, effects, HotKeys.every(["level"]), "left")
        .fillna({"effect": 0})
        .drop("level")
    )


@dataclass(frozen=True)
class PriceModel:
    """Base log unit price and a table of level effects per feature column, both in bins."""

    base: int
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, charges: DataFrame) -> "PriceModel":
        """Fit the model in a single scan of ``charges``, whose amounts must be positive."""
        log_price_bin = F.rint((F.log("amount") - _log_quantity()) / _BIN_WIDTH).cast(
            "int"
        )
        histogram = materialize(
            charges.groupBy(*FEATURE_COLUMNS, log_price_bin.alias("residual")).agg(
                F.count("*").alias("charges")
            ),
            "price-cells",
        )
        global_stats = _median_residual(histogram, []).first()
        base = global_stats["median"] if global_stats else 0
        histogram = histogram.withColumn("residual", F.col("residual") - base)

        effects = {}
        shrunk_effect = (
            F.col("median") * F.col("charges") / (F.col("charges") + _SHRINKAGE)
        )
        for column in FEATURE_COLUMNS:
            medians = _median_residual(
                histogram.withColumn("level", _null_safe_key(column)), ["level"]
            )
            effects[column] = materialize(
                medians.select(
                    "level", F.round(shrunk_effect).cast("int").alias("effect")
                ),
                "price-effects",
            )
            histogram = _with_effect(histogram, column, effects[column])
            histogram = histogram.withColumn(
                "residual", F.col("residual") - F.col("effect")
            ).drop("effect")
        return cls(base, effects)

    def predict(self, charges: DataFrame) -> DataFrame:
        """Add the positive ``expected_amount`` of each charge."""
        predictions = charges.withColumn("bins", F.lit(self.base))
        for column, effects in self.effects.items():
            predictions = _with_effect(predictions, column, effects)
            predictions = predictions.withColumn(
                "bins", F.col("bins") + F.col("effect")
            ).drop("effect")
        expected = F.exp(F.col("bins") * _BIN_WIDTH + _log_quantity())
        return predictions.select(*charges.columns, expected.alias("expected_amount"))


def predict_charge_amounts(
    transactions: DataFrame, orders: DataFrame, start_date: date
) -> DataFrame:
    """Fit on the charges before ``start_date`` and predict the amounts from that date on."""

    def select_charges(date_filter: Column) -> DataFrame:
        charges = keep_dates(transactions).filter(date_filter & (F.col("amount") > 0))
        joined = balanced_join(
            charges, orders.select(ORDER_COL, "workshop_id"), [ORDER_COL], "left"
        )
        return joined.select(
            "transaction_id", "workshop_id", "service_code", "quantity", "amount"
        )

    model = PriceModel.fit(select_charges(F.col(DATE_COL) < start_date))
    return model.predict(select_charges(F.col(DATE_COL) >= start_date))


def expected_amounts(
    spark: SparkSession, data_dir: str, start_date: date = PRICING_START_DATE
) -> DataFrame:
    """Return the charges from ``start_date`` on, with expected amounts based on earlier charges."""
    orders = read_table(spark, data_dir, "service_orders")
    return predict_charge_amounts(
        read_transactions(spark, data_dir), orders, start_date
    )
