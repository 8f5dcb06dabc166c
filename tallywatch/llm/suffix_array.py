"""Distributed suffix array and longest common prefix (LCP) array using only DataFrame operations.

The input has one row per sequence ``item``. ``doc`` and ``pos`` give its location, ``length`` is
the length of its sequence, and ``remaining`` counts the items from it to the end of that sequence.
A document may contain several sequences. Suffixes never cross sequence boundaries.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.distribute import add_global_index
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.storage.folders import Scratch

# Each pass ranks four parts at once, quadrupling the sorted prefix length. This halves the
# number of shuffles (Dementiev et al., "Better External Memory Suffix Array Construction", 2008).
_PREFIX_GROWTH_FACTOR = 4
_LATER_PARTS = [f"part_{i}" for i in range(1, _PREFIX_GROWTH_FACTOR)]


def sort_suffixes(items: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``place``, each suffix's index in lexicographic order, breaking ties by position.

    Uses prefix doubling (Manber and Myers, 1993): once suffixes are ranked by their first d items,
    the ranks at ``pos`` and ``pos + d`` together rank them by their first 2d. Each pass appends a
    rank to ``ranks``, which serves as the sort key. A sequence is finished once d reaches its
    length, so later passes only process long sequences.
    """
    # Count rows by the number of doublings their sequence requires.
    doublings = F.when(
        F.col("length") > 1, F.length(F.bin(F.col("length") - 1))
    ).otherwise(0)
    row_counts = dict(items.groupBy(doublings).count().collect())
    suffixes, finished_dfs, prefix_len = (
        items.withColumn("ranks", F.array("item")).drop("item"),
        [],
        1,
    )
    doc_window = Window.partitionBy("doc").orderBy("pos")
    while row_count := sum(
        n for num_doublings, n in row_counts.items() if 2**num_doublings > prefix_len
    ):
        part_columns = {
            name: F.when(
                F.col("remaining") > offset, F.lead("ranks", offset).over(doc_window)
            )
            for name, offset in zip(_LATER_PARTS, count(prefix_len, prefix_len))
        }
        parts_df = scratch.keep(suffixes.withColumns(part_columns))
        finished_dfs.append(
            parts_df.filter(F.col("length") <= prefix_len).drop(*part_columns)
        )
        suffixes = _rank_parts(parts_df.filter(F.col("length") > prefix_len), row_count)
        prefix_len *= _PREFIX_GROWTH_FACTOR
    suffixes = reduce(DataFrame.unionByName, finished_dfs, scratch.keep(suffixes))
    return add_global_index(
        suffixes, [F.col("ranks")[0], "ranks", "doc", "pos"], scratch
    )


def _rank_parts(parts_df: DataFrame, row_count: int) -> DataFrame:
    """Rank multi-part suffixes by the composite key of their parts and append it to ``ranks``."""
    key_columns = ["part_0", *_LATER_PARTS]
    is_multipart = F.col("part_1").isNotNull()
    multipart_df = parts_df.filter(is_multipart).withColumn(
        "part_0", F.element_at("ranks", -1)
    )
    # Ranks must preserve order but need not be consecutive. A retried task sorts the same
    # distinct keys, so it assigns the same ranks.
    sorted_keys = multipart_df.select(key_columns).distinct().orderBy(key_columns)
    key_ranks = sorted_keys.select(
        F.struct(key_columns), F.monotonically_increasing_id()
    ).toDF("key", "rank")
    multipart_df = multipart_df.withColumn("key", F.struct(key_columns)).drop(
        *key_columns
    )
    return (
        salted_join(
            multipart_df, key_ranks, HotKeys.find(multipart_df, ["key"], row_count)
        )
        .withColumn("ranks", F.array_append("ranks", F.col("rank")))
        .drop("key", "rank")
        .unionByName(parts_df.filter(~is_multipart).drop(*_LATER_PARTS))
    )


def add_common_prefix_lengths(
    suffixes: DataFrame, items: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``previous`` (start of the preceding sorted suffix) and ``shared`` (their LCP length).

    The matching ranks of two suffixes bound their LCP length to within a factor of four. Items are
    only compared when it cannot be derived from the suffix one position earlier, for a total of
    O(n log n) comparisons (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    prev_suffixes = suffixes.select(
        (F.col("place") + 1).alias("place"),
        F.struct("doc", "pos").alias("previous"),
        F.col("ranks").alias("its_ranks"),
        F.col("remaining").alias("its_remaining"),
    )
    num_matching = (
        F.array_position(F.zip_with("ranks", "its_ranks", F.equal_null), False) - 1
    )
    lower_bound = (
        F.when(num_matching < 0, F.col("remaining"))
        .otherwise(_PREFIX_GROWTH_FACTOR ** (num_matching - 1))
        .cast("int")
    )
    upper_bound = F.least(
        _PREFIX_GROWTH_FACTOR * F.col("at_least") - 1, "remaining", "its_remaining"
    )

    doc_window = Window.partitionBy("doc").orderBy("pos")
    alignment = F.struct("previous.doc", F.col("previous.pos") - F.col("pos"))
    is_reducible = (F.lag(alignment).over(doc_window) == alignment) & (
        F.lag("at_least").over(doc_window) > 1
    )
    lcp_bounds = scratch.keep(
        suffixes.join(prev_suffixes, "place", "left")
        .withColumn("at_least", F.coalesce(lower_bound, F.lit(0)))
        .withColumn("at_most", F.when(is_reducible, None).otherwise(upper_bound))
        .drop("ranks", "its_ranks", "its_remaining")
    )

    offsets = F.explode(F.sequence("at_least", F.col("at_most") - 1))
    comparisons = lcp_bounds.filter(F.col("at_least") < F.col("at_most")).select(
        "doc", "pos", "previous", "at_most", offsets.alias("step")
    )
    for side, column_prefix in (("mine", ""), ("its", "previous.")):
        item_lookup = items.select(
            F.struct("doc", "pos").alias("at"), F.col("item").alias(side)
        )
        join_key = F.struct(
            f"{column_prefix}doc",
            (F.col(f"{column_prefix}pos") + F.col("step")).alias("pos"),
        )
        comparisons = comparisons.withColumn("at", join_key).join(item_lookup, "at")
    mismatch_offset = F.when(F.col("mine") != F.col("its"), F.col("step")).otherwise(
        F.col("at_most")
    )
    measured_lcps = comparisons.groupBy("doc", "pos").agg(
        F.min(mismatch_offset).alias("measured")
    )

    # A common prefix's end position never decreases as its start position increases.
    lcp_end = F.max(F.col("pos") + F.coalesce("measured", "at_least")).over(doc_window)
    return (
        lcp_bounds.join(measured_lcps, ["doc", "pos"], "left")
        .withColumn("shared", lcp_end - F.col("pos"))
        .drop("at_least", "at_most", "measured")
    )
