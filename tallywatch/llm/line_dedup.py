"""Removes runs of lines that occur earlier in the corpus, using a suffix array over line ids.

Texts are split on line feeds, and each line's id is a 64-bit hash of its exact text. Occurrences
are ordered by document id, then line number. All steps are DataFrame operations; no Python runs on
the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.distribute import deduplicate_by_id
from tallywatch.llm.suffix_array import add_common_prefix_lengths, sort_suffixes
from tallywatch.operators.skew import balanced_join, get_hot_key_threshold
from tallywatch.storage.folders import Scratch, materialize


def find_repeated_runs(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 50,
    common_docs: int = 5,
) -> DataFrame:
    """Find duplicate runs of whole lines, ignoring matches that may be coincidental.

    A run qualifies if it has at least ``min_chars`` characters or, regardless of length, contains
    a non-blank line that appears in at least ``common_docs`` documents.

    Adjacent suffix array entries that share a qualifying run form an interval, whose earliest
    suffix is the original. Every other suffix in the interval is a duplicate for the length of its
    common prefix with the original. If another earlier text has a longer match, the end of that
    match is reported as an additional, overlapping duplicate, so every longest earlier match is
    fully covered. Duplicates contained in a longer one are omitted.

    Each row has the duplicate's ``doc``, ``first_line`` (zero-based) and ``n_lines``, the
    original's ``source_doc`` and ``source_line``, and the ``text_hash`` of the text containing the
    duplicate. Rows with a null id or text are ignored. If several texts share an id, only the first
    in sort order is used.
    """
    spark = documents.sparkSession
    text = F.col("text")
    texts = documents.select(
        F.col(id_column).alias("doc"), F.col(text_column).alias("text")
    )
    texts = deduplicate_by_id(texts.dropna(), "doc", text)
    line_structs = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            F.xxhash64(line).alias("item"),
            (F.length(line) + 1).alias("chars"),
            line.rlike(r"(?U)\S").alias("has_text"),
        ),
    )
    with Scratch(spark, "line-runs") as scratch:
        hashed = scratch.keep(
            texts.select(
                "doc", F.xxhash64(text).alias("text_hash"), line_structs.alias("lines")
            )
        )
        lines = hashed.select("doc", F.posexplode("lines")).select(
            "doc", "pos", "col.*"
        )
        common_lines = scratch.keep(
            _find_common_short_lines(lines, min_chars, common_docs)
        )
        sequences = scratch.keep(
            _find_repeated_line_sequences(lines, common_lines, min_chars)
        )
        items = sequences.drop("ending", "ending_lines")
        suffixes = add_common_prefix_lengths(
            sort_suffixes(items, scratch), items, scratch
        )
        duplicates = _find_duplicate_suffixes(scratch.keep(suffixes), scratch)
        duplicates = duplicates.unionByName(
            _find_duplicate_run_endings(sequences, scratch)
        )

        end = F.col("first_line") + F.col("n_lines")
        doc_window = Window.partitionBy("doc").orderBy("first_line", F.desc("n_lines"))
        max_previous_end = F.max(end).over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        maximal_runs = (
            duplicates.withColumn(
                "is_maximal", end > F.coalesce(max_previous_end, F.lit(0))
            )
            .filter("is_maximal")
            .drop("is_maximal")
        )
        return materialize(maximal_runs.join(hashed.drop("lines"), "doc"), "line-runs")


def remove_repeated_runs(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 50,
    common_docs: int = 5,
) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_runs`, and add or replace ``lines_removed``.

    The first occurrence of every line is preserved and no rows are dropped: a fully duplicated text
    becomes empty. Rows with a null text or id are unchanged. Rows with the same id and text are
    treated as one document and get the same result; a different text with that id is unchanged.
    The texts are shuffled at most once.
    """
    bounds = F.struct(
        "first_line", (F.col("first_line") + F.col("n_lines")).alias("end")
    )
    duplicate_ranges = (
        find_repeated_runs(documents, id_column, text_column, min_chars, common_docs)
        .groupBy("doc", "text_hash")
        .agg(F.sort_array(F.collect_list(bounds)).alias("cuts"))
    )
    keyed = documents.select(
        F.col(id_column).alias("doc"),
        F.xxhash64(text_column).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    text = F.col("row")[text_column]
    lines = F.col("lines")
    has_repeats = F.col("cuts").isNotNull()
    retained_slices = F.zip_with(
        F.array_prepend("cuts.end", 0),
        F.array_append("cuts.first_line", F.size(lines)),
        lambda start, end: F.slice(lines, start + 1, F.greatest(end - start, F.lit(0))),
    )
    row = (
        F.col("row")
        .withField(
            text_column, F.when(has_repeats, F.array_join("left", "\n")).otherwise(text)
        )
        .withField(
            "lines_removed",
            F.when(has_repeats, F.size(lines) - F.size("left")).otherwise(0),
        )
    )
    return (
        keyed.join(duplicate_ranges, ["doc", "text_hash"], "left")
        .withColumn("lines", F.when(has_repeats, F.split(text, "\n")))
        .withColumn("left", F.flatten(retained_slices))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_common_short_lines(
    lines: DataFrame, min_chars: int, common_docs: int
) -> DataFrame:
    """Find short lines common enough to qualify alone, with a ``weight`` above ``min_chars``."""
    return (
        lines.filter(F.col("has_text") & (F.col("chars") <= min_chars))
        .groupBy("item")
        .agg(F.count_distinct("doc").alias("docs"))
        .filter(F.col("docs") >= common_docs)
        .select("item", F.lit(min_chars + 1).alias("weight"))
    )


def _find_repeated_line_sequences(
    lines: DataFrame, common_lines: DataFrame, min_chars: int
) -> DataFrame:
    """Return the line sequences to index, split at unique lines, which no repeated run can span.

    ``needed`` is the line count of the shortest qualifying run starting at this line; null if too
    few lines follow. ``ending`` is the hash of the shortest qualifying run ending at this line,
    which spans ``ending_lines`` lines; null if too few lines precede.
    """
    # Anti-join unique lines by position, so a very common line never becomes a skewed join key.
    unique_lines = (
        lines.groupBy("item")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc").alias("doc"),
            F.min("pos").alias("pos"),
        )
        .filter(F.col("copies") == 1)
    )
    window = Window.partitionBy("doc", "stretch")
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("pos"))
    reverse_window = window.orderBy(F.desc("pos")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    min_run_lines = F.count("*").over(
        window.orderBy("chars_left").rangeBetween(-min_chars, 0)
    )
    trailing_run = F.collect_list("item").over(
        window.orderBy("chars_done").rangeBetween(-min_chars, 0)
    )
    return (
        balanced_join(lines, common_lines, ["item"], "left")
        .withColumn("chars", F.coalesce("weight", "chars"))
        .join(unique_lines, ["doc", "pos"], "left_anti")
        .withColumn("stretch", F.col("pos") - row_number)
        .withColumn("chars_left", F.sum("chars").over(reverse_window))
        .withColumn("remaining", F.row_number().over(reverse_window))
        .withColumn("length", F.max("remaining").over(window))
        .withColumn("stretch_chars", F.max("chars_left").over(window))
        .filter(F.col("stretch_chars") > min_chars)
        .withColumn("needed", F.when(F.col("chars_left") > min_chars, min_run_lines))
        .withColumn(
            "chars_done", F.col("stretch_chars") - F.col("chars_left") + F.col("chars")
        )
        .withColumn("run", trailing_run)
        .withColumn(
            "ending", F.when(F.col("chars_done") > min_chars, F.xxhash64("run"))
        )
        .withColumn("ending_lines", F.size("run"))
        .select(
            "doc",
            "pos",
            "item",
            "length",
            "remaining",
            "needed",
            "ending",
            "ending_lines",
        )
    )


def _find_duplicate_run_endings(sequences: DataFrame, scratch: Scratch) -> DataFrame:
    """Find duplicates of the shortest qualifying run that ends at each short line.

    Each line of a match either starts a qualifying run within the match, and is found through its
    own suffix array interval, or belongs to the shortest qualifying run that ends the match.
    """
    n_lines = F.col("ending_lines")
    start = F.struct("doc", (F.col("pos") - n_lines + 1).alias("pos"))
    endings = sequences.filter(F.col("ending").isNotNull() & (n_lines > 1))
    originals = scratch.keep(
        endings.groupBy("ending")
        .agg(F.min(start).alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        balanced_join(endings, originals, ["ending"])
        .filter(start > F.col("original"))
        .select(
            "doc",
            start["pos"].alias("first_line"),
            n_lines.alias("n_lines"),
            F.col("original.doc").alias("source_doc"),
            F.col("original.pos").alias("source_line"),
        )
    )


def _find_duplicate_suffixes(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return all but the earliest suffix of each interval, with the prefix length they share."""
    rank = F.col("place")
    matches_previous = F.col("shared") >= F.col("needed")
    with_interval_starts = suffixes.withColumn(
        "interval", F.when(matches_previous, None).otherwise(rank)
    )
    # One row per pair of adjacent suffixes within an interval.
    adjacent_pairs = scratch.keep(
        _compute_running_aggregate(
            with_interval_starts, [], "place", "interval", F.max, F.greatest
        )
        .filter(matches_previous)
        .select(
            "interval",
            "place",
            "shared",
            "previous",
            F.struct("doc", "pos").alias("start"),
        )
    )
    pair_suffixes = (
        F.struct(F.col(start_column).alias("start"), (rank - offset).alias("place"))
        for start_column, offset in (("start", 0), ("previous", 1))
    )
    originals = adjacent_pairs.groupBy("interval").agg(
        F.min(F.least(*pair_suffixes)).alias("original")
    )
    # The longest common prefix (LCP) of two suffixes is the minimum adjacent LCP between them.
    with_distances = balanced_join(adjacent_pairs, originals, ["interval"]).withColumns(
        {
            "after": rank > F.col("original.place"),
            "distance": F.abs(rank - F.col("original.place")),
        }
    )
    duplicate_start = F.when(F.col("after"), F.col("start")).otherwise(
        F.col("previous")
    )
    return _compute_running_aggregate(
        with_distances, ["interval", "after"], "distance", "shared", F.min, F.least
    ).select(
        duplicate_start["doc"].alias("doc"),
        duplicate_start["pos"].alias("first_line"),
        F.col("shared").alias("n_lines"),
        F.col("original.start.doc").alias("source_doc"),
        F.col("original.start.pos").alias("source_line"),
    )


def _compute_running_aggregate(
    df: DataFrame,
    keys: list[str],
    order_column: str,
    value_column: str,
    aggregate: Callable[[str], Column],
    combine: Callable[..., Column],
) -> DataFrame:
    """Replace ``value_column`` with its running aggregate, ordered by ``order_column``.

    ``order_column`` must hold consecutive numbers. To support groups of any size, each group is
    split into blocks, and each block is combined with the aggregate of the preceding blocks.
    """
    block_keys = [*keys, "block"]
    df = df.withColumn(
        "block", F.floor(F.col(order_column) / get_hot_key_threshold(df.sparkSession))
    )
    running_total = aggregate("total").over(Window.partitionBy(*keys).orderBy("block"))
    preceding_totals = (
        df.groupBy(block_keys)
        .agg(aggregate(value_column).alias("total"))
        .select(
            *keys,
            (F.col("block") + 1).alias("next_block"),
            running_total.alias("carried")
        )
        .withColumnRenamed("next_block", "block")
    )
    within_block = aggregate(value_column).over(
        Window.partitionBy(block_keys).orderBy(order_column)
    )
    return df.join(preceding_totals, block_keys, "left").withColumn(
        value_column, combine(within_block, "carried")
    )
