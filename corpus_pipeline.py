"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the corpus directory, whose ``documents`` and ``labels`` tables are used to fit the
models. Every stage except the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.jobs import PACKING_VOCABULARY, fit_toxicity_model
from tallywatch.llm.language import LanguageModel, identify_languages
from tallywatch.llm.line_dedup import remove_repeated_runs
from tallywatch.llm.minhash import drop_near_duplicates
from tallywatch.llm.packing import chunk_documents, pack_chunks
from tallywatch.llm.tokens import TokenEncoder, get_vocabulary_path
from tallywatch.llm.toxicity import score_toxicity
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import Scratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, including those with null or empty text."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    scored = score_toxicity(rows, fit_toxicity_model(spark, sf_dir))
    return scored.filter(F.col("toxicity") < 0.5).select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents likely to be in a corpus language; documents without letters are dropped.

    The ``source`` column is used as the host. Duplicate rows are kept or dropped together.
    """
    model = LanguageModel.fit(read_table(spark, sf_dir, "documents"))
    join_key = F.struct("doc_id", F.xxhash64("text", "source")).alias("document")
    labeled = identify_languages(
        docs.select(join_key, "text", "source"),
        model,
        ["document"],
        address_column="source",
    )
    rejected = materialize(
        labeled.filter(~F.col("kept")).select("document").distinct(), "rejected"
    )
    rows = docs.select(join_key, F.struct("*").alias("row"))
    return rows.join(rejected, "document", "left_anti").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents reduced to whitespace by deduplication are dropped. Null texts pass through unchanged.
    """
    text = F.col("text")
    deduplicated = remove_repeated_runs(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("long"))
    )
    should_keep = (F.col("lines_removed") == 0) | text.rlike(r"\S")
    return deduplicated.filter(should_keep).select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id.

    Documents with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their tokens and position in a 2,048-token sequence.

    A null or empty text produces a single chunk containing the end-of-document token.
    """
    return pack_chunks(
        chunk_documents(docs, TokenEncoder(get_vocabulary_path(PACKING_VOCABULARY)))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark, "pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
