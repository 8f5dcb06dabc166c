"""Predefined jobs that apply each operator to a full table in a corpus directory.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.embedding_dedup import embedding_classes
from tallywatch.llm.extraction import extract_main_text
from tallywatch.llm.language import LanguageModel, identify_languages
from tallywatch.llm.line_dedup import remove_repeated_runs
from tallywatch.llm.minhash import cluster_near_duplicates
from tallywatch.llm.neighbours import build_index, search_index
from tallywatch.llm.packing import chunk_documents, pack_chunks
from tallywatch.llm.quality import QualityModel, score_quality
from tallywatch.llm.sentence_pieces import PieceModel, encode_and_verify
from tallywatch.llm.tokens import TokenEncoder, get_vocabulary_path
from tallywatch.llm.toxicity import ToxicityModel, score_toxicity
from tallywatch.sources.warehouse import read_table

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# The fold whose labels are held out of each classifier's training, as (number of folds, fold).
_QUALITY_HOLDOUT = (3, 1)
_TOXICITY_HOLDOUT = (5, 0)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page from its text, URL and declared language."""
    documents = read_table(spark, data_dir, "documents")
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    texts = documents.select(
        "doc_id", "text", F.col("source").alias("url")
    ).unionByName(pages.drop("html"), allowMissingColumns=True)
    return identify_languages(
        texts,
        LanguageModel.fit(documents),
        key_columns=["doc_id", "page_id"],
        address_column="url",
        declared_column="declared_language",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and boilerplate."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(*_QUALITY_HOLDOUT)
    model = QualityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(score_quality(documents, model), "quality", is_held_out)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus documents, holding out a fifth of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(*_TOXICITY_HOLDOUT))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    model = fit_toxicity_model(spark, data_dir)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), model)
    return _select_predictions(scored, "toxicity", _in_fold(*_TOXICITY_HOLDOUT))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier in the corpus."""
    return remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    encoder = TokenEncoder(get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    chunks = chunk_documents(read_table(spark, data_dir, "documents"), encoder)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label."""
    return embedding_classes(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    model = PieceModel(get_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    encoded = encode_and_verify(read_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "round_trip"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest to each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0)
    )


JOBS = (
    language_id,
    html_extraction,
    quality_scores,
    toxicity_scores,
    line_dedup,
    best_fit_packing,
    embedding_dedup,
    sentence_pieces,
    minhash_dedup,
    nearest_neighbours,
)


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _select_predictions(
    scored: DataFrame, score_column: str, is_held_out: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col(score_column).alias("score"),
        (F.col(score_column) >= 0.5).cast("int").alias("predicted"),
    )
