"""Language identification that combines a text with its declared language and URL.

Applies Bayes' rule, assuming the signals are conditionally independent given the language::

    P(language | text, declared language, URL)
        ∝ P(text | language) · P(declared language | language) · P(language | URL)

The last factor is a prior estimated from the other rows. A host's language distribution is smoothed
towards its domain's, the domain's towards its TLD's, and the TLD's towards the corpus distribution,
which for a country-code TLD is biased towards that country's language. The text likelihood
therefore dominates for long texts, while markup and site decide short or ambiguous ones.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.addresses import extract_domain, extract_host, extract_tld
from tallywatch.llm.characters import (
    ExactCharacterModel,
    count_ngrams,
    get_required_ngram_keys,
)
from tallywatch.llm.distribute import map_texts, configure_text_workers, sanitize_text
from tallywatch.llm.words import SLICE_BYTES, slices
from tallywatch.operators.skew import balanced_join, get_hot_key_threshold
from tallywatch.storage.folders import Scratch, materialize

UNDETERMINED = "und"

# The country-code TLDs in which each language is dominant.
_COUNTRY_TLDS = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}
_COUNTRY_SHARE = 0.75
# Negative log-likelihood per symbol, in nats, for a language the model was not trained on.
_UNKNOWN_SYMBOL_COST = 6.0
# Adjacent n-grams are strongly correlated, so the text log-likelihood is down-weighted.
_TEXT_WEIGHT = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Exact n-gram ``counts`` for each ``learned`` language, stored in a DataFrame of any size.

    The counts are broadcast if they have at most ``broadcast_rows`` rows, and are otherwise joined
    to the texts that need them. Both strategies give the same result.
    """

    learned: tuple[str, ...]
    counts: DataFrame
    broadcast_rows: int = 4_000_000

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> "LanguageModel":
        """Fit on all documents that have a language tag. ``de-AT`` is treated as ``de``."""
        language = F.nullif(_primary_tag(F.col(language_column)), F.lit(UNDETERMINED))
        learned, counts = count_ngrams(documents, text_column, language)
        return cls(learned, materialize(counts, "language-counts"))

    @property
    def languages(self) -> tuple[str, ...]:
        """The output labels: undetermined, followed by each learned language."""
        return UNDETERMINED, *self.learned


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    key_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    address_column: str | None = None,
    declared_column: str | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's key columns, most likely ``language``, ``confidence`` and ``kept`` flag.

    ``address_column`` holds a URL or host name, and ``declared_column`` a language tag from the
    markup. The reliability of declared tags is estimated from the input. ``smoothing`` is the row
    count at which a host, domain or TLD starts to outweigh its parent level. ``kept`` is true if
    the language is in ``wanted`` (default: all learned languages) with at least ``min_confidence``.

    Texts that are null or have no letters are labelled ``und`` with confidence 1. Texts that match
    no learned language are also ``und``, with the computed confidence. Null URLs and null or
    unknown declared tags are ignored. Ties are broken by the order of ``model.languages``. Each
    input row produces one output row, even with a null or duplicate key. Other columns are ignored.
    """
    spark = df.sparkSession
    languages = model.languages
    url, declared_tag = (
        (F.col(name) if name else F.lit(None)).cast("string")
        for name in (address_column, declared_column)
    )
    declared_index = (
        F.array_position(F.lit(list(languages)), _primary_tag(declared_tag)) - 1
    )
    features = df.select(
        F.struct(*key_columns).alias("key"),
        F.coalesce(extract_host(url), F.lit("")).alias("host"),
        F.when(declared_index > 0, declared_index).alias("declared"),
        sanitize_text(text_column).alias("text"),
    )
    with Scratch(spark, "languages") as scratch:
        features = scratch.keep(_score_texts(features, model, scratch))
        posteriors = _compute_posteriors(features, languages, smoothing, scratch)
        max_odds = F.array_max("odds")
        best_index = F.array_position("odds", max_odds) - 1
        total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        predictions = posteriors.select(
            "key",
            F.get(F.lit(list(languages)), F.coalesce(best_index, F.lit(0))).alias(
                "language"
            ),
            F.coalesce(max_odds / total_odds, F.lit(1.0)).alias("confidence"),
        )
        predictions = materialize(predictions, "languages")
    is_target_language = F.col("language").isin(
        *(model.learned if wanted is None else wanted)
    )
    passes_filter = is_target_language & (F.col("confidence") >= min_confidence)
    return predictions.select(
        "key.*", "language", "confidence", passes_filter.alias("kept")
    )


def _compute_likelihoods(
    characters: ExactCharacterModel, texts: pa.LargeStringArray
) -> pa.ListArray:
    """Return each text's per-label likelihoods, scaled to sum to 1; null if it has no letters."""
    learned_scores, symbol_counts = characters.log_likelihoods(texts)
    logits = _TEXT_WEIGHT * np.column_stack(
        [-_UNKNOWN_SYMBOL_COST * symbol_counts, learned_scores]
    )
    probs = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs /= probs.sum(axis=1, keepdims=True)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * probs.shape[1]
    return pa.ListArray.from_arrays(
        offsets, probs.ravel(), mask=pa.array(symbol_counts == 0)
    )


def _score_texts(df: DataFrame, model: LanguageModel, scratch: Scratch) -> DataFrame:
    """Replace the ``text`` column with a ``likelihood`` array that has one entry per label."""
    spark, learned = df.sparkSession, model.learned
    if model.counts.count() <= model.broadcast_rows:
        score_fn = partial(
            _compute_likelihoods, ExactCharacterModel(learned, model.counts.toArrow())
        )
        likelihood = map_texts(spark, score_fn, "array<double>", "text")
        return df.withColumn("likelihood", likelihood).drop("text")

    def get_batch_keys(texts: pa.Table) -> pa.Table:
        keys = get_required_ngram_keys(texts["text"])
        return pa.table(
            {"batch": np.full(len(keys), texts["batch"][0].as_py()), "key": keys}
        )

    def score_batch(texts: pa.Table, counts: pa.Table) -> pa.Table:
        char_model = ExactCharacterModel(learned, counts)
        likelihoods = [
            _compute_likelihoods(char_model, chunk) for chunk in slices(texts["text"])
        ]
        return pa.table(
            {"row": texts["row"], "likelihood": pa.chunked_array(likelihoods)}
        )

    # Each batch of about SLICE_BYTES of text is joined to the counts of its own distinct n-grams.
    configure_text_workers(spark)
    df = scratch.keep(df.withColumn("row", F.monotonically_increasing_id()))
    row_count, num_bytes = df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    num_batches = (
        max((num_bytes or 0) // SLICE_BYTES, row_count // get_hot_key_threshold(spark))
        + 1
    )
    texts = df.select(
        F.pmod(F.xxhash64("row"), F.lit(num_batches)).alias("batch"), "row", "text"
    )
    batch_keys = scratch.keep(
        texts.groupBy("batch").applyInArrow(get_batch_keys, "batch bigint, key bigint")
    )
    batch_counts = balanced_join(batch_keys, model.counts, ["key"])
    cogrouped = texts.groupBy("batch").cogroup(batch_counts.groupBy("batch"))
    scored = cogrouped.applyInArrow(score_batch, "row bigint, likelihood array<double>")
    return df.drop("text").join(scored, "row").drop("row")


def _primary_tag(tag: Column) -> Column:
    return F.nullif(F.regexp_extract(F.lower(tag), r"[a-z]+", 0), F.lit(""))


def _sum_elementwise(column: str, length: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0)) for i in range(length))
    )


def _compute_posteriors(
    features: DataFrame, languages: Sequence[str], smoothing: float, scratch: Scratch
) -> DataFrame:
    """Add an ``odds`` array with the unnormalized posterior of each language."""
    num_labels = len(languages)
    likelihood = F.col("likelihood")
    agreement = F.get(likelihood, "declared")
    corpus_counts, total_agreement, num_declared = features.agg(
        _sum_elementwise("likelihood", num_labels), F.sum(agreement), F.count(agreement)
    ).first()
    # Smooth with pseudo-counts of ten declared tags, nine of them correct.
    reliability = ((total_agreement or 0.0) + 9) / (num_declared + 10)

    site_counts = _count_site_languages(features, languages, scratch)
    df = balanced_join(features, site_counts, ["host"], "left")
    prior = F.lit(
        [(count + 1) / (sum(corpus_counts) + num_labels) for count in corpus_counts]
    )
    prior = _mix_with_one_hot(prior, F.col("country_language"), _COUNTRY_SHARE)
    for level in ("suffix", "domain", "host"):
        # Leave-one-out: subtract the row's own likelihood to avoid counting its text twice.
        other_counts = F.zip_with(
            f"{level}_counts", likelihood, lambda n, p: F.greatest(n - p, F.lit(0.0))
        )
        total_weight = F.col(f"{level}_rows") - 1 + smoothing
        df = df.withColumn("prior", prior)
        smoothed = F.zip_with(
            other_counts, "prior", lambda n, p: (n + smoothing * p) / total_weight
        )
        prior = F.coalesce(smoothed, "prior")
    tag_likelihood = _mix_with_one_hot(
        F.lit([1 / num_labels] * num_labels), F.col("declared"), reliability
    )
    joint_likelihood = F.zip_with(likelihood, tag_likelihood, lambda a, b: a * b)
    return df.withColumn(
        "odds", F.zip_with(joint_likelihood, prior, lambda a, b: a * b)
    )


def _mix_with_one_hot(probs: Column, index: Column, weight: float) -> Column:
    """Shift a ``weight`` fraction of the probability mass to ``index``, unless it is null."""
    mixed = F.transform(
        probs, lambda p, i: (1 - weight) * p + weight * (i == index).cast("int")
    )
    return F.when(index.isNull(), probs).otherwise(mixed)


def _count_site_languages(
    features: DataFrame, languages: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return total and expected per-language row counts for each host, its domain and its TLD."""
    num_labels, host = len(languages), F.col("host")
    host_counts = site_counts = scratch.keep(
        features.filter((host != "") & F.col("likelihood").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_rows"),
            _sum_elementwise("likelihood", num_labels).alias("host_counts"),
        )
        .withColumns({"domain": extract_domain(host), "suffix": extract_tld(host)})
    )
    for level in ("domain", "suffix"):
        totals = host_counts.groupBy(level).agg(
            F.sum("host_rows").alias(f"{level}_rows"),
            _sum_elementwise("host_counts", num_labels).alias(f"{level}_counts"),
        )
        site_counts = scratch.keep(balanced_join(site_counts, totals, [level]))
    tld_language_cases = [
        F.when(F.col("suffix").isin(_COUNTRY_TLDS.get(language, "").split()), index)
        for index, language in enumerate(languages)
    ]
    return site_counts.withColumn("country_language", F.coalesce(*tld_language_cases))
