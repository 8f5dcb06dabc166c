"""Tests for language identification from text, declared language, TLD, and host."""

import random
from dataclasses import replace
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tallywatch.llm.language import LanguageModel, identify_languages
from tallywatch.sources.warehouse import read_table
from tests.llm.corpora import VOCABULARIES, documents, generate_text
from tests.support import assert_same_rows, make_df, collect_rows

# A word that is equally frequent in every training language.
NEUTRAL = "xq"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 3000, lang) + f" {NEUTRAL}" * 100, lang.upper())
        for lang in VOCABULARIES
    ]
    rows += [("unlabelled", None), (None, "en"), ("blank", " ")]
    return LanguageModel.fit(make_df(spark, "text string, lang string", rows))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents")
    is_held_out = F.col("doc_id") % 2 == 0
    model = LanguageModel.fit(labelled_df.filter(~is_held_out))
    predictions_df = identify_languages(labelled_df.filter(is_held_out), model).join(
        labelled_df, "doc_id"
    )
    is_correct = [
        row.kept and row.language == row.lang for row in predictions_df.collect()
    ]
    assert len(is_correct) == 500 and sum(is_correct) >= 495


def test_priors_resolve_ambiguous_text_but_do_not_override_clear_text(
    harsh_spark, model
):
    rng = random.Random(1)
    hosts = {"en": "www.big.com", "de": "de.big.com", "fr": "www.petit.org"}
    rows = [
        (None, generate_text(rng, 30, lang), f"https://{host}/{i}", lang)
        for lang, host in hosts.items()
        for i in range(90 if lang == "en" else 30)
    ]
    cases = {
        "host": (NEUTRAL, "http://de.big.com/x", None, "de"),
        "domain": (NEUTRAL, "http://new.petit.org/", None, "fr"),
        "suffix": (NEUTRAL, "http://unseen.de/", None, "de"),
        "corpus": (NEUTRAL, None, "tlh", "en"),
        "declaration": (NEUTRAL, "http://unseen.de/", "fr-CA", "fr"),
        "text": (generate_text(rng, 30, "en"), "http://de.big.com/y", "de", "en"),
    }
    rows += [(name, *case[:3]) for name, case in cases.items()]
    pages_df = make_df(
        harsh_spark, "host string, text string, url string, declared string", rows
    )
    predictions_df = identify_languages(
        pages_df, model, ["host"], "text", "url", "declared", wanted=["de"]
    )
    assert_same_rows(
        predictions_df.dropna().select("host", "language", "kept"),
        [(name, case[3], case[3] == "de") for name, case in cases.items()],
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    long_text = generate_text(random.Random(2), 50, "de") + " le château" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (4, "これは日本語です"),
        (None, long_text),
    ]
    rows += [(5, "the weather")] * 2
    edge_cases_df = make_df(spark, "doc_id bigint, text string", rows).withColumns(
        dict.fromkeys(["language", "key", "likelihood", "host"], F.lit("clash"))
    )
    predictions_df = identify_languages(edge_cases_df, model)
    assert_same_rows(
        predictions_df.drop("confidence"),
        [(n, "und", False) for n in (1, 2, 3, 4)]
        + [(None, "fr", True)]
        + [(5, "en", True)] * 2,
    )
    assert all(
        0.9 < confidence <= 1
        for (confidence,) in collect_rows(predictions_df.select("confidence"))
    )


def test_unseen_script_is_undetermined_with_large_ngram_vocabulary(spark):
    # The noise and the Han text are synthetic strings of random characters.
    rng = random.Random(3)
    han_chars = [chr(0x4E00 + i) for i in range(3000)]
    noise = " ".join("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(100_000))
    rows = [
        (generate_text(rng, 3000), "en"),
        (noise, "en"),
        ("".join(rng.choices(han_chars, k=200_000)), "zh"),
    ]
    model = LanguageModel.fit(make_df(spark, "text string, lang string", rows))
    texts = [
        "сегодня очень хорошая погода и мы идём гулять",
        generate_text(rng, 30),
        rows[2][0][:40],
    ]
    assert_same_rows(
        identify_languages(documents(spark, texts), model).drop("confidence"),
        [(0, "und", False), (1, "en", True), (2, "zh", True)],
    )


def test_joined_and_broadcast_counts_give_same_predictions(harsh_spark, model):
    rng = random.Random(4)
    join_model = replace(model, broadcast_rows=0)
    varied_texts = [
        generate_text(rng, n_words, lang)
        for lang in VOCABULARIES
        for n_words in range(12)
    ]
    for texts in (
        [*varied_texts, None, NEUTRAL, "これは日本語です"],
        [None, "12 + 3"],
        [],
    ):
        docs_df = documents(harsh_spark, texts)
        assert_same_rows(
            identify_languages(docs_df, join_model),
            collect_rows(identify_languages(docs_df, model)),
        )


def test_empty_tables(spark, model):
    assert collect_rows(identify_languages(documents(spark, []), model)) == []
    untrained_model = LanguageModel.fit(make_df(spark, "text string, lang string", []))
    assert collect_rows(
        identify_languages(documents(spark, ["word"]), untrained_model)
    ) == [(0, "und", 1.0, False)]
