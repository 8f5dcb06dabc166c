"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywatch.llm import deobfuscation
from tallywatch.llm.jobs import toxicity_scores
from tallywatch.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import make_df, query, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l000s3r": "loser",
    "i d i o t": "idiot",
    "L.O.S.E.R.": "LOSER.",
    "stuuuupiiid": "stupid",
    "a l 0 s e r,": "a loser,",
    "id*ot": "idiot",
    "l\u043es\u200ber": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 40) + (f" {INSULTS[n % 3]}" if n < 60 else "")
        for n in range(400)
    ]
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n < 60)) for n in range(400)])
    return ToxicityModel.fit(documents(spark, texts), labels_df)


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.large_string())


def test_restores_obfuscated_words_and_preserves_clean_text(model):
    clean_texts = [
        "",
        " ",
        "Hello,  good people!\n",
        "the little book (2024): 15 + 3",
        "water-house",
    ]
    texts = [f"you are {obfuscated} and" for obfuscated in OBFUSCATIONS] + clean_texts
    expected = [f"you are {word} and" for word in OBFUSCATIONS.values()] + clean_texts
    assert model.deobfuscator.restore(to_string_array(texts)).to_pylist() == expected
    scores = model.probabilities(to_string_array(texts)).to_numpy()
    assert (scores >= 0.5).tolist() == [True] * len(OBFUSCATIONS) + [False] * len(
        clean_texts
    )


def test_viterbi_matches_brute_force_search(model):
    rng = random.Random(1)
    decoder = model.deobfuscator
    skip_arc = deobfuscation._NOTHING
    for word in ("".join(rng.choices("tthe1oo0.-$", k=5)) for _ in range(40)):
        symbols, costs = deobfuscation._NoisyChannelModel(to_string_array([word])).arcs(
            slice(None)
        )
        paths = list(product(*(np.flatnonzero(np.isfinite(row)) for row in costs)))
        candidates = [
            "".join(
                chr(row[arc] or 32)
                for row, arc in zip(symbols, path)
                if arc != skip_arc
            )
            for path in paths
        ]
        log_probs = decoder.characters.log_likelihoods(to_string_array(candidates))[0][
            :, 0
        ]
        scores = {
            path: logp - costs[range(5), path].sum()
            for path, logp in zip(paths, log_probs)
        }
        viterbi_path = tuple(decoder._viterbi(symbols, costs, np.array([0, 5])))
        assert scores[viterbi_path] == pytest.approx(max(scores.values()), abs=1e-4)


def test_repeated_insults_give_diminishing_log_odds_gains(model):
    scores = model.probabilities(
        to_string_array(["you" + " idiot" * n for n in range(5)])
    ).to_numpy()
    gains = np.diff(np.log(scores / (1 - scores)))
    assert (gains > 0).all() and (np.diff(gains) < 0).all()


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(3)
    term_counts = [4] * 60 + [1] * 20 + [0] * 320
    corpus_df = documents(
        spark, [generate_text(rng, 40) + " trash" * n for n in term_counts]
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(n > 1)) for doc_id, n in enumerate(term_counts)],
    )
    texts = to_string_array(
        ["take the trash out", "trash, you are trash, tr4sh and t r a s h"]
    )
    benign_score, toxic_score = (
        ToxicityModel.fit(corpus_df, labels_df).probabilities(texts).to_pylist()
    )
    assert benign_score < 0.5 < toxic_score


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = toxicity_scores(spark, data_dir).toPandas()
    held_out = scores[scores["held_out"]].merge(
        query(data_dir, "FROM labels").to_pandas()
    )
    true_pos = (held_out["predicted"] & held_out["toxic"]).sum()
    assert len(scores) == 10_000
    assert (
        true_pos >= 0.95 * held_out["predicted"].sum()
        and true_pos >= 0.85 * held_out["toxic"].sum()
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = generate_text(random.Random(2), 300_000) + " " + "0o" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, long_text + " l0ser"),
        *[(4, "Idiot!")] * 2,
    ]
    edge_cases_df = make_df(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "toxicity", F.lit("clash")
    )
    scores = [
        score
        for (score,) in collect_rows(
            score_toxicity(edge_cases_df, model).select("toxicity")
        )
    ]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3]
    assert 0.5 < scores[4] == scores[5] <= 1


def test_handles_empty_tables(spark):
    model = ToxicityModel.fit(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []
    assert collect_rows(score_toxicity(documents(spark, ["w0rd"]), model))[0][2] < 0.5
