"""Tests for token ID parity with the SentencePiece library and for encode/decode round trips."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallywatch.llm.jobs import PIECE_VOCABULARY, sentence_pieces
from tallywatch.llm.sentence_pieces import (
    PieceModel,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from tallywatch.llm.tokens import get_vocabulary_path
from tests.llm.corpora import DOCUMENT_SCHEMA, documents
from tests.support import assert_same_rows, make_df, query, collect_rows

FRAGMENTS = [*" \n\t\r\x00aeénrst1.;=▁梦𓀀", " " * 9, "the", "ing", "<s>", "<0x41>"]


def variant(output_dir: Path, model_type: int) -> str:
    """Write a copy of the published model with the given type and return its path.

    Scores are replaced with whole numbers so that they sum without rounding error.
    """
    model = ModelProto.FromString(
        Path(get_vocabulary_path(PIECE_VOCABULARY)).read_bytes()
    )
    model.trainer_spec.model_type = model_type
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1.0 - piece_id % 7
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return str(output_dir / "variant.model")


@pytest.fixture(scope="module", params=["published", "unigram", "scrambled merges"])
def both_models(request, tmp_path_factory):
    path = get_vocabulary_path(PIECE_VOCABULARY)
    if request.param != "published":
        model_type = (
            TrainerSpec.UNIGRAM if request.param == "unigram" else TrainerSpec.BPE
        )
        path = variant(tmp_path_factory.mktemp("model"), model_type)
    return PieceModel(path), SentencePieceProcessor(model_file=path)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_reference_and_round_trip(both_models, texts):
    model, reference = both_models
    ids = model.encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback(tmp_path):
    model = ModelProto.FromString(
        Path(get_vocabulary_path(PIECE_VOCABULARY)).read_bytes()
    )
    model.trainer_spec.byte_fallback = False
    for piece in model.pieces:
        if piece.type == piece.BYTE:
            piece.type = piece.CONTROL
    path = tmp_path / "no-bytes.model"
    path.write_bytes(model.SerializeToString())
    texts = ["a𓀀𓀁\n\tb 𓀀 梦𓀀, 12", "\n\n", "𓀀"]
    ids = PieceModel(str(path)).encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(path)).encode(texts)


def test_sample_documents_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference = SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_VOCABULARY))
    rows = collect_rows(query(data_dir, "SELECT doc_id, text FROM documents"))
    assert_same_rows(
        sentence_pieces(spark, data_dir).drop("n_pieces"),
        [(doc_id, reference.encode(text), True) for doc_id, text in rows],
    )


def test_handles_edge_case_rows_and_token_ids(spark):
    model = PieceModel(get_vocabulary_path(PIECE_VOCABULARY))
    rows = [
        (1, None),
        (2, ""),
        (None, "ab" * 100_000 + " word" * 200_000),
        *[(3, " twice ")] * 2,
    ]
    edge_cases_df = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"decoded": F.lit(0), "piece_ids": F.lit(0)}
    )
    decoded_df = decode_pieces(encode_pieces(edge_cases_df, model), model).select(
        "doc_id", "decoded"
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    assert (
        collect_rows(decode_pieces(encode_pieces(documents(spark, []), model), model))
        == []
    )

    ids_df = make_df(
        spark, "piece_ids array<int>", [(None,), ([1, 2],), ([258, None, 10**6],)]
    )
    assert collect_rows(decode_pieces(ids_df, model).select("decoded")) == [
        ("",),
        ("",),
        ("� ⁇  ⁇ ",),
    ]


def test_verification_flags_texts_that_fail_round_trip(spark):
    model = PieceModel(get_vocabulary_path(PIECE_VOCABULARY))
    docs_df = documents(spark, [None, "", "a b", "a▁b"]).withColumn(
        "round_trip", F.lit("clash")
    )
    verified_df = encode_and_verify(docs_df, model)
    assert collect_rows(verified_df.select("round_trip")) == [
        (True,),
        (True,),
        (True,),
        (False,),
    ]
    assert_same_rows(
        verified_df.drop("round_trip"), encode_pieces(docs_df, model).drop("round_trip")
    )
    assert collect_rows(encode_and_verify(documents(spark, []), model)) == []


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ValueError, match="not a plain unigram or BPE model"):
        PieceModel(variant(tmp_path, TrainerSpec.WORD))
