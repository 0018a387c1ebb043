import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from farelake.llm import pieces, queries
from farelake.llm.vocabulary import SPACE_MARK, default_piece_model
from farelake.sources.inline import create_inline_table
from tests.llm.corpora import (
    open_corpus_database,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_special_char_texts, collect_sorted_rows

SENTENCES = [
    "The quick brown fox jumps over the lazy dog.",
    "Überraschung: l'été, ¿qué? Привет, мир! 東京タワー 𝔘",
    "def f(x):\n\tif x:\r\n        return  x ** 2   ",
    "<s> </s> <unk> <0x41> 1234567890",
    *(" " * count + "a" + "=" * count for count in range(40)),
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=default_piece_model())


def write_modified_model(output_dir, overrides):
    """Copy the default model, append serialized field overrides and return the new path.

    Extreme scores are reduced in magnitude because SentencePiece sums them in single precision.
    """
    model_bytes = Path(default_piece_model()).read_bytes()
    path = output_dir / "altered.model"
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -999))
        + overrides
    )
    return str(path)


def test_query_matches_sentencepiece_token_ids(spark, data_dir, model):
    expected = [
        (doc["doc_id"], ids, len(ids), True)
        for doc in open_corpus_database(data_dir).records("documents")
        for ids in [model.encode(doc["text"])]
    ]
    assert_same_rows(
        collect_sorted_rows(queries.encoded_documents(spark, data_dir)), expected
    )


def test_edge_cases_and_long_texts_match_sentencepiece_and_round_trip(spark, model):
    texts = [
        *SENTENCES,
        *make_special_char_texts(200),
        generate_text(200_000, 1),
        "ab" * 100_000,
    ]
    corpus = [*enumerate(texts), *make_edge_case_rows()]
    encoded_df = make_documents(spark, corpus).select(
        "doc_id", pieces.encode("text").alias("ids")
    )
    expected = [
        (doc_id, model.encode(text or ""), text or "") for doc_id, text in corpus
    ]
    assert_same_rows(
        collect_sorted_rows(encoded_df.withColumn("back", pieces.decode("ids"))),
        expected,
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path, model):
    unigram_type = b"\x12\x02\x18\x01"
    path = write_modified_model(tmp_path, unigram_type)
    unigram = SentencePieceProcessor(model_file=path)
    texts = SENTENCES
    ids_by_text = dict(
        collect_sorted_rows(
            make_documents(spark, texts).select("text", pieces.encode("text", path))
        )
    )
    for text in texts:
        assert unigram.decode(ids_by_text[text]) == text
        assert sum(unigram.get_score(ids_by_text[text])) == sum(
            unigram.get_score(unigram.encode(text))
        )
    assert any(ids_by_text[text] != model.encode(text) for text in texts)


def test_round_trip_preserves_literal_space_marker(spark):
    docs = make_documents(spark, [f"a{SPACE_MARK}b {SPACE_MARK}"])
    assert collect_sorted_rows(
        docs.select(pieces.decode(pieces.encode("text")))
    ) == collect_sorted_rows(docs.select("text"))


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert collect_sorted_rows(
        invalid_df.select(pieces.decode(pieces.encode("text")))
    ) == [("a\ufffdb",)]


def test_decode_skips_control_null_and_out_of_range_ids(spark, model):
    rows = [(None,), ([],), ([model.bos_id(), *model.encode("hi"), None, -1, 10**6],)]
    decoded_df = create_inline_table(spark, rows, "ids array<int>").select(
        pieces.decode("ids")
    )
    assert collect_sorted_rows(decoded_df) == [(None,), ("",), ("hi",)]


def test_rejects_lossy_model(spark, tmp_path):
    removes_extra_spaces = b"\x1a\x02\x20\x01"
    with pytest.raises(ValueError, match="loses text"):
        pieces.encode("text", write_modified_model(tmp_path, removes_extra_spaces))


def test_empty_input_returns_no_token_ids(spark):
    assert (
        collect_sorted_rows(
            make_documents(spark, []).select(pieces.decode(pieces.encode("text")))
        )
        == []
    )
