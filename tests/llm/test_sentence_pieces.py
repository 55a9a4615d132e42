"""Tests that chunked encoding produces the same token ids and decoded text as the SentencePiece library."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import EDGE_CASE_ROWS, sorted_rows, corpus, generate_text
from tweetlens.llm import queries
from tweetlens.llm.sentence_pieces import BROADCAST_BYTES, SentencePieceModel
from tweetlens.support.session import create_small_df

FRAGMENTS = [
    " ",
    " ",
    " " * 17,
    "\n",
    "\r",
    "\t",
    "▁",
    "the",
    ");",
    "é",
    " ",
    "1",
    "中",
    "😀",
    "\x00",
    "<s>",
]


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, BROADCAST_BYTES])
def test_ids_and_decoded_text_match_sentencepiece(spark, model_path, broadcast_bytes):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=i % 30))) for i in range(600)] + [
        (700, generate_text(1, 99)),
        *EDGE_CASE_ROWS,
    ]
    reference = SentencePieceProcessor(model_file=model_path)
    model = SentencePieceModel(spark, model_path)
    expected = [
        (row[0], reference.encode(row[1] or "", add_bos=True, add_eos=True))
        for row in rows
    ]
    encoded = model.encode(
        corpus(spark, rows), decoded=True, broadcast_bytes=broadcast_bytes
    ).collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist(), row.decoded)
        for row in encoded
    ]
    assert sorted_rows(actual) == sorted_rows(
        (*row, reference.decode(row[1])) for row in expected
    )


def test_chunk_table_deduplicates_chunks(spark, model_path):
    chunks_df = SentencePieceModel(spark, model_path).chunk_table(
        corpus(spark, [(1, "to be to"), (2, "be  to\nbe")])
    )
    assert sorted_rows(chunks_df.drop("ids")) == sorted_rows(
        [(b" to", 2), (b" be", 2), (b"  to", 1), (b"\nbe", 1)]
    )


def test_decode_round_trips_and_preserves_nulls(spark, model_path):
    model = SentencePieceModel(spark, model_path)
    encoded_df = model.encode(
        corpus(spark, [(1, " two  words"), (2, None)]), framed=False
    ).select("ids")
    df = encoded_df.union(create_small_df(spark, [(None,)], "ids binary"))
    assert sorted_rows(df.select(model.decode("ids"))) == sorted_rows(
        [(" two  words",), ("",), (None,)]
    )


def test_rejects_model_with_piece_spanning_words(spark, model_path, tmp_path):
    # Alter the model so that one piece has its word-boundary marker in the middle.
    with open(model_path, "rb") as model_file:
        (tmp_path / "model").write_bytes(
            model_file.read().replace("▁because".encode(), "be▁cause".encode())
        )
    with pytest.raises(ValueError, match="word by word"):
        SentencePieceModel(spark, str(tmp_path / "model"))


def test_empty_table(spark):
    assert queries.encode_and_decode(corpus(spark, [])).isEmpty()
