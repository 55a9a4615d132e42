"""Tests that stored token ids match the tokenizer, are ordered by document id and can be looked up by key."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, sorted_rows, corpus, generate_text
from tweetlens.llm import perfect_hash, queries
from tweetlens.llm.byte_pairs import BatchEncoder
from tweetlens.llm.token_store import TokenStore

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "　",
    "the",
    "'s",
    "é",
    "1",
    "😀",
    "<|endoftext|>",
]
FRAGMENTS += ["'", "l", "'ll", ",", "...", "|", "_"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 100_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * 7
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.slot_index(
        keys, pilots[perfect_hash.bucket_index(keys, size)], size
    )
    assert sorted(slots) == list(range(size))


@pytest.mark.parametrize("name", [queries.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    rng = random.Random(0)
    encoder = BatchEncoder(tokenizer.to_str())
    for _ in range(2):
        texts = ["".join(rng.choices(FRAGMENTS, k=i % 25)) for i in range(3000)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist() == expected


def test_round_trip(spark, tmp_path, tokenizer_path):
    rows = [(3 * i, generate_text(i, 500)) for i in range(200)] + EDGE_CASE_ROWS
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [(row[0], [*tokenizer.encode(row[1] or "").ids, 2]) for row in rows]
    TokenStore.write(
        corpus(spark, rows),
        str(tmp_path),
        tokenizer_path,
        2,
        shard_text_bytes=200_000,
        keys_per_part=50,
    )

    store = TokenStore(spark, str(tmp_path))
    fetched = store.fetch(store.keys()).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in fetched]
    assert sorted_rows(zip((row.doc_id for row in fetched), token_ids)) == sorted_rows(
        expected
    )
    assert [row.doc_id for row in fetched] == sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key or 0)
    )
    assert [row.start for row in fetched] == np.cumsum(
        [0, *(row.n_tokens for row in fetched)]
    )[:-1].tolist()

    shards = sorted(tmp_path.glob("shards/*"))
    assert len(shards) > 3
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(token_ids, [])
    assert [store.get(row.doc_id, row.repeat).tolist() for row in fetched] == token_ids

    assert all(store.get(3 * i + 1) is None for i in range(200))
    assert sorted_rows(store.fetch(spark.range(7).toDF("doc_id")).select("doc_id")) == [
        (0,),
        (3,),
        (6,),
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(corpus(spark, rows), str(tmp_path), tokenizer_path, 2)


def test_duplicate_doc_ids_are_split_across_shards(spark, tmp_path, tokenizer_path):
    documents = corpus(spark, [(5, generate_text(i, 20)) for i in range(6)])
    store = TokenStore.write(
        documents,
        str(tmp_path),
        tokenizer_path,
        70_000,
        shard_text_bytes=300,
        keys_per_part=1,
    )
    assert len(list(tmp_path.glob("shards/*"))) > 1
    assert [
        row.repeat for row in store.fetch(store.keys()).orderBy("start").collect()
    ] == list(range(6))
    assert store.get(5)[-1] == 70_000


def test_empty_table(spark, tmp_path, tokenizer_path):
    store = TokenStore.write(corpus(spark, []), str(tmp_path), tokenizer_path, 2)
    assert store.fetch(spark.range(3).toDF("doc_id")).isEmpty()
    assert store.get(1) is None
