"""Encode documents exactly as SentencePiece does, tokenizing each distinct word in the corpus only once.

In a typical model, no piece spans a word and the whitespace after it, so a text's token ids are the concatenation of
its chunks' ids. Spark deduplicates the chunks of all documents into a lookup table and tokenizes each row. Frequent
chunks are broadcast, up to a size limit, to avoid hot join keys. Rare chunks are joined back by document and position.
"""

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    concat,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from tweetlens.llm import chunks, corpus
from tweetlens.llm.arrays import (
    Batches,
    to_list_array,
    list_offsets,
    offsets,
    slice_batches,
)
from tweetlens.support.scratch import release

BROADCAST_BYTES = 16 << 20

# The dtype of token ids packed into a binary value. Unpack them with ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

_ROW_OVERHEAD_BYTES = 8
_ASSEMBLY_BATCH_ROWS = 1000

# Prepended to every chunk before tokenizing, so the model does not treat the chunk as the start of a text.
_ANCHOR = b"a"

_CROSSES_CHUNK_BOUNDARY = re.compile("[^▁\\s][▁\n]")
_PROBE_TEXTS = (
    "one two",
    " lead  and trail ",
    "line\nbreak \n\n\tx",
    "\n",
    "▁a ▁ b",
    "é  ﬁ \U000f0000\n\U000f0001",
)


def _segment(
    processor: SentencePieceProcessor, chunk_array: pa.BinaryArray
) -> pa.ListArray:
    anchor_length = len(processor.encode(_ANCHOR))
    encoded = processor.encode(
        [_ANCHOR + chunk for chunk in chunk_array.to_pylist()], num_threads=1
    )
    return pa.array([ids[anchor_length:] for ids in encoded], pa.list_(pa.int32()))


def _count_chunks(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        counts = chunks.cut(batch["text"]).flatten().value_counts()
        yield pa.record_batch(counts.flatten(), ["chunk", "occurrences"])


def _lookup_frequent_chunks(frequent: Broadcast, batches: Batches) -> Batches:
    """Yield each document's ``slots`` (chunk indices into ``frequent``, or -1 if absent) and its ``rare`` chunks."""
    for batch in slice_batches(batches):
        doc_chunks = chunks.cut(batch["text"])
        doc_offsets = list_offsets(doc_chunks)
        slots = pc.index_in(doc_chunks.flatten(), frequent.value).fill_null(-1)
        is_rare = slots.to_numpy() < 0
        rare_chunks = to_list_array(
            offsets(is_rare)[doc_offsets], doc_chunks.flatten().filter(is_rare)
        )
        yield pa.record_batch(
            [batch["key"], to_list_array(doc_offsets, slots), rare_chunks],
            ["key", "slots", "rare"],
        )


def _assemble_token_ids(
    frequent_ids: Broadcast, begin: int | None, end: int | None, batches: Batches
) -> Batches:
    """Resolve each slot to its token ids. A document's n-th unmatched slot (-1) uses its n-th ``rare_ids`` entry."""
    broadcast_ids = frequent_ids.value
    for input_batch in batches:
        for batch in pa.table(input_batch).to_batches(_ASSEMBLY_BATCH_ROWS):
            rare_ids = batch["rare_ids"].flatten().cast(broadcast_ids.type)
            slots = batch["slots"].flatten().to_numpy().copy()
            slots[slots < 0] = len(broadcast_ids) + np.arange(len(rare_ids))
            lookup_table = pa.concat_arrays([broadcast_ids, rare_ids])
            token_ids = chunks.gather_token_ids(
                to_list_array(list_offsets(batch["slots"]), slots), lookup_table
            )
            packed_ids = [
                ids.values.to_numpy().astype(ID_TYPE).tobytes()
                for ids in chunks.add_special_tokens(token_ids, begin, end)
            ]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(packed_ids, pa.binary())], ["doc_id", "ids"]
            )


def _decode(
    processor: SentencePieceProcessor, packed_ids: pa.BinaryArray
) -> pa.StringArray:
    def decode_row(ids: bytes | None) -> str | None:
        return (
            None
            if ids is None
            else processor.decode(np.frombuffer(ids, ID_TYPE).tolist())
        )

    return pa.array([decode_row(ids) for ids in packed_ids.to_pylist()], pa.string())


class SentencePieceModel:
    """A SentencePiece model. The model file is read once and broadcast, so executors do not need a local copy.

    Raises ``ValueError`` if the model's pieces or normalisation rules cross whitespace boundaries.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        model_bytes = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_bytes)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        probe_chunks = chunks.cut(
            pa.array([f" {probe}".encode() for probe in _PROBE_TEXTS])
        )
        chunkwise_ids = [
            _segment(processor, text_chunks.values).flatten().to_pylist()
            for text_chunks in probe_chunks
        ]
        if any(
            map(_CROSSES_CHUNK_BOUNDARY.search, pieces)
        ) or chunkwise_ids != processor.encode(list(_PROBE_TEXTS)):
            raise ValueError(f"{model_path} cannot be applied word by word.")
        self._model = spark.sparkContext.broadcast(model_bytes)
        self._marks = [
            token_id if token_id >= 0 else None
            for token_id in (processor.bos_id(), processor.eos_id())
        ]

    @staticmethod
    def _marked(documents: DataFrame) -> DataFrame:
        """Prefix each non-empty text with the space that SentencePiece uses to mark the first word."""
        text = make_valid_utf8(corpus.text())
        prefixed_text = when(corpus.text() == "", "").otherwise(concat(lit(" "), text))
        return documents.select(
            corpus.document_key(), prefixed_text.cast("binary").alias("text")
        )

    def chunk_table(self, documents: DataFrame) -> DataFrame:
        """Build a lookup table with each distinct ``chunk``, its ``occurrences`` and its token ``ids``."""
        model = self._model

        def tokenize_chunks(batches: Batches) -> Batches:
            processor = SentencePieceProcessor(model_proto=model.value)
            for batch in batches:
                yield batch.append_column("ids", _segment(processor, batch["chunk"]))

        partial_counts = (
            self._marked(documents)
            .select("text")
            .mapInArrow(_count_chunks, "chunk binary, occurrences long")
        )
        chunk_counts = partial_counts.groupBy("chunk").agg(
            F.sum("occurrences").alias("occurrences")
        )
        return chunk_counts.mapInArrow(
            tokenize_chunks, "chunk binary, occurrences long, ids array<int>"
        )

    def encode(
        self,
        documents: DataFrame,
        framed: bool = True,
        decoded: bool = False,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Return ``doc_id`` and packed token ``ids`` for each document, with BOS and EOS ids added if ``framed``.

        If ``decoded`` is set, also return the decoded text, computed in the same Python worker to avoid a second one.

        Null or empty text has no content tokens, and long text is not truncated. Duplicate rows and rows with null or
        duplicate ids each get their own result. Extra columns are ignored, and empty input returns no rows.
        ``broadcast_bytes`` limits the size of the frequent-chunk broadcast and does not affect the result.
        """
        lookup_table = corpus.store(self.chunk_table(documents))
        row_bytes = length("chunk") + 4 * size("ids") + _ROW_OVERHEAD_BYTES
        frequent = (
            corpus.select_frequent_within_budget(
                lookup_table, "occurrences", row_bytes, broadcast_bytes
            )
            .drop("occurrences")
            .toArrow()
        )
        sc = documents.sparkSession.sparkContext
        frequent_chunks, frequent_ids = (
            sc.broadcast(column.combine_chunks()) for column in frequent.columns
        )

        schema = f"key {corpus.KEY_TYPE}, slots array<int>, rare array<binary>"
        # Computing this lookup twice is cheaper than materialising it for the whole corpus.
        chunked_docs = self._marked(documents).mapInArrow(
            partial(_lookup_frequent_chunks, frequent_chunks), schema
        )
        rare_chunks = chunked_docs.select(
            "key", posexplode("rare").alias("position", "chunk")
        )
        encoded_rare_chunks = corpus.store(
            rare_chunks.join(lookup_table, "chunk").select("key", "position", "ids")
        )
        release(lookup_table)
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_ids = corpus.store(
            encoded_rare_chunks.groupBy("key").agg(ordered_ids.alias("rare_ids"))
        )
        release(encoded_rare_chunks)

        joined = (
            chunked_docs.drop("rare")
            .join(rare_ids, "key", "left")
            .select("key.doc_id", "slots", "rare_ids")
        )
        assemble = partial(
            _assemble_token_ids,
            frequent_ids,
            *(self._marks if framed else (None, None)),
        )
        model = self._model
        if not decoded:
            return joined.mapInArrow(assemble, "doc_id long, ids binary")

        def assemble_and_decode(batches: Batches) -> Batches:
            processor = SentencePieceProcessor(model_proto=model.value)
            return (
                batch.append_column("decoded", _decode(processor, batch["ids"]))
                for batch in assemble(batches)
            )

        return joined.mapInArrow(
            assemble_and_decode, "doc_id long, ids binary, decoded string"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to text with the model's own decoder. Null input returns null."""
        model = self._model

        @arrow_udf("string")
        def decode_pieces(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model.value)
            return (_decode(processor, packed_ids) for packed_ids in arrays)

        return decode_pieces(ids)
