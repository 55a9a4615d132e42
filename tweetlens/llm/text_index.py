"""A persistent index of distinct texts on shared storage, using extendible hashing (Fagin et al., TODS 1979).

A directory maps the leading bits of a text's hash to a bucket, which is a folder of Parquet files. An oversized bucket
splits on the next bit, and the directory doubles when a bucket's depth exceeds its own. Each bucket is written by one
owner task, which resolves hash collisions by chaining and comparing bytes. Adding documents rewrites only the affected
buckets. The directory is committed last, so a failed write leaves the index unchanged.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tweetlens.llm import corpus
from tweetlens.llm.arrays import SLICE_BYTES, Batches, offsets, slice_batches
from tweetlens.support.filesystem import CommitLog
from tweetlens.support.scratch import release
from tweetlens.support.session import file_listing_conf, settings

BUCKET_BYTES = 32 << 20

# Cap the directory at about a million slots. Buckets then grow instead of splitting; their owner tasks stream them.
MAX_DEPTH = 20

_ENTRY_OVERHEAD_BYTES = 32
_COMBINE_BYTES = 16 << 20

_FIELDS = [
    ("hash", pa.int64()),
    ("text", pa.binary()),
    ("keep_id", pa.int64()),
    ("group_size", pa.int64()),
]
_ROUTED_SCHEMA = pa.schema([*_FIELDS, ("owner", pa.int32())])
_ENTRY_SCHEMA = pa.schema([*_FIELDS, ("bytes", pa.int64()), ("chained", pa.bool_())])
_ROUTED_ENTRY_SCHEMA = _ENTRY_SCHEMA.append(pa.field("owner", pa.int32()))


class Bucket(NamedTuple):
    """The texts whose hashes start with the ``depth`` bits of ``prefix``. An empty bucket has no ``folder``."""

    depth: int
    prefix: int
    folder: str | None = None

    def slots(self, depth: int) -> slice:
        """Return the bucket's slot range in a directory of ``depth`` bits."""
        extra_bits = depth - self.depth
        return slice(self.prefix << extra_bits, (self.prefix + 1) << extra_bits)


def split_oversized_buckets(
    buckets: list[Bucket], slot_bytes: np.ndarray, capacity: int
) -> dict[Bucket, int]:
    """Split buckets until each fits, and return their sizes. ``slot_bytes`` has the slot sizes at the maximum depth."""
    max_depth = len(slot_bytes).bit_length() - 1
    cumulative_bytes = offsets(slot_bytes)
    bucket_sizes, pending = {}, list(buckets)
    while pending:
        bucket = pending.pop()._replace(folder=None)
        span = bucket.slots(max_depth)
        size = int(cumulative_bytes[span.stop] - cumulative_bytes[span.start])
        if size > capacity and bucket.depth < max_depth:
            pending += [
                Bucket(bucket.depth + 1, 2 * bucket.prefix + bit) for bit in (0, 1)
            ]
        else:
            bucket_sizes[bucket] = size
    return bucket_sizes


def build_directory(buckets: list[Bucket]) -> np.ndarray:
    """Map each slot to its bucket's position in ``buckets``, doubling the directory whenever a bucket is deeper."""
    directory, depth = np.full(1, -1, np.int32), 0
    for position, bucket in enumerate(buckets):
        while depth < bucket.depth:
            directory = np.repeat(directory, 2)
            depth = depth + 1
        directory[bucket.slots(depth)] = position
    return directory


def _route(directory: Broadcast, batches: Batches) -> Batches:
    """Assign rows to owner tasks. Duplicates are pre-aggregated so that a very frequent text cannot cause skew."""
    owners = directory.value
    unused_bits = 64 - (len(owners).bit_length() - 1)
    for batch in slice_batches(batches, _COMBINE_BYTES):
        groups = pa.table(batch).group_by(["hash", "text"], use_threads=False)
        merged = groups.aggregate([("keep_id", "max"), ("group_size", "sum")])
        owner = owners[merged["hash"].to_numpy().view(np.uint64) >> unused_bits]
        columns = merged.select(
            ["hash", "text", "keep_id_max", "group_size_sum"]
        ).columns
        yield from pa.table([*columns, owner], schema=_ROUTED_SCHEMA).to_batches()


def _build_collision_chain(rows: Iterator[dict]) -> list[dict]:
    """Merge rows that share a hash into one entry per distinct text."""
    chain = []
    for row in rows:
        entry = next(
            (existing for existing in chain if existing["text"] == row["text"]), None
        )
        if entry is None:
            chain.append(row)
        else:
            entry["keep_id"] = max(
                {entry["keep_id"], row["keep_id"]} - {None}, default=None
            )
            entry["group_size"] += row["group_size"]
    return [
        entry | {"bytes": len(entry["text"]), "chained": len(chain) > 1}
        for entry in chain
    ]


def _build_bucket_entries(batches: Batches) -> Batches:
    """Build a bucket's entries from the rows in its key range, which must be sorted by hash."""
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    entries, buffered_bytes = [], 0
    for _, hash_group in groupby(rows, itemgetter("hash")):
        chain = _build_collision_chain(hash_group)
        entries += chain
        buffered_bytes += sum(entry["bytes"] + _ENTRY_OVERHEAD_BYTES for entry in chain)
        if buffered_bytes > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(entries, _ROUTED_ENTRY_SCHEMA)
            entries, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(entries, _ROUTED_ENTRY_SCHEMA)


def _bytes_per_slot(keys: DataFrame, depth: int) -> np.ndarray:
    """Sum the entry sizes of ``keys`` for each slot in a directory of ``depth`` bits."""
    slot = shiftrightunsigned("hash", 64 - depth) if depth else lit(0)
    totals = (
        keys.groupBy(slot.alias("slot"))
        .agg(F.sum(col("bytes") + _ENTRY_OVERHEAD_BYTES).alias("load"))
        .toArrow()
    )
    slot_bytes = np.zeros(1 << depth, np.int64)
    slot_bytes[totals["slot"].to_numpy()] = totals["load"].to_numpy()
    return slot_bytes


class TextIndex:
    """An index of every distinct text added so far, with its largest ``doc_id`` and its row count.

    Concurrent writers are not supported. ``hash_bits`` must stay constant for an index; using fewer bits only
    lengthens the collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = 64,
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._hash_bits = hash_bits
        self._directories = CommitLog(spark, f"{folder}/directories")

    def _hash(self, text: Column) -> Column:
        return xxhash64(text).bitwiseAND(-1 << (64 - self._hash_bits)).alias("hash")

    def buckets(self) -> list[Bucket]:
        """Return the current buckets, which partition the hash space."""
        version = len(self._directories)
        return (
            [Bucket(*fields) for fields in self._directories[str(version)]]
            if version
            else [Bucket(0, 0)]
        )

    def _entries(self, buckets: list[Bucket]) -> DataFrame:
        folders = [
            f"{self._folder}/{bucket.folder}" for bucket in buckets if bucket.folder
        ]
        with settings(self._spark, file_listing_conf(self._spark)):
            return self._spark.read.schema(from_arrow_schema(_ENTRY_SCHEMA)).parquet(
                *folders
            )

    def _make_room(
        self, incoming: DataFrame, buckets: list[Bucket]
    ) -> tuple[list[Bucket], dict[Bucket, int]]:
        """Return the buckets affected by the ``incoming`` texts, and their replacements with sizes in bytes."""
        keys = corpus.store(
            incoming.select(
                "hash", length("text").cast("long").alias("bytes")
            ).distinct()
        )
        depth = max(bucket.depth for bucket in buckets)
        added_bytes = _bytes_per_slot(keys, depth)
        affected = [
            bucket for bucket in buckets if added_bytes[bucket.slots(depth)].any()
        ]
        split_depth = min(
            MAX_DEPTH,
            depth + (int(added_bytes.max()) // self._bucket_bytes).bit_length() + 3,
        )
        slot_bytes = _bytes_per_slot(
            keys.union(self._entries(affected).select("hash", "bytes")), split_depth
        )
        release(keys)
        return affected, split_oversized_buckets(
            affected, slot_bytes, self._bucket_bytes
        )

    def add(self, documents: DataFrame) -> None:
        """Upsert every row of ``documents`` into the index. Null text is treated as empty."""
        text = corpus.text_bytes()
        incoming = documents.select(
            self._hash(text),
            text,
            corpus.doc_id().alias("keep_id"),
            lit(1).cast("long").alias("group_size"),
        )
        buckets = self.buckets()
        affected, replacements = self._make_room(incoming, buckets)
        non_empty = [bucket for bucket, size in replacements.items() if size]
        if not non_empty:
            return

        rows = incoming.union(self._entries(affected).select(incoming.columns))
        directory = self._spark.sparkContext.broadcast(build_directory(non_empty))
        routed = rows.mapInArrow(
            partial(_route, directory), from_arrow_schema(_ROUTED_SCHEMA)
        )
        partitioned = routed.repartitionById(
            len(non_empty), "owner"
        ).sortWithinPartitions("hash")
        generation = f"buckets/{uuid.uuid4().hex}"
        with settings(self._spark, corpus.MATERIALIZE_CONF):
            entries = partitioned.mapInArrow(
                _build_bucket_entries, from_arrow_schema(_ROUTED_ENTRY_SCHEMA)
            )
            entries.write.partitionBy("owner").parquet(f"{self._folder}/{generation}")

        written = [
            bucket._replace(folder=f"{generation}/owner={owner}")
            for owner, bucket in enumerate(non_empty)
        ]
        unchanged_or_empty = (set(buckets) - set(affected)) | (
            replacements.keys() - non_empty
        )
        self._directories.record(
            str(len(self._directories) + 1), sorted([*written, *unchanged_or_empty])
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the index on its binary ``text``, replacing that column with ``keep_id`` and ``group_size``.

        The rows must already have been added. An unchained hash is then known to identify exactly one text, so only
        rows with a chained hash need a byte comparison.
        """
        entries = self._entries(self.buckets())
        hashed = df.select("*", self._hash(col("text")))
        columns = [*df.drop("text").columns, "keep_id", "group_size"]
        matched = hashed.join(
            entries.where(~col("chained")).drop("text"), "hash"
        ).select(columns)
        collisions = entries.where("chained")
        return (
            matched
            if collisions.isEmpty()
            else matched.union(
                hashed.join(collisions, ["hash", "text"]).select(columns)
            )
        )
