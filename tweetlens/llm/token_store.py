"""Store token ids as raw binary shards, with a minimal perfect hash index for constant-time lookup by document.

::

    manifest.json     the dtype of the ids, the number of index partitions and the start offset of each shard
    shards/N.ids      raw little-endian ids, concatenated in ascending doc_id order, with no metadata
    index/N.mph       the number of keys (8 bytes), the pilots of their hash function, and one slot per key
    keys/             Parquet: doc_id and repeat, the zero-based index among rows that share an id

The hash function maps even unknown keys to a slot, so each slot holds a fingerprint to verify the key.
Files are written atomically, and the manifest is written last.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tweetlens.llm import chunks, corpus, perfect_hash
from tweetlens.llm.arrays import (
    SLICE_BYTES,
    Batches,
    list_offsets,
    offsets,
    slice_batches,
)
from tweetlens.llm.byte_pairs import BatchEncoder
from tweetlens.llm.perfect_hash import PILOT_DTYPE
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.filesystem import FileSystemClient
from tweetlens.support.scratch import release

# Offset and length are measured in tokens, not bytes.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)

SHARD_TEXT_BYTES = 64 << 20
KEYS_PER_PART = 1_000_000

# Cap the shard count to bound the manifest size. Beyond this, shards grow larger instead.
MAX_SHARDS = 1 << 18

_HEADER_BYTES = 8
_SPARK_HASH_SEED = 42


def _fingerprint() -> Column:
    """Hash ``doc_id`` and ``repeat``. The hash is injective for a fixed ``repeat``, so distinct ids do not collide."""
    return xxhash64("doc_id", "repeat").alias("fingerprint")


def _fingerprint_numpy(doc_id: int | None, repeat: int) -> np.ndarray:
    """Compute :func:`_fingerprint` without Spark."""
    digest = _SPARK_HASH_SEED
    for value in (repeat,) if doc_id is None else (doc_id, repeat):
        digest = xxh64_intdigest(value.to_bytes(8, "little", signed=True), digest)
    return np.array([digest], np.uint64).view(np.int64)


def _shard_file(root: str, shard: int) -> str:
    return f"{root}/shards/{shard:06d}.ids"


def _index_file(root: str, part: int) -> str:
    return f"{root}/index/{part:06d}.mph"


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file, then rename it. All task attempts write equivalent files, so any one may commit."""
    filesystem, path = _resolve(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    if filesystem.get_file_info(path).is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, path)


def _write_shard(
    root: str, tokenizer: Broadcast, end_id: int, dtype: str, batches: Batches
) -> Batches:
    """Encode a partition's documents into one shard and yield the location of each."""
    shard = TaskContext.get().partitionId()
    encoder = BatchEncoder(tokenizer.value)
    tokens_written = 0
    with _atomic_write(_shard_file(root, shard)) as stream:
        for batch in slice_batches(batches):
            ids = chunks.add_special_tokens(encoder.encode(batch["text"]), None, end_id)
            stream.write(ids.flatten().to_numpy().astype(dtype))
            bounds = tokens_written + list_offsets(ids).astype(np.int64)
            tokens_written = bounds[-1]
            locations = [
                batch["doc_id"],
                np.full(len(ids), shard),
                bounds[:-1],
                np.diff(bounds),
            ]
            yield pa.record_batch(locations, ["doc_id", "shard", "offset", "length"])


def _with_duplicate_index(locations: DataFrame) -> DataFrame:
    """Add ``repeat``, the offset of each ``row`` number from the first row with the same ``doc_id``."""
    join_key = struct("doc_id").alias("same_id")
    id_stats = locations.groupBy(join_key).agg(
        F.min("row").alias("first_row"), count("*").alias("rows")
    )
    joined = join_aggregate(
        locations.select("*", join_key),
        id_stats.filter(col("rows") > 1),
        ["same_id"],
        "left",
    )
    return joined.select(
        *locations.columns, zeroifnull(col("row") - col("first_row")).alias("repeat")
    )


def _write_index(root: str, locations: DataFrame, n_parts: int) -> None:
    """Build and write the index, using one task per index partition."""

    def write_part(batches: Batches) -> Batches:
        entry_arrays = (
            np.rec.fromarrays([batch[name] for name in SLOT_DTYPE.names], SLOT_DTYPE)
            for batch in batches
        )
        entries = np.concatenate([np.empty(0, SLOT_DTYPE), *entry_arrays])
        keys = np.ascontiguousarray(entries["fingerprint"]).view(np.uint64)
        pilots = perfect_hash.find_pilots(keys)
        slots = np.empty_like(entries)
        slots[
            perfect_hash.slot_index(
                keys, pilots[perfect_hash.bucket_index(keys, len(keys))], len(keys)
            )
        ] = entries
        with _atomic_write(
            _index_file(root, TaskContext.get().partitionId())
        ) as stream:
            stream.writelines(
                [
                    len(keys).to_bytes(_HEADER_BYTES, "little"),
                    pilots.tobytes(),
                    slots.tobytes(),
                ]
            )
        return iter(())

    entries = locations.select(_fingerprint(), "offset", "shard", "length")
    partitioned = entries.repartitionById(
        n_parts, pmod("fingerprint", n_parts).cast("int")
    )
    partitioned.mapInArrow(write_part, "part int").write.format("noop").mode(
        "append"
    ).save()


def _lookup_slots(root: str, batches: Batches) -> Batches:
    """Yield the locations of the keys found in the index. Keys are sorted by ``part``, so each file is read once."""
    loaded_part = None
    for batch in batches:
        for part in batch["part"].unique().to_pylist():
            if part != loaded_part:
                with _open(_index_file(root, part)) as index:
                    loaded_part, n_keys = part, int.from_bytes(
                        index.read(_HEADER_BYTES), "little"
                    )
                    pilots = np.frombuffer(
                        index.read(
                            PILOT_DTYPE.itemsize * perfect_hash.bucket_count(n_keys)
                        ),
                        PILOT_DTYPE,
                    )
                    slots = np.frombuffer(index.read(), SLOT_DTYPE)
            if n_keys:
                requested = batch.filter(batch["part"].to_numpy() == part)
                keys = requested["fingerprint"].to_numpy().view(np.uint64)
                entries = slots[
                    perfect_hash.slot_index(
                        keys, pilots[perfect_hash.bucket_index(keys, n_keys)], n_keys
                    )
                ]
                location_columns = {
                    name: entries[name].astype(np.int64)
                    for name in ("shard", "offset", "length")
                }
                locations = pa.record_batch(
                    {
                        "doc_id": requested["doc_id"],
                        "repeat": requested["repeat"],
                        **location_columns,
                    }
                )
                yield locations.filter(entries["fingerprint"] == keys.view(np.int64))


def _read_ids(
    root: str, starts: Broadcast, stored_as: str, wanted_as: str, batches: Batches
) -> Batches:
    itemsize = np.dtype(stored_as).itemsize
    for batch in batches:
        for shard in batch["shard"].unique().to_pylist():
            locations = batch.filter(batch["shard"].to_numpy() == shard)
            slice_ids = (
                np.cumsum(locations["length"].to_numpy()) * itemsize // SLICE_BYTES
            )
            with _open(_shard_file(root, shard)) as shard_file:
                for rows in (
                    locations.filter(slice_ids == slice_id)
                    for slice_id in np.unique(slice_ids)
                ):
                    spans = zip(rows["length"].to_pylist(), rows["offset"].to_pylist())
                    buffers = (
                        shard_file.read_at(itemsize * length, itemsize * offset)
                        for length, offset in spans
                    )
                    ids = [
                        np.frombuffer(packed, stored_as).astype(wanted_as).tobytes()
                        for packed in buffers
                    ]
                    start = starts.value[shard] + rows["offset"].to_numpy()
                    columns = [
                        rows["doc_id"],
                        rows["repeat"],
                        start,
                        rows["length"],
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "repeat", "start", "n_tokens", "ids"]
                    )


class TokenStore:
    """A folder of tokenized documents, on storage that Spark and PyArrow can access from every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        filesystem = FileSystemClient(spark)
        self._spark = spark
        self._folder = folder
        self._root = filesystem.uri(folder)
        self._manifest = filesystem.read_note(f"{folder}/manifest.json")
        if self._manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished token store.")

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
        keys_per_part: int = KEYS_PER_PART,
    ) -> "TokenStore":
        """Tokenize each document, append ``end_id``, and write the result to ``folder``, which must be empty.

        Null or empty text yields only the end id, and long text is not truncated. Null ids sort last. Rows with
        duplicate ids are all stored, ordered by text hash. Extra columns are ignored, and an empty DataFrame produces
        an empty store.
        """
        spark = documents.sparkSession
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        filesystem = FileSystemClient(spark)
        if filesystem.names_in(folder):
            raise FileExistsError(folder)
        root = filesystem.uri(folder)
        dtype = (
            "<u2"
            if max(BatchEncoder(tokenizer_json).largest_id, end_id) < 1 << 16
            else "<u4"
        )

        texts = documents.select(
            corpus.doc_id(), make_valid_utf8(corpus.text()).cast("binary").alias("text")
        )
        n_documents, text_bytes = documents.agg(
            count("*"), F.sum(octet_length(corpus.text()) + 1)
        ).first()
        n_shards = min(MAX_SHARDS, math.ceil((text_bytes or 1) / shard_text_bytes))
        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        write_shard = partial(
            _write_shard,
            root,
            spark.sparkContext.broadcast(tokenizer_json),
            end_id,
            dtype,
        )
        partitioned = texts.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        written = partitioned.mapInArrow(
            write_shard, "doc_id long, shard long, offset long, length long"
        )
        # The low 33 bits of this id are the row number within the partition.
        locations = corpus.store(
            written.withColumn("row", monotonically_increasing_id() % (1 << 33))
        )

        totals = (
            locations.groupBy("shard")
            .agg(count("*").alias("rows"), F.sum("length").alias("ids"))
            .toArrow()
        )
        shard_ids = totals["shard"].to_numpy()
        first_rows, starts = (
            offsets(np.bincount(shard_ids, totals[name]).astype(np.int64))
            for name in ("rows", "ids")
        )
        row_offsets = spark.createDataFrame(
            pa.table({"shard": shard_ids, "earlier": first_rows[shard_ids]})
        )
        keyed = _with_duplicate_index(
            locations.join(row_offsets, "shard").withColumn(
                "row", col("earlier") + col("row")
            )
        )

        n_parts = math.ceil(n_documents / keys_per_part)
        keyed.select("doc_id", "repeat").write.parquet(f"{folder}/keys")
        if n_parts:
            _write_index(root, keyed, n_parts)
        release(locations)
        filesystem.write_note(
            f"{folder}/manifest.json",
            {"dtype": dtype, "parts": n_parts, "starts": starts.tolist()},
        )
        return cls(spark, folder)

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` and ``repeat`` of every stored document."""
        return self._spark.read.schema("doc_id long, repeat long").parquet(
            f"{self._folder}/keys"
        )

    def fetch(self, keys: DataFrame, dtype: str = "<u4") -> DataFrame:
        """Return ``doc_id``, ``repeat``, ``start``, ``n_tokens`` and ``ids`` for each row of ``keys`` in the store.

        ``start`` is the document's global token offset, and ``ids`` are packed as the NumPy type ``dtype``. If ``keys``
        has no ``repeat`` column, the first row for each id is returned.
        """
        repeat = (
            (col("repeat") if "repeat" in keys.columns else lit(0))
            .cast("long")
            .alias("repeat")
        )
        n_parts = self._manifest["parts"]
        requested = (
            keys.filter(lit(n_parts > 0))
            .select(corpus.doc_id(), repeat)
            .select("*", _fingerprint())
        )
        by_part = requested.withColumn("part", pmod("fingerprint", n_parts)).hint(
            "rebalance", "part"
        )
        locations = by_part.sortWithinPartitions("part").mapInArrow(
            partial(_lookup_slots, self._root),
            "doc_id long, repeat long, shard long, offset long, length long",
        )
        starts = self._manifest["starts"]
        by_shard = locations.repartitionById(
            max(1, len(starts) - 1), col("shard").cast("int")
        )
        broadcast_starts = self._spark.sparkContext.broadcast(starts)
        read_ids = partial(
            _read_ids, self._root, broadcast_starts, self._manifest["dtype"], dtype
        )
        schema = "doc_id long, repeat long, start long, n_tokens long, ids binary"
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            read_ids, schema
        )

    def get(self, doc_id: int | None, repeat: int = 0) -> np.ndarray | None:
        """Return one document's token ids, or ``None``. Takes four small reads and no Spark job at any store size."""
        if not self._manifest["parts"]:
            return None
        fingerprint = _fingerprint_numpy(doc_id, repeat)
        key = fingerprint.view(np.uint64)
        with _open(
            _index_file(self._root, fingerprint.item() % self._manifest["parts"])
        ) as index:

            def read_item(
                item_dtype: np.dtype, start: int, position: np.ndarray
            ) -> np.ndarray:
                return np.frombuffer(
                    index.read_at(
                        item_dtype.itemsize,
                        start + item_dtype.itemsize * position.item(),
                    ),
                    item_dtype,
                )

            n_keys = int.from_bytes(index.read(_HEADER_BYTES), "little")
            if not n_keys:
                return None
            pilot = read_item(
                PILOT_DTYPE, _HEADER_BYTES, perfect_hash.bucket_index(key, n_keys)
            )
            slots_start = (
                _HEADER_BYTES + PILOT_DTYPE.itemsize * perfect_hash.bucket_count(n_keys)
            )
            stored_fingerprint, offset, shard, length = read_item(
                SLOT_DTYPE, slots_start, perfect_hash.slot_index(key, pilot, n_keys)
            ).item()
        if stored_fingerprint != fingerprint.item():
            return None
        dtype = np.dtype(self._manifest["dtype"])
        with _open(_shard_file(self._root, shard)) as shard_file:
            return np.frombuffer(
                shard_file.read_at(dtype.itemsize * length, dtype.itemsize * offset),
                dtype,
            )
