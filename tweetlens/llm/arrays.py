"""Helpers for the Arrow batches and NumPy arrays that tasks work on."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Batches:
    """Split batches into slices with at most ``max_bytes`` in ``column``. An oversized value gets its own slice."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes, side="right"
                    )
                )
                - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of each list relative to ``lists.flatten()``."""
    raw_offsets = lists.offsets.to_numpy()
    return raw_offsets - raw_offsets[0]


def to_list_array(
    value_offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(value_offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
