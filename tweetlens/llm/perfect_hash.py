"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).

Keys are hashed into small buckets. Each bucket has a *pilot* (a displacement seed) that maps its keys to slots without
collisions, so n keys occupy exactly the slots 0 to n - 1. The pilots take two bytes per key.
"""

from itertools import count

import numpy as np

from tweetlens.llm.arrays import mix64, offsets

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def bucket_index(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key, for a hash function over ``num_keys`` keys."""
    return (mix64(keys) % bucket_count(num_keys)).astype(np.intp)


def slot_index(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A negative pilot encodes the slot of a single-key bucket."""
    displaced = (mix64(keys ^ mix64(pilots.astype(np.uint64))) % num_keys).astype(
        np.intp
    )
    return np.where(pilots < 0, -1 - pilots, displaced)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, largest buckets first. The search is vectorised across buckets of equal size."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("The keys of a perfect hash function must be distinct.")
    buckets = bucket_index(keys, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    starts = offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    slot_owners = np.zeros(num_keys, np.intp)

    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        pilot_candidates = count(1)
        while len(pending):
            pilots[pending] = next(pilot_candidates)
            slots = slot_index(
                keys_by_bucket[starts[pending, None] + np.arange(size)],
                pilots[pending, None],
                num_keys,
            )
            eligible = np.flatnonzero(~occupied[slots].any(axis=1))
            # When keys collide on a slot, only one write wins. A bucket is placed only if each key owns its slot.
            key_ids = np.arange(len(eligible) * size).reshape(-1, size)
            slot_owners[slots[eligible]] = key_ids
            placed = eligible[(slot_owners[slots[eligible]] == key_ids).all(axis=1)]
            occupied[slots[placed]] = True
            pending = np.delete(pending, placed)

    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots
