"""Exact nearest-neighbour search over tags, one tile at a time.

A block holds ``tags`` in ascending order, each with its ``words`` and their positive, L2-normalized ``weights``. A tile
pairs a query block (``asking``) with a candidate block (``offered``) that is searched for neighbours.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS_SCHEMA = pa.schema(
    {
        "tag": pa.string(),
        "similar_tag": pa.string(),
        "similarity": pa.float64(),
        "shared_words": pa.int64(),
    }
)

# A similarity based on this many shared words is shrunk by half. Rare tags share a word or two by chance.
_SHRINKAGE_WORDS = 5

# Similarities are rounded so that floating-point summation order cannot change the ranking.
_DECIMALS = 9


def _shrinkage_factor(shared_counts: np.ndarray) -> np.ndarray:
    return shared_counts / (shared_counts + _SHRINKAGE_WORDS)


class _ProfileBlock:
    """A block as flat arrays, with one entry per (tag, word) pair. ``owners`` holds each entry's tag index."""

    def __init__(self, block: pa.StructScalar) -> None:
        profiles = block["tags"].values
        self.tags = profiles.field("tag").to_pylist()
        self.words = profiles.field("words").flatten()
        self.weights = profiles.field("weights").flatten().to_numpy()
        self.owners = np.repeat(
            np.arange(len(self.tags)),
            profiles.field("words").value_lengths().to_numpy(),
        )


class _TopKSearch:
    """The running top ``k`` neighbours of each tag in a query block. Ties are broken by ascending tag name."""

    def __init__(self, query_block: _ProfileBlock, k: int) -> None:
        self.asking, self.k = query_block, k
        self.best: list[list[tuple[str, float, int]]] = [[] for _ in query_block.tags]
        self.floors = np.zeros(len(query_block.tags))

    def offer(self, candidate_block: _ProfileBlock) -> None:
        """Score the tag pairs that share a word, pruning query tags whose k-th best score no candidate can reach."""
        encoded_words = candidate_block.words.dictionary_encode()
        candidate_word_ids = encoded_words.indices.to_numpy()
        sort_order = np.argsort(candidate_word_ids)
        posting_lengths = np.bincount(candidate_word_ids)
        posting_tags = candidate_block.owners[sort_order]
        posting_weights = candidate_block.weights[sort_order]
        posting_starts = np.cumsum(posting_lengths) - posting_lengths

        word_ids = (
            pc.index_in(self.asking.words, encoded_words.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocabulary = word_ids >= 0
        word_ids = word_ids[in_vocabulary]
        tag_indices = self.asking.owners[in_vocabulary]
        weights = self.asking.weights[in_vocabulary]
        word_counts = np.bincount(tag_indices, minlength=len(self.best))
        end_offsets = np.cumsum(word_counts)

        # The upper bound is the score of a candidate that has every word in its block, each at its maximum weight.
        max_weights = np.maximum.reduceat(posting_weights, posting_starts)
        upper_bounds = (
            _shrinkage_factor(word_counts)
            * np.bincount(tag_indices, weights * max_weights[word_ids], len(self.best))
            + 10.0**-_DECIMALS
        )
        for tag_index in np.flatnonzero(
            (word_counts > 0) & (upper_bounds >= self.floors)
        ):
            tag_slice = slice(
                end_offsets[tag_index] - word_counts[tag_index], end_offsets[tag_index]
            )
            counts = posting_lengths[word_ids[tag_slice]]
            hit_indices = np.repeat(
                posting_starts[word_ids[tag_slice]] - (np.cumsum(counts) - counts),
                counts,
            ) + np.arange(counts.sum())
            shared_counts = np.bincount(posting_tags[hit_indices])
            cosines = np.bincount(
                posting_tags[hit_indices],
                np.repeat(weights[tag_slice], counts) * posting_weights[hit_indices],
            )
            self._keep_best(tag_index, candidate_block.tags, cosines, shared_counts)

    def _keep_best(
        self,
        tag_index: int,
        candidate_tags: list[str],
        cosines: np.ndarray,
        shared_counts: np.ndarray,
    ) -> None:
        matched_indices = np.flatnonzero(shared_counts > 0)
        scores = np.round(
            _shrinkage_factor(shared_counts[matched_indices])
            * cosines[matched_indices],
            _DECIMALS,
        )
        eligible_indices = np.flatnonzero(scores >= self.floors[tag_index])
        # Take k + 1, as the query tag itself may be among the candidates.
        top_indices = eligible_indices[
            np.argsort(-scores[eligible_indices], kind="stable")[: self.k + 1]
        ]
        candidates = [
            (
                candidate_tags[matched_indices[i]],
                float(scores[i]),
                int(shared_counts[matched_indices[i]]),
            )
            for i in top_indices
        ]
        merged = self.best[tag_index] + [
            row for row in candidates if row[0] != self.asking.tags[tag_index]
        ]
        self.best[tag_index] = top_k = sorted(
            merged, key=lambda row: (-row[1], row[0])
        )[: self.k]
        if top_k and len(top_k) == self.k:
            self.floors[tag_index] = top_k[-1][1]

    def result(self) -> pa.RecordBatch:
        rows = [
            (tag, *row)
            for tag, top_k in zip(self.asking.tags, self.best)
            for row in top_k
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(NEIGHBOURS_SCHEMA))
        )


def search_tiles(k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` neighbours per query tag for each group of consecutive tiles with the same query block."""
    tiles = (
        tile for batch in batches for tile in zip(batch["asking"], batch["offered"])
    )
    for _, tile_group in groupby(tiles, key=lambda tile: tile[0]["block"].as_py()):
        search = None
        for query_block, candidate_block in tile_group:
            search = search or _TopKSearch(_ProfileBlock(query_block), k)
            search.offer(_ProfileBlock(candidate_block))
        yield search.result()
