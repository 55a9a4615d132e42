"""Shingle sets and parity sketches for near-duplicate detection.

A sketch XORs each element's hash into a position selected by that hash. Shared elements cancel out when two sketches
are compared, so the number of differing positions is at most the size of the sets' symmetric difference.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from tweetlens.llm.arrays import mix64

# The low bits of a signature store its size band.
BAND_MASK = 63

_SHINGLE_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_ELEMENT = 4

# Added to the band size when computing the block count, to make block collisions rare for very small sets.
_PADDING = 128


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of the ASCII-lowercased text.

        A text with fewer than ``width`` words has a single shingle, or none if it has no words.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        num_shingles = max(1, len(words) - self.width + 1)
        shingle_hashes = word_hashes[:num_shingles]
        for offset in range(1, min(self.width, len(words))):
            shingle_hashes = (
                shingle_hashes * _SHINGLE_HASH_BASE
                + word_hashes[offset : offset + num_shingles]
            )
        sorted_hashes = np.sort(mix64(shingle_hashes))
        return sorted_hashes[
            np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
        ]

    def max_difference(self, total_size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference between two matching sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield each size band in which a set can have a match, with the maximum symmetric difference allowed there.

        A pair is assigned to the band of its smaller set. Band ``b`` covers sizes in ``(2**(b-1), 2**b]``.
        """
        if size:
            numerator, denominator = self.threshold.as_integer_ratio()
            min_match_size = -(-size * numerator // denominator)
            own_band = (size - 1).bit_length()
            for band in range((min_match_size - 1).bit_length(), own_band):
                yield band, self.max_difference(size + (1 << band))
            yield own_band, size * (denominator - numerator) // numerator

    def signatures(
        self, shingles: np.ndarray, band: int, block_factor: float
    ) -> np.ndarray:
        """Return the non-zero 64-bit blocks of a set's sketch, tagged with ``band``.

        The sketch has ``block_factor`` times as many blocks as can differ between matching sets.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        blocks = np.zeros(
            1
            + math.ceil(
                ((1 << band) + _PADDING)
                * block_factor
                * (denominator - numerator)
                / numerator
            ),
            np.uint64,
        )
        np.bitwise_xor.at(blocks, (shingles % len(blocks)).astype(np.intp), shingles)
        return (blocks[blocks != 0].view(np.int64) & ~BAND_MASK) | band


def build_parity_sketches(
    shingle_sets: Sequence[np.ndarray], largest: int
) -> np.ndarray:
    """Build one sketch per set: a row of 64-bit words in which each element flips one bit."""
    num_bits = 64 * math.ceil(largest * _BITS_PER_ELEMENT / 64)
    parities = (
        np.bincount((shingles % num_bits).astype(np.intp), minlength=num_bits) & 1
        for shingles in shingle_sets
    )
    return np.stack([np.packbits(parity).view(np.uint64) for parity in parities])


def hamming_distances(sketch: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance to each of ``sketches``, a lower bound on the sets' symmetric difference."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the elements shared by two sorted sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
