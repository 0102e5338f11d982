"""Shingle sets, min-max signatures and parity sketches. Runs on executors.

Min-max hashing (Ji et al., 2013) keeps both the minimum and the maximum of a set under each permutation. Each matches
between two sets with probability equal to their Jaccard similarity, so a signature needs half the hash evaluations
of standard MinHash. The two are slightly anticorrelated, which also lowers the variance of the estimate.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gradewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_segment_ids,
    sum_segments,
    mix64,
    to_binary_array,
    to_list_array,
)
from gradewatch.llm.words import iter_ngram_hashes, split_words

_SKETCH_BITS_PER_SHINGLE = 4
_MIN_SKETCH_BITS = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for matching documents."""

    percent: int = 80
    """Minimum Jaccard similarity between two documents' shingle sets, as a percentage."""
    shingle_words: int = 5
    band_size: int = 6
    miss_probability: float = 1e-6
    """Maximum probability that a pair exactly at the threshold shares no band. Determines the number of bands."""
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_probability < 1 <= min(self.shingle_words, self.band_size)
        ):
            raise ValueError(
                "percent must be in 1..100, miss_probability between 0 and 1, and the sizes positive"
            )

    @property
    def n_permutations(self) -> int:
        """Number of permutations needed. Every ``band_size`` of them yield one band of minima and one of maxima."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_size
        n_bands = (
            math.log(self.miss_probability, band_miss_prob) if band_miss_prob > 0 else 1
        )
        return math.ceil(n_bands / 2) * self.band_size


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build each text's shingle set. A text with at least one word but fewer than ``shingle_words`` is one shingle."""
    words = split_words(texts, fold_case=True)
    *_, ngram_hashes = iter_ngram_hashes(words.hashes(), words.offsets, shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = ngram_hashes[concat_ranges(words.offsets[1:] - counts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first], lengths_to_offsets(sum_segments(is_first, offsets))
    )


def compute_set_digests(sets: ShingleSets) -> pa.Array:
    """Return a 16-byte digest per set. Equal sets have the same digest."""
    halves = np.stack(
        [
            sum_segments(sets.hashes, sets.offsets),
            sum_segments(mix64(sets.hashes), sets.offsets),
        ],
        axis=1,
    )
    return to_binary_array(halves.ravel(), 2 * np.arange(len(sets.offsets)))


def compute_signatures(sets: ShingleSets, n_permutations: int, seed: int) -> np.ndarray:
    """Return one signature column per non-empty set: the minima under each permutation, followed by the maxima."""
    starts = sets.offsets[:-1][sets.sizes > 0]
    multipliers, increments = (
        mix64(np.arange(2 * n_permutations) + (seed << 20))
        .astype(np.uint32)
        .reshape(2, -1)
    )
    shingles = sets.hashes.astype(np.uint32)
    permuted = np.empty_like(shingles)
    extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
    for i, (multiplier, increment) in enumerate(
        zip(multipliers | 1, increments, strict=True)
    ):
        np.multiply(shingles, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, starts, out=extrema[0, i])
        np.maximum.reduceat(permuted, starts, out=extrema[1, i])
    return np.concatenate(extrema)


def compute_band_keys(sets: ShingleSets, settings: SimilaritySettings) -> pa.Array:
    """Return a list of LSH bucket keys for each set, one per signature band. Empty sets get an empty list."""
    signatures = compute_signatures(sets, settings.n_permutations, settings.seed)
    keys = mix64(np.arange(len(signatures) // settings.band_size))[:, None]
    for row in range(settings.band_size):
        keys = mix64(keys * GOLDEN_RATIO_64 + signatures[row :: settings.band_size])
    return to_list_array(
        keys.T.ravel().view(np.int64), lengths_to_offsets((sets.sizes > 0) * len(keys))
    )


def build_parity_sketches(sets: ShingleSets) -> pa.Array:
    """Build one bitmap per set, in which each shingle flips one bit (Sandes et al., 2017).

    Shared shingles cancel under XOR, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference. This prunes pairs with no false negatives, at an eighth of the sets' size or less.
    """
    widths = _sketch_bits(sets.sizes)
    offsets = lengths_to_offsets(widths)
    set_ids = lengths_to_segment_ids(sets.sizes)
    flip_counts = np.zeros(offsets[-1], np.uint8)
    np.add.at(
        flip_counts,
        offsets[set_ids] + ((sets.hashes >> 32).view(np.int64) & (widths[set_ids] - 1)),
        np.uint8(1),
    )
    return to_binary_array(np.packbits(flip_counts & 1), offsets // 8)


class SketchFilter:
    """Uses set sizes and parity sketches to prune candidates that cannot meet the similarity threshold."""

    def __init__(self, sizes: np.ndarray, sketches: list[bytes], percent: int) -> None:
        self._sizes, self._percent = sizes, percent

        @cache
        def fold_sketches(bits: int) -> np.ndarray:
            # Narrower sketches belong to sets that fail the size filter, so their zero-padded values are never read.
            return np.array(
                [
                    _fold_sketch(sketch.ljust(bits // 8, b"\0"), bits)
                    for sketch in sketches
                ]
            )

        self._folded_to = fold_sketches

    def passing(self, size: int, sketch: bytes, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the sets selected by ``mask`` that pass both the size and sketch filters."""
        sizes, percent = self._sizes, self._percent
        candidates = np.flatnonzero(
            mask & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))
        )
        if not candidates.size:
            return candidates
        bits = int(_sketch_bits(min(size, sizes[candidates].min())))
        distances = np.bitwise_count(
            self._folded_to(bits)[candidates] ^ _fold_sketch(sketch, bits)
        ).sum(axis=1, dtype=np.int64)
        return candidates[
            (100 + percent) * distances <= (100 - percent) * (sizes[candidates] + size)
        ]


def _sketch_bits(sizes: np.ndarray) -> np.ndarray:
    """Return sketch widths in bits, rounded up to a power of two so a wider sketch can be folded to a narrower one."""
    return (
        np.int64(1)
        << np.frexp(np.maximum(_SKETCH_BITS_PER_SHINGLE * sizes, _MIN_SKETCH_BITS) - 1)[
            1
        ]
    )


def _fold_sketch(sketch: bytes, bits: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, bits // 64)
    )
