"""Hashed join keys for matching lines within a small word-level edit distance. Runs on executors."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gradewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_balanced_slices,
    concat_ranges,
    sum_segments,
    mix64,
    to_binary_array,
)
from gradewatch.llm.words import split_words

# Approximate number of variants generated per batch.
_VARIANTS_PER_STEP = 1 << 18
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class _PartialVariants(NamedTuple):
    """Variant prefixes: ``hash`` covers the first ``length`` positions, built from the words before ``next_word``."""

    line: np.ndarray
    next_word: np.ndarray
    length: np.ndarray
    hash: np.ndarray


class HashedLines:
    """Polynomial rolling hashes over the words of each line, for hashing any word range in constant time."""

    def __init__(self, lines: pa.Array) -> None:
        words = split_words(lines)
        self.offsets = words.offsets
        self.n_words = words.counts
        self._hashes = words.hashes()
        self._inverse_powers = _powers(_GOLDEN_RATIO_64_INVERSE, len(self._hashes) + 1)
        self._sums = np.append(
            np.uint64(0),
            np.cumsum(self._hashes * _powers(GOLDEN_RATIO_64, len(self._hashes))),
        )

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per line. Lines with the same word sequence have the same digest."""
        mixed = mix64(self._hashes + mix64(concat_ranges(0, self.n_words)))
        halves = np.stack(
            [
                sum_segments(mixed, self.offsets),
                sum_segments(mix64(mixed), self.offsets),
            ],
            axis=1,
        )
        return to_binary_array(halves.ravel(), 2 * np.arange(len(self.offsets))).cast(
            pa.binary()
        )

    def segment_keys(self, lines: np.ndarray, max_edits: int) -> np.ndarray:
        """Return blocking keys for each line. Any two lines within ``max_edits`` share at least one key.

        If the shorter line is split into ``max_edits + 1`` segments, at least one is unedited and appears at nearly
        the same position in the longer line (Li et al., 2011). Each line emits keys as both the shorter and the longer.
        """
        line_starts, keys = self.offsets[lines], []
        for length_diff in range(max_edits + 1):
            shorter_len = self.n_words[lines] - length_diff
            for segment in range(max_edits + 1):
                start, end = (
                    line_starts + shorter_len * bound // (max_edits + 1)
                    for bound in (segment, segment + 1)
                )
                segment_tag = mix64(shorter_len * (max_edits + 1) + segment)
                edits_after = max_edits - segment
                for shift in range(
                    max(-segment, length_diff - edits_after),
                    min(segment, length_diff + edits_after) + 1,
                ):
                    shifted = (
                        np.clip(bound + shift, line_starts, self.offsets[lines + 1])
                        for bound in (start, end)
                    )
                    keys.append(mix64(self._stretch(*shifted) + segment_tag))
        return np.stack(keys, axis=1).view(np.int64)

    def variants(self, max_edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Generate the deletion neighbourhood of every line, as batches of line indices and hashed keys.

        A variant is the line with ``max_edits`` gap markers, each standing for a word deleted from this line or from
        a potential match. Two lines share a variant if and only if they are within ``max_edits``. Without the markers,
        lines up to twice that distance would also match, requiring an all-pairs comparison for each key.
        """
        powers = _powers(
            GOLDEN_RATIO_64, int(self.n_words.max(initial=0)) + max_edits + 1
        )

        def append_words(
            partials: _PartialVariants, end: np.ndarray
        ) -> _PartialVariants:
            new_hash = (
                partials.hash
                + self._stretch(partials.next_word, end) * powers[partials.length]
            )
            return _PartialVariants(
                partials.line, end, partials.length + end - partials.next_word, new_hash
            )

        def expand(
            partials: _PartialVariants, n_gaps: int
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            line_ends = self.offsets[partials.line + 1]
            if n_gaps == 0:
                completed = append_words(partials, line_ends)
                yield completed.line, mix64(
                    completed.hash + mix64(completed.length)
                ).view(np.int64)
                return
            # The next gap can precede or replace any remaining word, or go at the end of the line.
            n_choices = 2 * (line_ends - partials.next_word) + 1
            for batch in iter_balanced_slices(n_choices, _VARIANTS_PER_STEP):
                branches = _PartialVariants(
                    *(np.repeat(field[batch], n_choices[batch]) for field in partials)
                )
                n_copied, n_deleted = np.divmod(concat_ranges(0, n_choices[batch]), 2)
                branches = append_words(branches, branches.next_word + n_copied)
                with_gap = branches._replace(
                    next_word=branches.next_word + n_deleted, length=branches.length + 1
                )
                yield from expand(with_gap, n_gaps - 1)

        zeros = np.zeros_like(self.n_words)
        return expand(
            _PartialVariants(
                np.arange(len(zeros)), self.offsets[:-1], zeros, zeros.astype(np.uint64)
            ),
            max_edits,
        )

    def _stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._inverse_powers[start]


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + skip_left :],
            right[first_mismatch + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base)
    factors[:1] = 1
    return np.cumprod(factors)
