"""Vectorized word splitting and hashing for batches of texts, using flat arrays over their UTF-8 bytes."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    mix64,
    to_binary_array,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Word byte classes: everything except ASCII whitespace, or everything except ASCII whitespace and punctuation.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
# Matches a word of NON_SPACE bytes in Spark's built-in regex functions.
WORD_PATTERN = r"\S+"


class Words(NamedTuple):
    """Word boundaries for a batch of texts."""

    data: bytes
    """The concatenated texts, each followed by a newline."""
    byte_offsets: np.ndarray
    """Start offset of each text in ``data``."""
    offsets: np.ndarray
    """Index of each text's first word, followed by the total word count."""
    starts: np.ndarray
    ends: np.ndarray
    is_word_byte: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the distinct words as binary values."""
        packed = np.frombuffer(self.data, np.uint8)[self.is_word_byte]
        encoded = to_binary_array(
            packed, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, bytes_remaining: np.ndarray) -> np.ndarray:
            remaining = bytes_remaining.astype(np.uint64)
            return mix64(
                (uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_RATIO_64
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        starts = self.starts[word_indices] + 8 * concat_ranges(1, n_extra_blocks)
        hashes[long_words] += sum_segments(
            hash_blocks(starts, self.ends[word_indices] - starts),
            lengths_to_offsets(n_extra_blocks),
        )
        return hashes


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_SPACE, fold_case: bool = False
) -> Words:
    """Split texts into maximal runs of ``word_bytes``. Null text has no words; ``fold_case`` lowercases ASCII only."""
    values, byte_offsets = from_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )
    data = values.tobytes().lower() if fold_case else values.tobytes()
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        data,
        byte_offsets,
        np.searchsorted(starts, byte_offsets),
        starts,
        ends,
        is_word_byte,
    )


def iter_ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_order``, yield hashes of the n-grams ending at each word, truncated at the text's start."""
    first_word_indices = offsets[offsets < len(hashes)]
    ngram_hashes = hashes
    yield ngram_hashes
    for _ in range(max_order - 1):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[first_word_indices] = 0
        ngram_hashes = mix64(prefix_hashes * GOLDEN_RATIO_64 + hashes)
        yield ngram_hashes
