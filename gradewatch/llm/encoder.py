"""Encode texts to token ids on executors, caching results so that each distinct word is tokenized only once.

A byte-level tokenizer always starts a new token at a space that begins a word, at punctuation after a letter, and at
a line break after a visible character. Texts are split into *segments* at these boundaries, segments missing from the
per-process cache are encoded, and the ids are reassembled. The result is identical to encoding each text whole, which
is the fallback for every other kind of tokenizer.
"""

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gradewatch.llm.arrays import (
    iter_balanced_slices,
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from gradewatch.llm.words import byte_class

# Each cache entry takes about 40 bytes. Frequent words appear early, so a full cache is frozen with no eviction.
MAX_REMEMBERED_SEGMENTS = 1_000_000
# Uncached segments are passed to the tokenizer in strings of about this size.
_ENCODE_CHUNK_BYTES = 4096
# UTF-8 lead bytes of Unicode whitespace and ASCII control characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_SPLIT_PATTERN = rb"[ \n,.;:!?]"
_SPLIT_BYTE_CLASS = byte_class(_SPLIT_PATTERN)
_IS_LETTER, _IS_VISIBLE = (
    np.frombuffer(byte_class(pattern), bool) for pattern in (rb"[A-Za-z]", rb"[!-~]")
)


class Encoder:
    """A wrapper for a ``tokenizers`` tokenizer, loaded from its JSON definition. It adds no special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._can_cut = _splits_at_spaces(config)

        # Exclude bytes that may start whitespace or an added token: both change how the preceding space is tokenized.
        added_token_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._begins_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_token_lead_bytes]
        )
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        self._segments = pa.array([], pa.large_binary())
        self._segment_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts are treated as empty."""
        texts = texts.fill_null("")
        if not self._can_cut:
            encoded = [self._ids_of(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), np.int32
            ), lengths_to_offsets(list(map(len, encoded)))

        data, text_offsets = from_binary_array(texts)
        is_boundary = self._safe_cuts(data, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        token_ids = self._look_up(segments.dictionary).take(segments.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the positions in concatenated strings that are token boundaries regardless of context."""
        candidates = np.flatnonzero(
            np.frombuffer(data[1:-1].tobytes().translate(_SPLIT_BYTE_CLASS), bool)
        )
        previous_byte, current_byte, next_byte = (
            data[shift:].take(candidates) for shift in range(3)
        )
        follows_word = np.where(
            current_byte == ord("\n"),
            _IS_VISIBLE.take(previous_byte),
            _IS_LETTER.take(previous_byte),
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates + 1] = np.where(
            current_byte == ord(" "), self._begins_word.take(next_byte), follows_word
        )
        # The lookahead is invalid at a string's last byte, because the next byte belongs to another string.
        is_boundary[offsets - 1] = False
        return is_boundary

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, encoding cache misses. The segments must be distinct."""
        input_indices = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))

        new_segments = segments.take(misses)
        all_token_ids = pa.concat_arrays(
            [self._segment_ids, self._encode_segments(new_segments)]
        )
        if len(self._segments) < MAX_REMEMBERED_SEGMENTS:
            self._segments, self._segment_ids = (
                pa.concat_arrays([self._segments, new_segments]),
                all_token_ids,
            )
        return all_token_ids.take(cache_indices)

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode segments, batching adjacent ones into one tokenizer call if a token boundary is guaranteed between them."""
        data, offsets = from_binary_array(segments)
        lengths, starts = np.diff(offsets), offsets[:-1]
        can_concat = self._safe_cuts(data, offsets)[starts]
        can_concat[
            [
                chunk.start
                for chunk in iter_balanced_slices(lengths, _ENCODE_CHUNK_BYTES)
            ]
        ] = False
        raw_bytes = data.tobytes()
        chunk_texts = (
            raw_bytes[start:end].decode()
            for start, end in pairwise([*starts[~can_concat].tolist(), len(raw_bytes)])
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, chunk_texts)), np.int32
        )
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(_is_split_safe_token(token) for token in config["added_tokens"])
    )


def _is_split_safe_token(token: dict) -> bool:
    delimiter_match = re.search(_SPLIT_PATTERN, token["content"].encode())
    return token["content"].isascii() and not (
        delimiter_match or token["lstrip"] or token["rstrip"]
    )
