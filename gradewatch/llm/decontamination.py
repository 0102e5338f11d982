"""Detect and redact passages of training documents that overlap with benchmark items.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased, so matching ignores ASCII
case and punctuation. A *window* is ``window_words`` consecutive words of an item, or the whole of a shorter
item. Each task builds an FM-index over one shard of documents at a time and searches it for all windows;
matches are exact and the documents are never shuffled. The benchmark is broadcast in blocks of bounded size, with
one pass over the documents per block.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.arrays import (
    concat_ranges,
    lengths_to_segment_ids,
    find_segment_ids,
    sum_segments,
    to_list_array,
)
from gradewatch.llm.columns import make_text_udf, with_struct_fields
from gradewatch.llm.fm_index import PADDING, FMIndex
from gradewatch.llm.staging import checkpoint_result
from gradewatch.llm.words import ALPHANUMERIC, Words, split_words
from gradewatch.operators.ordering import with_running_totals
from gradewatch.schema import make_unique_column_name

WINDOW_WORDS = 10
# Maximum benchmark text collected and broadcast at a time. A block may exceed this by one item.
BENCHMARK_BLOCK_BYTES = 8 << 20
# Replaces a removed passage. The ellipsis counts as a word, so the text on both sides cannot form a new window.
REDACTION_MARKER = "[…]"

_OVERLAP_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<first_word: long, n_words: long, start: long, end: long>>"
)
# FM-index symbols: 1 separates documents and words start at 2. A window with an absent word cannot match.
_ABSENT, _SEPARATOR, _FIRST_WORD = 0, 1, 2


class _BenchmarkWindows(NamedTuple):
    """The distinct windows of one benchmark block."""

    vocabulary: pa.Array
    words: np.ndarray
    """One row of ``vocabulary`` indices per window; short windows are left-padded."""
    item_offsets: np.ndarray
    items: np.ndarray
    """Indices into ``item_ids`` of the items that contain each window, concatenated in window order."""
    item_ids: pa.Array


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window;
    * ``item_ids``: the sorted, distinct ids of the items with a matching window, as strings;
    * ``spans``: the matched words, merged into maximal spans, in text order. ``first_word`` is zero-based, and
      ``start`` and ``end`` (exclusive) are the span's code point offsets in the text.

    Rows are processed independently, so ids may be null or duplicated. A null or empty text has no words, in either
    table. An item with a null id still matches but is omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    overlap_col = make_unique_column_name("overlap", docs)
    return with_struct_fields(
        _with_overlap_struct(docs, benchmark, overlap_col, window_words, block_bytes),
        F.col(overlap_col),
    ).drop(overlap_col)


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Replace each ``with_benchmark_overlap`` span with ``REDACTION_MARKER``, and drop rows where every word matches.

    Rows without a span, including those with a null or empty text, are returned unchanged.
    """
    overlap_col = make_unique_column_name("overlap", docs)
    overlap, text = F.col(overlap_col), F.col("text")
    clean_starts = F.concat(F.array(F.lit(0)), overlap["spans"]["end"])
    clean_ends = F.concat(overlap["spans"]["start"], F.array(F.length(text)))
    clean_segments = F.zip_with(
        clean_starts,
        clean_ends,
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    is_clean = overlap["n_hit"] == 0
    return (
        _with_overlap_struct(docs, benchmark, overlap_col, window_words, block_bytes)
        .filter(is_clean | (overlap["n_hit"] < overlap["n_words"]))
        .withColumn(
            "text",
            F.when(is_clean, text).otherwise(
                F.array_join(clean_segments, REDACTION_MARKER)
            ),
        )
        .drop(overlap_col)
    )


def _with_overlap_struct(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap_col: str,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Add the overlap as one struct column, accumulating matches across benchmark blocks."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    empty_overlap = F.struct(F.lit(0), F.lit(0), F.array(), F.array()).cast(
        f"struct<{_OVERLAP_SCHEMA}>"
    )
    result = docs.withColumn(overlap_col, empty_overlap)
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index > 0:
            result = checkpoint_result(result)
        result = result.withColumn(
            overlap_col,
            _accumulate_block_overlap(
                docs, _build_windows(items, window_words), F.col(overlap_col)
            ),
        )
    return result


def _accumulate_block_overlap(
    docs: DataFrame, windows: _BenchmarkWindows, previous_overlap: Column
) -> Column:
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(tuple(windows))

    def search_shard(texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> list:
        return _compute_shard_overlap(
            texts, item_ids, spans, _BenchmarkWindows(*broadcast_windows.value)
        )

    return make_text_udf(search_shard, _OVERLAP_SCHEMA)(
        "text", previous_overlap["item_ids"], previous_overlap["spans"]
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark in blocks of about ``block_bytes``. An empty benchmark yields one empty block."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    items_with_totals = with_running_totals(
        items, [], ["item_id", "text"], {"n_bytes": item_bytes}
    )
    items_with_block = items_with_totals.withColumn(
        "block", F.floor((F.col("n_bytes") - item_bytes) / block_bytes)
    )
    for block in sorted(
        row.block for row in items_with_block.select("block").distinct().collect()
    ) or [0]:
        yield items_with_block.filter(F.col("block") == block).select(
            "item_id", "text"
        ).toArrow()


def _build_windows(items: pa.Table, window_words: int) -> _BenchmarkWindows:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC, fold_case=True)
    word_ids, vocabulary = words.numbered()
    n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
    item_indices = lengths_to_segment_ids(n_windows)
    positions = concat_ranges(words.offsets[1:] - n_windows, n_windows)[
        :, None
    ] + np.arange(1 - window_words, 1)
    windows = np.where(
        positions >= words.offsets[item_indices, None],
        word_ids[np.maximum(positions, 0)],
        PADDING,
    )

    sort_order = np.lexsort(windows.T)
    windows = windows[sort_order]
    group_starts = np.flatnonzero(np.diff(windows, axis=0, prepend=PADDING).any(axis=1))
    item_offsets = np.append(group_starts, len(windows))
    return _BenchmarkWindows(
        vocabulary,
        windows[group_starts],
        item_offsets,
        item_indices[sort_order],
        items["item_id"].combine_chunks(),
    )


def _compute_shard_overlap(
    texts: pa.Array,
    previous_item_ids: pa.Array,
    previous_spans: pa.Array,
    windows: _BenchmarkWindows,
) -> list:
    words = split_words(texts, ALPHANUMERIC, fold_case=True)
    window_ids, match_starts = _find_occurrences(words, windows)
    match_lengths = (windows.words[window_ids] != PADDING).sum(axis=1)

    flat_spans = previous_spans.flatten()
    previous_starts = (
        np.repeat(words.offsets[:-1], previous_spans.value_lengths())
        + flat_spans.field("first_word").to_numpy()
    )
    starts = np.append(match_starts, previous_starts)
    lengths = np.append(match_lengths, flat_spans.field("n_words").to_numpy())
    n_hit, spans = _merge_spans(words, starts, starts + lengths)
    return [
        words.counts,
        n_hit,
        _merge_matched_item_ids(
            previous_item_ids,
            find_segment_ids(match_starts, words.offsets),
            window_ids,
            windows,
        ),
        spans,
    ]


def _find_occurrences(
    words: Words, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray]:
    """Index the shard and return each match's window id and the index of its first word in the shard."""
    word_ids, vocabulary = words.numbered()
    word_positions = np.arange(len(word_ids)) + lengths_to_segment_ids(words.counts)
    symbols = np.full(len(word_ids) + len(words.counts), _SEPARATOR, np.int32)
    symbols[word_positions] = word_ids + _FIRST_WORD
    index = FMIndex(symbols)

    word_to_symbol = (
        pc.add(pc.index_in(windows.vocabulary, vocabulary), _FIRST_WORD)
        .fill_null(_ABSENT)
        .to_numpy()
    )
    patterns = np.append(word_to_symbol, PADDING).astype(np.int32)[windows.words]
    candidates = np.flatnonzero((patterns != _ABSENT).all(axis=1))
    first_rows, n_rows = index.search(patterns[candidates])
    return np.repeat(candidates, n_rows), np.searchsorted(
        word_positions, index.locate(concat_ranges(first_rows, n_rows))
    )


def _merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge each document's overlapping or adjacent word ranges, and return its matched word count and spans."""
    sort_order = np.argsort(starts)
    starts = starts[sort_order]
    max_ends = np.maximum.accumulate(ends[sort_order])
    doc_indices = find_segment_ids(starts, words.offsets)
    is_span_start = (starts > np.roll(max_ends, 1)) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]

    continuation_bytes = np.flatnonzero(
        (np.frombuffer(words.data, np.uint8) & 0xC0) == 0x80
    )
    byte_offsets = np.array(
        [words.byte_offsets[doc_indices], words.starts[starts], words.ends[ends - 1]]
    )
    doc_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [
            starts - words.offsets[doc_indices],
            ends - starts,
            char_starts - doc_starts,
            char_ends - doc_starts,
        ],
        ["first_word", "n_words", "start", "end"],
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(words.offsets)))
    return sum_segments(ends - starts, span_offsets), to_list_array(spans, span_offsets)


def _merge_matched_item_ids(
    previous_item_ids: pa.Array,
    doc_indices: np.ndarray,
    window_ids: np.ndarray,
    windows: _BenchmarkWindows,
) -> list[list[str]]:
    item_ids = previous_item_ids.to_pylist()
    sort_order = np.argsort(doc_indices)
    matched_docs, group_starts = np.unique(doc_indices[sort_order], return_index=True)
    for doc_index, matched_windows in zip(
        matched_docs, np.split(window_ids[sort_order], group_starts)[1:], strict=True
    ):
        matched_windows = np.unique(matched_windows)
        starts = windows.item_offsets[matched_windows]
        ends = windows.item_offsets[matched_windows + 1]
        matched_item_ids = windows.item_ids.take(
            np.unique(windows.items[concat_ranges(starts, ends - starts)])
        ).drop_null()
        item_ids[doc_index] = sorted(
            {*item_ids[doc_index], *matched_item_ids.to_pylist()}
        )
    return item_ids
