import re

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from gradewatch.llm.decontamination import (
    remove_benchmark_passages,
    with_benchmark_overlap,
)
from gradewatch.llm.fm_index import PADDING, FMIndex, build_suffix_array
from tests.helpers import create_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.sampled_from([1, 2, 3, 700]), max_size=150)


@given(
    SYMBOLS, st.lists(st.sampled_from([1, 2, 3, 5, 700, 1025]), min_size=1, max_size=4)
)
@example([2] * 500, [2, 2, 2])
def test_fm_index_matches_brute_force_search(symbols, pattern):
    index = FMIndex(np.array(symbols, np.int32))
    (first_row,), (n_rows,) = index.search(np.array([[PADDING, *pattern]]))
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(first_row + np.arange(n_rows))) == expected


@given(SYMBOLS)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def find_contamination_brute_force(text, items):
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_overlap_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    items = [
        (item_id, generate_text(1000 + item_id, 8 + 3 * item_id))
        for item_id in range(12)
    ]
    items += [
        (100, items[5][1]),
        items[2],
        (None, "Nameless é漢 item"),
        (20, None),
        (21, "?!"),
        (22, "Seldom"),
    ]
    passages = [text for _, text in items if text]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"é🙂 {generate_text(n, 30)}, {apply_random_edits(passages[n % 12], n % 3, n).upper()}. {generate_text(-n, n % 2)}"
            for n in range(40)
        ),
        " -- ".join(passages),
        # An n-gram that spans two adjacent documents must not match.
        *re.fullmatch(r"((?:\S+ ){5})(.*)", passages[1]).groups(),
        "seldom",
        "seldom seldom",
    ]
    overlap = with_benchmark_overlap(
        create_documents_df(spark, texts),
        create_df(spark, ITEMS_SCHEMA, items),
        block_bytes=block_bytes,
    )
    for row in overlap.collect():
        n_words, hit_positions, item_ids = find_contamination_brute_force(
            row.text, items
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [span.first_word for span in row.spans] == [
            position for position in hit_positions if position - 1 not in hit_positions
        ]
        for first_word, length, start, end in row.spans:
            assert (
                words_of(row.text[start:end], WORD_PATTERN)
                == words_of(row.text, WORD_PATTERN)[first_word : first_word + length]
            )


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    benchmark = create_df(
        spark, ITEMS_SCHEMA, [(1, "one two three four"), (2, "red green")]
    )
    rows = [
        (1, "Où? One, two; THREE four! fin"),
        (2, "one two three."),
        (3, None),
        (4, "red one two three green"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "one  two"), (None, "one  two")])
    )
    cleaned = remove_benchmark_passages(docs, benchmark, window_words=3)
    assert cleaned.columns == docs.columns
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        *[(None, "one  two")] * 2,
        (1, "Où? […]! fin"),
        (3, None),
        (4, "red […] green"),
    ]
    rechecked_rows = with_benchmark_overlap(
        cleaned, benchmark, window_words=3
    ).collect()
    assert {row.n_hit for row in rechecked_rows} == {0}
    assert_conflicting_columns_preserved(rechecked_rows)
    assert "Exchange" not in get_physical_plan(cleaned)


def test_finds_match_at_end_of_very_long_text(spark):
    docs = create_documents_df(spark, ["la " * 800_000 + "the very end"])
    overlap = with_benchmark_overlap(
        docs, create_df(spark, ITEMS_SCHEMA, [(1, "la the very end")])
    )
    assert collect_sorted_tuples(overlap, "n_words", "n_hit") == [(800_003, 4)]


def test_empty_tables(spark):
    overlap = with_benchmark_overlap(
        create_documents_df(spark, ["a b"]), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_tuples(overlap) == [(0, "a b", 2, 0, [], [])]
    assert (
        remove_benchmark_passages(
            create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
