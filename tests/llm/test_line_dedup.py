import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewatch.llm import staging
from gradewatch.llm.line_dedup import LineDedupSettings, remove_repeated_lines
from gradewatch.llm.line_variants import HashedLines, is_within_edit_distance
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    to_string_array,
    with_conflicting_columns,
    words_of,
)

LINES = st.lists(st.sampled_from("abc"), min_size=4, max_size=8)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


@given(LINES, LINES, st.integers(0, 3))
@settings(max_examples=500)
def test_lines_share_variant_iff_within_edit_distance(left, right, max_edits):
    hashed = HashedLines(to_string_array([" ".join(left), "  ".join(right)]))
    line_indices, keys = map(
        np.concatenate, zip(*hashed.variants(max_edits), strict=True)
    )
    is_near_duplicate = edit_distance(left, right) <= max_edits
    assert (
        bool(set(keys[line_indices == 0]) & set(keys[line_indices == 1]))
        == is_within_edit_distance(left, right, max_edits)
        == is_near_duplicate
    )
    assert not is_near_duplicate or set.intersection(
        *map(set, hashed.segment_keys(np.arange(2), max_edits))
    )


def deduplicate_lines_brute_force(texts, rules):
    seen_lines, results = [], []

    def is_duplicate(words, other):
        allow_fuzzy_match = (
            min(len(words), len(other)) >= rules.min_words
            and abs(len(words) - len(other)) <= rules.max_edits
        )
        return words == other or (
            allow_fuzzy_match and edit_distance(words, other) <= rules.max_edits
        )

    for doc_id, text in enumerate(texts):
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for index, words in enumerate(
            words_of(line, fold_case=False) for line in lines
        ):
            if words and any(is_duplicate(words, other) for other in seen_lines):
                removed_indices.append(index)
            seen_lines.append(words)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((doc_id, text and cleaned_text, len(lines), removed_indices))
    return results


@pytest.mark.parametrize(
    "rules, broadcast_bytes",
    [(LineDedupSettings(), 1 << 20), (LineDedupSettings(2, 6), 0)],
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, rules, broadcast_bytes):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    templates = [generate_text(seed, 4 + seed % 10) for seed in range(25)] + [
        "la " * 11 + "la"
    ]
    lines = [
        apply_random_edits(rng.choice(templates), rng.randrange(4), seed)
        for seed in range(240)
    ] + ["", " "] * 10
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
        "x\r\nX",
    ]
    assert collect_sorted_tuples(
        remove_repeated_lines(create_documents_df(spark, texts), rules)
    ) == deduplicate_lines_brute_force(texts, rules)


def test_handles_frequent_template_long_lines_and_null_or_duplicate_ids(spark):
    long_line = "la " * 100_000
    posts = [
        (10 + n, f"Posted by user{n} in the general section of this forum")
        for n in range(3000)
    ]
    rows = [
        (None, "a"),
        (1, "a\na"),
        (1, "a\na"),
        (2, long_line),
        (3, long_line + "x"),
        (4, long_line + "y z"),
        *posts,
    ]
    cleaned = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows[::-1]))
    )
    expected = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        rows[3],
        (3, ""),
        rows[5],
        posts[0],
        *((n, "") for n, _ in posts[1:]),
    ]
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == expected
    assert_conflicting_columns_preserved(cleaned.take(3))


def test_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
