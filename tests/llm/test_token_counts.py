import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewatch.llm import token_counts
from gradewatch.llm.token_counts import (
    build_piece_automaton,
    count_pieces,
    read_rank_file,
    read_wordpiece_list,
    with_token_counts,
)
from gradewatch.session import SizeLimitExceededError
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)

LETTERS = st.text("abé", min_size=1, max_size=4)


def count_tokens_greedy(pieces, word):
    remaining, n_pieces = b" " + word, 0
    while remaining:
        match_length = next(
            (
                end
                for end in range(min(len(remaining), 200), 0, -1)
                if remaining[:end] in pieces
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, n_pieces = remaining[match_length:], n_pieces + 1
    return n_pieces


@given(st.sets(LETTERS, max_size=8), st.sets(LETTERS, max_size=14), st.data())
@settings(max_examples=300)
def test_automaton_count_matches_greedy_tokenization(
    initial_pieces, continuations, data
):
    pieces = {f" {piece}".encode() for piece in initial_pieces} | {
        piece.encode() for piece in continuations
    }
    parts = [
        data.draw(st.sampled_from([*sorted(piece_set), "a"]))
        for piece_set in (initial_pieces, *[continuations] * 4)
    ]
    automaton = build_piece_automaton(pieces)
    for word in ("".join(parts[:n]).encode() for n in range(1, 6)):
        assert count_pieces(automaton, word) == count_tokens_greedy(pieces, word)


def test_counts_tokens_with_real_vocabulary(spark):
    pieces = set(
        read_rank_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "Unbelievably, internationalization works.",
        generate_text(1, 500),
        (None, "x"),
        (None, "x"),
    ]
    rows = with_token_counts(
        with_conflicting_columns(create_documents_df(spark, texts)), pieces
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens_per_word = [
            count_tokens_greedy(pieces, word.encode())
            for word in words_of(row.text, fold_case=False)
        ]
        assert (row.n_words, row.n_tokens, row.n_unknown_words) == (
            len(tokens_per_word),
            sum(tokens_per_word),
            0,
        )
    assert_conflicting_columns_preserved(rows)


def test_unknown_and_very_long_words(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    pieces = read_wordpiece_list(str(tmp_path / "vocab.txt"))
    counts_df = with_token_counts(
        create_documents_df(spark, ["abcdz", "abcd b a", "a" + "b" * 3_000_000]), pieces
    )
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_tokens", "n_unknown_words"
    ) == [(0, 4, 0), (1, 3, 2), (2, 3_000_001, 0)]
    assert with_token_counts(create_documents_df(spark, []), pieces).collect() == []


def test_rejects_oversized_vocabulary(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_VOCABULARY_BYTES", 3)
    with pytest.raises(SizeLimitExceededError):
        build_piece_automaton([b"abcd"])
