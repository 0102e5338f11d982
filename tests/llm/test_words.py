import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st

from gradewatch.llm.arrays import iter_balanced_slices
from gradewatch.llm.words import ALPHANUMERIC, NON_SPACE, iter_ngram_hashes, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, to_string_array, words_of

TEXTS = st.lists(st.none() | st.text("aAbé漢 \n\t.-\x00", max_size=30), max_size=6)


@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    for word_bytes, pattern in (
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = split_words(to_string_array(texts), word_bytes, True)
        expected = [words_of(text, pattern) for text in texts]
        word_ids, vocabulary = words.numbered()
        assert list(words.counts) == list(map(len, expected))
        assert [word.decode() for word in vocabulary.take(word_ids).to_pylist()] == sum(
            expected, []
        )


@given(TEXTS)
@example(["abcdefgh12345678 12345678abcdefgh abcdefgh abcdefgh\x00 a a\x00", "a a a a"])
def test_hashes_are_equal_iff_ngrams_are_equal(texts):
    words = split_words(to_string_array(texts), fold_case=True)
    for n, hashes in enumerate(iter_ngram_hashes(words.hashes(), words.offsets, 3), 1):
        ngrams = [
            tuple(doc_words[max(end - n, 0) : end])
            for doc_words in map(words_of, texts)
            for end in range(1, len(doc_words) + 1)
        ]
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


@given(st.lists(st.integers(0, 50), max_size=30), st.integers(1, 40))
def test_slices_cover_input_and_respect_size_limit(sizes, limit):
    parts = [
        sizes[part] for part in iter_balanced_slices(np.array(sizes, np.int64), limit)
    ]
    assert sum(parts, []) == sizes
    assert all(part and sum(part[:-1]) <= limit for part in parts)
