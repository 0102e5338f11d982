"""The lexicon that maps words to abuse grammar tags, and extraction of candidate clauses for scoring.

An abusive *term* is a whole lowercase word or a stem: the first four or six letters of a word followed by ``*``.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewatch.llm.abuse_grammar import (
    ABUSE,
    CONTRAST,
    FUTURE,
    INTENSIFIER,
    INTENT,
    NEGATOR,
    OBJECT,
    PAUSE,
    QUOTE,
    SPEAKER,
    SPEECH_VERB,
    TARGET,
    VIOLENCE,
    WORD,
)
from gradewatch.llm.arrays import find_segment_ids
from gradewatch.llm.words import Words, byte_class, split_words

STEM_LENGTHS = (4, 6)

# Seed list of common English insults. Training on labelled documents can add or remove terms.
SEED_ABUSE_TERMS = frozenset(
    "asshole assholes bastard bastards bitch cretin cretins disgusting dumb idiot idiots imbecile imbeciles jerk "
    "loser losers moron morons pathetic scum stupid trash vermin worthless".split()
)
# Closed-class words in English, German, French and Spanish.
_CLOSED_CLASSES = {
    INTENSIFIER: "absolute complete fucking such total utter verdammter völliger espèce sale maldito pedazo",
    SPEAKER: "i we we're ich wir je nous yo",
    FUTURE: "going gonna shall will werden",
    INTENT: "i'll we'll werde allons vais vamos voy",
    VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle töten frapper tuer golpear matar",
    TARGET: "ya you you're your yours yourself yourselves dir du toi tu eres tú usted ustedes",
    OBJECT: "dich euch te vous",
    NEGATOR: "ain't aren't can't don't isn't never no nobody not wasn't won't wouldn't "
    "kein keine nicht nie jamais pas nadie nunca",
    SPEECH_VERB: "called claimed claims quoted reported said says shouted told wrote "
    "nannte sagte schrieb dit écrit dijo escribió llamó",
    QUOTE: '"',
    PAUSE: ",",
    CONTRAST: "but aber sondern mais pero sino",
}
CLOSED_CLASS_TAGS = {
    word: tag for tag, words in _CLOSED_CLASSES.items() for word in words.split()
}

# Typographic punctuation patterns and their ASCII replacements.
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’]": "'",
    "[–—]": ",",
    "[…。！？]": ".",
    "[¡¿\xa0]": " ",
}
_LETTERS = byte_class(rb"[0-9a-z\x80-\xFF]")
_CLAUSE_ENDS = byte_class(rb"[.!?;\n]")
_TOKEN = re.compile(r"([0-9a-z\x80-\U0010FFFF]+)('(?:t|ll|re)\b)?|[\",]")


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase the texts, normalize their punctuation and split them into alphanumeric words."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts, _LETTERS)


def expand_terms(distinct_words: pa.Array) -> list[pa.Array]:
    """Return the terms that each word matches: the word itself, then its stem of each length."""
    whole_words = distinct_words.cast(pa.string())
    prefixes = (
        pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS
    )
    return [
        whole_words,
        *(pc.binary_join_element_wise(prefix, "*", "") for prefix in prefixes),
    ]


def iter_tagged_clauses(
    words: Words, abuse_terms: frozenset[str]
) -> Iterator[tuple[int, str, list[int]]]:
    """Yield (text index, clause, tags) for each clause with an abusive or violent word. No other clause can match.

    A quotation may span several clauses of a line; a clause that starts inside one gets a leading QUOTE tag.
    """
    word_ids, vocabulary = words.numbered()
    triggers = pa.array([*abuse_terms, *_CLOSED_CLASSES[VIOLENCE].split()])
    is_trigger = np.any(
        [np.asarray(pc.is_in(terms, triggers)) for terms in expand_terms(vocabulary)],
        axis=0,
    )

    clause_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(words.data.translate(_CLAUSE_ENDS), bool)) + 1
    )
    clause_ids = np.unique(
        find_segment_ids(words.starts[is_trigger[word_ids]], clause_offsets)
    )
    starts = clause_offsets[clause_ids]
    ends = clause_offsets[clause_ids + 1] - 1
    text_indices = find_segment_ids(starts, words.byte_offsets)
    quotes_before_start, quotes_before_end = np.searchsorted(
        _find_paired_quotes(words.data), [starts, ends]
    )
    candidates = np.column_stack(
        [
            text_indices,
            starts,
            ends,
            quotes_before_start % 2,
            quotes_before_end - quotes_before_start,
        ]
    )
    for text_index, start, end, n_open, n_paired in candidates.tolist():
        clause = words.data[start:end].decode().strip()
        cleaned_clause = " ".join(clause.rsplit('"', clause.count('"') - n_paired))
        tags = [QUOTE] * n_open + [
            _tag_token(token, abuse_terms) for token in _TOKEN.finditer(cleaned_clause)
        ]
        yield text_index, clause.removeprefix('"' * n_open).lstrip(), tags


def _find_paired_quotes(data: bytes) -> np.ndarray:
    """Return the byte offsets of quotes paired within a line. An unmatched quote must not downweight what follows."""
    byte_values = np.frombuffer(data, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    quotes_before_line_end = np.searchsorted(
        quote_offsets, np.flatnonzero(byte_values == ord("\n"))
    )
    has_unmatched_quote = np.diff(quotes_before_line_end, prepend=0) % 2 == 1
    return np.delete(quote_offsets, quotes_before_line_end[has_unmatched_quote] - 1)


def _tag_token(token: re.Match, abuse_terms: frozenset[str]) -> int:
    if token[0] in CLOSED_CLASS_TAGS:
        return CLOSED_CLASS_TAGS[token[0]]
    return (
        WORD
        if abuse_terms.isdisjoint(
            [token[1], *(f"{token[1][:length]}*" for length in STEM_LENGTHS)]
        )
        else ABUSE
    )
