"""Linear-time token counts for greedy longest-match WordPiece tokenization (LinMaxMatch; Song et al., 2021).

The vocabulary is a trie over UTF-8 bytes. On a mismatch, a failure link gives the node where matching resumes and
the number of pieces completed, so each byte is read once and pieces are never materialized. Word-initial pieces
are stored with a leading space, and every word is prefixed with a space before matching.
"""

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradewatch.llm.arrays import sum_segments
from gradewatch.llm.columns import make_text_udf, with_struct_fields
from gradewatch.llm.words import split_words
from gradewatch.session import SizeLimitExceededError

# The automaton is broadcast, and has at most one node per byte of vocabulary.
MAX_VOCABULARY_BYTES = 4 << 20
_ROOT, _NOWHERE = 0, -1


class PieceAutomaton(NamedTuple):
    """A trie of word pieces with failure links."""

    edges: dict[int, int]
    """Child nodes, keyed by ``node << 8 | byte``."""
    failure: list[int]
    n_popped: list[int]
    """Number of pieces completed by following each node's failure link."""


def read_wordpiece_list(path: str) -> list[bytes]:
    """Read a WordPiece vocabulary with one piece per line and continuation pieces prefixed with ``##``."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]


def read_rank_file(path: str) -> list[bytes]:
    """Read the pieces of a byte-level vocabulary with one Base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


def with_token_counts(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add ``n_words`` (whitespace-delimited), ``n_tokens`` and ``n_unknown_words`` without a shuffle.

    A word that greedy matching cannot tokenize is unknown and counts as one token. Word length is unlimited. All
    counts are 0 for null or empty text, and each row is processed independently.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        tuple(build_piece_automaton(pieces))
    )

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        automaton = PieceAutomaton(*broadcast_automaton.value)
        words = split_words(texts)
        word_ids, distinct_words = words.numbered()
        n_pieces = np.array(
            [count_pieces(automaton, word) for word in distinct_words.to_pylist()],
            np.int64,
        )[word_ids]
        return [
            words.counts,
            sum_segments(np.maximum(n_pieces, 1), words.offsets),
            sum_segments(n_pieces == 0, words.offsets),
        ]

    return with_struct_fields(
        docs,
        make_text_udf(
            count_tokens, "n_words long, n_tokens long, n_unknown_words long", 8 << 20
        )("text"),
    )


def build_piece_automaton(pieces: Iterable[bytes]) -> PieceAutomaton:
    """Build the trie, then compute its failure links in breadth-first order."""
    pieces = sorted(set(filter(None, pieces)))
    if sum(map(len, pieces)) > MAX_VOCABULARY_BYTES:
        raise SizeLimitExceededError(
            f"the vocabulary has more than {MAX_VOCABULARY_BYTES} bytes"
        )
    children: list[dict[int, int]] = [{}]
    terminal_nodes = set()
    for piece in pieces:
        node = _ROOT
        for byte in piece:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)

    failure = [_NOWHERE] * len(children)
    n_popped = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], n_popped[node] = _ROOT, 1
                continue
            fallback = failure[parent]
            pop_count = n_popped[parent]
            while fallback != _NOWHERE and byte not in children[fallback]:
                fallback, pop_count = failure[fallback], pop_count + n_popped[fallback]
            if fallback != _NOWHERE:
                failure[node], n_popped[node] = children[fallback][byte], pop_count
    edges = {
        parent << 8 | byte: node
        for parent, transitions in enumerate(children)
        for byte, node in transitions.items()
    }
    return PieceAutomaton(edges, failure, n_popped)


def count_pieces(automaton: PieceAutomaton, word: bytes) -> int:
    """Return the number of pieces in a word under greedy longest matching, or 0 if it cannot be tokenized."""
    edges, failure, n_popped = automaton
    node, n_pieces = _ROOT, 0
    for byte in b" " + word:
        while (child := edges.get(node << 8 | byte)) is None:
            node, n_pieces = failure[node], n_pieces + n_popped[node]
            if node == _NOWHERE:
                return 0
        node = child
    while node not in (_ROOT, _NOWHERE):
        node, n_pieces = failure[node], n_pieces + n_popped[node]
    return n_pieces if node == _ROOT else 0
