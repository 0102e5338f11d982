"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

A state is a context seen in training. It has an arc for each token seen after that context, and a failure arc to
the state of the context without its oldest token. The root, the empty context, has an arc for every token.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from gradewatch.llm.ngram_counts import END, NGrams

ROOT = 0
# The token stream is split into chunks of this size, and traversal is vectorized across chunks.
_CHUNK_TOKENS = 128


class BackoffAutomaton(NamedTuple):
    """The subset of the corpus automaton reachable from one block. Weights are base-10 logarithms."""

    order: int
    arcs: pd.Index
    """Arc lookup index, keyed by ``_arc_key``."""
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray


def build_automaton(
    ngrams_by_order: list[NGrams],
    counts_by_order: list[np.ndarray],
    root_probability: np.ndarray,
    lambdas: list[np.ndarray],
) -> BackoffAutomaton:
    """Build the states and arcs from interpolated n-gram estimates.

    ``lambdas[n - 1]`` holds the interpolation weight of each n-gram as a context: the probability mass assigned by
    its own counts. The rest backs off to the shorter context. A regular arc includes both terms and a failure arc
    only the backoff mass, so the outgoing probabilities of every state sum to 1.
    """
    order = len(ngrams_by_order)
    keys, targets, weights = [], [], []
    failure_targets = [np.array([ROOT], np.int32)]
    failure_weights = [np.zeros(1)]
    # For each n-gram of the previous order: its target state and the probability of its last token.
    target_states = np.array([ROOT], np.int32)
    probability = root_probability
    for level, (ngrams, counts) in enumerate(
        zip(ngrams_by_order, counts_by_order, strict=True)
    ):
        if level > 0:
            mass_per_count = lambdas[level - 1] / np.maximum(
                counts_by_order[level - 1], 1
            )
            probability = probability.take(ngrams.suffix) * (
                1 - lambdas[level - 1]
            ).take(ngrams.context)
            probability += counts * mass_per_count.take(ngrams.context)
        source_states = target_states.take(ngrams.context)
        target_states = target_states.take(ngrams.suffix)
        if level < order - 1:
            # END leads to the start state regardless of context.
            context_indices = np.flatnonzero(
                (counts > 0) & ((ngrams.last_token != END) | (level == 0))
            )
            first_state = sum(map(len, failure_targets))
            failure_targets.append(target_states[context_indices])
            failure_weights.append(np.log10(1 - lambdas[level][context_indices]))
            target_states[context_indices] = first_state + np.arange(
                len(context_indices)
            )
        arcs = np.flatnonzero((counts > 0) | (level == 0))
        keys.append(_arc_key(source_states[arcs], ngrams.last_token[arcs]))
        targets.append(target_states[arcs])
        weights.append(np.log10(probability[arcs]))
    tables = map(np.concatenate, (targets, weights, failure_targets, failure_weights))
    return BackoffAutomaton(order, pd.Index(np.concatenate(keys)), *tables)


def traverse(automaton: BackoffAutomaton, tokens: np.ndarray) -> np.ndarray:
    """Run the automaton over a token stream and return the path weight for each token.

    A state depends only on the last ``order - 1`` tokens. Each chunk therefore starts at the root with that much
    overlap, and is in the correct state when it reaches its own first token.
    """
    overlap = automaton.order - 1
    padded = np.pad(
        tokens, (overlap, -len(tokens) % _CHUNK_TOKENS), constant_values=END
    )
    chunks = np.lib.stride_tricks.sliding_window_view(padded, overlap + _CHUNK_TOKENS)[
        ::_CHUNK_TOKENS
    ]
    states = np.full(len(chunks), ROOT, np.int32)
    weights = np.array(
        [
            _advance(automaton, states, next_tokens)
            for next_tokens in np.ascontiguousarray(chunks.T)
        ]
    )
    return weights[overlap:].T.ravel()[: len(tokens)]


def _advance(
    automaton: BackoffAutomaton, states: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Advance each state in place, following failure arcs until its token matches, and return the path weights."""
    weights = np.zeros(len(states))
    pending = np.arange(len(states))
    while pending.size:
        arcs = automaton.arcs.get_indexer(_arc_key(states[pending], tokens[pending]))
        matched = pending[arcs >= 0]
        pending = pending[arcs < 0]
        arcs = arcs[arcs >= 0]
        weights[matched] += automaton.arc_weight[arcs]
        states[matched] = automaton.arc_target[arcs]
        weights[pending] += automaton.failure_weight[states[pending]]
        states[pending] = automaton.failure_target[states[pending]]
    return weights


def _arc_key(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    # The odd multiplier, larger than any token id, distributes the keys across the index's hash table.
    return states.astype(np.int64) * 0x9E3779B1 + tokens
