"""Document scoring with an n-gram language model trained on the corpus itself.

All n-grams in the training documents are counted, without pruning. Smoothing uses deleted interpolation (Jelinek and
Mercer, 1980) down to add-one unigram probabilities. A context's interpolation weight depends on its count and is
fitted to maximize the leave-one-out likelihood of the training tokens. Each block of documents is then scored with
the part of the model's backoff automaton that is reachable from that block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.arrays import sum_segments
from gradewatch.llm.backoff_automaton import build_automaton, traverse
from gradewatch.llm.ngram_counts import (
    BLOCK_BYTES,
    TokenBlock,
    CountedCorpus,
    NGrams,
    count_ngrams,
)
from gradewatch.llm.staging import shuffle_cleanup, checkpoint_result, staging

# Candidate interpolation weights: the probability mass assigned to a context's own counts.
INTERPOLATION_WEIGHT_GRID = np.array(
    [0.0, 0.01, 0.025, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95]
)
# Contexts whose counts have the same bit length share an interpolation weight.
_N_SIZE_CLASSES = 64
# Tokens are binned by *lift*: their probability given a context, divided by that given the next shorter context.
_LIFTS_PER_OCTAVE = 64
_LIFTS = np.append(0, 2 ** np.arange(-12, 24, 1 / _LIFTS_PER_OCTAVE))
_FITS_SCHEMA = (
    "context_length long, size_class long, choice long, log_likelihood double"
)
_SCORES_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_by_language_model(
    docs: DataFrame, is_training: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows. Returns one row per input row:

    * ``doc_id`` and ``is_training`` (null is treated as false);
    * ``n_tokens``: the number of whitespace-delimited, ASCII-lowercased words, plus one end token;
    * ``n_known``: the number of those seen in training, and ``train_tokens``: the total training token count N;
    * ``base_score``: the sum of log10((count + 1) / (N + V + 1)), where V is the training vocabulary size;
    * ``score``: the model's log10 probability of the text, and the per-token ``perplexity``.

    A null or empty text has only the end token. Ids are passed through, so they may be null, and duplicate rows are
    counted separately. If there are no training rows, all scores are 0. ``block_bytes`` bounds per-task memory.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    with staging(docs.sparkSession, "language-model") as stage:
        corpus = count_ngrams(docs, is_training, order, stage, block_bytes)
        scores = checkpoint_result(
            score_blocks(corpus, fit_interpolation_weights(corpus))
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def size_class(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1]


def fit_interpolation_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit interpolation weights indexed by ``[context length - 1, size class]``; entries without data are 0."""
    denominator = _add_one_denominator(corpus)

    def evaluate_grid(
        _: TokenBlock, ngrams: list[NGrams], totals: list[np.ndarray]
    ) -> pa.Table:
        gains = np.array(list(_iter_leave_one_out_gains(ngrams, totals, denominator)))
        length, size, grid_idx = indices = np.nonzero(
            np.broadcast_to(gains.any(axis=2, keepdims=True), gains.shape)
        )
        return pa.table(
            {
                "context_length": length + 1,
                "size_class": size,
                "choice": grid_idx,
                "log_likelihood": gains[indices],
            }
        )

    weights = np.zeros((corpus.order - 1, _N_SIZE_CLASSES))
    if corpus.order > 1:
        grouped = corpus.map_blocks(evaluate_grid, _FITS_SCHEMA).groupBy(
            "context_length", "size_class", "choice"
        )
        summed = grouped.agg(F.round(F.sum("log_likelihood"), 6).alias("fit")).groupBy(
            "context_length", "size_class"
        )
        with shuffle_cleanup(corpus.blocks.sparkSession):
            best_fits = summed.agg(
                F.max_by("choice", F.struct("fit", -F.col("choice")))
            ).collect()
        for length, size, grid_idx in best_fits:
            weights[length - 1, size] = INTERPOLATION_WEIGHT_GRID[grid_idx]
    return weights


def score_blocks(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score every document in a counted corpus using the given interpolation weights."""
    n_training_tokens = corpus.n_training_tokens
    denominator = _add_one_denominator(corpus)

    def score_block(
        block: TokenBlock, ngrams: list[NGrams], totals: list[np.ndarray]
    ) -> pa.Table:
        unigram_probs = (totals[0] + 1) / denominator
        context_weights = [
            by_size[size_class(total)]
            for by_size, total in zip(weights, totals[:-1], strict=True)
        ]
        log_probs = traverse(
            build_automaton(ngrams, totals, unigram_probs, context_weights),
            block.tokens,
        )
        tokens, offsets = block.tokens[1:], block.offsets
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "is_training": block.is_training,
                "n_tokens": np.diff(offsets),
                "n_known": sum_segments((totals[0] > 0)[tokens], offsets),
                "train_tokens": np.full(len(block.doc_ids), n_training_tokens),
                "base_score": sum_segments(np.log10(unigram_probs)[tokens], offsets),
                "score": sum_segments(log_probs[1:], offsets),
            }
        )

    return corpus.map_blocks(score_block, _SCORES_SCHEMA)


def _add_one_denominator(corpus: CountedCorpus) -> int:
    return corpus.n_training_tokens + corpus.n_distinct_training_tokens + 1


def _iter_leave_one_out_gains(
    ngrams: list[NGrams], totals: list[np.ndarray], denominator: int
) -> Iterator[np.ndarray]:
    """For each context length, yield the log-likelihood gain over a zero weight, by size class and candidate weight.

    Each training token in the block is held out and predicted from the rest of the corpus. To fit all context
    lengths in a single pass, a longer context is evaluated against a fixed 50/50 interpolation of the lower orders.
    """
    lower_order_probs = totals[0] / max(denominator - 1, 1)
    for level, total, context_total in zip(
        ngrams[1:], totals[1:], totals[:-1], strict=True
    ):
        loo_context_counts = np.maximum(context_total - 1, 0)
        size_classes = size_class(loo_context_counts).take(level.context)
        # Singletons gain nothing from their context. Any other n-gram's context and suffix occur at least as often.
        repeated = np.flatnonzero((level.counts > 0) & (total > 1))
        loo_probs = (total[repeated] - 1) / loo_context_counts.take(
            level.context[repeated]
        )
        backoff_probs = lower_order_probs.take(level.suffix[repeated])

        lift_bins = np.zeros(len(total), np.int64)
        octaves = np.log2(loo_probs / backoff_probs / _LIFTS[1])
        lift_bins[repeated] = np.clip(
            np.rint(octaves * _LIFTS_PER_OCTAVE) + 1, 0, len(_LIFTS) - 1
        )
        histogram = np.bincount(
            size_classes * len(_LIFTS) + lift_bins,
            level.counts,
            _N_SIZE_CLASSES * len(_LIFTS),
        )
        gains = np.log1p(np.outer(_LIFTS - 1, INTERPOLATION_WEIGHT_GRID))
        yield np.einsum("sl,lt->st", histogram.reshape(_N_SIZE_CLASSES, -1), gains)

        lower_order_probs = np.zeros(len(total))
        lower_order_probs[repeated] = (loo_probs + backoff_probs) / 2
