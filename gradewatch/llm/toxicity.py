"""Document toxicity scoring based on clauses that match a weighted finite-state grammar.

The grammar (``abuse_grammar``) covers insults, threats, targets, negation and reported speech. Two corpus-specific
components are learned from labelled documents: the lexicon of abusive words, in any language, and how much
*evidence* (the sum of a document's clause weights) makes a document of a given length toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.abuse_grammar import TRANSDUCERS, score_clause, compose
from gradewatch.llm.abuse_lexicon import (
    CLOSED_CLASS_TAGS,
    SEED_ABUSE_TERMS,
    split_normalized_words,
    iter_tagged_clauses,
    expand_terms,
)
from gradewatch.llm.arrays import lengths_to_segment_ids, to_list_array
from gradewatch.llm.columns import iter_text_chunks, make_text_udf, with_struct_fields
from gradewatch.llm.examples import sample_labelled_examples
from gradewatch.llm.minmax_hashing import (
    SimilaritySettings,
    build_shingle_sets,
    compute_signatures,
)
from gradewatch.llm.staging import Stage, staging

THRESHOLD = 0.5
# Each additional unit of evidence scales the residual (unexplained fraction) of a toxic label by this factor.
_RESIDUAL_FACTOR = 0.25
_PRIOR_VARIANCE = 4.0
_CALIBRATION_STEPS = 900


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for learning the abuse lexicon."""

    max_training_rows: int = 20_000
    """Maximum number of labelled documents used for fitting. Larger inputs are sampled using ``seed``."""
    min_lift: float = 25.0
    """Ratio of toxic-document to clean-document frequency that a term must exceed."""
    min_support: int = 3
    """Minimum number of toxic documents that must contain a term."""
    max_candidates: int = 5_000
    """Maximum number of candidate terms, ranked by support. This bounds the size of the lexicon."""
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse lexicon and three logistic regression coefficients. The defaults work without training."""

    abuse: frozenset[str] = SEED_ABUSE_TERMS
    intercept: float = -3.0
    evidence_slope: float = 6.0
    """Coefficient of log(1 + evidence)."""
    density_slope: float = 0.0
    """Coefficient of log(1 + evidence per 100 words). Separates abuse from occasional ambiguous words in long texts."""


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents. ``labels`` has ``doc_id`` and ``label``, where 1 means toxic.

    Null labels are ignored. Duplicate ids, identical texts and most near-duplicates count once. If there are no
    labels, the default model is returned.
    """
    with staging(docs.sparkSession, "toxicity") as stage:
        sample_df = sample_labelled_examples(
            docs, labels, settings.max_training_rows, settings.seed
        )
        examples_df = stage(_approx_deduplicate(sample_df))
        lexicon = _learn_abuse_lexicon(examples_df, settings, stage)
        feature_bins = (F.round(feature, 1) for feature in _evidence_features())
        bin_counts = sorted(
            _with_evidence(examples_df, lexicon)
            .groupBy(*feature_bins, "label")
            .count()
            .collect()
        )
    return ToxicityModel(
        lexicon, *_calibrate(np.array(bin_counts, float).reshape(-1, 4))
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Add toxicity columns computed over each document's full text.

    The columns are ``n_words``, ``evidence``, ``n_clauses`` (number of matching clauses), ``worst_clause`` (highest
    weight, first on ties), ``score`` (probability of toxicity) and ``predicted`` (1 if the score is at least 0.5).

    A clause ends at a full stop, question or exclamation mark, semicolon or line break. Rows are scored
    independently, without a shuffle. Null or empty text gets zero evidence, a null clause and the minimum score.
    """
    log_evidence, log_density = _evidence_features()
    score = 1 / (
        1
        + F.exp(
            -(
                model.intercept
                + model.evidence_slope * log_evidence
                + model.density_slope * log_density
            )
        )
    )
    scored_df = _with_evidence(docs, model.abuse).withColumn("score", score)
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _evidence_features() -> tuple[Column, Column]:
    return F.log1p("evidence"), F.log1p(
        100 * F.col("evidence") / F.greatest("n_words", F.lit(1))
    )


def _with_evidence(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    grammar = compose(TRANSDUCERS)

    def compute_evidence(texts: pa.Array) -> list:
        words, (evidence, max_weights) = split_normalized_words(texts), np.zeros(
            (2, len(texts))
        )
        n_clauses = np.zeros(len(texts), np.int64)
        worst_clauses = [None] * len(texts)
        for row, clause, tags in iter_tagged_clauses(words, lexicon):
            weight = score_clause(grammar, tags)
            evidence[row] += weight
            n_clauses[row] += weight > 0
            if weight > max_weights[row]:
                max_weights[row], worst_clauses[row] = weight, clause
        return [words.counts, evidence, n_clauses, worst_clauses]

    schema = "n_words long, evidence double, n_clauses long, worst_clause string"
    return with_struct_fields(docs, make_text_udf(compute_evidence, schema)("text"))


def _approx_deduplicate(examples_df: DataFrame) -> DataFrame:
    """Deduplicate examples by label and by min and max shingle hash, which near-duplicates usually share.

    Otherwise, duplicates of a toxic text would make its rare words look abusive.
    """

    def compute_dedup_keys(texts: pa.Array) -> list[np.ndarray]:
        shingle_sets = build_shingle_sets(texts, SimilaritySettings.shingle_words)
        keys = np.zeros(len(texts), np.int64)
        min_hashes, max_hashes = compute_signatures(
            shingle_sets, n_permutations=1, seed=0
        ).astype(np.int64)
        keys[shingle_sets.sizes > 0] = min_hashes << 32 | max_hashes
        return [keys]

    keyed_df = with_struct_fields(
        examples_df, make_text_udf(compute_dedup_keys, "extremes long")("text")
    )
    return (
        keyed_df.groupBy("extremes", "label")
        .agg(F.min_by("text", "doc_id").alias("text"))
        .drop("extremes")
    )


def _learn_abuse_lexicon(
    examples_df: DataFrame, settings: ToxicitySettings, stage: Stage
) -> frozenset[str]:
    """Return the seed terms not contradicted by the labels, plus the terms that best cover the toxic documents."""
    term = F.col("term")
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    counts_df = stage(
        _count_terms(examples_df).filter(n_toxic + n_clean >= settings.min_support)
    )
    seed_terms = SEED_ABUSE_TERMS - {
        row.term
        for row in counts_df.filter(
            term.isin(*SEED_ABUSE_TERMS) & (n_clean > n_toxic)
        ).collect()
    }

    label_counts = dict(examples_df.groupBy("label").count().collect())
    has_high_lift = n_toxic * label_counts.get(
        0, 0
    ) > settings.min_lift * n_clean * label_counts.get(1, 0)
    is_new_term = ~term.isin(*CLOSED_CLASS_TAGS, *SEED_ABUSE_TERMS)
    eligible_df = counts_df.filter(
        has_high_lift & is_new_term & (F.col("support") >= settings.min_support)
    )
    candidates = (
        eligible_df.orderBy(F.desc("support"), n_clean, term)
        .limit(settings.max_candidates)
        .toArrow()
    )
    candidate_terms = candidates["term"].combine_chunks()

    def find_candidates(texts: pa.Array) -> list[pa.Array]:
        row_ids, term_ids, _, vocabulary = _extract_terms_by_text(texts)
        candidate_ids = (
            pc.index_in(vocabulary, candidate_terms).fill_null(-1).to_numpy()[term_ids]
        )
        return [
            to_list_array(
                candidate_ids[candidate_ids >= 0],
                np.searchsorted(row_ids[candidate_ids >= 0], np.arange(len(texts) + 1)),
            )
        ]

    toxic_df = _with_evidence(examples_df.filter(F.col("label") == 1), seed_terms)
    doc_terms_df = with_struct_fields(
        toxic_df, make_text_udf(find_candidates, "terms array<int>")("text")
    ).select("terms", "evidence")
    return seed_terms.union(
        _select_covering_terms(doc_terms_df.toArrow(), candidates, settings.min_support)
    )


def _extract_terms_by_text(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return a sparse document-term matrix as row ids, term ids, distinct word counts per pair, and the vocabulary."""
    words = split_normalized_words(texts)
    word_ids, distinct_words = words.numbered()
    # Seed words are already known, so exclude their stems to keep other words with the same stem from looking abusive.
    is_seed = pc.is_in(distinct_words.cast(pa.string()), pa.array(SEED_ABUSE_TERMS))
    full_words, *stems = expand_terms(distinct_words)
    terms = pa.concat_arrays(
        [full_words, *(pc.if_else(is_seed, "", stem) for stem in stems)]
    ).dictionary_encode()
    row_word_pairs = np.unique_counts(
        lengths_to_segment_ids(words.counts) << 32 | word_ids
    ).values
    term_ids = terms.indices.to_numpy().reshape(1 + len(stems), -1)[
        :, row_word_pairs & 0xFFFFFFFF
    ]
    row_term_pairs, n_words = np.unique_counts(row_word_pairs >> 32 << 32 | term_ids)
    return row_term_pairs >> 32, row_term_pairs & 0xFFFFFFFF, n_words, terms.dictionary


def _count_terms(examples_df: DataFrame) -> DataFrame:
    """Return each ``term``'s toxic and clean occurrence counts and its ``support``. A word counts once per example."""
    count_columns = ("n_toxic", "n_clean", "support")

    def compute_partial_counts(batches):
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                row_ids, term_ids, n_words, vocabulary = _extract_terms_by_text(
                    batch["text"][chunk]
                )
                is_toxic = batch["label"][chunk].to_numpy()[row_ids] == 1
                column_weights = (n_words * is_toxic, n_words * ~is_toxic, is_toxic)
                sums = (
                    np.bincount(term_ids, weights, len(vocabulary)).astype(np.int64)
                    for weights in column_weights
                )
                yield pa.record_batch([vocabulary, *sums], ["term", *count_columns])

    partial_counts_df = examples_df.mapInArrow(
        compute_partial_counts, "term string, n_toxic long, n_clean long, support long"
    )
    return (
        partial_counts_df.filter(F.col("term") != "")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def _select_covering_terms(
    documents: pa.Table, candidates: pa.Table, min_support: int
) -> Iterator[str]:
    """Greedily select the terms whose toxic documents have the largest total residual given the evidence so far.

    A benign word that happens to occur only in toxic documents, such as near-duplicates, is skipped because the
    abusive words it co-occurs with cover those documents and more. Terms with lower marginal gain need more support.
    """
    term_lists = documents["terms"].combine_chunks()
    evidence = documents["evidence"].to_numpy().copy()
    row_ids = lengths_to_segment_ids(term_lists.value_lengths().to_numpy())
    term_ids = term_lists.flatten().to_numpy()
    support = candidates["support"].to_numpy()
    terms = candidates["term"].to_pylist()
    prefixes = [term.removesuffix("*") for term in terms]
    while True:
        gains = np.bincount(
            term_ids, (_RESIDUAL_FACTOR**evidence)[row_ids], len(support)
        ).round(9)
        gains[gains * support < min_support**2] = 0
        if not gains.any():
            return
        best_id = gains.argmax()
        yield terms[best_id]
        covered_rows = row_ids[term_ids == best_id]
        evidence[covered_rows] += 1
        # In the covered documents, a longer or shorter form of the term would double-count the same word.
        overlaps = np.array(
            [
                prefix.startswith(prefixes[best_id])
                or prefixes[best_id].startswith(prefix)
                for prefix in prefixes
            ]
        )
        keep_mask = ~(overlaps[term_ids] & np.isin(row_ids, covered_rows))
        row_ids = row_ids[keep_mask]
        term_ids = term_ids[keep_mask]


def _calibrate(bin_counts: np.ndarray) -> list[float]:
    """Fit a logistic regression with a Gaussian prior centred on the default model.

    Each row of ``bin_counts`` holds two feature values, a label and a count.
    """
    *features, labels, counts = bin_counts.T
    inputs = np.array([np.ones_like(labels), *features])
    prior = np.array(
        [
            ToxicityModel.intercept,
            ToxicityModel.evidence_slope,
            ToxicityModel.density_slope,
        ]
    )
    coefficients = prior.copy()
    # Coordinate descent with clipped Newton steps. Slopes stay non-negative so more evidence never lowers a score.
    for step in range(_CALIBRATION_STEPS):
        i = step % len(coefficients)
        probability = np.exp(-np.logaddexp(0, -coefficients @ inputs))
        gradient = (
            inputs[i] @ (counts * (probability - labels))
            + (coefficients[i] - prior[i]) / _PRIOR_VARIANCE
        )
        curvature = (
            inputs[i] ** 2 @ (counts * probability * (1 - probability))
            + 1 / _PRIOR_VARIANCE
        )
        coefficients[i] -= np.clip(gradient / curvature, -1, 1)
        coefficients[1:] = np.maximum(coefficients[1:], 0)
    return coefficients.tolist()
