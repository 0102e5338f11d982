import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gradewatch.llm.examples import sample_labelled_examples
from gradewatch.llm.quality import (
    QualitySettings,
    hash_features,
    fit_quality,
    apply_ftrl_updates,
    keep_good_documents,
    with_quality,
)
from gradewatch.llm.words import split_words
from tests.helpers import create_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    to_string_array,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
THREE_LEARNER_SETTINGS = QualitySettings(rows_per_learner=70)


def example(number):
    """Return a synthetic (text, label) pair: clean prose (1) or prose corrupted in one of four ways (0)."""
    words = generate_text(number, 20 + number % 90).split()
    corrupted_texts = [
        " | ".join(words),
        " ".join(word for word in words[:12] for _ in range(6)),
        "!! ".join(words).upper(),
        " ".join(f"buy now {word}" for word in words),
    ]
    return (
        (corrupted_texts[number // 3 % 4], 0)
        if number % 3 == 0
        else (" ".join(words) + ".", 1)
    )


TEXTS, TRUTH = zip(*map(example, range(300)), strict=True)


def build_sparse_vector(text, settings):
    feature_indices = hash_features(split_words(to_string_array([text])), settings)
    return {
        index: n / feature_indices.shape[1]
        for index, n in Counter(feature_indices.ravel()).items()
    } | {1 << settings.feature_bits: 1.0}


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        create_documents_df(spark, TEXTS),
        create_df(spark, LABELS_SCHEMA, enumerate(TRUTH[:200])),
        THREE_LEARNER_SETTINGS,
    )


def test_classifies_unlabelled_documents_correctly(spark, model):
    assert collect_sorted_tuples(
        with_quality(create_documents_df(spark, TEXTS), model), "doc_id", "predicted"
    ) == list(enumerate(TRUTH))


def test_ftrl_updates_match_published_algorithm():
    settings = QualitySettings(feature_bits=8, l1=0.05)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(index):
        denominator = (
            settings.beta + math.sqrt(n[index])
        ) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z[index]) <= settings.l1
            else -(z[index] - math.copysign(settings.l1, z[index])) / denominator
        )

    for text, label in zip(TEXTS[:30], TRUTH, strict=False):
        vector = build_sparse_vector(text, settings)
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(index) * value for index, value in vector.items()
                    )
                )
            )
            - label
        )
        for index, value in vector.items():
            sigma = (
                math.sqrt(n[index] + (error * value) ** 2) - math.sqrt(n[index])
            ) / settings.alpha
            z[index], n[index] = (
                z[index] + error * value - sigma * compute_weight(index),
                n[index] + (error * value) ** 2,
            )
    state = np.zeros((2, 257))
    apply_ftrl_updates(state, to_string_array(TEXTS[:30]), TRUTH[:30], settings)
    assert state == pytest.approx(
        np.array(
            [[accumulator[index] for index in range(257)] for accumulator in (z, n)]
        )
    )


def test_score_is_sigmoid_of_sparse_dot_product_over_full_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, *TEXTS[:5], TEXTS[1] + " " + (TEXTS[0] + " | ") * 30_000]
    scored = with_quality(create_documents_df(spark, texts), model)
    margins = [
        sum(
            model.weights[index] * value
            for index, value in build_sparse_vector(text, model.settings).items()
        )
        for text in texts
    ]
    scores = [score for _, score in collect_sorted_tuples(scored, "doc_id", "score")]
    assert scores == pytest.approx(1 / (1 + np.exp(-np.array(margins))))
    assert margins[-1] < 0
    assert "Exchange" not in get_physical_plan(scored)


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(spark, model):
    docs = create_documents_df(
        spark,
        [*reversed(list(enumerate(TEXTS))), (5, TEXTS[5]), (None, "no id")],
        n_partitions=7,
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(TRUTH[:200]), (5, TRUTH[5]), (250, None), (None, 1), (251, 7)],
    )
    assert fit_quality(
        with_conflicting_columns(docs), labels, THREE_LEARNER_SETTINGS
    ).weights == pytest.approx(model.weights)


def test_filter_returns_high_quality_rows_unchanged(spark, model):
    docs = create_documents_df(
        spark, [(None, TEXTS[1]), (1, TEXTS[1]), (1, TEXTS[1]), (3, TEXTS[3])]
    )
    docs = with_conflicting_columns(docs.selectExpr("*", "'mine' AS score"))
    filtered = keep_good_documents(docs, model)
    assert filtered.columns == docs.columns
    assert collect_sorted_tuples(filtered, "doc_id", "score") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert_conflicting_columns_preserved(with_quality(docs, model).collect())


def test_sample_respects_size_limit(spark):
    assert (
        sample_labelled_examples(
            create_documents_df(spark, TEXTS),
            create_df(spark, LABELS_SCHEMA, enumerate(TRUTH)),
            40,
            seed=1,
        ).count()
        == 40
    )


def test_untrained_model_scores_one_half_and_predicts_positive(spark):
    untrained_model = fit_quality(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_sorted_tuples(
            with_quality(create_documents_df(spark, ["a", None]), untrained_model),
            "score",
            "predicted",
        )
        == [(0.5, 1)] * 2
    )
    assert with_quality(create_documents_df(spark, []), untrained_model).collect() == []
