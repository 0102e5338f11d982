"""Tests that model evaluation metrics match their definitions."""

import numpy as np
import pandas as pd
import pytest

from gradewatch.operators.evaluation import estimate_roc_auc, evaluate, flag_best_models
from gradewatch.plans import evaluation
from gradewatch.schema import LABEL
from tests.helpers import (
    force_large_table_plans,
    create_df,
    compute_pairwise_auc,
    collect_sorted_tuples,
)

SCORES_SCHEMA = f"{LABEL} int, score double"


@pytest.fixture(scope="module")
def hard_scores():
    """Return scores unsuited to equal-width binning: tightly clustered, mostly tied or spanning orders of magnitude."""
    rng = np.random.default_rng(5)
    labels = (rng.random(9_000) < 0.2).astype("int32")
    signal = labels + rng.normal(size=labels.size)
    distributions = {
        "crowded": 0.5 + signal * 1e-12,
        "tied": signal.round(),
        "tiny": np.exp(40 * signal - 300),
    }
    return pd.concat(
        pd.DataFrame({"shape": name, LABEL: labels, "score": scores})
        for name, scores in distributions.items()
    )


def compute_reference_aucs(scores_pdf):
    return {
        shape: compute_pairwise_auc(group[LABEL], group["score"])
        for shape, group in scores_pdf.groupby("shape")
    }


def test_roc_auc_counts_ties_as_half(spark):
    scores_df = create_df(
        spark, SCORES_SCHEMA, [(0, 0.3), (1, 0.3), (1, 0.6), (0, 0.6), (1, 0.9)]
    )
    assert evaluate(scores_df, []).first().roc_auc == pytest.approx(4 / 6)


def test_metrics_are_zero_without_positive_labels_or_predictions(spark):
    result = evaluate(
        create_df(spark, SCORES_SCHEMA, [(0, 0.1), (0, 0.2), (0, 0.5)]), []
    ).first()
    assert result.confusion_matrix == [[3, 0], [0, 0]]
    assert (result.roc_auc, result.precision, result.recall, result.f1) == (
        0.0,
        0.0,
        0.0,
        0.0,
    )


def test_roc_auc_is_exact_across_range_buckets(spark, hard_scores):
    with force_large_table_plans(spark):
        result = collect_sorted_tuples(
            evaluate(spark.createDataFrame(hard_scores), ["shape"]), "shape", "roc_auc"
        )
    assert dict(result) == pytest.approx(compute_reference_aucs(hard_scores), abs=1e-12)


def test_approx_roc_auc_is_within_tolerance_for_extreme_distributions(
    spark, hard_scores
):
    result = collect_sorted_tuples(
        estimate_roc_auc(spark.createDataFrame(hard_scores), ["shape"]),
        "shape",
        "approx_auc",
    )
    assert dict(result) == pytest.approx(compute_reference_aucs(hard_scores), abs=0.002)


def test_approx_roc_auc_is_within_tolerance_for_a_million_distinct_scores(spark):
    scores_df = spark.range(1_000_000).selectExpr(
        f"int(id % 9 = 0) AS {LABEL}", "int(id % 9 = 0) + randn(1) AS score"
    )
    exact_auc = evaluate(scores_df, []).first().roc_auc
    assert estimate_roc_auc(scores_df, []).first().approx_auc == pytest.approx(
        exact_auc, abs=0.002
    )


def test_approx_roc_auc_has_exact_counts_and_is_zero_for_single_class(
    spark, awkward_dir
):
    exact_rows = collect_sorted_tuples(evaluation.roc_auc(spark, awkward_dir))
    approx_rows = collect_sorted_tuples(evaluation.approx_roc_auc(spark, awkward_dir))
    assert approx_rows == [
        (*row[:-1], pytest.approx(row[-1], abs=0.002 if row[-1] else 0))
        for row in exact_rows
    ]


def test_model_selection_prefers_simpler_model_on_tie(spark):
    candidates_df = create_df(
        spark,
        "model_name string, roc_auc double",
        [
            ("gradient_boosting", 0.9 + 1e-15),
            ("random_forest", 0.9),
            ("logistic_regression", 0.8),
        ],
    )
    assert collect_sorted_tuples(
        flag_best_models(candidates_df, []).where("selected"), "model_name"
    ) == [("random_forest",)]
