"""Tests for model registry reports, using small inputs with hand-computed expected values."""

import pytest

from gradewatch.operators import registry
from gradewatch.schema import MODEL_ARTIFACTS, MODEL_REGISTRY
from tests.helpers import create_df, collect_sorted_tuples

IMPORTANCES = {
    "m/a_v1": {"x": 0.9, "y": 0.1},
    "m/a_v3": {"y": 0.0},
    "m/a_v4": {"z": 0.2, "y": 0.4, "x": 0.4},
    "m/second_v4": {"unused": 1.0},
}


@pytest.fixture
def entries(spark):
    rows = [
        {
            "version": 4,
            "model_path": "m\\a_v4",
            "trained_at": "2025-03-01T10:20:30.5+00:00",
            "selected_model": "new",
        },
        {"model_path": "m/a_v1", "model_name": "old", "metrics": {"roc_auc": 0.7}},
        {
            "version": 4,
            "model_path": "m/second_v4",
            "n_training_records": 9,
            "metrics": {},
        },
        {"version": 2, "model_path": "m/gone_v2"},
        {"version": 3, "model_path": "m/a_v3"},
    ]
    return create_df(
        spark,
        MODEL_REGISTRY,
        [row | {"entry_no": entry_no} for entry_no, row in enumerate(rows, start=1)],
    )


@pytest.fixture
def artifacts(spark):
    rows = [
        {
            "model_path": path,
            "features": [
                {"feature": name, "importance": value}
                for name, value in importances.items()
            ],
        }
        for path, importances in IMPORTANCES.items()
    ]
    return create_df(spark, MODEL_ARTIFACTS, rows)


def test_model_history_fills_nulls_and_marks_all_max_version_entries_latest(entries):
    assert collect_sorted_tuples(registry.get_model_history(entries)) == [
        (1, 4, 4, "v4", "2025-03-01 10:20:30", 0, 0.0, "new", "Latest"),
        (2, 1, 0, "v0", "", 0, 0.7, "old", "Previous"),
        (3, 5, 4, "v4", "", 9, 0.0, "unknown", "Latest"),
        (4, 2, 2, "v2", "", 0, 0.0, "unknown", "Previous"),
        (5, 3, 3, "v3", "", 0, 0.0, "unknown", "Previous"),
    ]


def test_top_risk_factors_use_first_max_version_entry_and_break_ties_by_name(
    entries, artifacts
):
    assert collect_sorted_tuples(
        registry.get_top_risk_factors(entries, artifacts, top_n=2)
    ) == [("x", 0.4, 1), ("y", 0.4, 2)]
    assert registry.get_top_risk_factors(
        entries, artifacts.filter("model_path <> 'm/a_v4'")
    ).isEmpty()


def test_previous_rank_uses_preceding_version_with_artifact(entries, artifacts):
    importances_df = registry.get_importances_by_version(entries, artifacts)
    assert collect_sorted_tuples(
        importances_df,
        "model_version",
        "feature",
        "importance_rank",
        "previous_rank",
        "is_latest",
    ) == [
        (0, "x", 1, None, False),
        (0, "y", 2, None, False),
        (3, "y", 1, 2, False),
        (4, "x", 1, None, True),
        (4, "y", 2, 1, True),
        (4, "z", 3, None, True),
    ]
    without_latest_df = registry.get_importances_by_version(
        entries, artifacts.filter("model_path <> 'm/a_v4'")
    )
    assert collect_sorted_tuples(without_latest_df, "is_latest") == [(False,)] * 3
