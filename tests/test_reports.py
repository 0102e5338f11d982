"""Tests for reports on marks, records and holdout scores, using small inputs with hand-computed expected values."""

import pytest

from gradewatch.jobs.standings import publish_standings
from gradewatch.operators import evaluation, labels, marks, preparation, progression
from gradewatch.operators.views import with_semester_attribute
from gradewatch.schema import COURSE_MARKS, LABEL
from gradewatch.sources.publication import Publication
from tests.helpers import NAN, create_df, create_records_df, collect_sorted_tuples

SCORES_SCHEMA = f"model string, {LABEL} int, score double"


def test_validation_accepts_boundary_values_and_counts_invalid_values(spark):
    cases = [("CS", 35.0), ("cs", 100.0), ("", 34.99), (" CS", NAN), (None, None)]
    rows = [
        {"run_id": "r", "department": department, "attendance_rate": rate}
        for department, rate in cases
    ]
    report = {
        column: counts
        for _, column, *counts in marks.build_validation_report(
            create_df(spark, COURSE_MARKS, rows)
        ).collect()
    }
    assert len(report) == 18
    assert (report["department"], report["attendance_rate"], report["year"]) == (
        [5, 1, 3],
        [5, 2, 1],
        [5, 5, 0],
    )


def test_risk_reasons_at_threshold_boundaries(spark):
    rows = [
        ("on the limits", 6, "C+", 65.0),
        ("no attendance", 10, "A+", None),
        ("absent", 6, "C+", 64.99),
        *[("failing", 2, "E", 90.0)] * 2,
        (None, 0, "NC", 0.0),
    ]
    graded_df = create_records_df(
        spark,
        "student_id grade_point grade_category attendance_rate",
        rows,
        credit_value=3,
    )
    assert collect_sorted_tuples(
        labels.count_risk_reasons(labels.compute_semester_results(graded_df))
    ) == [
        ("r", False, False, False, 2, 50.0),
        ("r", False, True, False, 1, 25.0),
        ("r", True, False, True, 1, 25.0),
    ]


def test_gpa_carries_forward_across_missing_semesters_but_not_across_runs(spark):
    rows = [
        ("r", 1, 3.5),
        ("r", 3, 4.0625),
        ("r", 4, None),
        ("r", 5, 8.0),
        ("other", 2, 9.0),
    ]
    result_df = progression.carry_forward_gpa(
        create_records_df(spark, "run_id semester cgpa_this_semester", rows)
    )
    assert collect_sorted_tuples(
        result_df, "semester", "carried_gpa", "cgpa_change"
    ) == [
        (1, None, None),
        (2, None, None),
        (3, 4.0, 0.062),
        (4, 4.0625, None),
        (5, None, None),
    ]


def create_histories_df(spark, **history_by_student):
    """Build records from history strings with one character per semester: the label, "?" for null or "-" for no row."""
    rows = [
        (student_id, semester, None if label == "?" else int(label), float(semester))
        for student_id, history in history_by_student.items()
        for semester, label in enumerate(history, start=1)
        if label != "-"
    ]
    return create_records_df(
        spark, f"student_id semester {LABEL} cgpa_this_semester", rows * 2
    )


def test_risk_transitions_require_consecutive_labelled_semesters(spark):
    records_df = create_histories_df(
        spark, a="011", b="00", c="00", d="00", gap="0-1", unlabelled="0?1"
    )
    assert collect_sorted_tuples(progression.count_risk_transitions(records_df)) == [
        (1, 0, 0, 3, 75.0),
        (1, 0, 1, 1, 25.0),
        (2, 1, 1, 1, 100.0),
    ]


def test_risk_streak_resets_on_missing_semester_or_zero_or_null_label(spark, tmp_path):
    output = Publication(spark, f"{tmp_path}/standings")
    publish_standings(create_histories_df(spark, withdrawn="1"), output)
    records_df = create_histories_df(
        spark, long="0111", gap="1-11", unlabelled="1?1", recovered="110", **{"": "0"}
    )
    assert collect_sorted_tuples(
        publish_standings(records_df, output).drop("run_id")
    ) == [
        ("", 1, 0, 1, 1.0, None, 0),
        ("gap", 3, 3, 4, 4.0, 1, 2),
        ("long", 4, 3, 4, 4.0, 2, 3),
        ("recovered", 3, 2, 3, 3.0, 1, 0),
        ("unlabelled", 3, 2, 3, 3.0, 1, 1),
    ]


def test_imputation_breaks_ties_by_code_point_and_preserves_existing_values(spark):
    rows = [("b", 1.0), ("b", 2.0), ("Z", 4.0), ("Z", 9.0), ("", NAN), (None, None)]
    records_df = preparation.prepare_training_records(
        create_records_df(spark, "department midterm_score", rows)
    )
    assert collect_sorted_tuples(
        preparation.compute_categorical_fills(
            records_df, ["department", "grade_category"]
        )
    ) == [
        ("department", "Z", 2, 3, 1),
        ("grade_category", None, 0, 0, 6),
    ]
    imputed_rows = collect_sorted_tuples(
        preparation.impute(records_df),
        "record_id",
        "department",
        "midterm_score",
        "year",
        "n_filled",
    )
    assert imputed_rows[3:] == [
        (3, "Z", 9.0, None, 0),
        (4, "", 3.0, None, 1),
        (5, "Z", 3.0, None, 2),
    ]


def test_tied_scores_produce_single_roc_curve_point(spark):
    scores_df = create_df(
        spark,
        SCORES_SCHEMA,
        [
            ("m", 1, 0.9),
            ("m", 1, 0.5),
            ("m", 0, 0.5),
            ("m", 0, 0.1),
            ("one class", 0, 0.3),
        ],
    )
    assert collect_sorted_tuples(
        evaluation.compute_roc_curve(scores_df, ["model"])
    ) == [
        ("m", 0.1, 2, 2, 1.0, 1.0),
        ("m", 0.5, 2, 1, 1.0, 0.5),
        ("m", 0.9, 1, 0, 0.5, 0.0),
        ("one class", 0.3, 0, 1, 0.0, 1.0),
    ]


def test_threshold_sweep_flags_scores_equal_to_threshold(spark):
    scores_df = create_df(
        spark, SCORES_SCHEMA, [("m", 1, 0.15), ("m", 0, 0.6), ("m", 1, 0.049)]
    )
    sweep = {
        percent: metrics
        for _, percent, *metrics in evaluation.sweep_thresholds(
            scores_df, ["model"]
        ).collect()
    }
    assert len(sweep) == 19
    assert sweep[5] == sweep[15] == [2, 1, 1, 1, 0.5, 0.5, 0.5]
    assert sweep[20] == sweep[60] == [1, 0, 1, 2, 0.0, 0.0, 0.0]
    assert sweep[65] == [0, 0, 0, 2, 0.0, 0.0, 0.0]


def test_groups_scores_by_first_non_null_income_bracket_or_unknown(spark):
    bracket_column = "family_income_bracket"
    records_df = create_records_df(
        spark,
        f"student_id {bracket_column}",
        [("a", None), ("a", "low"), ("a", "mid"), (None, "mid")],
    )
    rows = [
        ("a", 1, 0.8),
        ("a", 1, 0.5),
        ("a", 0, 0.5),
        (None, 1, 0.9),
        ("stranger", 1, 0.2),
    ]
    scores_df = create_df(spark, f"student_id string, {LABEL} int, score double", rows)
    enriched_df = with_semester_attribute(
        scores_df.selectExpr("*", "'r' AS run_id", "1 AS semester"),
        records_df,
        bracket_column,
    )
    assert collect_sorted_tuples(
        evaluation.evaluate(enriched_df, [bracket_column]),
        bracket_column,
        "n_rows",
        "precision",
        "recall",
        "roc_auc",
    ) == [
        ("low", 3, 1.0, 0.5, pytest.approx(0.75)),
        ("unknown", 2, 1.0, 0.5, 0.0),
    ]
