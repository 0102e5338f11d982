"""Tests for scoring, explanations and what-if analysis using small, manually defined models."""

from itertools import product

import pyarrow as pa
import pytest

from gradewatch.models.catalog import RegisteredModel
from gradewatch.models.inputs import ModelInput
from gradewatch.models.risk_model import TREE_TYPE, RiskModel
from gradewatch.operators.explanation import (
    aggregate_factors_by_department,
    get_top_contributions,
)
from gradewatch.operators.monitoring import compare_versions, evaluate_early_warnings
from gradewatch.operators.what_if import (
    predict,
    project_semesters,
    find_min_study_hours,
    with_projected_features,
)
from gradewatch.schema import (
    LABEL,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    SCORING_ROWS,
    WHAT_IF_PROFILES,
)
from tests.helpers import create_df, create_records_df, collect_sorted_tuples

LINEAR_MODEL = RegisteredModel(
    version=1,
    model=RiskModel(
        LOGISTIC_REGRESSION,
        (
            ModelInput(
                "cat__department_CS",
                "department",
                fill_value=1.0,
                weight=2.0,
                importance=2.0,
            ),
            ModelInput(
                "num__cgpa_trend",
                "cgpa_trend",
                fill_value=0.5,
                weight=-4.0,
                importance=4.0,
            ),
        ),
    ),
)


def test_contributions_preserve_sign_and_break_ties_by_name(spark):
    request = {
        "request_id": 1,
        "department": "CS",
        "cgpa_trend": -1.0,
        "year": 3,
        "grade_category": "A",
    }
    contributions_df = get_top_contributions(
        create_df(spark, SCORING_ROWS, [request, request]), LINEAR_MODEL.model, top_n=4
    )
    assert collect_sorted_tuples(
        contributions_df, "contribution_rank", "feature", "contribution"
    ) == [
        (1, "cgpa_trend", -4 / 4.000001),
        (2, "department", 2 / 4.000001),
        (3, "assignment_average", 0.0),
        (4, "attendance_rate", 0.0),
    ]


def test_min_study_hours_handles_non_monotonic_risk(spark):
    def make_leaf(risk):
        return -1, 0.0, -1, -1, risk

    safe_from_11_to_12 = [
        (0, 10.5, 1, 2, 0.0),
        make_leaf(0.9),
        (0, 12.5, 3, 4, 0.0),
        make_leaf(0.2),
        make_leaf(0.7),
    ]
    hours_input = ModelInput.for_number("study_hours_per_week", 11.0)
    model = RiskModel(
        RANDOM_FOREST, (hours_input,), trees=pa.array([safe_from_11_to_12], TREE_TYPE)
    )
    profiles = [
        {"profile_id": profile_id, "study_hours_per_week": hours}
        for profile_id, hours in enumerate([4.5, 12.0, 13.0, 35.0])
    ]
    assert collect_sorted_tuples(
        find_min_study_hours(create_df(spark, WHAT_IF_PROFILES, profiles), model)
    ) == [
        (0, 0.9, 11, 0.2),
        (2, 0.7, None, None),
        (3, 0.7, None, None),
    ]


def create_score_requests_df(spark, rows):
    columns = ("request_id", "student_id", "department", "cgpa_trend")
    return create_df(
        spark,
        SCORING_ROWS,
        [dict(zip(columns, row, strict=True), semester=1) for row in rows],
    )


def test_department_factors_average_over_distinct_flagged_requests(spark):
    rows = [
        (1, "a", "CS", -1.0),
        (1, "a", "CS", -1.0),
        (2, "b", "CS", None),
        (3, "c", "ME", 1.0),
        (4, "d", None, -1.0),
    ]
    factors = aggregate_factors_by_department(
        create_score_requests_df(spark, rows), LINEAR_MODEL.model
    ).collect()
    stats_by_feature = {feature: stats for _, feature, *stats in factors}
    assert len(factors) == 19
    assert stats_by_feature["cgpa_trend"] == [2, pytest.approx(-0.5), 2]
    assert stats_by_feature["department"] == [2, pytest.approx(0.75), 2]
    assert (stats_by_feature["assignment_average"], stats_by_feature["year"]) == (
        [2, 0.0, 2],
        [2, 0.0, 0],
    )


def create_profiles_df(spark, marks_and_gpas):
    """Create what-if profiles with four equal marks and habits worth 2 points, scoring 0.9 * mark + GPA + 2."""
    mark_columns = (
        "midterm_score",
        "assignment_average",
        "quiz_average",
        "attendance_rate",
    )
    habits = {
        "study_hours_per_week": 10.0,
        "extracurricular_load": 10.0,
        "mental_health_score": 5.0,
    }
    rows = [
        dict.fromkeys(mark_columns, mark)
        | habits
        | {"profile_id": profile_id, "previous_sem_gpa": gpa, "department": "CS"}
        for profile_id, (mark, gpa) in enumerate(marks_and_gpas)
    ]
    return create_df(spark, WHAT_IF_PROFILES, rows)


def test_projected_grade_boundary_is_inclusive_and_cgpa_is_clamped(spark):
    projected_df = with_projected_features(
        create_profiles_df(spark, [(70.0, 3.0), (100.0, 10.0), (0.0, 1.0)])
    )
    assert collect_sorted_tuples(
        projected_df,
        "profile_id",
        "composite_score",
        "grade_category",
        "cgpa_this_semester",
        "cgpa_trend",
    ) == [
        (0, 68.0, "B", pytest.approx(3.15), pytest.approx(0.15)),
        (1, 102.0, "A+", 10.0, 0.0),
        (2, 3.0, "NC", 0.0, -1.0),
    ]


def test_profile_at_decision_threshold_is_at_risk(spark):
    borderline_row, safe_row = predict(
        create_profiles_df(spark, [(80.0, 1.0), (90.0, 2.0)]), LINEAR_MODEL.model
    ).collect()
    assert (
        borderline_row.risk_probability,
        borderline_row.verdict,
        borderline_row.verdict_probability,
    ) == (0.5, "AT RISK", 0.5)
    assert (safe_row.verdict, safe_row.verdict_probability) == (
        "SAFE",
        pytest.approx(0.880797),
    )
    assert (
        safe_row.top_features[:3]
        == borderline_row.top_features[:3]
        == ["cgpa_trend", "department", "assignment_average"]
    )
    assert safe_row.top_contributions == pytest.approx([1, 0.5, 0, 0, 0, 0, 0, 0])


def test_projection_carries_cgpa_forward_with_floor_of_four(spark):
    projection_df = project_semesters(create_profiles_df(spark, [(90.0, 2.0)]))
    assert collect_sorted_tuples(
        projection_df,
        "semesters_ahead",
        "previous_sem_gpa",
        "projected_cgpa",
        "below_threshold",
    ) == [
        (1, 2.0, 3.0, True),
        (2, 4.0, pytest.approx(5.1), True),
        (3, pytest.approx(5.1), pytest.approx(6.255), False),
        (4, pytest.approx(6.255), pytest.approx(7.46775), False),
    ]


def test_older_version_can_be_best_on_pending_runs_and_ties_prefer_newer(spark):
    inverted_model = RiskModel(
        LOGISTIC_REGRESSION,
        (ModelInput("num__cgpa_trend", "cgpa_trend", 0.0, weight=1.0),),
    )
    rows = [("new", -1.0, 1), ("new", 0.5, None), ("old", 1.0, 1), ("unlisted", 1.0, 0)]
    ledger_df = create_df(
        spark, "run_id string, is_pending boolean", [("new", True), ("old", False)]
    )
    records_df = create_records_df(spark, f"run_id cgpa_trend {LABEL}", rows)
    comparison_df = compare_versions(
        records_df, ledger_df, [LINEAR_MODEL, RegisteredModel(2, inverted_model)]
    )
    assert collect_sorted_tuples(
        comparison_df,
        "pending",
        "model_version",
        "tn",
        "fp",
        "fn",
        "tp",
        "roc_auc",
        "is_best",
    ) == [
        (False, 1, 1, 0, 1, 0, 0.5, False),
        (False, 2, 0, 1, 0, 1, 0.5, True),
        (True, 1, 1, 0, 0, 1, 1.0, True),
        (True, 2, 0, 1, 1, 0, 0.0, False),
    ]


def test_single_flagged_course_is_a_warning_for_next_semester_only(spark):
    rows = [
        *(
            ("caught", 1, "CS", 1.0, 0),
            ("caught", 1, "CS", 0.5, 0),
            ("caught", 2, "ME", 1.0, 1),
        ),
        *(("missed", 1, "CS", 0.6, 0), ("missed", 2, "CS", 0.0, 1)),
        *(
            ("gap", 1, "CS", 0.0, 0),
            ("gap", 3, "CS", 0.0, 1),
            ("gap", 4, "CS", 0.0, None),
        ),
        *(("recovered", 1, None, 0.0, 1), ("recovered", 2, None, 0.0, 0)),
    ]
    outcomes_df = evaluate_early_warnings(
        create_records_df(
            spark, f"student_id semester department cgpa_trend {LABEL}", rows
        ),
        LINEAR_MODEL.model,
    )
    assert collect_sorted_tuples(outcomes_df) == [
        ("CS", 0, 2, 1, 2, 1, 1.0, 0.5),
        ("unknown", 1, 1, 1, 0, 0, 0.0, 0.0),
    ]
