"""Tests for grading, cleaning and labelling marks, with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from gradewatch.functions.grading import grade_points, letter_grade
from gradewatch.functions.scalars import round_decimal, parse_boolean_flag
from gradewatch.operators.labels import label_course_rows, compute_semester_results
from gradewatch.operators.marks import clip_and_round
from gradewatch.schema import COURSE_MARKS, LABEL
from tests.helpers import create_df, collect_sorted_tuples

NAN = float("nan")
GRADE_POINTS = {"A+": 10, "A": 9, "B+": 8, "C+": 6, "C": 5, "E": 2, "NC": 0}


def test_grade_lower_bounds_are_inclusive_and_missing_scores_get_zero_points(spark):
    scores_df = create_df(
        spark,
        "score double",
        [(x,) for x in (90.0, 89.999, 84.0, 45.0, 38.0, 37.99, None, NAN)],
    )
    grades = scores_df.select(
        letter_grade(F.col("score")), grade_points(F.col("score"))
    ).collect()
    assert [letter for letter, _ in grades] == [
        "A+",
        "A",
        "A",
        "D",
        "E",
        "NC",
        "NC",
        "NC",
    ]
    assert [points for _, points in grades] == [10, 9, 9, 4, 2, 0, 0, 0]


@pytest.mark.parametrize(
    ("courses", "expected"),
    [
        pytest.param(
            [(3, "E", 65.0), (3, "A+", 65.0), (3, "C+", 65.0)],
            (6.0, 65.0, 1, 0),
            id="on every limit",
        ),
        pytest.param(
            [(3, "C+", 80.0), (2, "C", 80.0)], (5.6, 80.0, 0, 1), id="low CGPA"
        ),
        pytest.param(
            [(3, "B+", 64.5), (3, "B+", 65.25)],
            (8.0, 64.875, 0, 1),
            id="low attendance",
        ),
        pytest.param(
            [(4, "A+", 90.0)] * 2 + [(2, "E", 90.0), (2, "NC", 90.0)],
            (7.0, 90.0, 2, 1),
            id="failures",
        ),
        pytest.param(
            [(0, "A", 90.0), (None, "A", 90.0)], (0.0, 90.0, 0, 1), id="no credits"
        ),
        pytest.param(
            [(3, "A", None), (3, "A", NAN)], (9.0, None, 0, 0), id="no attendance"
        ),
    ],
)
def test_risk_rules(spark, courses, expected):
    graded_df = create_df(
        spark,
        "run_id string, student_id string, semester int, "
        "credit_value int, grade_category string, grade_point int, attendance_rate double",
        [
            ("r", "s", 1, credit, grade, GRADE_POINTS[grade], attendance)
            for credit, grade, attendance in courses
        ],
    )
    assert collect_sorted_tuples(
        compute_semester_results(graded_df),
        "cgpa",
        "mean_attendance",
        "failed_courses",
        LABEL,
    ) == [expected]


def test_same_student_id_is_labelled_independently_per_run(spark):
    def make_course_row(run_id, mark):
        metric_columns = (
            "midterm_score",
            "assignment_average",
            "quiz_average",
            "attendance_rate",
            "prerequisite_grade",
        )
        base_row = {
            "student_id": "s",
            "semester": 1,
            "credit_value": 3,
            "course_difficulty_index": 0.0,
        }
        return {
            "run_id": run_id,
            "previous_sem_gpa": 7.0,
            **base_row,
            **dict.fromkeys(metric_columns, mark),
        }

    labelled_df = label_course_rows(
        create_df(
            spark,
            COURSE_MARKS,
            [make_course_row("good", 90.0), make_course_row("poor", 45.0)],
        )
    )
    assert collect_sorted_tuples(
        labelled_df, "run_id", "cgpa_this_semester", "cgpa_trend", LABEL
    ) == [
        ("good", 10.0, 3.0, 0),
        ("poor", 4.0, -3.0, 1),
    ]


def test_clipping_rounds_half_to_even_and_preserves_missing_values(spark):
    raw_marks = (2.675, 0.125, -1.0, 850.0, None, NAN)
    clipped_df = clip_and_round(
        create_df(spark, COURSE_MARKS, [{"midterm_score": mark} for mark in raw_marks])
    )
    expected = [(2.68, 0), (0.12, 0), (0.0, 1), (100.0, 1), (None, 0), (None, 0)]
    assert clipped_df.select("midterm_score", "n_clipped").collect() == expected
    assert collect_sorted_tuples(
        clip_and_round(clipped_df), "midterm_score"
    ) == collect_sorted_tuples(clipped_df, "midterm_score")


@pytest.mark.parametrize(
    ("decimals", "slow_rounding"), [(2, F.bround), (3, F.bround), (6, F.round)]
)
def test_round_decimal_matches_builtin_rounding(spark, decimals, slow_rounding):
    value = F.col("id") * 617 / 10 ** (decimals + 1)
    rounded = round_decimal(value, decimals, half_even=slow_rounding is F.bround)
    assert (
        spark.range(-1_000_000, 1_000_000)
        .filter(rounded != slow_rounding(value, decimals))
        .isEmpty()
    )


def test_parses_boolean_strings_and_returns_null_for_unrecognised_values(spark):
    expected = {
        " YES\t": 1,
        "t\r\n": 1,
        "1": 1,
        "False": 0,
        "n": 0,
        None: 0,
        "": None,
        "2": None,
        "y e s": None,
    }
    df = create_df(spark, "word string", [(value,) for value in expected])
    assert (
        dict(df.select("word", parse_boolean_flag(F.col("word"))).collect()) == expected
    )
