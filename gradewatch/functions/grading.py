"""Academic rules for course scores, letter grades and scholarship risk."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewatch.functions.scalars import round_decimal, weighted_sum

# (letter grade, minimum score, grade points). Any lower score is NC with 0 points.
GRADE_SCALE = (
    ("A+", 90, 10),
    ("A", 84, 9),
    ("B+", 76, 8),
    ("B", 68, 7),
    ("C+", 60, 6),
    ("C", 52, 5),
    ("D", 45, 4),
    ("E", 38, 2),
)
NO_CREDIT = "NC"
FAILING_GRADES = ("E", NO_CREDIT)
PASSING_SCORE = min(
    min_score for letter, min_score, _ in GRADE_SCALE if letter not in FAILING_GRADES
)

# Weight of each mark in a course's score.
COURSE_SCORE_WEIGHTS = {
    "midterm_score": 0.38,
    "assignment_average": 0.22,
    "quiz_average": 0.12,
    "attendance_rate": 0.18,
    "prerequisite_grade": 0.10,
    "course_difficulty_index": -5.0,
}

# A semester that violates any of these thresholds puts the scholarship at risk.
MIN_CGPA = 6.0
MIN_ATTENDANCE = 65.0
MAX_FAILED_COURSES = 1

# Valid CGPA range, and the narrower range for a CGPA carried forward to the next semester.
CGPA_RANGE = (0.0, 10.0)
CARRIED_GPA_RANGE = (4.0, 10.0)
GPA_DECIMALS = 3


def round_for_comparison(value: Column) -> Column:
    """Round to 6 decimals, so that floating-point error cannot move a value across a threshold."""
    return round_decimal(value, 6)


def round_gpa(value: Column) -> Column:
    """Round a GPA to the stored precision using half-even rounding."""
    return round_decimal(value, GPA_DECIMALS, half_even=True)


def course_score() -> Column:
    """Return a course row's weighted score, or null if any of its marks is missing."""
    return round_for_comparison(weighted_sum(COURSE_SCORE_WEIGHTS))


def letter_grade(score: Column) -> Column:
    """Map a score to its letter grade, or NC if the score is missing."""
    return _lookup_grade_band(
        score, {min_score: letter for letter, min_score, _ in GRADE_SCALE}, NO_CREDIT
    )


def grade_points(score: Column) -> Column:
    """Map a score to its grade points, or 0 if the score is missing."""
    return _lookup_grade_band(
        score, {min_score: points for _, min_score, points in GRADE_SCALE}, 0
    )


def _lookup_grade_band(
    score: Column, values_by_min_score: dict[int, str | int], default: str | int
) -> Column:
    # Spark orders NaN above every number, so it would otherwise match the top band.
    grade_expr = F.when(F.isnan(score), default)
    for min_score, value in values_by_min_score.items():
        grade_expr = grade_expr.when(score >= min_score, value)
    return grade_expr.otherwise(default)


def risk_reasons() -> dict[str, Column]:
    """Return the risk predicates on ``cgpa``, ``mean_attendance`` and ``failed_courses``; none evaluates to null."""
    return {
        "low_cgpa": F.col("cgpa") < MIN_CGPA,
        "low_attendance": F.coalesce(
            round_for_comparison(F.col("mean_attendance")) < MIN_ATTENDANCE,
            F.lit(False),
        ),
        "many_failures": F.col("failed_courses") > MAX_FAILED_COURSES,
    }
