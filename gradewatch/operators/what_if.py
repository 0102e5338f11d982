"""What-if analysis: project outcomes from a student's marks and habits before any grade is awarded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.grading import (
    CARRIED_GPA_RANGE,
    CGPA_RANGE,
    MIN_CGPA,
    letter_grade,
    round_for_comparison,
)
from gradewatch.functions.scalars import clip, weighted_sum
from gradewatch.models.risk_model import RiskModel
from gradewatch.operators.explanation import TOP_CONTRIBUTIONS, with_ranked_factors
from gradewatch.operators.marks import MEASURE_RANGES
from gradewatch.operators.scoring import is_flagged, with_probability
from gradewatch.schema import PROBABILITY

# Weight of each form input in a profile's projected score.
PROFILE_SCORE_WEIGHTS = {
    "midterm_score": 0.35,
    "assignment_average": 0.20,
    "quiz_average": 0.15,
    "attendance_rate": 0.20,
    "previous_sem_gpa": 1.0,
    "study_hours_per_week": 0.8,
    "extracurricular_load": -0.9,
    "mental_health_score": 0.6,
}
# The score at which the CGPA is unchanged, and the number of score points per CGPA point.
BASELINE_SCORE = 65
SCORE_PER_GPA_POINT = 20

PROJECTED_SEMESTERS = 4


def with_projected_features(profiles: DataFrame) -> DataFrame:
    """Convert profiles to model input rows by adding the projected score, grade, CGPA and trend."""
    score = F.col("composite_score")
    previous_gpa = F.col("previous_sem_gpa")
    cgpa = F.col("cgpa_this_semester")
    projected_cgpa = clip(
        previous_gpa + (score - BASELINE_SCORE) / SCORE_PER_GPA_POINT, *CGPA_RANGE
    )
    return (
        profiles.withColumn(
            "composite_score", round_for_comparison(weighted_sum(PROFILE_SCORE_WEIGHTS))
        )
        .withColumns(
            {
                "grade_category": letter_grade(score),
                "cgpa_this_semester": projected_cgpa,
            }
        )
        .withColumns(
            {
                "cgpa_trend": cgpa - previous_gpa,
                "hostel_resident": F.col("hostel_resident").cast("int"),
            }
        )
    )


def predict(
    profiles: DataFrame, model: RiskModel, top_n: int = TOP_CONTRIBUTIONS
) -> DataFrame:
    """Return each profile's predicted class, its probability, and the top feature contributions."""
    ranked = with_ranked_factors(with_projected_features(profiles), model)
    explained = with_probability(ranked, model).withColumn(
        "factors", F.slice("factors", 1, top_n)
    )
    risk_probability = F.col(PROBABILITY)
    return explained.select(
        "profile_id",
        "grade_category",
        "cgpa_this_semester",
        risk_probability,
        F.when(is_flagged(), "AT RISK").otherwise("SAFE").alias("verdict"),
        F.when(is_flagged(), risk_probability)
        .otherwise(1 - risk_probability)
        .alias("verdict_probability"),
        F.col("factors.feature").alias("top_features"),
        F.transform("factors.raw", lambda raw: raw / F.col("scale")).alias(
            "top_contributions"
        ),
    )


def find_min_study_hours(profiles: DataFrame, model: RiskModel) -> DataFrame:
    """Find the minimum weekly study hours, if any, at which each flagged profile is predicted safe.

    Risk is not necessarily monotonic in study hours, so every allowed integer above the current value is scored.
    """
    flagged = with_probability(with_projected_features(profiles), model).filter(
        is_flagged()
    )

    min_hours, max_hours = MEASURE_RANGES["study_hours_per_week"]
    hours = F.col("study_hours_per_week")
    candidate_hours = F.when(
        hours < max_hours,
        F.sequence(
            F.floor(clip(hours, min_hours - 1, max_hours)) + 1, F.lit(max_hours)
        ),
    )
    scenarios = flagged.withColumn(
        "study_hours_per_week", F.explode_outer(candidate_hours)
    )
    scored_scenarios = with_probability(
        with_projected_features(scenarios), model, "probability_then"
    )

    safe_hours = F.when(~is_flagged("probability_then"), hours.cast("int"))
    return scored_scenarios.groupBy("profile_id", PROBABILITY).agg(
        F.min(safe_hours).alias("hours_needed"),
        F.min_by("probability_then", safe_hours).alias("probability_then"),
    )


def project_semesters(
    profiles: DataFrame, n_semesters: int = PROJECTED_SEMESTERS
) -> DataFrame:
    """Project each profile's CGPA over ``n_semesters``, holding habits constant and carrying each result forward."""
    cgpa = F.col("cgpa_this_semester")
    step_columns = [f"_semester_{offset}" for offset in range(1, n_semesters + 1)]
    for offset, step_column in enumerate(step_columns, start=1):
        step_result = F.struct(
            F.lit(offset).alias("semesters_ahead"),
            "previous_sem_gpa",
            cgpa.alias("projected_cgpa"),
        )
        profiles = with_projected_features(profiles).withColumns(
            {
                step_column: step_result,
                "previous_sem_gpa": clip(cgpa, *CARRIED_GPA_RANGE),
            }
        )
    projection = profiles.select("profile_id", F.inline(F.array(*step_columns)))
    return projection.withColumn(
        "below_threshold", round_for_comparison(F.col("projected_cgpa")) < MIN_CGPA
    )
