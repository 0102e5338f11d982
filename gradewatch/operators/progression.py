"""Semester-to-semester student progression within each run.

Course rows are aggregated first, so windows process one row per semester regardless of a student's row count.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradewatch.functions.grading import CARRIED_GPA_RANGE, round_gpa
from gradewatch.functions.scalars import clip, first_non_null, percent, present
from gradewatch.operators.labels import filter_complete_keys
from gradewatch.operators.views import build_semester_view
from gradewatch.schema import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    RUN_SEMESTER_KEY,
)


def _student_semester_window() -> WindowSpec:
    return Window.partitionBy("run_id", "student_id").orderBy("semester")


def carry_forward_gpa(records: DataFrame) -> DataFrame:
    """Return each semester's CGPA, the clipped CGPA from the previous recorded semester, and their difference."""
    cgpa = F.col("cgpa")
    return (
        build_semester_view(records, RUN_SEMESTER_KEY)
        .select(*RUN_SEMESTER_KEY, F.col("cgpa_this_semester").alias("cgpa"))
        .withColumn("carried_gpa", F.lag(cgpa).over(_student_semester_window()))
        .withColumn("carried_gpa", clip(F.col("carried_gpa"), *CARRIED_GPA_RANGE))
        .withColumn("cgpa_change", round_gpa(cgpa - F.col("carried_gpa")))
    )


def compute_standings(records: DataFrame) -> DataFrame:
    """Return each student's latest semester, latest CGPA and at-risk history within a run.

    ``risk_streak`` counts consecutive at-risk semesters ending at the latest semester. A gap ends the streak.
    """
    at_risk_semester = F.when(F.col(LABEL) == 1, F.col("semester"))
    by_student = build_semester_view(records, RUN_SEMESTER_KEY).groupBy(
        "run_id", "student_id"
    )
    summaries = by_student.agg(
        F.count("*").alias("n_semesters"),
        F.count(at_risk_semester).alias("n_at_risk"),
        F.max("semester").alias("last_semester"),
        F.max_by("cgpa_this_semester", "semester").alias("last_cgpa"),
        F.min(at_risk_semester).alias("first_risk_semester"),
        F.sort_array(F.collect_list(at_risk_semester), asc=False).alias("risky"),
    )
    streak_semesters = F.filter(
        "risky", lambda semester, offset: semester == F.col("last_semester") - offset
    )
    return summaries.withColumn(
        "risk_streak", F.size(streak_semesters).cast("long")
    ).drop("risky")


def with_next_label(semesters: DataFrame) -> DataFrame:
    """Add the next consecutive semester's label as ``next_at_risk``, dropping rows that have none."""
    window = _student_semester_window()
    is_consecutive = F.lead("semester").over(window) - 1 == F.col("semester")
    next_label = F.when(is_consecutive, F.lead(LABEL).over(window))
    return semesters.withColumn("next_at_risk", next_label).filter(
        F.isnotnull("next_at_risk")
    )


def count_risk_transitions(records: DataFrame) -> DataFrame:
    """Count label transitions between consecutive semesters, by starting semester, label and next label."""
    labelled = build_semester_view(records, RUN_SEMESTER_KEY).filter(F.isnotnull(LABEL))
    counts = (
        with_next_label(labelled)
        .groupBy("semester", F.col(LABEL).alias("at_risk"), "next_at_risk")
        .agg(F.count("*").alias("n_pairs"))
    )
    group_total = F.sum("n_pairs").over(Window.partitionBy("semester", "at_risk"))
    return counts.withColumn("share_pct", percent(F.col("n_pairs"), group_total))


def build_next_semester_examples(records: DataFrame) -> DataFrame:
    """Pair each semester's features with the next semester's label in ``next_at_risk``.

    Numeric features are averaged over the semester's courses, and categorical features take the first non-null
    value by ``record_id``. The semester's minimum ``record_id`` identifies the example.
    """
    aggregates = (
        F.min("record_id").alias("record_id"),
        F.max(LABEL).alias(LABEL),
        *(
            first_non_null(F.col(name), "record_id").alias(name)
            for name in CATEGORICAL_FEATURES
        ),
        *(F.avg(present(name)).alias(name) for name in NUMERIC_FEATURES),
    )
    return with_next_label(
        filter_complete_keys(records).groupBy(*RUN_SEMESTER_KEY).agg(*aggregates)
    ).drop(LABEL)
