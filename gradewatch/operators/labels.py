"""Derive grades, semester results and the at-risk label from ingested marks."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.functions import grading
from gradewatch.functions.scalars import (
    all_not_null,
    zero_if_null,
    percent,
    present,
    ratio_or_zero,
)
from gradewatch.operators.skew import lookup_join
from gradewatch.schema import LABEL, RUN_SEMESTER_KEY, STUDENT_SEMESTER_KEY
from gradewatch.session import checkpoint

SEMESTER_RESULT_COLUMNS = ("n_courses", "cgpa", "failed_courses", "semester_label")


def filter_complete_keys(df: DataFrame) -> DataFrame:
    """Return rows whose student and semester keys are both non-null."""
    return df.filter(all_not_null(STUDENT_SEMESTER_KEY))


def filter_missing_keys(df: DataFrame) -> DataFrame:
    """Return rows that cannot be labelled because their student or semester key is null."""
    return df.filter(~all_not_null(STUDENT_SEMESTER_KEY))


def with_grades(marks: DataFrame) -> DataFrame:
    """Add each course row's ``composite_score``, ``grade_category`` and ``grade_point``."""
    score = F.col("composite_score")
    return marks.withColumn("composite_score", grading.course_score()).withColumns(
        {
            "grade_category": grading.letter_grade(score),
            "grade_point": grading.grade_points(score),
        }
    )


def compute_semester_results(graded: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the CGPA, attendance, failed course count and label per run, student and semester.

    The CGPA is credit-weighted over rows with grade points, and is 0.0 if there are none. Rows are not
    deduplicated. This is a single aggregation, so it also works on streaming DataFrames.
    """
    aggs = (expr.alias(name) for name, expr in build_semester_aggregates().items())
    semesters = (
        filter_complete_keys(graded)
        .groupBy(*RUN_SEMESTER_KEY)
        .agg(F.count("*").alias("n_courses"), *aggs, *extra_aggs)
    )
    return with_cgpa_and_label(semesters, LABEL)


def build_semester_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Build the aggregate expressions for semester results, optionally limited to rows matching ``condition``."""

    def apply_condition(value: Column) -> Column:
        return value if condition is None else F.when(condition, value)

    credit_value = apply_condition(
        zero_if_null(F.when(F.isnotnull("grade_point"), F.col("credit_value"))).cast(
            "long"
        )
    )
    return {
        "total_credits": F.sum(credit_value),
        "total_points": F.sum(F.col("grade_point") * credit_value),
        "mean_attendance": F.avg(apply_condition(present("attendance_rate"))),
        "failed_courses": F.count_if(
            apply_condition(F.col("grade_category").isin(*grading.FAILING_GRADES))
        ),
    }


def with_cgpa_and_label(totals: DataFrame, label_col: str) -> DataFrame:
    """Convert ``total_points`` from ``build_semester_aggregates`` to ``cgpa`` and add the at-risk ``label_col``."""
    cgpa = ratio_or_zero(F.col("total_points"), F.col("total_credits")).alias("cgpa")
    results = totals.select(
        *(cgpa if name == "total_points" else name for name in totals.columns)
    )
    return results.withColumn(
        label_col, reduce(operator.or_, grading.risk_reasons().values()).cast("int")
    )


def build_stored_result_columns() -> dict[str, Column]:
    """Build the semester-level columns stored on course rows, which must already be joined to their results."""
    cgpa = grading.round_gpa(F.col("cgpa"))
    return {
        "cgpa_this_semester": cgpa,
        "cgpa_trend": grading.round_gpa(cgpa - present("previous_sem_gpa")),
        "failed_courses_this_semester": F.col("failed_courses").cast("int"),
        LABEL: F.col("semester_label"),
    }


def join_semester_results(
    df: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the ``SEMESTER_RESULT_COLUMNS`` of its semester."""
    lookup = checkpoint(
        results.withColumnRenamed(LABEL, "semester_label").select(
            *RUN_SEMESTER_KEY, *SEMESTER_RESULT_COLUMNS
        )
    )
    # n_courses gives the row count of every join key only if the results cover all rows.
    return lookup_join(
        df,
        lookup,
        RUN_SEMESTER_KEY,
        how,
        size_column="n_courses" if how == "inner" else None,
    )


def label_course_rows(marks: DataFrame) -> DataFrame:
    """Grade rows with complete keys and add their semester's CGPA, trend, failed course count and label."""
    graded = with_grades(filter_complete_keys(marks))
    return (
        join_semester_results(graded, compute_semester_results(graded))
        .withColumns(build_stored_result_columns())
        .drop(*SEMESTER_RESULT_COLUMNS)
    )


def count_risk_reasons(results: DataFrame) -> DataFrame:
    """Count the rows from ``compute_semester_results`` by run and combination of triggered risk rules."""
    reasons = [rule.alias(name) for name, rule in grading.risk_reasons().items()]
    counts = results.groupBy("run_id", *reasons).agg(
        F.count("*").alias("n_student_semesters")
    )
    n_semesters = F.col("n_student_semesters")
    return counts.withColumn(
        "share_pct",
        percent(n_semesters, F.sum(n_semesters).over(Window.partitionBy("run_id"))),
    )
