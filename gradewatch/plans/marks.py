"""Queries over incoming course marks."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.operators import labels, marks
from gradewatch.schema import COURSE_ROW_KEY, LABEL
from gradewatch.sources.tables import TableFolder


def _read_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("course_marks")


def marks_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per batch and column, for review before ingestion."""
    return marks.build_validation_report(_read_marks(spark, data_dir))


def clip_and_round_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip incoming measures to their allowed ranges and round them to the store's precision."""
    return marks.clip_and_round(_read_marks(spark, data_dir)).select(
        *COURSE_ROW_KEY, *marks.MEASURE_RANGES, "n_clipped"
    )


def hostel_flag_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw hostel flag as 0 or 1, marking values that cannot be parsed."""
    parsed = marks.parse_hostel_flag(_read_marks(spark, data_dir))
    return parsed.select(*COURSE_ROW_KEY, "hostel_text", "hostel_resident", "readable")


def course_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course row's weighted score, letter grade and grade points."""
    graded = labels.with_grades(_read_marks(spark, data_dir))
    return graded.select(
        *COURSE_ROW_KEY, "composite_score", "grade_category", "grade_point"
    )


def semester_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student-semester's CGPA, attendance, failure count and scholarship risk label."""
    return labels.compute_semester_results(
        labels.with_grades(_read_marks(spark, data_dir))
    )


def labelled_course_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return course rows enriched with their grade and semester results, in the store's format."""
    return labels.label_course_rows(_read_marks(spark, data_dir)).select(
        *COURSE_ROW_KEY,
        "grade_category",
        "grade_point",
        "cgpa_this_semester",
        "cgpa_trend",
        "failed_courses_this_semester",
        LABEL,
    )


def risk_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student-semesters per batch by which combination of the three risk rules they trigger."""
    return labels.count_risk_reasons(semester_risk_labels(spark, data_dir))
