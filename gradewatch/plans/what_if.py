"""Queries over submitted what-if profiles."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.operators import what_if
from gradewatch.sources.tables import TableFolder


def what_if_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the projected composite score, grade, CGPA and trend for each profile."""
    projected_df = what_if.with_projected_features(
        TableFolder(spark, data_dir).read("what_if_profiles")
    )
    return projected_df.select(
        "profile_id",
        "composite_score",
        "grade_category",
        "cgpa_this_semester",
        "cgpa_trend",
    )


def what_if_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's prediction for each profile, with its top eight feature contributions."""
    tables = TableFolder(spark, data_dir)
    return what_if.predict(
        tables.read("what_if_profiles"), tables.catalog().latest().model
    )


def what_if_study_hours_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum weekly study hours at which the latest model classifies each at-risk profile as safe."""
    tables = TableFolder(spark, data_dir)
    return what_if.find_min_study_hours(
        tables.read("what_if_profiles"), tables.catalog().latest().model
    )


def what_if_semester_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each profile's CGPA over four semesters, holding the other inputs constant."""
    return what_if.project_semesters(
        TableFolder(spark, data_dir).read("what_if_profiles")
    )
