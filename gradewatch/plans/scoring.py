"""Queries that score requests with registered models and explain the scores."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.operators import explanation, scoring
from gradewatch.plans.workspace import Workspace
from gradewatch.schema import PREDICTION, PROBABILITY, STUDENT_SEMESTER_KEY
from gradewatch.sources.tables import TableFolder


def score_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the production model and publish the result with all its columns."""
    workspace = Workspace(spark, data_dir)
    scored_df = scoring.score(
        workspace.tables.read("scoring_rows"), workspace.tables.catalog().latest()
    )
    published_df = workspace.export.publish(scored=scored_df)["scored"]
    return published_df.select(
        "request_id",
        *STUDENT_SEMESTER_KEY,
        "course_id",
        "model_version",
        PROBABILITY,
        PREDICTION
    )


def score_each_model_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the latest saved logistic regression, random forest and gradient boosting models."""
    tables = TableFolder(spark, data_dir)
    return scoring.score_side_by_side(
        tables.read("scoring_rows"), tables.catalog().newest_of_each_kind()
    )


def model_version_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose predicted label differs between the latest model and the previous one, if any."""
    tables = TableFolder(spark, data_dir)
    catalog = tables.catalog()
    latest = catalog.latest()
    return scoring.verdict_flips(
        tables.read("scoring_rows"), catalog.before(latest.version) or latest, latest
    )


def student_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the students flagged by the latest model within each department."""
    tables = TableFolder(spark, data_dir)
    return scoring.watchlist(tables.read("scoring_rows"), tables.catalog().latest())


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight feature contributions for each request."""
    tables = TableFolder(spark, data_dir)
    return explanation.get_top_contributions(
        tables.read("scoring_rows"), tables.catalog().latest().model
    )


def department_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feature contributions of at-risk predictions by department."""
    tables = TableFolder(spark, data_dir)
    return explanation.aggregate_factors_by_department(
        tables.read("scoring_rows"), tables.catalog().latest().model
    )
