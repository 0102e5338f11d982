"""Queries that evaluate the registered models on the stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators import monitoring
from gradewatch.operators.registry import is_latest
from gradewatch.sources.tables import TableFolder


def compare_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model on the same old and new records to detect regressions between versions."""
    tables = TableFolder(spark, data_dir)
    catalog = tables.catalog()
    metrics_df = monitoring.compare_versions(
        tables.read("academic_records"),
        tables.flagged_ledger(),
        catalog.every_version(),
    )
    is_latest_col = is_latest(catalog.registry, F.col("model_version")).alias(
        "is_latest"
    )
    return metrics_df.select(
        *metrics_df.columns[:3], is_latest_col, *metrics_df.columns[3:]
    )


def early_warning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of next semester's at-risk students the production model flags in advance."""
    tables = TableFolder(spark, data_dir)
    return monitoring.evaluate_early_warnings(
        tables.read("academic_records"), tables.catalog().latest().model
    )
