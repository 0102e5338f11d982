"""Queries over the model registry."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.jobs import trials
from gradewatch.operators import registry
from gradewatch.plans.workspace import Workspace
from gradewatch.sources.tables import TableFolder


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model history for the dashboard timeline, with the ROC-AUC of each version."""
    return registry.get_model_history(
        TableFolder(spark, data_dir).read("model_registry")
    )


def latest_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's entry, whether its artifact exists, and the next version number."""
    catalog = TableFolder(spark, data_dir).catalog()
    return registry.get_production_status(catalog.registry, catalog.artifacts)


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's twelve most important features."""
    catalog = TableFolder(spark, data_dir).catalog()
    return registry.get_top_risk_factors(catalog.registry, catalog.artifacts)


def registered_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registered model's feature importances, with each feature's rank in the previous version."""
    catalog = TableFolder(spark, data_dir).catalog()
    return registry.get_importances_by_version(catalog.registry, catalog.artifacts)


def register_trial_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each completed trial's best model in a non-production copy of the registry and return that copy."""
    workspace = Workspace(spark, data_dir)
    registry_df = trials.register_trial_winners(
        workspace.tables.read("holdout_scores"),
        workspace.tables.catalog(),
        workspace.output,
    )
    return registry_df.select(
        "entry_no", "version", "trial_id", "selected_model", "metrics.*"
    )
