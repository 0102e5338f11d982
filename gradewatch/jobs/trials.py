"""Append the best model of each completed trial to a copy of the production registry."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.models.catalog import ModelCatalog
from gradewatch.operators.evaluation import select_best_model_per_trial
from gradewatch.operators.registry import build_new_entries, next_version
from gradewatch.session import checkpoint
from gradewatch.sources.journal import Journal
from gradewatch.sources.models_folder import ARTIFACTS, REGISTRY


def register_trial_winners(
    scores_df: DataFrame, prod_catalog: ModelCatalog, trial_journal: Journal
) -> DataFrame:
    """Select each completed trial's best model by holdout scores, register it once, and return the registry.

    Entries are appended in trial order. These models have no saved artifact, so they must never become the latest
    model of a models folder. The registry is therefore stored separately in ``trial_journal``, which is initialized
    from the production registry.
    """
    if trial_journal.parts(ARTIFACTS.name):
        raise ValueError(
            f"{trial_journal.path} is a models folder; trial winners need a folder of their own"
        )
    if not trial_journal.parts(REGISTRY.name):
        with trial_journal.commit() as commit:
            commit.replace(REGISTRY, prod_catalog.registry)

    registry_df = trial_journal.read(REGISTRY)
    unregistered_df = checkpoint(
        select_best_model_per_trial(scores_df).join(
            registry_df, "trial_id", "left_anti"
        )
    )
    if not unregistered_df.isEmpty():
        next_versions_df = registry_df.filter(F.isnotnull("trial_id")).select(
            F.col("version") + 1
        )
        first_version = (
            next_version(prod_catalog.artifacts)
            .union(next_versions_df)
            .agg(F.max("next_version"))
            .first()[0]
        )
        version = (
            first_version
            - 1
            + F.row_number().over(Window.orderBy("trial_id")).cast("long")
        )
        entries_df = build_new_entries(
            registry_df,
            unregistered_df.withColumn("version", version),
            datetime.now(UTC).isoformat(),
        )
        with trial_journal.commit() as commit:
            commit.append(REGISTRY, entries_df)
    return trial_journal.read(REGISTRY)
