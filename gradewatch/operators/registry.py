"""Queries over the model registry and saved artifacts.

Both tables hold one row per training run regardless of data volume, so plain windows suffice for ranking.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.functions.scalars import zero_if_null
from gradewatch.schema import METRICS

SELECTION_METRIC = "roc_auc"
TOP_FACTORS = 12


def normalize_entries(registry: DataFrame) -> DataFrame:
    """Select each entry's number, version (0 if null) and artifact path (normalized to forward slashes)."""
    return registry.select(
        "entry_no",
        zero_if_null("version").alias("version"),
        F.translate("model_path", "\\", "/").alias("model_path"),
    )


def _newest_first() -> list[Column]:
    return [F.desc("version"), F.asc("entry_no")]


def get_latest_entry(registry: DataFrame) -> DataFrame:
    """Return the production entry (the first with the highest version), or no rows if the registry is empty."""
    return normalize_entries(registry).orderBy(*_newest_first()).limit(1)


def _with_model_kind(entries: DataFrame, artifacts: DataFrame, how: str) -> DataFrame:
    return entries.join(artifacts.select("model_path", "model_kind"), "model_path", how)


def get_previous_entry(
    registry: DataFrame, artifacts: DataFrame, version: int
) -> DataFrame:
    """Return the latest entry before ``version`` whose artifact still exists, if any."""
    earlier_entries = normalize_entries(registry).filter(F.col("version") < version)
    return (
        _with_model_kind(earlier_entries, artifacts, "inner")
        .orderBy(*_newest_first())
        .limit(1)
    )


def get_latest_entry_per_kind(registry: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return the latest entry with an existing artifact for each model kind."""
    row_number = F.row_number().over(
        Window.partitionBy("model_kind").orderBy(*_newest_first())
    )
    saved_entries = _with_model_kind(normalize_entries(registry), artifacts, "inner")
    return (
        saved_entries.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def get_saved_versions(registry: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return the first entry of each version with its ``model_kind``, provided its artifact still exists."""
    row_number = F.row_number().over(Window.partitionBy("version").orderBy("entry_no"))
    deduplicated = (
        normalize_entries(registry)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )
    return _with_model_kind(deduplicated, artifacts, "inner")


def is_latest(registry: DataFrame, version: Column) -> Column:
    """Return whether ``version`` is the production version."""
    return version.eqNullSafe(get_latest_entry(registry).select("version").scalar())


def next_version(artifacts: DataFrame) -> DataFrame:
    """Return one row with the highest saved version plus one, counting unregistered artifacts too."""
    saved_version = F.regexp_extract("model_path", r"_v([0-9]+)\z", 1).try_cast("long")
    return artifacts.agg((zero_if_null(F.max(saved_version)) + 1).alias("next_version"))


def get_production_status(registry: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return one row with the production entry, whether its artifact exists, and the next version number."""
    # A global aggregate returns exactly one row, even if the registry is empty.
    latest = _with_model_kind(get_latest_entry(registry), artifacts, "left").agg(
        *(F.max(name).alias(name) for name in ("entry_no", "version", "model_path")),
        (F.count("model_kind") > 0).alias("artifact_found"),
        F.max("model_kind").alias("model_kind"),
    )
    return latest.withColumn("next_version", next_version(artifacts).scalar())


def get_latest_roc_auc(registry: DataFrame) -> DataFrame:
    """Return one row with the ROC-AUC of the last ``get_model_history`` entry, or 0.0 if there is none."""
    sort_key = F.struct(zero_if_null("version"), "entry_no")
    return registry.agg(
        zero_if_null(F.max_by("metrics.roc_auc", sort_key)).alias("latest_roc_auc")
    )


def get_model_history(registry: DataFrame) -> DataFrame:
    """Format the registry as a timeline for display, with defaults for fields missing from legacy entries."""
    version = zero_if_null("version")
    version_window = Window.orderBy(version, "entry_no")
    max_version = F.max(version).over(
        version_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    formatted_timestamp = F.translate(F.substring("trained_at", 1, 19), "T", " ")
    return registry.select(
        "entry_no",
        F.row_number().over(version_window).alias("timeline_no"),
        version.alias("version"),
        F.concat(F.lit("v"), version.cast("string")).alias("version_label"),
        F.coalesce(formatted_timestamp, F.lit("")).alias("trained_at"),
        zero_if_null("n_training_records").alias("n_records"),
        zero_if_null("metrics.roc_auc").alias("roc_auc"),
        F.coalesce("selected_model", "model_name", F.lit("unknown")).alias(
            "selected_model"
        ),
        F.when(version == max_version, "Latest").otherwise("Previous").alias("status"),
    )


def with_importance_rank(importances: DataFrame, *model_key: str) -> DataFrame:
    """Rank each model's features from 1 by descending importance, breaking ties by name."""
    rank_window = Window.partitionBy(*model_key).orderBy(
        F.desc("importance"), "feature"
    )
    return importances.withColumn("importance_rank", F.row_number().over(rank_window))


def get_top_risk_factors(
    registry: DataFrame, artifacts: DataFrame, top_n: int = TOP_FACTORS
) -> DataFrame:
    """Return the production model's ``top_n`` features by importance, or no rows if there is no such model."""
    production_artifact = artifacts.join(
        get_latest_entry(registry), "model_path", "left_semi"
    )
    ranked = with_importance_rank(
        production_artifact.select("model_path", F.inline("features")), "model_path"
    )
    return ranked.filter(F.col("importance_rank") <= top_n).select(
        "feature", "importance", "importance_rank"
    )


def get_importances_by_version(registry: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return feature importances per ``get_saved_versions`` model, with ranks in that and the previous saved version."""
    versions = get_saved_versions(registry, artifacts).withColumn(
        "previous_version", F.lag("version").over(Window.orderBy("version"))
    )
    importances = versions.join(
        artifacts.select("model_path", F.inline("features")), "model_path"
    )
    feature_window = Window.partitionBy("feature").orderBy("version")
    in_previous_version = F.lag("version").over(feature_window) == F.col(
        "previous_version"
    )
    return with_importance_rank(importances, "version").select(
        F.col("version").alias("model_version"),
        "feature",
        "source_column",
        "model_kind",
        is_latest(registry, F.col("version")).alias("is_latest"),
        "importance",
        "importance_rank",
        F.when(
            in_previous_version, F.lag("importance_rank").over(feature_window)
        ).alias("previous_rank"),
    )


def build_new_entries(
    registry: DataFrame, selected_models: DataFrame, trained_at: str
) -> DataFrame:
    """Build registry entries for evaluated, versioned ``selected_models``, continuing from the last ``entry_no``."""
    last_entry_no = registry.agg(zero_if_null(F.max("entry_no"))).scalar()
    optional_cols = [
        name
        for name in ("model_path", "n_training_records", "trial_id")
        if name in selected_models.columns
    ]
    return selected_models.select(
        (last_entry_no + F.row_number().over(Window.orderBy("version"))).alias(
            "entry_no"
        ),
        "version",
        *optional_cols,
        F.lit(trained_at).alias("trained_at"),
        F.lit(SELECTION_METRIC).alias("selection_metric"),
        F.col("model_name").alias("selected_model"),
        F.struct(*METRICS.names).alias("metrics"),
    )
