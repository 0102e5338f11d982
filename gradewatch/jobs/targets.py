"""Train models with a custom target and feature set. They are stored separately from the risk models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.jobs.training import run_trial
from gradewatch.models.risk_model import RiskModel
from gradewatch.models.training_set import TrainingSettings
from gradewatch.schema import LABEL, LOGISTIC_REGRESSION, METRICS, MODEL_ARTIFACTS
from gradewatch.sources.models_folder import build_artifact_df
from gradewatch.sources.publication import Publication


def train_for_target(
    df: DataFrame,
    output: Publication,
    settings: TrainingSettings,
    model_kind: str = LOGISTIC_REGRESSION,
) -> DataFrame:
    """Fit, evaluate and save a model for ``settings.target``; return every row with ``is_test`` and ``probability``.

    Row ids are not required, and duplicate rows are kept. Writes ``artifact`` (the model with its imputation values
    and categories) and ``description`` (a JSON record of the target, features, split and test metrics) to ``output``.
    """
    trial = run_trial(df, settings, [model_kind], score_all_with=df.columns)
    metadata_df = trial.comparison.select(
        F.lit(settings.target).alias("target"),
        F.lit(list(settings.features.categorical))
        .cast("array<string>")
        .alias("categorical_features"),
        F.lit(list(settings.features.numeric))
        .cast("array<string>")
        .alias("numeric_features"),
        F.lit(settings.test_share).alias("test_share"),
        F.lit(settings.seed).alias("seed"),
        "model_name",
        F.struct(*METRICS.names).alias("metrics"),
    )
    with output.replacement("model") as staging_dir:
        build_artifact_df(
            output.spark, trial.models[model_kind], settings.target
        ).write.parquet(f"{staging_dir}/artifact")
        metadata_df.write.json(f"{staging_dir}/description")
    scored_df = trial.records.drop("probability").withColumnRenamed(
        model_kind, "probability"
    )
    return scored_df if settings.target == LABEL else scored_df.drop(LABEL)


def load_target_model(publication: Publication) -> RiskModel:
    """Load the model saved by ``train_for_target``; its ``probability`` is for the positive class (target = 1)."""
    return RiskModel.from_artifact(
        publication.read("artifact", MODEL_ARTIFACTS).toArrow()
    )
