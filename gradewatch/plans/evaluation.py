"""Queries that evaluate candidate models from past trials on their hold-out scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators import evaluation
from gradewatch.operators.views import with_semester_attribute
from gradewatch.sources.tables import TableFolder

CANDIDATE_KEY = ("trial_id", "model_name")


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("holdout_scores")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, precision, recall and F1."""
    return evaluation.compute_classification_metrics(
        _read_scores(spark, data_dir), CANDIDATE_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact ROC-AUC, counting tied pairs as 0.5."""
    metrics = evaluation.evaluate(_read_scores(spark, data_dir), CANDIDATE_KEY)
    return metrics.select(*CANDIDATE_KEY, "n_positive", "n_negative", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC-AUC to within 0.002, for hold-out sets too large to sort."""
    return evaluation.estimate_roc_auc(_read_scores(spark, data_dir), CANDIDATE_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's full ROC curve."""
    return evaluation.compute_roc_curve(_read_scores(spark, data_dir), CANDIDATE_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagged row count, precision and recall at each alert threshold."""
    return evaluation.sweep_thresholds(_read_scores(spark, data_dir), CANDIDATE_KEY)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each trial's best candidate by hold-out ROC-AUC."""
    return evaluation.select_best_model_per_trial(_read_scores(spark, data_dir)).select(
        "trial_id",
        F.col("model_name").alias("selected_model"),
        "roc_auc",
        F.col("n_rows").alias("n_test"),
        "n_candidates",
    )


def _evaluate_by_column(scores: DataFrame, column: str) -> DataFrame:
    group_keys = [*CANDIDATE_KEY, column]
    return evaluation.evaluate(scores, group_keys).select(
        *group_keys,
        "n_rows",
        F.col("n_positive").alias("n_at_risk"),
        "precision",
        "recall",
        "roc_auc"
    )


def metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's metrics per run to identify batches where it underperforms."""
    return _evaluate_by_column(_read_scores(spark, data_dir), "run_id")


def metrics_by_income_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's metrics per family income bracket as a fairness check."""
    records = TableFolder(spark, data_dir).read("academic_records")
    column = "family_income_bracket"
    return _evaluate_by_column(
        with_semester_attribute(_read_scores(spark, data_dir), records, column), column
    )
