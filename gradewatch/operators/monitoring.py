"""Performance monitoring of registered models on the currently stored labelled records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.functions.grading import round_for_comparison
from gradewatch.functions.scalars import (
    first_non_null,
    zero_if_null,
    ratio_or_zero,
    round_decimal,
)
from gradewatch.models.catalog import RegisteredModel
from gradewatch.models.risk_model import RiskModel
from gradewatch.operators.evaluation import evaluate
from gradewatch.operators.labels import filter_complete_keys
from gradewatch.operators.ledger import flag_pending_records
from gradewatch.operators.preparation import prepare_training_records
from gradewatch.operators.progression import with_next_label
from gradewatch.operators.scoring import is_flagged, verdicts_of, with_probability
from gradewatch.schema import LABEL, PROBABILITY, RUN_SEMESTER_KEY

# Scores that differ only because of floating-point summation order should tie.
_SCORE_DECIMALS = 10


def compare_versions(
    records: DataFrame, flagged_ledger: DataFrame, models: Sequence[RegisteredModel]
) -> DataFrame:
    """Evaluate each model separately on ``pending`` and non-pending runs, scoring all models in a single pass.

    ``is_best`` marks the highest ROC-AUC in each subset, with ties broken by highest version. If an earlier version
    is best on the pending runs, the production model may have degraded.
    """
    flagged = flag_pending_records(prepare_training_records(records), flagged_ledger)
    pending = F.col("is_pending").eqNullSafe(True).alias("pending")
    predictions = flagged.select(
        pending, LABEL, F.posexplode(verdicts_of(models)).alias("model_no", "verdict")
    )
    scores = predictions.withColumn(
        "score", round_decimal(F.col("verdict")[PROBABILITY], _SCORE_DECIMALS)
    )
    # Add model version and kind after evaluation to keep the key small: nearly every score is shuffled and sorted with it.
    versions = F.lit([entry.version for entry in models]).cast("array<bigint>")
    kinds = F.lit([entry.model.kind for entry in models]).cast("array<string>")
    metrics = evaluate(scores, ["model_no", "pending"]).withColumns(
        {
            "model_version": versions[F.col("model_no")],
            "model_kind": kinds[F.col("model_no")],
        }
    )
    group_cols = ["model_version", "pending", "model_kind"]
    rank_window = Window.partitionBy("pending").orderBy(
        round_for_comparison(F.col("roc_auc")).desc(), F.desc("model_version")
    )
    is_best = (F.row_number().over(rank_window) == 1).alias("is_best")
    return metrics.select(
        *group_cols,
        "n_rows",
        "tn",
        "fp",
        "fn",
        "tp",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        is_best
    )


def evaluate_early_warnings(records: DataFrame, model: RiskModel) -> DataFrame:
    """Measure how well a flag on any course in a semester predicts at-risk status in the following semester.

    Returns one row per department and ``at_risk_now``. The rows for students not yet at risk matter most, since
    only those students can be warned in time.
    """
    scored = with_probability(
        filter_complete_keys(records).withColumn(
            "hostel_resident", zero_if_null("hostel_resident")
        ),
        model,
    )
    semesters = scored.groupBy(*RUN_SEMESTER_KEY).agg(
        F.max(LABEL).alias(LABEL),
        F.coalesce(
            first_non_null(F.col("department"), "record_id"), F.lit("unknown")
        ).alias("department"),
        F.bool_or(is_flagged()).alias("warned"),
    )
    pairs = with_next_label(semesters.filter(F.isnotnull(LABEL)))
    is_next_at_risk = F.col("next_at_risk") == 1
    counts = pairs.groupBy("department", F.col(LABEL).alias("at_risk_now")).agg(
        F.count("*").alias("n_pairs"),
        F.count_if("warned").alias("n_warned"),
        F.count_if(is_next_at_risk).alias("n_next_at_risk"),
        F.count_if(F.col("warned") & is_next_at_risk).alias("n_caught"),
    )
    denominators = {"precision": "n_warned", "recall": "n_next_at_risk"}
    return counts.withColumns(
        {
            name: ratio_or_zero(F.col("n_caught"), F.col(denominator))
            for name, denominator in denominators.items()
        }
    )
