"""Per-group model evaluation: confusion matrices, ROC curves, ROC-AUC and model selection.

Inputs have a 0/1 label and a ``score`` column. Metrics use the more likely class as the prediction, so a
score of exactly 0.5 counts as negative here, although scoring conservatively flags it.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.functions.scalars import zero_if_null, ratio_or_zero
from gradewatch.operators.ordering import (
    RANGE_BUCKET,
    sum_preceding_rows,
    with_running_totals,
)
from gradewatch.operators.sketches import (
    evenly_spaced_quantiles,
    build_quantile_sketches,
)
from gradewatch.schema import LABEL, MODEL_KINDS

DEFAULT_THRESHOLD = 0.5
SWEEP_PERCENTAGES = tuple(range(5, 100, 5))

# Number of score quantiles per label used to approximate the ROC-AUC.
_NUM_QUANTILES = 1_000


def _build_metric_columns() -> dict[str, Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _with_confusion_matrix_and_metrics(confusion_counts: DataFrame) -> DataFrame:
    matrix = F.array(F.array("tn", "fp"), F.array("fn", "tp"))
    return confusion_counts.withColumns(
        {"confusion_matrix": matrix, **_build_metric_columns()}
    )


def _count_labels(scores: DataFrame, *group_cols: Column | str) -> DataFrame:
    return scores.groupBy(*group_cols).agg(
        F.count_if(F.col(LABEL) == 1).alias("n_positive"),
        F.count_if(F.col(LABEL) == 0).alias("n_negative"),
    )


def compute_classification_metrics(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix ``[[tn, fp], [fn, tp]]``, precision, recall and F1 (0.0 if undefined)."""
    actual = F.col(LABEL) == 1
    predicted = F.col("score") > DEFAULT_THRESHOLD
    confusion_counts = scores.groupBy(*group_cols).agg(
        F.count_if(~actual & ~predicted).alias("tn"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(actual & predicted).alias("tp"),
    )
    return _with_confusion_matrix_and_metrics(confusion_counts)


def _count_pairs() -> Column:
    """Return the number of positive-negative pairs for a row of label counts, as a double to avoid bigint overflow."""
    return F.col("n_positive").cast("double") * F.col("n_negative")


def _bucket_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate to one row per distinct score. ``wins`` counts concordant pairs, with each tie counting as half."""
    return _count_labels(scores, *group_cols, "score").withColumn(
        "wins", _count_pairs() / 2
    )


def _merge_score_buckets(
    buckets: DataFrame, keys: Sequence[str], order_col: str, *sum_cols: str
) -> DataFrame:
    """Merge consecutive score buckets, counting each positive as concordant with all negatives in lower buckets."""
    negatives_below = sum_preceding_rows(
        "n_negative", Window.partitionBy(*keys).orderBy(order_col)
    )
    concordant_pairs = (
        F.col("wins") + F.col("n_positive").cast("double") * negatives_below
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("n_positive", "n_negative", "wins", *sum_cols)
    )
    return buckets.withColumn("wins", concordant_pairs).groupBy(*keys).agg(*totals)


def _merge_adjacent_scores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-score label counts into a few buckets per key, ordered by ``RANGE_BUCKET``.

    Each partition is sorted by score only, which is much faster than sorting by key and score. Each Arrow batch
    then produces one bucket per key that it contains.
    """
    sorted_counts = counts.repartitionByRange("score", *keys).sortWithinPartitions(
        "score"
    )
    indexed = sorted_counts.select(
        *keys,
        F.monotonically_increasing_id().alias(RANGE_BUCKET),
        "n_positive",
        "n_negative",
    )
    output_cols = [*indexed.columns, "wins"]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggs = [(RANGE_BUCKET, "min"), ("n_positive", "sum"), ("n_negative", "sum")]
        for batch in batches:
            grouped = pa.table(batch).group_by(keys, use_threads=False)
            buckets = grouped.aggregate(
                [*aggs, ("n_positive", "list"), ("n_negative", "list")]
            )
            count_lists = [
                buckets[f"{name}_list"].combine_chunks()
                for name in ("n_positive", "n_negative")
            ]
            positives, negatives = (
                count_list.flatten().to_numpy() for count_list in count_lists
            )
            key_idx = count_lists[0].value_parent_indices().to_numpy()
            neg_totals = buckets["n_negative_sum"].to_numpy()
            negatives_below = (
                negatives.cumsum()
                - (neg_totals.cumsum() - neg_totals)[key_idx]
                - negatives / 2
            )
            arrays = buckets.select([*keys, *map("_".join, aggs)]).columns
            yield from pa.table(
                [*arrays, np.bincount(key_idx, positives * negatives_below)],
                output_cols,
            ).to_batches()

    return indexed.mapInArrow(
        aggregate_batches, indexed.withColumn("wins", F.lit(0.0)).schema.toNullable()
    )


def evaluate(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the output of ``compute_classification_metrics`` plus label counts and exact ROC-AUC, in a single scan.

    Ties count as half, and the ROC-AUC is 0.0 if either class is absent. Pairs are counted without being
    materialized, and each task sorts only its own partition of the distinct scores.
    """
    counts = _count_labels(scores, *group_cols, "score").withColumn(
        "_flagged", (F.col("score") > DEFAULT_THRESHOLD).cast("int")
    )
    buckets = _merge_adjacent_scores(counts, [*group_cols, "_flagged"]).withColumns(
        {
            "tp": F.col("_flagged") * F.col("n_positive"),
            "fp": F.col("_flagged") * F.col("n_negative"),
        }
    )
    confusion_counts = _merge_score_buckets(
        buckets, group_cols, RANGE_BUCKET, "tp", "fp"
    ).select(
        *group_cols,
        (F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
        "n_positive",
        "n_negative",
        (F.col("n_negative") - F.col("fp")).alias("tn"),
        "fp",
        (F.col("n_positive") - F.col("tp")).alias("fn"),
        "tp",
        ratio_or_zero(F.col("wins"), _count_pairs()).alias("roc_auc"),
    )
    return _with_confusion_matrix_and_metrics(confusion_counts)


def estimate_roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate the ROC-AUC from evenly spaced quantiles of each label's scores, shuffling only sketches.

    The error in each label's distribution is half a quantile step plus the sketch's rank error, which keeps
    ``approx_auc`` within 0.002 of the exact value for any score distribution.
    """
    summaries = build_quantile_sketches(
        scores, [*group_cols, LABEL], {"score": F.col("score")}
    ).select(
        *group_cols, LABEL, "n", evenly_spaced_quantiles(_NUM_QUANTILES).alias("points")
    )

    def count_label(label: int) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col(LABEL) == label, F.col("n"))).over(
                Window.partitionBy(*group_cols)
            )
        )

    with_counts = summaries.withColumns(
        {"positives": count_label(1), "negatives": count_label(0)}
    )
    keys = [*group_cols, "positives", "negatives"]
    quantiles = with_counts.select(*keys, LABEL, F.explode("points").alias("score"))
    return _merge_score_buckets(
        _bucket_by_score(quantiles, keys), keys, "score"
    ).select(
        *group_cols,
        F.col("positives").alias("n_positive"),
        F.col("negatives").alias("n_negative"),
        ratio_or_zero(F.col("wins"), _count_pairs()).alias("approx_auc"),
    )


def compute_roc_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as an inclusive threshold."""
    cumulative_counts = with_running_totals(
        _count_labels(scores, *group_cols, F.col("score").alias("threshold")),
        group_cols,
        [F.desc("threshold")],
        {"tp": F.col("n_positive"), "fp": F.col("n_negative")},
    )
    return cumulative_counts.select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        ratio_or_zero(F.col("tp"), F.col("tp_total")).alias("tpr"),
        ratio_or_zero(F.col("fp"), F.col("fp_total")).alias("fpr"),
    )


def sweep_thresholds(
    scores: DataFrame,
    group_cols: Sequence[str],
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
) -> DataFrame:
    """Compute the flagged row count and metrics for each alert threshold. Scores at or above it are flagged."""
    max_threshold_met = F.coalesce(
        *(
            F.when(F.col("score") >= pct / 100, pct)
            for pct in sorted(percentages, reverse=True)
        )
    )
    buckets = _count_labels(scores, *group_cols, max_threshold_met.alias("reached"))

    def sum_flagged(count_col: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("reached") >= F.col("threshold_pct"), F.col(count_col)))
        )

    tp = sum_flagged("n_positive")
    fp = sum_flagged("n_negative")
    return (
        buckets.withColumn("threshold_pct", F.explode(F.lit(list(percentages))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            (tp + fp).alias("n_flagged"),
            tp.alias("tp"),
            fp.alias("fp"),
            (F.sum("n_positive") - tp).alias("fn"),
        )
        .withColumns(_build_metric_columns())
    )


def flag_best_models(candidates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``selected``, true for the model with the highest ROC-AUC in each group, and ``n_candidates``.

    ``candidates`` has one evaluation row per ``model_name``. Ties are broken by the order of ``MODEL_KINDS``.
    """
    group_window = Window.partitionBy(*group_cols)
    rank_window = group_window.orderBy(
        F.round("roc_auc", 12).desc(),
        F.array_position(F.lit(list(MODEL_KINDS)), F.col("model_name")),
    )
    return candidates.withColumns(
        {
            "selected": F.row_number().over(rank_window) == 1,
            "n_candidates": F.count("*").over(group_window),
        }
    )


def select_best_model_per_trial(scores: DataFrame) -> DataFrame:
    """Return the evaluation metrics of the best model in each trial."""
    return flag_best_models(
        evaluate(scores, ["trial_id", "model_name"]), ["trial_id"]
    ).filter("selected")
