"""Maintain the run ledger and track the runs that a model has not been trained on.

The ledger is ordered by ``created_at``, then ``run_id``. A marker holds the ID of the last run trained on. Later
runs are pending, and all runs are pending if the marker matches none. The ledger grows with the record store, so
it is never collected, broadcast or sorted in a single task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.scalars import WHITESPACE_CHARS, zero_if_null, present
from gradewatch.operators.ordering import with_rank
from gradewatch.operators.skew import lookup_join
from gradewatch.schema import LABEL, NUMERIC_FEATURES
from gradewatch.session import collect_bounded

LEDGER_ORDER = ("created_at", "run_id")
MAX_MODELS_FOLDERS = 1_000


def run_sizes(df: DataFrame, count_col: str = "n_records") -> DataFrame:
    """Return the row count of each run in the column ``count_col``."""
    return df.groupBy("run_id").agg(F.count("*").alias(count_col))


def build_ledger_entries(marks: DataFrame) -> DataFrame:
    """Build one ledger row per ingested batch, using its latest ``recorded_at`` as ``created_at``."""
    return marks.groupBy("run_id").agg(
        F.max("recorded_at").alias("created_at"), F.count("*").alias("n_records")
    )


def upsert_runs(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the ledger by ``run_id``, recording each row's outcome in ``action``."""
    in_ledger = F.isnotnull("old.created_at")
    in_updates = F.isnotnull("new.created_at")
    action = (
        F.when(~in_updates, "kept").when(in_ledger, "replaced").otherwise("inserted")
    )
    joined = ledger.alias("old").join(updates.alias("new"), "run_id", "full")
    return joined.select(
        "run_id",
        F.coalesce("new.created_at", "old.created_at").alias("created_at"),
        F.coalesce("new.n_records", "old.n_records").alias("n_records"),
        action.alias("action"),
    )


def _build_pending_conditions(
    ledger: DataFrame, marker_texts: Iterable[str | None]
) -> list[Column]:
    """Build one predicate per marker that is true for pending ledger rows."""
    markers = [(text or "").strip(WHITESPACE_CHARS) for text in marker_texts]
    marker_runs = ledger.filter(
        F.col("run_id").isin([marker for marker in markers if marker])
    )
    marker_micros = dict(
        marker_runs.select("run_id", F.unix_micros("created_at")).collect()
    )

    def is_after(marker: str) -> Column:
        created_at = F.col("created_at")
        marker_ts = F.timestamp_micros(F.lit(marker_micros[marker]))
        return (created_at > marker_ts) | (
            (created_at == marker_ts) & (F.col("run_id") > marker)
        )

    return [
        is_after(marker) if marker in marker_micros else F.lit(True)
        for marker in markers
    ]


def flag_pending(ledger: DataFrame, marker_text: str | None) -> DataFrame:
    """Add ``is_pending`` to the ledger for the given marker."""
    (is_pending,) = _build_pending_conditions(ledger, [marker_text])
    return ledger.withColumn("is_pending", is_pending)


def flag_pending_records(records: DataFrame, flagged_ledger: DataFrame) -> DataFrame:
    """Join each record to its run's ``is_pending`` flag, which is null for runs missing from the ledger."""
    return lookup_join(
        records, flagged_ledger.select("run_id", "is_pending"), ["run_id"], "left"
    )


def _get_pending_by_folder(ledger: DataFrame, markers: DataFrame) -> DataFrame:
    folders = collect_bounded(markers, MAX_MODELS_FOLDERS, "models folders")
    conditions = _build_pending_conditions(
        ledger, (folder.marker_text for folder in folders)
    )
    pending_dirs = F.array(
        *(
            F.when(cond, folder.models_dir)
            for folder, cond in zip(folders, conditions, strict=True)
        )
    )
    pairs = ledger.select(
        F.explode(pending_dirs.cast("array<string>")).alias("models_dir"),
        "run_id",
        "created_at",
    )
    return pairs.filter(F.isnotnull("models_dir"))


def get_pending_runs(ledger: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the pending runs for each models folder, with their rank in ledger order as ``pending_no``."""
    return with_rank(
        _get_pending_by_folder(ledger, markers),
        ["models_dir"],
        LEDGER_ORDER,
        "pending_no",
    )


def summarize_backlog(
    records: DataFrame, pending_runs: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the number of pending runs, their actual row count in the record store, and the latest run's ID."""
    return (
        pending_runs.join(run_sizes(records, "stored_rows"), "run_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_pending_runs"),
            zero_if_null(F.sum("stored_rows")).alias("new_records"),
            F.max(F.struct(*LEDGER_ORDER))["run_id"].alias("next_marker"),
        )
    )


def summarize_backlog_by_folder(
    records: DataFrame, ledger: DataFrame, markers: DataFrame
) -> DataFrame:
    """Apply ``summarize_backlog`` to each models folder and flag the folders due for retraining."""
    backlogs = summarize_backlog(
        records, _get_pending_by_folder(ledger, markers), "models_dir"
    )
    return markers.join(backlogs, "models_dir", "left").select(
        "models_dir",
        zero_if_null("n_pending_runs").alias("n_pending_runs"),
        zero_if_null("new_records").alias("new_records"),
        F.isnotnull("n_pending_runs").alias("retrain_due"),
        "next_marker",
    )


def compute_feature_drift(records: DataFrame, flagged_ledger: DataFrame) -> DataFrame:
    """Compare the mean of each numeric feature and of the label between trained and pending runs."""
    names = (*NUMERIC_FEATURES, LABEL)
    aggs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.sum(value).alias("total"),
            F.count(value).alias("n"),
        )
        for name, value in zip(names, map(present, names), strict=True)
    ]
    run_totals = (
        records.groupBy("run_id")
        .agg(F.array(*aggs).alias("totals"))
        .join(flagged_ledger, "run_id")
        .select("is_pending", F.inline("totals"))
    )
    all_features = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias("feature")
    )

    def sum_by_status(name: str, is_pending: bool) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("is_pending") == is_pending, F.col(name)))
        )

    by_feature = run_totals.unionByName(all_features, allowMissingColumns=True).groupBy(
        "feature"
    )
    means = by_feature.agg(
        sum_by_status("n", False).alias("n_trained"),
        sum_by_status("n", True).alias("n_pending"),
        F.try_divide(sum_by_status("total", False), sum_by_status("n", False)).alias(
            "trained_mean"
        ),
        F.try_divide(sum_by_status("total", True), sum_by_status("n", True)).alias(
            "pending_mean"
        ),
    )
    return means.withColumn("mean_shift", F.col("pending_mean") - F.col("trained_mean"))
