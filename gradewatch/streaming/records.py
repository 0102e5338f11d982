"""Streaming queries over labelled records as they arrive in the record store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradewatch.operators.reports import department_counts
from gradewatch.operators.views import (
    PARTIAL_COLUMNS,
    VIEW_SOURCE_COLUMNS,
    build_merge_aggregates,
    build_view_partials,
)
from gradewatch.schema import (
    BOOLEAN,
    INT,
    LONG,
    STUDENT_SEMESTER_KEY,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from gradewatch.session import checkpoint
from gradewatch.sources.journal import Journal, Table
from gradewatch.streaming import runner

NEW_RUNS = Table(
    "new_runs",
    struct_of(run_id=TEXT, n_records=LONG, first_record_id=LONG, in_ledger=BOOLEAN),
    key=("run_id",),
)
ANNOUNCEMENTS = Table(
    "announcements", struct_of(run_id=TEXT, in_ledger=BOOLEAN, announced_at=TIMESTAMP)
)

STUDENT_SEMESTERS = Table(
    "student_semesters",
    struct_of(student_id=TEXT, semester=INT, **PARTIAL_COLUMNS),
    key=STUDENT_SEMESTER_KEY,
)
_COUNT_COLUMNS = ("n_student_semesters", "at_risk", "not_at_risk")
DEPARTMENT_COUNTS = Table(
    "department_counts",
    struct_of(department=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)),
)


def announce_new_runs(
    records: DataFrame,
    flagged_ledger: DataFrame,
    sink: Journal,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one ``ANNOUNCEMENTS`` row per run pending training, and upsert its record count into ``NEW_RUNS``.

    ``flagged_ledger`` provides ``is_pending`` for each run; runs missing from it are also treated as new.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        joined_df = batch_df.join(
            flagged_ledger.select("run_id", "is_pending"), "run_id", "left"
        )
        pending_df = joined_df.withColumn(
            "in_ledger", F.isnotnull("is_pending")
        ).filter("is_pending OR NOT in_ledger")
        with sink.commit(token) as commit:
            unannounced_df = commit.upsert(NEW_RUNS, pending_df).join(
                sink.read(ANNOUNCEMENTS), "run_id", "left_anti"
            )
            commit.append(
                ANNOUNCEMENTS,
                unannounced_df.withColumn("announced_at", F.current_timestamp()),
            )

    runs = records.groupBy("run_id").agg(
        F.count("*").alias("n_records"), F.min("record_id").alias("first_record_id")
    )
    return runner.start(runs, "new-runs", sink, process_batch, trigger_interval)


def maintain_department_counts(
    records: DataFrame, sink: Journal, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update ``DEPARTMENT_COUNTS`` incrementally, recomputing only the student-semesters in each micro-batch.

    Late data can change a student-semester's label or department, so each affected student-semester's previous
    contribution is subtracted from the counts and its updated contribution is added.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        partials_df = checkpoint(build_view_partials(batch_df))
        before_df = checkpoint(sink.read(STUDENT_SEMESTERS, keys=partials_df))
        merged_df = (
            partials_df.unionByName(before_df)
            .groupBy(*STUDENT_SEMESTER_KEY)
            .agg(*build_merge_aggregates())
        )
        with sink.commit(token) as commit:
            after_df = commit.upsert(STUDENT_SEMESTERS, merged_df)
            commit.replace(
                DEPARTMENT_COUNTS,
                _apply_count_deltas(sink.read(DEPARTMENT_COUNTS), before_df, after_df),
            )

    return runner.start(
        records.select(*VIEW_SOURCE_COLUMNS),
        "departments",
        sink,
        process_batch,
        trigger_interval,
    )


def _apply_count_deltas(
    counts_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    retractions_df = department_counts(before_df).withColumns(
        {name: -F.col(name) for name in _COUNT_COLUMNS}
    )
    return (
        counts_df.unionByName(retractions_df)
        .unionByName(department_counts(after_df))
        .groupBy("department")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter(F.col("n_student_semesters") > 0)
    )
