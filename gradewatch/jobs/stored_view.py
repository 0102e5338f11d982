"""A materialized student-semester view, updated incrementally without rescanning old course rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators.skew import lookup_join
from gradewatch.operators.views import (
    PARTIAL_COLUMNS,
    VIEW_SOURCE_COLUMNS,
    build_merge_aggregates,
    finalize_partials,
    build_view_partials,
)
from gradewatch.schema import INT, LONG, STUDENT_SEMESTER_KEY, TEXT, struct_of
from gradewatch.session import checkpoint, run_concurrently
from gradewatch.sources.journal import Commit, Journal, Table

# first_merge and last_merge are the commit numbers of the merges that inserted and last updated a row.
PARTIALS = Table(
    "partials",
    struct_of(
        student_id=TEXT,
        semester=INT,
        **PARTIAL_COLUMNS,
        first_merge=INT,
        last_merge=INT
    ),
    key=STUDENT_SEMESTER_KEY,
)
MERGED_RUNS = Table(
    "merged_runs", struct_of(run_id=TEXT, last_record_id=LONG), key=("run_id",)
)


class StoredSemesterView:
    """Materialized view of all course rows merged so far. A merge upserts only the affected student-semesters."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.journal = Journal(spark, path)

    def merge(self, records_df: DataFrame) -> int:
        """Merge whole runs into the view and return the commit number.

        Each run's ``record_id`` high-water mark is committed with the view. Rows at or below it are skipped, so
        merging a run is idempotent, while newly appended rows are picked up.
        """
        if self.journal.parts(MERGED_RUNS.name):
            joined_df = lookup_join(
                records_df, self.journal.read(MERGED_RUNS), ["run_id"], "left"
            )
            unmerged_df = joined_df.filter(
                F.isnull("last_record_id")
                | (F.col("record_id") > F.col("last_record_id"))
            )
            records_df = checkpoint(unmerged_df.select("run_id", *VIEW_SOURCE_COLUMNS))
        watermarks_df = records_df.groupBy("run_id").agg(
            F.max("record_id").alias("last_record_id")
        )
        with self.journal.commit() as commit:
            run_concurrently(
                self.journal.spark,
                [
                    lambda: self._upsert_partials(commit, records_df),
                    lambda: commit.upsert(MERGED_RUNS, watermarks_df),
                ],
            )
        return commit.number

    def _upsert_partials(self, commit: Commit, records_df: DataFrame) -> None:
        merge_number = F.lit(commit.number)
        updates_df = build_view_partials(records_df).withColumns(
            {"first_merge": merge_number, "last_merge": merge_number}
        )
        if self.journal.parts(PARTIALS.name):
            incoming_df = checkpoint(updates_df)
            combined_df = incoming_df.unionByName(
                self.journal.read(PARTIALS, keys=incoming_df)
            )
            updates_df = combined_df.groupBy(*STUDENT_SEMESTER_KEY).agg(
                *build_merge_aggregates(),
                F.min("first_merge").alias("first_merge"),
                merge_number.alias("last_merge")
            )
        commit.upsert(PARTIALS, updates_df)

    def read(self, since_merge: int = 0) -> DataFrame:
        """Return the view, with ``action`` marking each row as inserted, updated or kept after ``since_merge``."""
        action = (
            F.when(F.col("first_merge") > since_merge, "inserted")
            .when(F.col("last_merge") > since_merge, "updated")
            .otherwise("kept")
        )
        return finalize_partials(
            self.journal.read(PARTIALS), STUDENT_SEMESTER_KEY, action.alias("action")
        )
