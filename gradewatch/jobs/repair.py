"""Clean the record store before training: deduplicate course rows and recompute their labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.scalars import all_not_null, zero_if_null, present
from gradewatch.operators.labels import (
    join_semester_results,
    compute_semester_results,
    build_semester_aggregates,
    build_stored_result_columns,
    with_cgpa_and_label,
)
from gradewatch.operators.ledger import run_sizes
from gradewatch.operators.skew import HOT_KEY_ROWS, AddTotals, apply_with_group_totals
from gradewatch.schema import COURSE_ROW_KEY, RUN_SEMESTER_KEY
from gradewatch.session import run_concurrently
from gradewatch.sources.files import temporary_folder
from gradewatch.sources.publication import write_table
from gradewatch.sources.record_store import LEDGER, RECORDS, SUPERSEDED, RecordStore


def repair(store: RecordStore) -> None:
    """Quarantine superseded duplicates, recompute complete semesters, and update the ledger's row counts.

    All three changes share one commit, so an interrupted repair has no effect. The job is idempotent.
    Ledger timestamps are preserved, so a repair alone does not mark any run as pending.
    """
    store.require()
    with temporary_folder(
        store.spark, "repair"
    ) as temp_dir, store.journal.commit() as commit:
        # Both tables derive from these rows, and materializing them once is far cheaper than shuffling them twice.
        flagged_df = write_table(repair_records(store.records()), f"{temp_dir}/marked")
        deduplicated_df, _ = run_concurrently(
            store.spark,
            [
                lambda: commit.replace(
                    RECORDS, flagged_df.filter(F.isnull("superseded_by"))
                ),
                lambda: commit.append(
                    SUPERSEDED, flagged_df.filter(F.isnotnull("superseded_by"))
                ),
            ],
        )
        ledger_df = (
            store.ledger()
            .drop("n_records")
            .join(run_sizes(deduplicated_df), "run_id", "left")
        )
        commit.replace(
            LEDGER, ledger_df.withColumn("n_records", zero_if_null("n_records"))
        )


def repair_records(
    records_df: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add ``superseded_by`` to all records and recompute results for retained rows. Output is clustered by run."""

    def flag_and_recompute(df: DataFrame, add_totals: AddTotals) -> DataFrame:
        return with_recomputed_results(with_superseding_row(df, add_totals), add_totals)

    return apply_with_group_totals(
        records_df, RUN_SEMESTER_KEY, flag_and_recompute, hot_key_rows
    )


def with_superseding_row(records_df: DataFrame, add_totals: AddTotals) -> DataFrame:
    """Add ``superseded_by``: the highest ``record_id`` for the same run, student, semester and course.

    It is null for the latest row of each key. A row with a null key column is never superseded.
    """
    with_latest_id_df = add_totals(
        records_df, COURSE_ROW_KEY, {"newest": F.max("record_id")}
    )
    superseded_by = F.when(
        all_not_null(COURSE_ROW_KEY), F.nullif("newest", "record_id")
    )
    return with_latest_id_df.select(
        *records_df.columns, superseded_by.alias("superseded_by")
    )


def with_recomputed_results(flagged_df: DataFrame, add_totals: AddTotals) -> DataFrame:
    """Recompute the CGPA, trend, failure count and label of each complete semester from its course rows.

    Superseded rows are excluded from the aggregates and left unchanged. A semester with any missing course, credits,
    grade or attendance keeps its stored results, since they may have been computed before the value was lost.
    """
    is_retained = F.isnull("superseded_by")
    aggregates = build_semester_aggregates(is_retained) | {
        "is_complete": F.every(_is_complete() | ~is_retained)
    }
    results_df = with_cgpa_and_label(
        add_totals(flagged_df, RUN_SEMESTER_KEY, aggregates), "semester_label"
    )
    should_recompute = (
        is_retained & all_not_null(RUN_SEMESTER_KEY) & F.col("is_complete")
    )
    updates = {
        name: F.when(should_recompute, value).otherwise(F.col(name))
        for name, value in build_stored_result_columns().items()
    }
    return results_df.withColumns(updates).select(*flagged_df.columns)


def flag_recomputed(records_df: DataFrame) -> DataFrame:
    """Join in the results of complete semesters, and add a ``recomputed`` flag that is true for their rows."""
    complete_df = compute_semester_results(
        records_df, F.every(_is_complete()).alias("is_complete")
    ).filter("is_complete")
    return join_semester_results(records_df, complete_df, "left").withColumn(
        "recomputed", F.isnotnull("n_courses")
    )


def _is_complete() -> Column:
    has_grade = all_not_null(
        ("course_id", "credit_value", "grade_point", "grade_category")
    )
    return has_grade & present("attendance_rate").isNotNull()
