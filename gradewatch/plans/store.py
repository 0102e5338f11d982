"""Queries that ingest into the record store, maintain its ledger and audit both."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.jobs.ingestion import ingest, store_status
from gradewatch.jobs.repair import flag_recomputed, repair
from gradewatch.operators import audits, ledger
from gradewatch.plans.workspace import Workspace
from gradewatch.schema import COURSE_ROW_KEY, LABEL
from gradewatch.sources.tables import TableFolder


def ingest_baseline_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the course marks into an empty store, export each batch as CSV, and summarise each run."""
    workspace = Workspace(spark, data_dir)
    return ingest(
        workspace.tables.read("course_marks"),
        workspace.store,
        workspace.export,
        reset=True,
    ).summary()


def ingest_append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the course marks to a copy of the store and return the resulting row counts per run."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_store()
    return store_status(
        workspace.store,
        ingest(
            workspace.tables.read("course_marks"), workspace.store, workspace.export
        ),
    )


def run_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batches into the ledger by run ID and publish the result."""
    workspace = Workspace(spark, data_dir)
    updates_df = ledger.build_ledger_entries(workspace.tables.read("course_marks"))
    return workspace.export.publish(
        ledger=ledger.upsert_runs(workspace.tables.read("data_runs"), updates_df)
    )["ledger"]


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs not yet used for training in each models folder, numbered chronologically."""
    tables = TableFolder(spark, data_dir)
    return ledger.get_pending_runs(
        tables.read("data_runs"), tables.read("train_markers")
    )


def pending_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending records for each models folder and report whether retraining is due."""
    tables = TableFolder(spark, data_dir)
    return ledger.summarize_backlog_by_folder(
        tables.read("academic_records"),
        tables.read("data_runs"),
        tables.read("train_markers"),
    )


def pending_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in feature means between pending runs and runs already used for training."""
    tables = TableFolder(spark, data_dir)
    return ledger.compute_feature_drift(
        tables.read("academic_records"), tables.flagged_ledger()
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the store to find runs with duplicate appends, missing rows or no ledger entry."""
    tables = TableFolder(spark, data_dir)
    return audits.reconcile_ledger(
        tables.read("academic_records"), tables.read("data_runs")
    )


def repeated_course_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate course rows within a run, which training would double-count."""
    return audits.find_duplicate_course_rows(
        TableFolder(spark, data_dir).read("academic_records")
    )


def student_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student IDs reused across runs and report where they collide in the dashboard's pooled view."""
    return audits.find_student_id_collisions(
        TableFolder(spark, data_dir).read("academic_records")
    )


def stale_semester_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student-semesters whose stored label is missing or inconsistent with their rows, with the reason."""
    return audits.find_stale_labels(
        TableFolder(spark, data_dir).read("academic_records")
    )


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate course rows in a copy of the store, relabel its complete semesters and correct its ledger."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_store()
    repair(workspace.store)
    result_columns = (
        "cgpa_this_semester",
        "cgpa_trend",
        "failed_courses_this_semester",
        LABEL,
    )
    return flag_recomputed(workspace.store.records()).select(
        "record_id", *COURSE_ROW_KEY, "recomputed", *result_columns
    )
