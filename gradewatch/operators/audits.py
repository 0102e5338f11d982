"""Data quality audits for the record store, which has no key constraints and allows a run to be ingested repeatedly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions import grading
from gradewatch.functions.scalars import all_not_null, zero_if_null, present
from gradewatch.operators.labels import compute_semester_results
from gradewatch.operators.ledger import run_sizes
from gradewatch.operators.marks import VALID_RANGES
from gradewatch.schema import (
    COURSE_ROW_KEY,
    LABEL,
    RUN_SEMESTER_KEY,
    STUDENT_SEMESTER_KEY,
)


def reconcile_ledger(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each run's row count in the ledger with its row count in the record store."""
    ledger_count = F.col("n_records")
    stored_count = zero_if_null("stored_rows")
    status = (
        F.when(ledger_count.isNull(), "unlisted")
        .when(stored_count > ledger_count, "more_stored")
        .when(stored_count < ledger_count, "fewer_stored")
        .otherwise("match")
    )
    return ledger.join(run_sizes(records, "stored_rows"), "run_id", "full").select(
        "run_id",
        ledger_count.alias("ledger_records"),
        stored_count.alias("stored_rows"),
        status.alias("status"),
    )


def find_duplicate_course_rows(records: DataFrame) -> DataFrame:
    """Find duplicate course row keys within each run. ``n_variants`` is 1 if the rows are exact duplicates."""
    content_cols = [name for name in records.columns if name != "record_id"]
    variants = (
        records.filter(all_not_null(COURSE_ROW_KEY))
        .groupBy(*content_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min("record_id").alias("first"),
            F.max("record_id").alias("last"),
        )
    )
    key_counts = variants.groupBy(*COURSE_ROW_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_variants"),
        F.min("first").alias("first_record_id"),
        F.max("last").alias("last_record_id"),
    )
    return key_counts.filter(F.col("n_rows") > 1)


def find_student_id_collisions(records: DataFrame) -> DataFrame:
    """Find student IDs used by multiple runs, with counts of shared semesters and of those with conflicting labels."""
    records_with_id = records.filter(F.isnotnull("student_id"))
    enrolments = records_with_id.groupBy("student_id", "run_id", "department").count()
    students = enrolments.groupBy("student_id").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.sum("count").alias("n_records"),
        F.count_distinct("department").alias("n_departments"),
    )
    shared_semesters = (
        records_with_id.filter(F.isnotnull("semester"))
        .groupBy(*RUN_SEMESTER_KEY)
        .agg(F.max(LABEL).alias("run_label"))
        .groupBy(*STUDENT_SEMESTER_KEY)
        .agg(
            F.count("*").alias("runs"),
            (F.min("run_label") < F.max("run_label")).alias("in_conflict"),
        )
        .filter(F.col("runs") > 1)
    )
    overlaps = shared_semesters.groupBy("student_id").agg(
        F.count("*").alias("n_shared_semesters"),
        F.count_if("in_conflict").alias("n_conflicting_semesters"),
    )
    return (
        students.filter(F.col("n_runs") > 1)
        .join(overlaps, "student_id", "left")
        .fillna(0)
    )


def find_stale_labels(records: DataFrame) -> DataFrame:
    """Find student-semesters whose stored label differs from the recomputed one, and report the ``reason``.

    Labels are computed at ingestion, so late-arriving, corrected and duplicate rows can make them stale.

    * ``stale``: at least one row's label is wrong under every valid imputation of the semester's missing values.
    * ``unverifiable``: the observed values contradict a stored label, but the missing values could justify it.
    * ``unlabelled``: no row has a label.

    ``scholarship_at_risk`` is the correct label, or null if it depends on missing values. ``cgpa`` is null if no row
    has both credits and grade points, and ``stored_label`` is the maximum across the semester's rows.
    """
    results = compute_semester_results(
        records,
        F.max(LABEL).alias("stored_label"),
        F.min(LABEL).alias("lowest_label"),
        F.count(F.col("grade_point") + F.col("credit_value")).alias("n_weighable"),
        _is_at_risk_with_extreme_fills(at_best=True).alias("surely"),
        _is_at_risk_with_extreme_fills(at_best=False).alias("possibly"),
    )
    verified_label = F.when(
        F.col("surely") == F.col("possibly"), F.col("surely").cast("int")
    )
    expected_label = F.coalesce(verified_label, LABEL)
    is_mismatch = (F.col("stored_label") != expected_label) | (
        F.col("lowest_label") != expected_label
    )
    reason = F.when(F.isnull("stored_label"), "unlabelled").when(
        is_mismatch, F.when(verified_label.isNull(), "unverifiable").otherwise("stale")
    )
    return results.filter(reason.isNotNull()).select(
        *RUN_SEMESTER_KEY,
        "n_courses",
        "total_credits",
        F.when(F.col("n_weighable") > 0, F.col("cgpa")).alias("cgpa"),
        "mean_attendance",
        "failed_courses",
        verified_label.alias(LABEL),
        "stored_label",
        reason.alias("reason"),
    )


def _is_at_risk_with_extreme_fills(at_best: bool) -> Column:
    """Build an aggregate that flags at-risk semesters, imputing missing values with the best or worst valid value."""
    pick_bound, extremum = (max, F.greatest) if at_best else (min, F.least)
    points = F.coalesce("grade_point", F.lit(pick_bound(grading.CGPA_RANGE)))
    attendance = F.coalesce(
        present("attendance_rate"), F.lit(pick_bound(VALID_RANGES["attendance_rate"]))
    )
    is_failing = F.coalesce(
        F.col("grade_category").isin(*grading.FAILING_GRADES), F.lit(not at_best)
    )
    credit_bounds = [
        F.coalesce("credit_value", F.lit(bound))
        for bound in VALID_RANGES["credit_value"]
    ]
    # The CGPA is below the threshold if the sum of credit-weighted deviations from the threshold is negative.
    margin = extremum(
        *(credit_value * (points - grading.MIN_CGPA) for credit_value in credit_bounds)
    )
    return (
        (F.sum(margin) < 0)
        | (F.sum(extremum(*credit_bounds)) <= 0)
        | (grading.round_for_comparison(F.avg(attendance)) < grading.MIN_ATTENDANCE)
        | (F.count_if(is_failing) > grading.MAX_FAILED_COURSES)
    )
