"""The student-semester view: course rows aggregated to the grain at which risk is determined.

The view is built from mergeable partial aggregates, so a stored view can be updated incrementally from new
course rows alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.scalars import first_non_null, present
from gradewatch.operators.labels import filter_complete_keys
from gradewatch.operators.skew import lookup_join
from gradewatch.schema import (
    DOUBLE,
    INT,
    LABEL,
    LONG,
    RUN_SEMESTER_KEY,
    STUDENT_SEMESTER_KEY,
    TEXT,
)

# Schema of a partial aggregate. NAME_record is the record_id that the value of NAME came from.
PARTIAL_COLUMNS = {
    "n_records": LONG,
    LABEL: INT,
    "attendance_sum": DOUBLE,
    "attendance_count": LONG,
    "cgpa_this_semester": DOUBLE,
    "department": TEXT,
    "fee_payment_status": TEXT,
    "cgpa_this_semester_record": LONG,
    "department_record": LONG,
    "fee_payment_status_record": LONG,
}
_FIRST_VALUE_COLUMNS = ("cgpa_this_semester", "department", "fee_payment_status")

# The course row columns required to build the view.
VIEW_SOURCE_COLUMNS = (
    "record_id",
    *STUDENT_SEMESTER_KEY,
    LABEL,
    "attendance_rate",
    *_FIRST_VALUE_COLUMNS,
)


def build_semester_view(
    records: DataFrame, keys: Sequence[str] = STUDENT_SEMESTER_KEY
) -> DataFrame:
    """Aggregate per student-semester: max label, mean attendance, and first non-null CGPA, department and fee status.

    The default keys aggregate across runs, as the dashboard does. Pass ``RUN_SEMESTER_KEY`` to separate
    different students who were assigned the same id in different runs.
    """
    return finalize_partials(build_view_partials(records, keys), keys)


def build_view_partials(
    records: DataFrame, keys: Sequence[str] = STUDENT_SEMESTER_KEY
) -> DataFrame:
    """Aggregate course rows with a non-null student and semester into ``PARTIAL_COLUMNS``."""
    return aggregate_partials(filter_complete_keys(records), keys)


def aggregate_partials(
    records: DataFrame, keys: Sequence[str] = STUDENT_SEMESTER_KEY
) -> DataFrame:
    """Aggregate all course rows into ``PARTIAL_COLUMNS``, including rows with null keys."""
    cleaned = records.withColumn("cgpa_this_semester", present("cgpa_this_semester"))
    return cleaned.groupBy(*keys).agg(
        F.count("*").alias("n_records"),
        F.max(LABEL).alias(LABEL),
        F.sum(present("attendance_rate")).alias("attendance_sum"),
        F.count(present("attendance_rate")).alias("attendance_count"),
        *(
            first_non_null(F.col(name), "record_id").alias(name)
            for name in _FIRST_VALUE_COLUMNS
        ),
        *(
            F.min(F.when(F.isnotnull(name), F.col("record_id"))).alias(f"{name}_record")
            for name in _FIRST_VALUE_COLUMNS
        ),
    )


def build_merge_aggregates() -> list[Column]:
    """Build the expressions that merge a key's partial aggregates, computed from disjoint rows, into one."""
    return [
        F.sum("n_records").alias("n_records"),
        F.max(LABEL).alias(LABEL),
        F.sum("attendance_sum").alias("attendance_sum"),
        F.sum("attendance_count").alias("attendance_count"),
        *(
            F.min_by(name, f"{name}_record").alias(name)
            for name in _FIRST_VALUE_COLUMNS
        ),
        *(
            F.min(f"{name}_record").alias(f"{name}_record")
            for name in _FIRST_VALUE_COLUMNS
        ),
    ]


def finalize_partials(
    partials: DataFrame, keys: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Convert partial aggregates to view rows, appending any ``extra_columns``."""
    return partials.select(
        *keys,
        "n_records",
        LABEL,
        "cgpa_this_semester",
        F.try_divide("attendance_sum", "attendance_count").alias("attendance_rate"),
        "department",
        "fee_payment_status",
        *extra_columns,
    )


def with_semester_attribute(
    df: DataFrame, records: DataFrame, column: str
) -> DataFrame:
    """Add a string column's first non-null value for each row's run, student and semester, or 'unknown'."""
    attributes = (
        filter_complete_keys(records)
        .groupBy(*RUN_SEMESTER_KEY)
        .agg(first_non_null(F.col(column), "record_id").alias(column))
    )
    return lookup_join(df, attributes, RUN_SEMESTER_KEY, "left").fillna(
        {column: "unknown"}
    )
