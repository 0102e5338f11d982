"""Parse uploaded CSV files, stored as one row per line, using each file's own header.

A file's lowest-numbered line is its header; every later non-empty line is one record. A line is malformed
(``readable`` is false) if its quotes are unbalanced, its field count differs from the header's, or a numeric
feature contains something other than a finite decimal number or a missing value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.csv_fields import (
    parse_finite_double,
    has_balanced_quotes,
    split_fields,
    null_if_missing,
)
from gradewatch.functions.scalars import prevent_pushdown
from gradewatch.operators.skew import lookup_join
from gradewatch.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

LINE_KEY = ("file_name", "line_no")
TEXT_COLUMNS = ("student_id", "course_id", *CATEGORICAL_FEATURES)
VALUE_COLUMNS = (*TEXT_COLUMNS, *NUMERIC_FEATURES)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header, size, and whether it has all features required for scoring."""
    files = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
        F.count_if(F.col("line_text") != "").alias("n_filled_lines"),
    )
    missing_columns = F.array_except(F.lit(list(FEATURES)), "header")
    return files.withColumn("header", split_fields(F.col("header_text"))).select(
        "file_name",
        "header_no",
        "header_text",
        "header",
        F.size("header").alias("n_columns"),
        (F.col("n_filled_lines") - (F.col("header_text") != "").cast("int")).alias(
            "n_data_lines"
        ),
        missing_columns.alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(*FEATURES)).alias("extra_columns"),
        (F.size(missing_columns) == 0).alias("accepted"),
    )


def read_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` to every file in ``headers``, retaining the file's ``missing_columns``."""
    return parse_lines(get_data_lines(lines, headers), "missing_columns")


def get_data_lines(
    lines: DataFrame, headers: DataFrame, size_column: str | None = None
) -> DataFrame:
    """Join data lines to their ``parse_file_headers`` row and add the ``positions`` of the ``VALUE_COLUMNS``.

    If ``headers`` is materialized, pass ``size_column`` so the join can identify large files.
    """
    positions = F.transform(
        F.lit(list(VALUE_COLUMNS)), lambda name: F.array_position("header", name) - 1
    )
    layouts = headers.withColumn("positions", positions.cast("array<int>"))
    non_empty_lines = lookup_join(
        lines.filter(F.col("line_text") != ""),
        layouts,
        ["file_name"],
        size_column=size_column,
    )
    return non_empty_lines.filter(F.col("line_no") > F.col("header_no"))


def parse_lines(data_lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each line into a ``readable`` flag and typed ``VALUE_COLUMNS``, retaining ``passthrough_columns``.

    All ``VALUE_COLUMNS`` are null for malformed lines.
    """
    line = F.col("line_text")
    numeric_strings = F.slice("texts", len(TEXT_COLUMNS) + 1, len(NUMERIC_FEATURES))
    is_readable = (
        has_balanced_quotes(line)
        & (F.size("fields") == F.col("n_columns"))
        & (
            F.size(F.array_compact("numbers"))
            == F.size(F.array_compact(numeric_strings))
        )
    )
    parsed = (
        data_lines.withColumn("fields", split_fields(line))
        .withColumn(
            "texts",
            F.transform(
                "positions", lambda position: null_if_missing(F.get("fields", position))
            ),
        )
        .withColumn("numbers", F.transform(numeric_strings, _parse_number))
        .withColumn("readable", prevent_pushdown(is_readable))
        .withColumns(
            {
                name: F.when(F.col("readable"), F.col(name))
                for name in ("texts", "numbers")
            }
        )
    )
    return parsed.selectExpr(
        *LINE_KEY,
        "line_text",
        *passthrough_columns,
        "readable",
        *(f"get(texts, {index}) AS {name}" for index, name in enumerate(TEXT_COLUMNS)),
        *(
            f"get(numbers, {index}) AS {name}"
            for index, name in enumerate(NUMERIC_FEATURES)
        ),
    )


def _parse_number(field: Column, feature_no: Column) -> Column:
    is_boolean_literal = (
        feature_no == NUMERIC_FEATURES.index("hostel_resident")
    ) & field.isin("True", "False")
    return F.when(is_boolean_literal, (field == "True").cast("double")).otherwise(
        parse_finite_double(field)
    )


def derive_missing_trend(records: DataFrame) -> DataFrame:
    """Return each readable line's CGPA trend, ``derived`` from the CGPA if the file has no trend column.

    ``previous_sem_gpa`` defaults to 0 if the column is absent. Files with neither trend nor CGPA are excluded.
    """

    def is_column_missing(column: str) -> Column:
        return F.array_contains("missing_columns", column)

    is_derived = is_column_missing("cgpa_trend")
    previous_gpa = F.when(is_column_missing("previous_sem_gpa"), 0.0).otherwise(
        F.col("previous_sem_gpa")
    )
    trend = F.when(is_derived, F.col("cgpa_this_semester") - previous_gpa).otherwise(
        F.col("cgpa_trend")
    )
    valid_records = records.filter(
        F.col("readable") & ~(is_derived & is_column_missing("cgpa_this_semester"))
    )
    return valid_records.select(
        *LINE_KEY, is_derived.alias("derived"), trend.alias("cgpa_trend")
    )
