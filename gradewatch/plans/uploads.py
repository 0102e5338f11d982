"""Queries over CSV files exchanged with advisers."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.jobs.uploads import load_uploads, score_uploads
from gradewatch.operators.uploads import (
    parse_file_headers,
    read_records,
    derive_missing_trend,
)
from gradewatch.plans.workspace import Workspace
from gradewatch.schema import SCORING_ROWS
from gradewatch.sources.csv_files import read_csv, write_csv
from gradewatch.sources.tables import TableFolder


def upload_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header against the columns required for scoring."""
    headers_df = parse_file_headers(TableFolder(spark, data_dir).read("upload_lines"))
    return headers_df.select(
        "file_name",
        "n_columns",
        "n_data_lines",
        "missing_columns",
        "extra_columns",
        "accepted",
    )


def upload_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded files with differing headers into one typed table, quarantining malformed lines."""
    workspace = Workspace(spark, data_dir)
    return load_uploads(workspace.tables.read("upload_lines"), workspace.export)


def upload_trend_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CGPA trend of uploaded lines, deriving it for older files that were exported without it."""
    lines_df = TableFolder(spark, data_dir).read("upload_lines")
    return derive_missing_trend(read_records(lines_df, parse_file_headers(lines_df)))


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded files with the latest model and export them as CSV with their predictions."""
    workspace = Workspace(spark, data_dir)
    return score_uploads(
        workspace.tables.read("upload_lines"),
        workspace.tables.catalog().latest(),
        workspace.export,
    )


def scoring_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scoring requests as CSV and read them back, preserving string and numeric values."""
    workspace = Workspace(spark, data_dir)
    with workspace.export.replacement("requests") as output_dir:
        write_csv(workspace.tables.read("scoring_rows"), output_dir)
    return read_csv(spark, workspace.export.path, SCORING_ROWS)
