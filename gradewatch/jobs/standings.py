"""Publish every student's standing as CSV, for downstream tools that read directly from a path."""

from pyspark.sql import DataFrame

from gradewatch.operators.progression import compute_standings
from gradewatch.sources.csv_files import read_csv, write_csv
from gradewatch.sources.publication import Publication


def publish_standings(records_df: DataFrame, output: Publication) -> DataFrame:
    """Overwrite the CSV files at ``output`` with the standings computed from ``records_df``, and read them back."""
    standings_df = compute_standings(records_df)
    with output.replacement("standings") as staging_dir:
        write_csv(standings_df, staging_dir, keep_empty_text=True)
    return read_csv(output.spark, output.path, standings_df.schema)
