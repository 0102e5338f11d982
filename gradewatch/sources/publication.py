"""Publish job output to a stable path for downstream consumers.

A job writes to a staging folder, which is then renamed to the output path. Readers always see one complete
result, never mixed with an earlier one. Results are never deleted: the previous one is archived in
``PATH.replaced``, and retention is up to the user. The output path is briefly missing between the two renames;
if a job fails at that point, rerunning it publishes as usual.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradewatch.session import run_concurrently
from gradewatch.sources import files


class Publication:
    """An output folder containing the latest result of one job type."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    @contextmanager
    def replacement(self, kind: str) -> Iterator[str]:
        """Yield a staging path that is published when the block exits without an error.

        Only an empty folder or output of the same ``kind`` is replaced, so a mistyped path cannot clobber other data.
        """
        marker_file = f"_gradewatch_{kind}"
        archive_folder = f"{self.path}.replaced"
        existing_entries = files.list_folder(self.spark, self.path)
        if existing_entries and marker_file not in existing_entries:
            raise FileExistsError(
                f"{self.path} holds something other than an earlier result of this job"
            )
        with files.temporary_folder(
            self.spark, "unpublished", archive_folder
        ) as staging_folder:
            yield f"{staging_folder}/result"
            files.touch(self.spark, f"{staging_folder}/result/{marker_file}")
            if existing_entries is not None:
                archive_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
                files.rename(self.spark, self.path, f"{archive_folder}/{archive_name}")
            files.rename(self.spark, f"{staging_folder}/result", self.path)

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish Parquet tables together, one subfolder per table name, and read them back."""
        with self.replacement("_".join(tables)) as staging_folder:
            write_tables(tables, staging_folder)
        return {name: self.read(name, df.schema) for name, df in tables.items()}

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a published Parquet table."""
        return self.spark.read.load(f"{self.path}/{name}", "parquet", schema)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write one or more Parquet tables concurrently, each to a new subfolder named after the table."""
    write_actions = [
        partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, write_actions)
