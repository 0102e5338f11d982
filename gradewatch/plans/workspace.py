"""Scratch workspace that lets a query run a job without modifying its input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators.ledger import flag_pending_records
from gradewatch.session import new_scratch_path
from gradewatch.sources.journal import Journal
from gradewatch.sources.models_folder import ModelsFolder
from gradewatch.sources.publication import Publication
from gradewatch.sources.record_store import RecordStore
from gradewatch.sources.tables import TableFolder


class Workspace:
    """Input tables, plus an empty store, models folder, ``output`` for streams and ``export`` for other results.

    The directories are on the cluster's shared storage and outlive the query, because its result is read from them.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.path = new_scratch_path(spark, "workspace")
        self.tables = TableFolder(spark, data_dir)
        self.store = RecordStore(spark, f"{self.path}/store")
        self.models = ModelsFolder(spark, f"{self.path}/models")
        self.output = Journal(spark, f"{self.path}/output")
        self.export = Publication(spark, f"{self.path}/export")

    def split_records(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Write the records partitioned by ``is_pending`` in one pass and return them as (non-pending, pending)."""
        flagged_df = flag_pending_records(
            self.tables.read("academic_records"), self.tables.flagged_ledger()
        )
        records_df = flagged_df.select(
            *columns, F.col("is_pending").eqNullSafe(True).alias("is_pending")
        )
        records_df.write.partitionBy("is_pending").parquet(f"{self.path}/arrivals")
        partitioned_df = self.tables.spark.read.schema(records_df.schema).parquet(
            f"{self.path}/arrivals"
        )
        return partitioned_df.filter(~F.col("is_pending")).select(
            *columns
        ), partitioned_df.filter("is_pending").select(*columns)

    def copy_store(self) -> None:
        """Copy the input records and their ledger into the store."""
        self.store.import_tables(
            self.tables.read_as_stored("academic_records"),
            self.tables.read("data_runs"),
        )

    def copy_models(self) -> None:
        """Copy the input registry and artifacts into the models folder."""
        self.models.import_catalog(self.tables.catalog())

    def copy_production(self) -> None:
        """Copy the store, the models and the marker of the last run used for training."""
        self.copy_store()
        self.copy_models()
        self.models.move_marker(self.tables.marker())
