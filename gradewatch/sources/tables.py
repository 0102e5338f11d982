"""Input table readers that always apply the declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradewatch import schema
from gradewatch.models.catalog import ModelCatalog
from gradewatch.operators.ledger import flag_pending
from gradewatch.session import create_local_dataframe
from gradewatch.sources import files

SCHEMAS = {
    "academic_records": schema.ACADEMIC_RECORDS,
    "course_marks": schema.COURSE_MARKS,
    "data_runs": schema.DATA_RUNS,
    "holdout_scores": schema.HOLDOUT_SCORES,
    "model_artifacts": schema.MODEL_ARTIFACTS,
    "model_registry": schema.MODEL_REGISTRY,
    "scoring_rows": schema.SCORING_ROWS,
    "train_markers": schema.TRAIN_MARKERS,
    "upload_lines": schema.UPLOAD_LINES,
    "what_if_profiles": schema.WHAT_IF_PROFILES,
}

# The train_markers entry for the registry and artifacts stored in the same folder.
PRODUCTION_MODELS_DIR = "models"

# Maximum bytes per micro-batch, so that a failure while processing a backlog loses little work.
MAX_DELIVERY_SIZE = 64 << 30


def read_stored_columns(
    spark: SparkSession, paths: list[str], table_schema: StructType
) -> DataFrame:
    """Read only the schema columns present in the Parquet files; Spark would fill missing ones with nulls."""
    file_cols = spark.read.parquet(*paths).columns
    return spark.read.schema(
        StructType([field for field in table_schema if field.name in file_cols])
    ).parquet(*paths)


def read_stream(
    spark: SparkSession, path: str, table_schema: StructType, whole_runs: bool = False
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder or glob.

    With ``whole_runs``, each micro-batch reads all available files so that a multi-file run is not split.
    """
    # By default Spark skips a file that arrives with a modification time over a week old.
    reader = spark.readStream.schema(table_schema).option("maxFileAge", "36500d")
    return (
        reader if whole_runs else reader.option("maxBytesPerTrigger", MAX_DELIVERY_SIZE)
    ).parquet(path)


@dataclass(frozen=True)
class TableFolder:
    """A folder of input tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its full declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        exists = files.find(self.spark, f"{self.path}/{name}.parquet")
        return (
            self.read(name)
            if exists
            else create_local_dataframe(self.spark, [], SCHEMAS[name])
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read only the declared columns present in a table's files, so jobs can detect missing columns."""
        return read_stored_columns(
            self.spark, [f"{self.path}/{name}.parquet"], SCHEMAS[name]
        )

    def stream(self, name: str, whole_runs: bool = False) -> DataFrame:
        """Read a table as a file stream."""
        # The file stream source rejects a path to a single file but accepts a glob that matches one.
        return read_stream(
            self.spark, f"{self.path}/{{{name}.parquet}}", SCHEMAS[name], whole_runs
        )

    def catalog(self) -> ModelCatalog:
        """Return the folder's model registry and artifacts, which are empty until a model is trained."""
        return ModelCatalog(
            self.read_or_empty("model_registry"), self.read_or_empty("model_artifacts")
        )

    def marker(self, models_dir: str = PRODUCTION_MODELS_DIR) -> str | None:
        """Return the marker text identifying the last data run used in training for ``models_dir``, if any."""
        marker_row = (
            self.read_or_empty("train_markers")
            .filter(F.col("models_dir") == models_dir)
            .first()
        )
        return marker_row.marker_text if marker_row else None

    def flagged_ledger(self) -> DataFrame:
        """Return the run ledger with an ``is_pending`` flag based on the production training marker."""
        return flag_pending(self.read("data_runs"), self.marker())
