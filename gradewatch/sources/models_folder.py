"""Storage for model artifacts, the JSON model registry, and the marker of the last data run used in training."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gradewatch.models.catalog import ModelCatalog, RegisteredModel
from gradewatch.models.risk_model import RiskModel
from gradewatch.operators.registry import build_new_entries, next_version
from gradewatch.schema import MODEL_ARTIFACTS, MODEL_REGISTRY, TEXT, struct_of
from gradewatch.session import create_local_dataframe
from gradewatch.sources.journal import Journal, Table

ARTIFACTS = Table("artifacts", MODEL_ARTIFACTS)
REGISTRY = Table("registry", MODEL_REGISTRY, file_format="json")
MARKER = Table("marker", struct_of(marker_text=TEXT), file_format="json")

# Local rows are serialized into the task and Spark limits task size, so larger models are written via a broadcast.
_MAX_INLINE_BYTES = 1 << 20


def build_artifact_df(
    spark: SparkSession, model: RiskModel, model_path: str
) -> DataFrame:
    """Serialize a model to a single-row DataFrame for the artifacts table."""
    artifact = model.to_artifact(model_path)
    if artifact.nbytes <= _MAX_INLINE_BYTES:
        return spark.createDataFrame(artifact, MODEL_ARTIFACTS)
    broadcast_artifact = spark.sparkContext.broadcast(artifact)
    return spark.range(1, numPartitions=1).mapInArrow(
        lambda _: broadcast_artifact.value.to_batches(), MODEL_ARTIFACTS
    )


class ModelsFolder:
    """Append-only storage for model artifacts and registry entries. A missing folder reads as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.journal = Journal(spark, path)
        self._loaded: tuple[list[str], RegisteredModel] | None = None

    def catalog(self) -> ModelCatalog:
        """Return a snapshot of the current registry and artifacts."""
        return ModelCatalog(self.journal.read(REGISTRY), self.journal.read(ARTIFACTS))

    def latest(self) -> RegisteredModel:
        """Return the current production model, cached until the registry changes."""
        registry_parts = self.journal.parts(REGISTRY.name)
        if self._loaded is None or self._loaded[0] != registry_parts:
            self._loaded = (registry_parts, self.catalog().latest())
        return self._loaded[1]

    def import_catalog(self, catalog: ModelCatalog) -> None:
        """Overwrite the registry and artifacts with those of an existing catalog."""
        with self.journal.commit() as commit:
            commit.replace(ARTIFACTS, catalog.artifacts)
            commit.replace(REGISTRY, catalog.registry)

    def next_version(self) -> int:
        """Return the next model version, considering all saved artifacts whether registered or not."""
        return next_version(self.journal.read(ARTIFACTS)).first()[0]

    def save(self, model: RiskModel, version: int) -> str:
        """Save a model and return its ``model_path``. The model is not used until it is registered."""
        model_path = f"models/risk_model_v{version}"
        with self.journal.commit() as commit:
            commit.append(ARTIFACTS, build_artifact_df(self.spark, model, model_path))
        return model_path

    def register(self, best_models_df: DataFrame, token: str | None = None) -> None:
        """Append a UTC-timestamped registry entry for each selected model, already evaluated and versioned."""
        entries_df = build_new_entries(
            self.journal.read(REGISTRY), best_models_df, datetime.now(UTC).isoformat()
        )
        with self.journal.commit(token) as commit:
            commit.append(REGISTRY, entries_df)

    def marker(self) -> str | None:
        """Return the marker text identifying the last data run used in training, or None if unset."""
        marker_row = self.journal.read(MARKER).first()
        return marker_row.marker_text if marker_row else None

    def move_marker(self, marker_text: str | None) -> None:
        """Record the last data run used in training."""
        with self.journal.commit() as commit:
            commit.replace(
                MARKER,
                create_local_dataframe(
                    self.spark, [{"marker_text": marker_text}], MARKER.schema
                ),
            )
