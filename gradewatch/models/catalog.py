"""Look up and load models from the model registry."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gradewatch.models.risk_model import RiskModel
from gradewatch.models.trees import MAX_NODES, check_node_count
from gradewatch.operators.registry import (
    get_previous_entry,
    get_latest_entry,
    get_latest_entry_per_kind,
    get_saved_versions,
)
from gradewatch.session import collect_bounded, run_concurrently

# Models that are scored together are all embedded in a single query plan.
MAX_VERSIONS_PER_BATCH = 500


class NoModelError(LookupError):
    """Raised when no model is available for scoring."""


@dataclass(frozen=True)
class RegisteredModel:
    """A model and its registry version."""

    version: int
    model: RiskModel


@dataclass(frozen=True)
class ModelCatalog:
    """A model registry and the artifacts that its entries reference."""

    registry: DataFrame
    artifacts: DataFrame

    def latest(self) -> RegisteredModel:
        """Load the production model. Never falls back to an older version if the artifact is missing."""
        entries = get_latest_entry(self.registry).collect()
        if not entries:
            raise NoModelError(
                "the model registry is absent or empty; train a model before scoring"
            )
        return self._load(entries[0])

    def before(self, version: int) -> RegisteredModel | None:
        """Return the latest loadable model older than ``version``, or None if there is none."""
        entries = get_previous_entry(self.registry, self.artifacts, version).collect()
        return self._load(entries[0]) if entries else None

    def newest_of_each_kind(self) -> list[RegisteredModel]:
        """Return the latest loadable registered model of each kind."""
        return [
            self._load(entry)
            for entry in get_latest_entry_per_kind(
                self.registry, self.artifacts
            ).collect()
        ]

    def every_version(self) -> list[RegisteredModel]:
        """Return all loadable registered model versions. Together they must fit in a single broadcast."""
        versions_df = get_saved_versions(self.registry, self.artifacts)
        referenced_artifacts_df = self.artifacts.join(
            versions_df, "model_path", "left_semi"
        )
        check_node_count(referenced_artifacts_df.agg(F.sum(_n_nodes())).first()[0] or 0)
        entries = collect_bounded(
            versions_df,
            MAX_VERSIONS_PER_BATCH,
            "versions; compare a part of the registry at a time",
        )
        return run_concurrently(
            self.registry.sparkSession,
            [partial(self._load, entry) for entry in entries],
        )

    def _load(self, entry: Row) -> RegisteredModel:
        # Null out oversized trees on the executor so they cannot exhaust driver memory before the size check.
        artifact = (
            self.artifacts.filter(F.col("model_path") == entry.model_path)
            .withColumn("n_nodes", _n_nodes())
            .withColumn("trees", F.when(F.col("n_nodes") <= MAX_NODES, F.col("trees")))
            .toArrow()
        )
        if artifact.num_rows == 0:
            raise NoModelError(
                f"the artifact of model version {entry.version} is gone: {entry.model_path}"
            )
        check_node_count(artifact["n_nodes"][0].as_py())
        return RegisteredModel(entry.version, RiskModel.from_artifact(artifact))


def _n_nodes() -> Column:
    return F.aggregate("trees", F.lit(0), lambda acc, tree: acc + F.size(tree))
