"""A fitted risk model stored as plain data, serialized to one Parquet row and evaluated as a column expression."""

from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gradewatch.models.inputs import ModelInput, lookup_by_category, input_vector
from gradewatch.models.trees import sum_tree_predictions
from gradewatch.schema import (
    LOGISTIC_REGRESSION,
    MODEL_ARTIFACTS,
    MODEL_KINDS,
    RANDOM_FOREST,
)

_ARTIFACT_SCHEMA = to_arrow_schema(MODEL_ARTIFACTS)
TREE_TYPE = _ARTIFACT_SCHEMA.field("trees").type.value_type


@dataclass(frozen=True)
class RiskModel:
    """The parameters needed to score a row: imputation values, categories, and weights or trees.

    A tree is a list of nodes with the root first. A split routes to ``left_node`` if the input at
    ``feature_no`` is at most ``threshold``, and to ``right_node`` otherwise.
    """

    kind: str
    inputs: tuple[ModelInput, ...]
    intercept: float = 0.0
    trees: pa.ListArray = field(
        default_factory=lambda: pa.array([], TREE_TYPE), repr=False
    )

    def __post_init__(self) -> None:
        if self.kind not in MODEL_KINDS:
            raise ValueError(f"unknown kind of model: {self.kind}")

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The columns required to score a row."""
        return tuple(dict.fromkeys(feature.source_column for feature in self.inputs))

    @cached_property
    def probability(self) -> Column:
        """The at-risk probability of a row, never null. Cached so that the trees are broadcast only once."""
        if self.kind == LOGISTIC_REGRESSION:
            raw_score = sum(map(self._linear_term, self.source_columns), F.lit(0.0))
        else:
            raw_score = sum_tree_predictions(self.trees, input_vector(self.inputs))
        if self.kind == RANDOM_FOREST:
            return raw_score / max(len(self.trees), 1)
        return 1 / (1 + F.exp(-(raw_score + self.intercept)))

    def _linear_term(self, column: str) -> Column:
        inputs = [feature for feature in self.inputs if feature.source_column == column]
        if inputs[0].category is None:
            return inputs[0].number() * inputs[0].weight
        imputed_term = sum(feature.weight * feature.fill_value for feature in inputs)
        return lookup_by_category(
            column,
            {feature.category: feature.weight for feature in inputs},
            imputed_term,
        )

    def to_artifact(self, model_path: str) -> pa.Table:
        """Serialize the model to a single-row artifacts table."""
        row = {
            "model_path": [model_path],
            "model_kind": [self.kind],
            "intercept": [self.intercept],
            "features": [[asdict(feature) for feature in self.inputs]],
            "trees": pa.ListArray.from_arrays(
                [0, len(self.trees)], self.trees.cast(TREE_TYPE)
            ),
        }
        return pa.table(row, schema=_ARTIFACT_SCHEMA)

    @classmethod
    def from_artifact(cls, artifact: pa.Table) -> Self:
        """Deserialize a model from the first row of an artifacts table."""
        return cls(
            kind=artifact["model_kind"][0].as_py(),
            inputs=tuple(
                ModelInput(**feature) for feature in artifact["features"][0].as_py()
            ),
            intercept=artifact["intercept"][0].as_py(),
            trees=artifact["trees"][0].values,
        )
