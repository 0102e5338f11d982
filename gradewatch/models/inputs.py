"""Feature encoding: convert source columns into numeric model inputs.

Categorical columns are always encoded by looking up the category's index, so neither query plan size nor lookup
time depends on cardinality.
"""

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.scalars import zero_if_null, present

CATEGORY_PREFIX = "cat__"
NUMBER_PREFIX = "num__"

_CATEGORIES_PER_BUCKET = 16


@dataclass(frozen=True)
class ModelInput:
    """A numeric feature, or a one-hot indicator for one category of a column.

    Missing values are imputed with ``fill_value``. ``weight`` is used only by linear models.
    """

    feature: str
    source_column: str
    fill_value: float
    weight: float = 0.0
    importance: float = 0.0

    @classmethod
    def for_number(cls, column: str, fill_value: float) -> Self:
        """Create a passthrough input for a numeric column."""
        return cls(f"{NUMBER_PREFIX}{column}", column, fill_value)

    @classmethod
    def for_category(cls, column: str, category: str, is_fill: bool) -> Self:
        """Create a one-hot indicator input. Set ``is_fill`` if missing values are imputed with this category."""
        return cls(f"{CATEGORY_PREFIX}{column}_{category}", column, float(is_fill))

    @property
    def category(self) -> str | None:
        """The category that this input encodes, or None for a numeric input."""
        prefix = f"{CATEGORY_PREFIX}{self.source_column}_"
        return (
            self.feature.removeprefix(prefix)
            if self.feature.startswith(prefix)
            else None
        )

    def number(self) -> Column:
        """Return the numeric source column with missing values imputed."""
        return F.coalesce(present(self.source_column), F.lit(self.fill_value))


def input_vector(inputs: Sequence[ModelInput]) -> Column:
    """Build the feature vector as an array of doubles. Unknown categories are encoded as all zeros."""

    def encode_column(column_inputs: list[ModelInput]) -> Column:
        if column_inputs[0].category is None:
            return F.array(*(model_input.number() for model_input in column_inputs))
        # Slicing this array gives a one-hot vector for any index, or all zeros.
        one_hot_template = _compact_literal(
            [0] * len(column_inputs) + [1] + [0] * len(column_inputs), "array<double>"
        )
        indicators = F.slice(
            one_hot_template,
            len(column_inputs) + 1 - _category_index(column_inputs),
            len(column_inputs),
        )
        return F.coalesce(
            indicators,
            _compact_literal(
                [model_input.fill_value for model_input in column_inputs],
                "array<double>",
            ),
        )

    return F.concat(
        F.array().cast("array<double>"),
        *map(encode_column, _group_by_source_column(inputs)),
    )


def with_sparse_inputs(
    df: DataFrame, inputs: Sequence[ModelInput], *passthrough_columns: Column
) -> DataFrame:
    """Select ``passthrough_columns`` and ``features``, a sparse MLlib vector with the values of ``input_vector``."""
    feature_columns, index_columns = {}, []
    for column_inputs in _group_by_source_column(inputs):
        name = f"input_{len(feature_columns)}"
        if column_inputs[0].category is None:
            feature_columns[name] = column_inputs[0].number().alias(name)
        else:
            fill_index = next(
                (
                    i
                    for i, model_input in enumerate(column_inputs)
                    if model_input.fill_value
                ),
                len(column_inputs),
            )
            # Cardinality metadata lets the encoder fit without a scan. It drops the last index (unknown categories).
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": len(column_inputs) + 1}
            }
            feature_columns[f"{name}_indicators"] = F.coalesce(
                _category_index(column_inputs), F.lit(fill_index)
            ).alias(name, metadata=metadata)
            index_columns.append(name)

    encoded_df = df.select(*passthrough_columns, *feature_columns.values())
    if index_columns:
        encoder = OneHotEncoder(
            inputCols=index_columns,
            outputCols=[f"{name}_indicators" for name in index_columns],
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    assembled_df = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(encoded_df)
    # Strip the nominal metadata, or trees would use categorical splits on the indicators instead of thresholds.
    continuous_features = F.col("features").alias(
        "features", metadata={"ml_attr": {"num_attrs": len(inputs)}}
    )
    return assembled_df.select(
        *encoded_df.columns[: len(passthrough_columns)], continuous_features
    )


def lookup_by_category(
    column: str, mapping: Mapping[str, float], fill_value: float = 0.0
) -> Column:
    """Map each row's category to its value, using 0.0 for unknown categories and ``fill_value`` for nulls."""
    return F.when(F.isnull(column), fill_value).otherwise(
        zero_if_null(_look_up(column, mapping, "double"))
    )


def _group_by_source_column(inputs: Sequence[ModelInput]) -> list[list[ModelInput]]:
    return [
        list(group)
        for _, group in groupby(inputs, lambda model_input: model_input.source_column)
    ]


def _category_index(indicators: list[ModelInput]) -> Column:
    """Return the index of a row's category in ``indicators``: ``len(indicators)`` if unknown, null if missing."""
    column = indicators[0].source_column
    index_by_category = {
        indicator.category: i for i, indicator in enumerate(indicators)
    }
    return F.when(
        F.isnotnull(column),
        F.coalesce(_look_up(column, index_by_category, "int"), F.lit(len(indicators))),
    )


def _look_up(column: str, mapping: Mapping[str, float], value_type: str) -> Column:
    """Look up a column in ``mapping``, hash-bucketed into small maps because Spark map lookups are linear scans."""
    buckets: list[dict[str, float]] = [
        {} for _ in range(len(mapping) // _CATEGORIES_PER_BUCKET + 1)
    ]
    for category, value in mapping.items():
        buckets[zlib.crc32(category.encode()) % len(buckets)][category] = value
    lookup_key = F.col(column).cast("string")
    bucket_index = (F.crc32(lookup_key.cast("binary")) % len(buckets)).cast("int")
    return F.try_element_at(
        _compact_literal(buckets, f"array<map<string, {value_type}>>")[bucket_index],
        lookup_key,
    )


def _compact_literal(value: list, data_type: str) -> Column:
    """Build a literal of any size as a single query plan node, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
