"""Score the same rows with multiple models.

With one column expression per model, each model would read and encode the row again, generating a method too large for
the JVM to compile. Instead, the feature values are sent to Python once and every model scores whole Arrow batches.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gradewatch.functions.scalars import present
from gradewatch.models.risk_model import RiskModel
from gradewatch.models.trees import sum_leaf_values, to_tree_arrays
from gradewatch.schema import LOGISTIC_REGRESSION, RANDOM_FOREST

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# On smaller batches, the overhead of calling NumPy for each tree split outweighs the computation.
_BATCH_ROWS = 40_000

# A numeric column with NaN for nulls, or a dictionary-encoded column: (categories including None, per-row indices).
_Values = np.ndarray | tuple[list[str | None], np.ndarray]
# A model input as (source column index, category, fill value, weight).
_Input = tuple[int, str | None, float, float]


def predict_probabilities(models: Sequence[RiskModel]) -> Column:
    """Return an array column with each model's ``probability`` for the row."""
    col_indices: dict[tuple[str, bool], int] = {}
    model_params = []
    for model in models:
        inputs = []
        for feature in model.inputs:
            col_idx = col_indices.setdefault(
                (feature.source_column, feature.category is None), len(col_indices)
            )
            inputs.append(
                (col_idx, feature.category, feature.fill_value, feature.weight)
            )
        model_params.append(
            (model.kind, model.intercept, inputs, to_tree_arrays(model.trees))
        )
    if not col_indices:
        return F.array(*(model.probability for model in models)).cast("array<double>")
    models_bc = SparkSession.active().sparkContext.broadcast(model_params)

    @F.arrow_udf("array<double>")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _coalesce_batches(batches):
            values = [_decode_column(column) for column in batch.flatten()]
            scores = np.column_stack(
                [
                    _predict_batch(*model, values, len(batch))
                    for model in models_bc.value
                ]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * scores.shape[1], scores.ravel()
            )

    source_cols = (
        present(name) if is_numeric else F.col(name).cast("string")
        for name, is_numeric in col_indices
    )
    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in a filter.
    return predict_udf.asNondeterministic()(F.struct(*source_cols))


def _coalesce_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BATCH_ROWS:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def _decode_column(column: pa.Array) -> _Values:
    if pa.types.is_floating(column.type):
        return column.to_numpy(zero_copy_only=False)
    encoded = column.dictionary_encode(null_encoding="encode")
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy().astype(np.intp)


def _predict_batch(
    kind: str,
    intercept: float,
    inputs: Sequence[_Input],
    trees: list[tuple],
    values: Sequence[_Values],
    n_rows: int,
) -> np.ndarray:
    if kind == LOGISTIC_REGRESSION:
        col_indices = dict.fromkeys(idx for idx, *_ in inputs)
        terms = (
            _linear_term(
                [feature for feature in inputs if feature[0] == idx], values[idx]
            )
            for idx in col_indices
        )
        raw_scores = sum(terms, np.zeros(n_rows))
    else:
        columns = [
            (
                _fill_nan(values[idx], fill)
                if category is None
                else _lookup_by_category(values[idx], {category: 1.0}, fill)
            )
            for idx, category, fill, _ in inputs
        ]
        raw_scores = sum_leaf_values(
            trees, np.array(columns).reshape(len(inputs), n_rows)
        )
    if kind == RANDOM_FOREST:
        return raw_scores / max(len(trees), 1)
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-(raw_scores + intercept)))


def _linear_term(inputs: Sequence[_Input], values: _Values) -> np.ndarray:
    _, categories, fill_values, weights = zip(*inputs, strict=True)
    if categories[0] is None:
        return _fill_nan(values, fill_values[0]) * weights[0]
    imputed_term = sum(
        weight * fill for weight, fill in zip(weights, fill_values, strict=True)
    )
    return _lookup_by_category(
        values, dict(zip(categories, weights, strict=True)), imputed_term
    )


def _fill_nan(values: np.ndarray, fill_value: float) -> np.ndarray:
    return np.where(np.isnan(values), fill_value, values)


def _lookup_by_category(
    values: _Values, mapping: Mapping[str, float], fill_value: float
) -> np.ndarray:
    categories, indices = values
    return np.array(
        [fill_value if cat is None else mapping.get(cat, 0.0) for cat in categories]
    ).take(indices)
