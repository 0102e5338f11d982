"""Vectorized inference for saved decision trees.

Spark cannot compile hundreds of trees as a single expression, so they are broadcast as arrays
and each tree is evaluated on whole Arrow batches.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gradewatch.session import SizeLimitExceededError

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel feature_no that marks a leaf node.
LEAF = -1
# A node takes 28 bytes, so this caps the broadcast at 280 MB.
MAX_NODES = 10_000_000
# The node indices of a tree up to this size fit in a byte.
_SMALL_TREE_NODES = 256
# Filtering out rows that have reached a leaf costs as much as advancing all rows by one or two levels.
_LEVELS_PER_STEP = 4


class _Tree(NamedTuple):
    """A tree in columnar form, with one array per node field."""

    feature_no: np.ndarray
    threshold: np.ndarray
    left_node: np.ndarray
    right_node: np.ndarray
    leaf_value: np.ndarray


def check_node_count(n_nodes: int) -> None:
    """Raise ``SizeLimitExceededError`` if the model is too large to broadcast."""
    if n_nodes > MAX_NODES:
        raise SizeLimitExceededError(
            f"the model has {n_nodes} tree nodes; at most {MAX_NODES} can be broadcast"
        )


def sum_tree_predictions(trees: pa.ListArray, inputs: Column) -> Column:
    """Sum the predictions of all ``trees`` for the feature array ``inputs``."""
    if len(trees) == 0:
        return F.lit(0.0)
    trees_bc = SparkSession.active().sparkContext.broadcast(to_tree_arrays(trees))

    @F.arrow_udf("double")
    def predict_udf(batch: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(
            batch.flatten().to_numpy().reshape(len(batch), -1).T
        )
        return pa.array(sum_leaf_values(trees_bc.value, columns))

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in a filter.
    return predict_udf.asNondeterministic()(inputs)


def to_tree_arrays(trees: pa.ListArray) -> list[tuple]:
    """Validate the node count and convert the trees to NumPy arrays for broadcasting."""
    nodes = trees.flatten()
    check_node_count(len(nodes))
    end_offsets = np.cumsum(trees.value_lengths().to_numpy())
    fields = [
        np.split(nodes.field(name).to_numpy(), end_offsets)[:-1]
        for name in _Tree._fields
    ]
    return list(zip(*fields, strict=True))


def sum_leaf_values(trees: list[tuple], columns: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values over trees from ``to_tree_arrays``. ``columns`` has shape (n_features, n_rows)."""
    total = np.zeros(columns.shape[1])
    for tree in map(_Tree._make, trees):
        find_leaves = (
            _find_leaves_by_split
            if len(tree.feature_no) <= _SMALL_TREE_NODES
            else _find_leaves_by_level
        )
        total += tree.leaf_value.take(find_leaves(tree, columns))
    return total


def _find_leaves_by_split(
    tree: _Tree, columns: np.ndarray, node: int = 0
) -> np.ndarray:
    """Find leaves by evaluating every split on all rows, which is much faster than per-row traversal in small trees."""
    if tree.feature_no[node] == LEAF:
        return np.array([node], np.uint8)
    left = _find_leaves_by_split(tree, columns, tree.left_node[node])
    right = _find_leaves_by_split(tree, columns, tree.right_node[node])
    goes_right = (columns[tree.feature_no[node]] > tree.threshold[node]).view(np.uint8)
    return left + (right - left) * goes_right


def _find_leaves_by_level(tree: _Tree, columns: np.ndarray) -> np.ndarray:
    """Traverse the tree level by level. Leaves point to themselves, so finished rows are only dropped periodically."""
    n_rows = columns.shape[1]
    flat_values = columns.ravel()
    is_split = tree.feature_no != LEAF
    column_offsets = np.maximum(tree.feature_no, 0).astype(np.intp) * n_rows
    children = np.where(
        is_split, [tree.left_node, tree.right_node], np.arange(len(is_split))
    ).T.ravel()
    leaf_indices = np.empty(n_rows, np.intp)
    active_rows = np.arange(n_rows)
    node = np.zeros(n_rows, np.intp)
    while active_rows.size:
        for _ in range(_LEVELS_PER_STEP):
            goes_right = flat_values.take(
                column_offsets.take(node) + active_rows
            ) > tree.threshold.take(node)
            node = children.take(node + node + goes_right)
        leaf_indices[active_rows] = node
        unfinished = np.flatnonzero(is_split.take(node))
        active_rows = active_rows.take(unfinished)
        node = node.take(unfinished)
    return leaf_indices
