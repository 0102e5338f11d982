"""Distributed connected components, without loading the whole graph into one process.

In each iteration, tasks contract their edges to stars centred on the smallest node of each local component, and then
pointer jumping redirects every edge to its grandparent. Contraction merges stars that share a node and pointer jumping
halves long chains, so the number of iterations is logarithmic in the size of the largest component.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.staging import Stage
from gradewatch.operators.skew import lookup_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges as two bigint columns, return each ``node`` with its component's smallest node as ``parent``.

    The smallest node itself has no row. Edges are partitioned by their larger endpoint, so a high-degree parent is
    spread across all tasks. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    oriented_edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("parent"),
    )
    edges = stage(oriented_edges.filter(F.col("node") != F.col("parent")).distinct())
    while True:
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        stars = stage(
            edges.repartitionById(n_tasks, F.hash("node")).mapInArrow(
                _contract_to_stars, "node long, parent long"
            )
        )
        if n_tasks == 1:
            return stars
        parent_bounds = stage(
            stars.groupBy("node").agg(
                F.min("parent").alias("lowest"), F.max("parent").alias("highest")
            )
        )
        grandparents = parent_bounds.select(
            F.col("node").alias("parent"), F.col("lowest").alias("grandparent")
        )
        joined = stage(lookup_join(stars, grandparents, ["parent"], "left"))
        if (
            parent_bounds.filter("lowest < highest").isEmpty()
            and joined.filter("grandparent IS NOT NULL").isEmpty()
        ):
            return parent_bounds.select("node", F.col("lowest").alias("parent"))
        edges = stage(
            joined.select(
                "node", F.coalesce("grandparent", "parent").alias("parent")
            ).distinct()
        )


def _contract_to_stars(batches):
    edge_arrays = [np.array([batch["node"], batch["parent"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[children], "parent": nodes[parents[children]]})
