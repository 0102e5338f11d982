"""Quantile sketches that scale to arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A KLL sketch of this size has a rank error within 0.02% at 99% confidence.
_SKETCH_SIZE = 16_384
# Pre-merge sketches into this many buckets so that no task receives one from every input partition.
_MERGE_BUCKETS = 512


def build_quantile_sketches(
    df: DataFrame, group_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Build a KLL ``sketch`` and exact non-null count ``n`` per group and ``name`` of each double column in ``values``."""
    summaries = (
        F.struct(
            F.lit(name).alias("name"),
            F.count(value).alias("n"),
            F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
        )
        for name, value in values.items()
    )
    return (
        df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*group_cols, "_lane")
        .agg(F.array(*summaries).alias("summaries"))
        .select(*group_cols, F.inline("summaries"))
        .groupBy(*group_cols, "name")
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )


def evenly_spaced_quantiles(n_points: int) -> Column:
    """Estimate the medians of ``n_points`` equal-frequency bins from a ``build_quantile_sketches`` row; null if empty."""
    probabilities = ", ".join(f"{(i + 0.5) / n_points}D" for i in range(n_points))
    return F.when(
        F.col("n") > 0,
        F.kll_sketch_get_quantile_double("sketch", F.expr(f"array({probabilities})")),
    )
