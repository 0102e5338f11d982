"""Running totals and ranks that scale to arbitrarily large groups.

A window partitioned by group sorts each group in a single task. Instead, rows are range-partitioned into
buckets of roughly equal size, regardless of group boundaries. A window runs within each bucket, and the
group-level window processes only one subtotal per bucket and group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradewatch.functions.scalars import zero_if_null
from gradewatch.session import checkpoint

RANGE_BUCKET = "_slice"
_GROUP = "_group"


def with_range_buckets(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Add ``RANGE_BUCKET``, a bucket id that is non-decreasing in ``order_cols`` order. Tied rows share a bucket.

    Bucket boundaries are resampled on every evaluation, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        RANGE_BUCKET, F.spark_partition_id()
    )


def repartition_by_bucket(bucketed: DataFrame, n_buckets: int) -> DataFrame:
    """Partition by ``RANGE_BUCKET`` for a window or join. Hash partitioning would give some tasks several buckets."""
    return bucketed.repartitionById(n_buckets, RANGE_BUCKET)


def sum_preceding_rows(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return zero_if_null(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """For each entry in ``values``, add its inclusive running total as ``NAME`` and its group total as ``NAME_total``.

    ``order_cols`` must be unique within each group, so aggregate ties first. Null keys form their own group.
    """
    # A struct key makes the join null-safe and lets it reuse the shuffle of the window below.
    bucketed = checkpoint(
        with_range_buckets(df, [*group_cols, *order_cols]).withColumn(
            _GROUP, F.struct(F.lit(0), *group_cols)
        )
    )

    bucket_window = Window.partitionBy(RANGE_BUCKET, _GROUP)
    running_window = bucket_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    n_buckets = 1 + max(
        (row[RANGE_BUCKET] for row in bucketed.select(RANGE_BUCKET).tail(1)), default=0
    )
    local_totals = repartition_by_bucket(bucketed, n_buckets).withColumns(
        {name: F.sum(value).over(running_window) for name, value in values.items()}
    )
    if n_buckets == 1:
        # Adaptive query execution (AQE) coalesced the rows into one partition, so no offsets are needed.
        totals = (
            F.sum(value).over(bucket_window).alias(f"{name}_total")
            for name, value in values.items()
        )
        return local_totals.select(*df.columns, *values, *totals)

    group_window = Window.partitionBy(_GROUP)
    subtotals = bucketed.groupBy(RANGE_BUCKET, _GROUP).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = subtotals.select(
        RANGE_BUCKET,
        _GROUP,
        *(
            sum_preceding_rows(name, group_window.orderBy(RANGE_BUCKET)).alias(
                f"{name}_offset"
            )
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
    )
    return local_totals.join(
        repartition_by_bucket(offsets, n_buckets).hint("merge"), [RANGE_BUCKET, _GROUP]
    ).select(
        *df.columns,
        *((F.col(name) + F.col(f"{name}_offset")).alias(name) for name in values),
        *(f"{name}_total" for name in values),
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a bigint column ``name`` with the 1-based row number within each group, ordered by ``order_cols``."""
    return with_running_totals(df, group_cols, order_cols, {name: F.lit(1)}).drop(
        f"{name}_total"
    )
