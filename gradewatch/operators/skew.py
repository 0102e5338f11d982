"""Skew-resistant joins and group aggregates for data with hot keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.schema import make_unique_column_name
from gradewatch.session import checkpoint, get_shuffle_partitions

# Row count at which a key is considered hot. Smaller keys fit comfortably in one task.
HOT_KEY_ROWS = 50_000
# Maximum number of keys to salt, largest first. Any other key holds under 0.1% of the rows and joins unsalted.
MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 50
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

# Adds the named per-key aggregates to each row. Results are undefined for null keys.
AddTotals = Callable[[DataFrame, Sequence[str], Mapping[str, Column]], DataFrame]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    size_column: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per key and may be too large to broadcast.

    Hot keys are salted across all join tasks, and their lookup rows are replicated for each salt. Adaptive query
    execution cannot handle the skew when the lookup side is an aggregate on the join key, as it usually is here.
    Hot keys are detected by an eager sampling job, which affects load balance but never the result.
    To skip sampling, pass a checkpointed lookup with per-key row counts in ``size_column``.
    ``how`` must be a join type that drops unmatched lookup rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how}")
    if size_column:
        key_counts = lookup.select(
            F.xxhash64(*keys).alias("key_hash"), F.col(size_column).alias("size")
        )
    else:
        key_counts = _estimate_key_counts(
            rows, keys, min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / hot_key_rows)
        )
    hot_hashes = _collect_hot_key_hashes(key_counts, hot_key_rows)
    if not hot_hashes:
        return rows.join(lookup, list(keys), how)

    salt_col = make_unique_column_name("salt", rows, lookup)
    n_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salts_per_key = F.when(F.xxhash64(*keys).isin(hot_hashes), n_salts).otherwise(1)
    # Salting by input partition id spreads even identical rows and, unlike a random salt, is stable across task retries.
    salted_rows = rows.withColumn(salt_col, F.spark_partition_id() % salts_per_key)
    salted_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_rows.join(salted_lookup, [*keys, salt_col], how).drop(salt_col)


def apply_with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, AddTotals], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply a transform that adds totals over the groups of ``keys``, or their subgroups, any number of times.

    Rows are range-partitioned by ``keys`` once, and totals are computed with windows. Hot keys would overload a
    single task that way, so their rows are transformed separately using aggregates and salted joins.
    """
    hot_hashes = _collect_hot_key_hashes(
        _estimate_key_counts(
            rows, keys, min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / hot_key_rows)
        ),
        hot_key_rows,
    )
    if not hot_hashes:
        return transform(rows.repartitionByRange(*keys), _add_totals_by_window)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    non_skewed = transform(
        rows.filter(~is_hot).repartitionByRange(*keys), _add_totals_by_window
    )
    return non_skewed.unionByName(
        transform(
            rows.filter(is_hot), partial(_add_totals_by_join, hot_key_rows=hot_key_rows)
        )
    )


def _add_totals_by_window(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {name: total.over(Window.partitionBy(*keys)) for name, total in totals.items()}
    )


def _add_totals_by_join(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    hot_key_rows: int,
) -> DataFrame:
    lookup = checkpoint(
        rows.groupBy(*keys).agg(*(total.alias(name) for name, total in totals.items()))
    )
    return lookup_join(rows, lookup, keys, "left", hot_key_rows)


def _collect_hot_key_hashes(key_counts: DataFrame, hot_key_rows: int) -> list[int]:
    hot_keys = (
        key_counts.filter(F.col("size") >= hot_key_rows)
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys.collect()]


def _estimate_key_counts(
    rows: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    sampled = rows.select(*keys).sample(fraction, seed=0)
    return sampled.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
        (F.count("*") / fraction).alias("size")
    )
