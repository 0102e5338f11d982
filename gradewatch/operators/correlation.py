"""Pairwise-complete Pearson correlations for columns with missing values.

MLlib's correlation requires complete rows, whereas here each column pair uses every row in which both are
non-null. Rows are aggregated by null pattern, which has low cardinality, and each pair then pools the patterns
in which both of its columns are non-null. All moments are centred on their own means, so columns far from zero
lose no precision, regardless of row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.functions.scalars import clip, zero_if_null, present
from gradewatch.schema import LABEL, NUMERIC_FEATURES

# Exclude year and hostel residence, which are demographic attributes rather than performance measures.
RISK_SIGNALS = (
    *(name for name in NUMERIC_FEATURES if name not in ("year", "hostel_resident")),
    LABEL,
)

# The null pattern is stored as a bigint bitmask.
_MAX_COLUMNS = 63


def compute_correlation_matrix(
    records: DataFrame, columns: Sequence[str] = RISK_SIGNALS
) -> DataFrame:
    """Compute correlations in a single scan, with one row per ordered pair of ``columns`` found in the table.

    ``correlation`` is null if either column is constant across the pair's ``n_pairs`` rows.
    """
    names = [name for name in columns if name in records.columns]
    if not 0 < len(names) <= _MAX_COLUMNS:
        raise ValueError(
            f"can correlate 1 to {_MAX_COLUMNS} columns, but the table has {len(names)} of those named"
        )

    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")

    def offset_from_pooled_mean(side: str) -> Column:
        mean = F.col(f"{side}.mean")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def centred_norm(side: str) -> Column:
        # Rounding error can give a constant column a nonzero norm, so detect constants by comparing min and max.
        varies = F.min(f"{side}.lowest") < F.max(f"{side}.highest")
        return F.when(
            varies,
            F.sqrt(
                F.sum(n * (F.col(f"{side}.variance") + F.col(f"{side}_shift") ** 2))
            ),
        )

    moments = _compute_pairwise_moments(records, names)
    comoment = F.sum(n * (F.col("covariance") + F.col("x_shift") * F.col("y_shift")))
    pooled = (
        moments.withColumns(
            {
                "x_shift": offset_from_pooled_mean("x"),
                "y_shift": offset_from_pooled_mean("y"),
            }
        )
        .groupBy("a", "b")
        .agg(
            zero_if_null(F.sum(n)).alias("n_pairs"),
            F.try_divide(comoment, centred_norm("x") * centred_norm("y")).alias("r"),
        )
    )
    return pooled.select(
        F.lit(names)[F.col("a")].alias("feature_a"),
        F.lit(names)[F.col("b")].alias("feature_b"),
        "n_pairs",
        clip(F.col("r"), -1, 1).alias("correlation"),
    )


def _compute_pairwise_moments(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``covariance`` and the summaries ``x`` and ``y`` per null pattern and column indices ``a``, ``b``.

    All four are null if either column is null in the pattern. Each column is paired with the next half of the
    columns, wrapping around at the end, which covers every pair.
    """
    cleaned = records.select(
        *(present(name).alias(f"signal_{index}") for index, name in enumerate(names))
    )
    n_cols = len(names)
    signals = list(map(F.col, cleaned.columns))
    offsets = range(1, n_cols // 2 + 1)
    null_mask = sum(
        F.isnull(signal).cast("long") * (1 << bit) for bit, signal in enumerate(signals)
    )

    def build_pair_struct(a: int) -> Column:
        paired_cols = (
            signals[(a + offset) % n_cols].alias(f"after_{offset}")
            for offset in offsets
        )
        return F.struct(F.lit(a).alias("a"), signals[a].alias("x"), *paired_cols)

    summary = F.struct(
        F.col("a"),
        F.count("*").alias("n"),
        F.avg("x").alias("mean"),
        F.var_pop("x").alias("variance"),
        F.min("x").alias("lowest"),
        F.max("x").alias("highest"),
        F.array(
            F.var_pop("x"), *(F.covar_pop("x", f"after_{offset}") for offset in offsets)
        ).alias("covariances"),
    )
    pattern_stats = (
        cleaned.withColumn("gap_pattern", null_mask)
        .select(
            "gap_pattern", F.inline(F.array(*map(build_pair_struct, range(n_cols))))
        )
        .groupBy("gap_pattern", "a")
        .agg(summary.alias("summary"))
        .groupBy("gap_pattern")
        .agg(F.collect_list("summary").alias("summaries"))
    )
    offset = F.pmod(F.col("y.a") - F.col("x.a"), F.lit(n_cols))
    covariance = F.coalesce(
        F.get("x.covariances", offset), F.get("y.covariances", n_cols - offset)
    )
    stat_cols = {"n": "x.n", "x": "x", "y": "y"}
    return (
        pattern_stats.withColumn("x", F.explode("summaries"))
        .withColumn("y", F.explode("summaries"))
        .select(
            F.col("x.a").alias("a"),
            F.col("y.a").alias("b"),
            covariance.alias("covariance"),
            *(
                F.when(covariance.isNotNull(), F.col(source)).alias(name)
                for name, source in stat_cols.items()
            ),
        )
    )
