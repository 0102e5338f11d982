"""Explain predictions by ranking feature contributions.

A numeric feature's raw contribution is its importance times its value; a categorical feature's is the
importance of its category. Missing values and inputs absent from the model contribute 0. Contributions are
sorted in a per-row array, so ranking needs no join or window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.scalars import zero_if_null, present
from gradewatch.models.inputs import lookup_by_category
from gradewatch.models.risk_model import RiskModel
from gradewatch.operators.scoring import is_flagged, once_per_request, with_probability
from gradewatch.schema import FEATURES, NUMERIC_FEATURES

TOP_CONTRIBUTIONS = 8
# Added to the scale to avoid division by zero when all of a row's contributions are zero.
_SCALE_EPSILON = 0.000001


def _raw_contribution(model: RiskModel, column: str) -> Column:
    importances = {
        feature.category: feature.importance
        for feature in model.inputs
        if feature.source_column == column
    }
    if column in NUMERIC_FEATURES:
        return zero_if_null(present(column) * importances.get(None))
    return lookup_by_category(column, importances)


def with_ranked_factors(df: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``factors``, the features sorted by descending absolute ``raw`` contribution, and their ``scale``.

    Ties are broken by feature name. Dividing a raw contribution by the scale normalizes it to between -1 and 1.
    """
    raw_cols = {f"_raw_{name}": _raw_contribution(model, name) for name in FEATURES}
    factors = (
        F.expr(
            f"struct(-abs(_raw_{name}) AS weakness, '{name}' AS feature, _raw_{name} AS raw)"
        )
        for name in FEATURES
    )
    ranked = df.withColumns(raw_cols).select(
        *df.columns, F.sort_array(F.array(*factors)).alias("factors")
    )
    return ranked.withColumn(
        "scale", F.abs(F.col("factors")[0]["raw"]) + _SCALE_EPSILON
    )


def _explode_top_factors(ranked: DataFrame, key: str, top_n: int) -> DataFrame:
    factors = ranked.select(
        key,
        "scale",
        F.posexplode(F.slice("factors", 1, top_n)).alias("place", "factor"),
    )
    return factors.select(
        key,
        (F.col("place") + 1).alias("contribution_rank"),
        "factor.feature",
        (F.col("factor.raw") / F.col("scale")).alias("contribution"),
    )


def get_top_contributions(
    requests: DataFrame, model: RiskModel, top_n: int = TOP_CONTRIBUTIONS
) -> DataFrame:
    """Return the ``top_n`` scaled contributions by magnitude for each distinct request, one per row."""
    return _explode_top_factors(
        with_ranked_factors(once_per_request(requests, *FEATURES), model),
        "request_id",
        top_n,
    )


def aggregate_factors_by_department(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Compute each feature's mean contribution and top-contributor count over each department's flagged requests."""
    with_department = requests.filter(F.isnotnull("department"))
    flagged = once_per_request(
        with_probability(with_department, model).filter(is_flagged()), *FEATURES
    )
    return (
        _explode_top_factors(
            with_ranked_factors(flagged, model), "department", len(FEATURES)
        )
        .groupBy("department", "feature")
        .agg(
            F.count("*").alias("n_flagged"),
            F.avg("contribution").alias("mean_contribution"),
            F.count_if(F.col("contribution_rank") <= TOP_CONTRIBUTIONS).alias(
                "n_in_top_eight"
            ),
        )
    )
