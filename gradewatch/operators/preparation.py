"""Training data preparation: cleaning, missing value imputation and feature encoding."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.scalars import zero_if_null, present, parse_boolean_flag
from gradewatch.models.inputs import (
    CATEGORY_PREFIX,
    NUMBER_PREFIX,
    ModelInput,
    input_vector,
)
from gradewatch.operators.ordering import with_rank, with_running_totals
from gradewatch.operators.sketches import (
    evenly_spaced_quantiles,
    build_quantile_sketches,
)
from gradewatch.schema import (
    CATEGORICAL_FEATURES,
    DOUBLE,
    LABEL,
    NUMERIC_FEATURES,
    TEXT,
    require_columns,
)
from gradewatch.session import collect_bounded, checkpoint, run_concurrently

# A model stores its input list and is sent to every executor, so the input count is checked before collecting.
MAX_MODEL_INPUTS = 1_000_000

_ID_COLUMNS = ("student_id", "semester", "run_id")


@dataclass(frozen=True)
class FeatureSet:
    """The feature columns used to train a model."""

    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    numeric: tuple[str, ...] = NUMERIC_FEATURES

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names, in model input order."""
        return self.categorical + self.numeric


ALL_FEATURES = FeatureSet()


def prepare_training_records(
    records: DataFrame,
    features: FeatureSet = ALL_FEATURES,
    target: str = LABEL,
    passthrough_cols: Sequence[str] = _ID_COLUMNS,
) -> DataFrame:
    """Select ids, features and the label, converting NaN to null and a null label or hostel flag to 0.

    The label comes from the 0/1 column ``target``. The ids are ``record_id`` and any ``passthrough_cols`` present.
    ``record_id`` is generated if the column is missing, and ``cgpa_trend`` is derived for legacy tables that
    predate it. A missing feature or target column is otherwise an error.
    """
    if {target, LABEL} & {*features.names}:
        raise ValueError("a label cannot be one of the features")
    if "cgpa_trend" not in records.columns and "cgpa_this_semester" in records.columns:
        previous_gpa = (
            F.col("previous_sem_gpa")
            if "previous_sem_gpa" in records.columns
            else F.lit(0)
        )
        records = records.withColumn(
            "cgpa_trend", F.col("cgpa_this_semester") - previous_gpa
        )
    require_columns(records, (*features.names, target))
    types = {field.name: field.dataType for field in records.schema}

    def clean_column(name: str) -> Column:
        if name in ("hostel_resident", target):
            return zero_if_null(
                parse_boolean_flag(F.col(name))
                if types[name] == TEXT
                else present(name).cast("int")
            )
        return present(name) if types[name] == DOUBLE else F.col(name)

    id_cols = [
        name
        for name in dict.fromkeys(("record_id", *passthrough_cols))
        if name in types.keys() - {*features.names, LABEL}
    ]
    cleaned = records.select(
        *id_cols,
        *(clean_column(name).alias(name) for name in features.names),
        clean_column(target).alias(LABEL),
    )
    return cleaned if "record_id" in types else _with_record_id(cleaned)


def _with_record_id(df: DataFrame) -> DataFrame:
    """Add a ``record_id`` based on row content, independent of row order. Duplicate rows get distinct ids."""
    # The input partition id only breaks ties between duplicates, and spreads large sets of them across tasks.
    sort_keys = {
        "_content": F.xxhash64(F.to_json(F.struct("*"))),
        "_origin": F.spark_partition_id(),
    }
    return checkpoint(
        with_rank(df.withColumns(sort_keys), [], list(sort_keys), "record_id").drop(
            *sort_keys
        )
    )


def _count_values(df: DataFrame, values: Column) -> DataFrame:
    """Count occurrences of each ``value``, including null, at each ``position`` of the ``values`` array."""
    exploded = df.select(F.posexplode(values).alias("position", "value"))
    return exploded.groupBy("position", "value").agg(F.count("*").alias("n"))


def _aggregate_per_feature(
    counts: DataFrame, names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate value counts into one row per feature, including features with no counts."""
    positions = counts.sparkSession.range(len(names), numPartitions=1).toDF("position")
    feature = (
        F.lit(list(names)).cast("array<string>")[F.col("position")].alias("feature")
    )
    return (
        counts.unionByName(positions, allowMissingColumns=True)
        .groupBy(feature)
        .agg(*aggregates)
    )


def _count_rows_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("n"))))


def compute_categorical_fills(
    df: DataFrame, names: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute each feature's mode and supporting counts, breaking ties by smallest value."""
    has_value = F.isnotnull("value")
    mode = F.min(F.when(has_value, F.struct((-F.col("n")).alias("minus_n"), "value")))
    return _aggregate_per_feature(
        _count_values(df, F.array(*names).cast("array<string>")),
        names,
        mode["value"].alias("fill_value"),
        zero_if_null(-mode["minus_n"]).alias("n_fill_value"),
        F.count("value").alias("n_categories"),
        _count_rows_where(~has_value).alias("n_missing"),
    )


def compute_numeric_fills(
    df: DataFrame, names: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each feature's exact median, averaging the two middle values when the count is even.

    Spark's built-in ``median`` gathers all distinct values in a single task. This keeps them distributed and
    locates the median from their cumulative counts.
    """
    return _compute_medians(
        _count_values(df, F.array(*map(present, names)).cast("array<double>")), names
    )


def _compute_medians(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    has_value = F.isnotnull("value")
    ranked = with_running_totals(
        counts, ["position"], ["value"], {"rank": F.when(has_value, F.col("n"))}
    )
    lower = F.min(F.when(F.col("rank") * 2 >= F.col("rank_total"), F.col("value")))
    upper = F.min(F.when(F.col("rank") * 2 > F.col("rank_total"), F.col("value")))
    return _aggregate_per_feature(
        ranked,
        names,
        (lower / 2 + upper / 2).alias("fill_value"),
        _count_rows_where(has_value).alias("n_present"),
        _count_rows_where(~has_value).alias("n_missing"),
    )


def estimate_medians(
    df: DataFrame, names: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Estimate each feature's median within 0.1% rank error, in a single pass that shuffles only sketches."""
    sketches = build_quantile_sketches(df, [], {name: present(name) for name in names})
    position = F.array_position(F.lit(list(names)), F.col("name")) - 1
    estimates = sketches.select(
        position.alias("position"), "n", evenly_spaced_quantiles(1)[0].alias("value")
    )
    return _aggregate_per_feature(
        estimates,
        names,
        zero_if_null(F.sum("n")).alias("n_present"),
        F.max("value").alias("approx_median"),
    )


def _collect_fills(fills: DataFrame) -> dict[str, str | float]:
    return {
        name: fill
        for name, fill in fills.select("feature", "fill_value").collect()
        if fill is not None
    }


def impute(df: DataFrame, features: FeatureSet = ALL_FEATURES) -> DataFrame:
    """Impute missing features with modes and medians from ``df``, counting imputed values per row in ``n_filled``."""
    modes, medians = run_concurrently(
        df.sparkSession,
        [
            lambda: _collect_fills(compute_categorical_fills(df, features.categorical)),
            lambda: _collect_fills(compute_numeric_fills(df, features.numeric)),
        ],
    )
    fill_values = modes | medians
    values = {
        name: present(name) if name in features.numeric else F.col(name)
        for name in features.names
    }
    imputed = {
        name: F.coalesce(value, F.lit(fill_values.get(name)))
        for name, value in values.items()
    }
    n_filled = sum(
        (values[name].isNull().cast("int") for name in fill_values), F.lit(0)
    )
    return df.withColumns({**imputed, "n_filled": n_filled})


def vocabulary(df: DataFrame, features: FeatureSet = ALL_FEATURES) -> DataFrame:
    """Return the model inputs derived from ``df``, indexed from 0: one per category, then the numeric features."""
    # A numeric feature yields one input if it has any value, so map all its values to a single placeholder.
    feature_values = F.array(
        *features.categorical,
        *(F.when(present(name).isNotNull(), "") for name in features.numeric),
    )
    inputs = (
        df.select(F.posexplode(feature_values).alias("position", "value"))
        .filter(F.isnotnull("value"))
        .distinct()
    )

    column = F.lit(list(features.names))[F.col("position")]
    category = F.when(F.col("position") < len(features.categorical), F.col("value"))
    name = F.coalesce(
        F.concat(F.lit(CATEGORY_PREFIX), column, F.lit("_"), category),
        F.concat(F.lit(NUMBER_PREFIX), column),
    )
    return with_rank(inputs, [], ["position", "value"], "place").select(
        (F.col("place") - 1).cast("int").alias("input_no"),
        name.alias("feature"),
        column.alias("source_column"),
        category.alias("category"),
    )


def fit_model_inputs(
    df: DataFrame, features: FeatureSet = ALL_FEATURES
) -> tuple[ModelInput, ...]:
    """Return the ``vocabulary`` inputs and their fill values as the ``ModelInput`` objects stored with a model."""
    return _build_model_inputs(features, *_profile_features(df, features))


def fit_inputs_and_count_labels(
    df: DataFrame, features: FeatureSet
) -> tuple[tuple[ModelInput, ...], dict[int, int]]:
    """Compute the result of ``fit_model_inputs`` and the row count per label in a single pass."""
    category_counts, medians = _profile_features(
        df, replace(features, categorical=(*features.categorical, LABEL))
    )
    if not category_counts[LABEL].keys() <= {"0", "1"}:
        raise ValueError("the label must be 0 or 1")
    return _build_model_inputs(features, category_counts, medians), {
        int(label): n for label, n in category_counts[LABEL].items()
    }


def _profile_features(
    df: DataFrame, features: FeatureSet
) -> tuple[dict[str, dict[str, int]], dict[str, float]]:
    """Compute categorical value counts and numeric medians in a single scan."""
    value_schema = "struct<text: string, number: double>"
    null_value = F.lit(None)
    structs = [
        F.struct(null_value, present(name)).cast(value_schema)
        for name in features.numeric
    ]
    structs += [
        F.struct(name, null_value).cast(value_schema) for name in features.categorical
    ]
    exploded = df.select(
        F.posexplode(F.array(*structs)).alias("position", "cell")
    ).select("position", "cell.*")
    counts = checkpoint(
        exploded.groupBy(*exploded.columns).agg(F.count("*").alias("n"))
    )

    categories = counts.select("position", "text", "n").dropna()
    numeric_counts = counts.select(
        "position", F.col("number").alias("value"), "n"
    ).dropna()
    category_rows, medians = run_concurrently(
        df.sparkSession,
        [
            lambda: collect_bounded(
                categories,
                MAX_MODEL_INPUTS,
                "categories, too many for a model to carry",
            ),
            lambda: _collect_fills(_compute_medians(numeric_counts, features.numeric)),
        ],
    )
    category_counts: dict[str, dict[str, int]] = {
        name: {} for name in features.categorical
    }
    for position, category, count in sorted(category_rows):
        category_counts[features.categorical[position - len(features.numeric)]][
            category
        ] = count
    return category_counts, medians


def _build_model_inputs(
    features: FeatureSet,
    category_counts: dict[str, dict[str, int]],
    medians: dict[str, float],
) -> tuple[ModelInput, ...]:
    inputs = []
    for column in features.categorical:
        mode = max(
            category_counts[column], key=category_counts[column].get, default=None
        )
        inputs += [
            ModelInput.for_category(column, value, is_fill=value == mode)
            for value in category_counts[column]
        ]
    inputs += [
        ModelInput.for_number(name, medians[name])
        for name in features.numeric
        if name in medians
    ]
    return tuple(inputs)


def with_feature_vectors(
    df: DataFrame, train_df: DataFrame, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Add a ``features`` array column, encoded with the model inputs fitted on ``train_df``."""
    return df.withColumn("features", input_vector(fit_model_inputs(train_df, features)))
