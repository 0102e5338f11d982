"""Tests for data cleaning, imputation, feature encoding and train/test splits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewatch.models.inputs import input_vector, with_sparse_inputs
from gradewatch.operators import preparation, splits
from gradewatch.operators.preparation import (
    FeatureSet,
    fit_model_inputs,
    prepare_training_records,
    vocabulary,
)
from gradewatch.plans import features
from gradewatch.schema import ACADEMIC_RECORDS, LABEL, MissingColumnsError
from gradewatch.session import SizeLimitExceededError
from tests.helpers import create_df, collect_sorted_tuples

COLOUR_AND_SIZE = FeatureSet(categorical=("colour",), numeric=("size",))


def labelled(spark, n_safe, n_at_risk):
    return spark.range(n_safe + n_at_risk).selectExpr(
        "id AS record_id", f"int(id < {n_at_risk}) AS {LABEL}"
    )


def test_error_lists_all_missing_columns_for_parquet_input(spark, tiny, tmp_path):
    tiny.read("academic_records").drop("year", LABEL).write.parquet(
        f"{tmp_path}/academic_records.parquet"
    )
    with pytest.raises(MissingColumnsError, match=f"year, {LABEL}"):
        features.stratified_split(spark, str(tmp_path))


def test_derives_trend_only_when_column_is_missing(spark):
    records_df = create_df(
        spark, ACADEMIC_RECORDS, [{"cgpa_this_semester": 7.5, "previous_sem_gpa": 7.0}]
    )
    assert prepare_training_records(records_df).first().cgpa_trend is None
    assert (
        prepare_training_records(records_df.drop("cgpa_trend")).first().cgpa_trend
        == 0.5
    )


@pytest.mark.parametrize("flag", [True, "True", 1])
def test_hostel_flag_accepts_boolean_string_or_integer(spark, flag):
    records_df = create_df(spark, ACADEMIC_RECORDS, [{}]).withColumn(
        "hostel_resident", F.lit(flag)
    )
    assert collect_sorted_tuples(
        prepare_training_records(records_df), "hostel_resident", LABEL
    ) == [(1, 0)]


def test_imputes_nulls_and_encodes_unseen_categories_as_zeros(spark):
    schema = "colour string, size int"
    train_df = create_df(
        spark,
        schema,
        [("red", 1), ("blue", 2), ("red", 3), ("blue", 4), ("", None), (None, None)],
    )
    inputs = fit_model_inputs(train_df, COLOUR_AND_SIZE)
    assert [model_input.feature for model_input in inputs] == [
        "cat__colour_",
        "cat__colour_blue",
        "cat__colour_red",
        "num__size",
    ]

    test_df = create_df(spark, schema, [(None, None), ("Red", 9)])
    assert [row[0] for row in test_df.select(input_vector(inputs)).collect()] == [
        [0, 1, 0, 2.5],
        [0, 0, 0, 9],
    ]


@pytest.mark.parametrize("n_categories", [36, 5_000])
def test_dense_and_sparse_vectors_use_vocabulary_indices(spark, n_categories):
    train_df = spark.range(n_categories).selectExpr(
        "concat('é', id) AS colour", "7 AS size"
    )
    index_by_category = dict(
        vocabulary(train_df, COLOUR_AND_SIZE).select("category", "input_no").collect()
    )
    inputs = fit_model_inputs(train_df, COLOUR_AND_SIZE)
    colours = ["é0", "é9", f"é{n_categories - 1}", "unknown", None]
    test_df = create_df(
        spark, "colour string, size int", [(colour, None) for colour in colours]
    )
    encoded_df = with_sparse_inputs(
        test_df, inputs, F.col("colour"), input_vector(inputs).alias("dense")
    )
    for colour, dense, sparse in encoded_df.collect():
        expected_one_hot = (
            {} if colour == "unknown" else {index_by_category[colour or "é0"]: 1}
        )
        assert dict(
            zip(sparse.indices, sparse.values, strict=True)
        ) == expected_one_hot | {n_categories: 7}
        assert dense == list(sparse.toArray())


def test_too_many_model_inputs_raises_before_collect(spark, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_MODEL_INPUTS", 10)
    with pytest.raises(SizeLimitExceededError, match="categories"):
        fit_model_inputs(
            spark.range(11).selectExpr("string(id) AS colour", "id AS size"),
            COLOUR_AND_SIZE,
        )


def test_generated_record_ids_are_independent_of_row_order(spark):
    def prepare_and_collect(input_df):
        return collect_sorted_tuples(
            prepare_training_records(input_df, COLOUR_AND_SIZE, target="passed"),
            "record_id",
            "colour",
            "size",
            LABEL,
        )

    df = spark.range(500).selectExpr(
        "nullif(string(id % 7), '0') AS colour", "id % 3 AS size", "id < 99 AS passed"
    )
    assert [row[0] for row in prepare_and_collect(df)] == list(range(1, 501))
    assert prepare_and_collect(df) == prepare_and_collect(df.repartition(5))
    with pytest.raises(ValueError, match="one of the features"):
        prepare_training_records(df, COLOUR_AND_SIZE, target="size")


@pytest.mark.parametrize("tables", ["empty_dir", "sample_dir", "awkward_dir"])
def test_approx_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records_pdf = features.load_training_records(spark, data_dir).toPandas()
    for feature, n_present, estimate in features.approx_fill_medians(
        spark, data_dir
    ).collect():
        values = records_pdf[feature].dropna()
        assert n_present == len(values)
        assert (estimate is None) == values.empty
        assert max((values < estimate).sum(), (values > estimate).sum()) <= math.ceil(
            0.501 * len(values)
        )


def test_approx_median_is_within_rank_tolerance_for_millions_of_distinct_values(spark):
    n_rows = 3_000_000
    df = spark.range(n_rows, numPartitions=12).selectExpr("pow(id, 3) AS size")
    ((_, n_present, estimate),) = preparation.estimate_medians(df, ["size"]).collect()
    assert n_present == n_rows
    assert math.cbrt(estimate) / n_rows == pytest.approx(0.5, abs=0.001)


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (1, 1), (4, 4), (12, 3), (300_001, 70_003)]
)
def test_stratified_split_has_exact_sizes(spark, sizes):
    holdout_counts = splits.count_labels(
        splits.stratified_split(labelled(spark, *sizes)).where("is_test")
    )
    assert sum(holdout_counts.values()) == math.ceil(sum(sizes) / 5)
    assert all(
        abs(holdout_counts.get(label, 0) - size / 5) < 1
        for label, size in enumerate(sizes)
    )


def test_stratified_split_is_deterministic_for_a_given_seed(spark, monkeypatch):
    def get_holdout_ids(input_df, seed):
        return collect_sorted_tuples(
            splits.stratified_split(input_df, seed=seed).where("is_test"), "record_id"
        )

    df = labelled(spark, 8_000, 2_000)
    baseline_ids = get_holdout_ids(df, 42)
    assert get_holdout_ids(df, 43) != baseline_ids
    decile_counts, _ = np.histogram(baseline_ids, bins=10, range=(0, 10_000))
    assert 150 < decile_counts.min() <= decile_counts.max() < 250

    # Use fewer bits per pass so this small dataset needs as many passes as trillions of rows would.
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 3)
    assert get_holdout_ids(df.repartition(7), 42) == baseline_ids


def test_stratified_split_rejects_duplicate_record_ids(spark):
    with pytest.raises(ValueError, match="record_id values repeat"):
        splits.stratified_split(
            labelled(spark, 10, 0).withColumn("record_id", F.lit(1))
        )


@pytest.mark.parametrize("tables", ["sample_dir", "made_up_dir"])
def test_grouped_split_holds_out_20_percent_of_students_without_leakage(
    spark, request, tables
):
    split_pdf = features.student_grouped_split(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert not split_pdf[split_pdf.student_id.isna()].is_test.any()
    is_test_by_student = split_pdf.groupby("student_id").is_test
    assert (is_test_by_student.nunique() == 1).all()
    assert abs(
        is_test_by_student.first().sum() - len(is_test_by_student) / 5
    ) <= 2 * math.sqrt(len(is_test_by_student))
