"""Queries for each step of preprocessing the stored records for training."""

from pyspark.sql import DataFrame, SparkSession

from gradewatch.operators import preparation, splits
from gradewatch.schema import FEATURES, LABEL
from gradewatch.sources.tables import TableFolder


def load_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids, features and label of all stored records, validated and cleaned for training."""
    return preparation.prepare_training_records(
        TableFolder(spark, data_dir).read_as_stored("academic_records")
    )


def categorical_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each categorical feature, used to impute missing values."""
    return preparation.compute_categorical_fills(
        TableFolder(spark, data_dir).read("academic_records")
    )


def numeric_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric feature, used to impute missing values."""
    return preparation.compute_numeric_fills(load_training_records(spark, data_dir))


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric feature, for datasets where exact medians are too expensive."""
    return preparation.estimate_medians(load_training_records(spark, data_dir))


def imputed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's features with missing values imputed."""
    return preparation.impute(load_training_records(spark, data_dir)).select(
        "record_id", *FEATURES, "n_filled"
    )


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model inputs in order: one per category seen in the store, then the numeric features."""
    return preparation.vocabulary(load_training_records(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring requests as feature vectors, using fill values and categories learned from the store."""
    requests = TableFolder(spark, data_dir).read("scoring_rows")
    encoded = preparation.with_feature_vectors(
        requests, load_training_records(spark, data_dir)
    )
    return encoded.select("request_id", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the records into 80% training and 20% test rows, stratified by label."""
    split = splits.stratified_split(load_training_records(spark, data_dir))
    return split.select(
        "record_id", "student_id", "semester", "run_id", LABEL, "is_test"
    )


def student_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by student, so rows that share a label and CGPA do not leak between the training and test sets."""
    split = splits.grouped_split(load_training_records(spark, data_dir), "student_id")
    return split.select("record_id", "student_id", LABEL, "is_test")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each record so that the minority at-risk class and the safe class have equal total weight."""
    records = load_training_records(spark, data_dir)
    weight = splits.class_weight(splits.count_labels(records))
    return records.select("record_id", LABEL, weight.alias("class_weight"))
