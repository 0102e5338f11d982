"""Scalability tests for the operators: data skew handling, bounded collects and query plan efficiency."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gradewatch.operators.evaluation import evaluate
from gradewatch.operators.ordering import (
    RANGE_BUCKET,
    with_rank,
    with_running_totals,
    with_range_buckets,
)
from gradewatch.operators.skew import lookup_join
from gradewatch.plans import dashboard, evaluation, features, marks, scoring, what_if
from gradewatch.schema import LABEL
from gradewatch.session import SizeLimitExceededError, collect_bounded
from tests.helpers import (
    force_large_table_plans,
    assert_same_rows,
    configured,
    compute_pairwise_auc,
)

N_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame: 50% of rows have key 0, 25% have a null key and 25% have unique keys."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    with force_large_table_plans(spark):
        yield spark.range(N_ROWS, numPartitions=8).select(key.alias("key"), "id")


def get_max_partition_fraction(df):
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / N_ROWS
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.where("key < 1000").groupBy("key").count()
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how, hot_key_rows=1_000),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(skewed):
    keys_df = skewed.select("key")
    lookup_df = skewed.groupBy("key").count()
    lookup_filter = F.col("count").isNull() | (F.col("count") > 0)
    assert (
        get_max_partition_fraction(
            keys_df.join(lookup_df, "key", "left").where(lookup_filter)
        )
        > 0.5
    )
    assert (
        get_max_partition_fraction(
            lookup_join(keys_df, lookup_df, ["key"], "left", hot_key_rows=1_000).where(
                lookup_filter
            )
        )
        < 0.35
    )


def test_salt_column_does_not_collide_with_input_columns(skewed):
    df = skewed.withColumn("_SALT", F.lit("mine"))
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("__salt"))
    joined_df = lookup_join(df, lookup_df, ["key"], hot_key_rows=1_000)
    assert joined_df.columns == ["key", "id", "_SALT", "__salt"]
    assert_same_rows(joined_df, df.join(lookup_df, "key"))


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_range_buckets_split_hot_key(skewed):
    bucket_counts_df = (
        with_range_buckets(skewed, ["key", "id"]).groupBy(RANGE_BUCKET).count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < N_ROWS * 0.2


def test_running_totals_and_ranks_match_window_functions(skewed):
    key_window = Window.partitionBy("key")
    descending_window = key_window.orderBy(F.desc("id"))
    assert_same_rows(
        with_running_totals(skewed, ["key"], [F.desc("id")], {"so_far": F.col("id")}),
        skewed.withColumns(
            {
                "so_far": F.sum("id").over(descending_window),
                "so_far_total": F.sum("id").over(key_window),
            }
        ),
    )
    assert_same_rows(
        with_rank(skewed, [], ["id"], "place"),
        skewed.withColumn("place", F.col("id") + 1),
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitExceededError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (marks.course_grades, 0),
        (marks.semester_risk_labels, 1),
        (marks.marks_validation_report, 1),
        (marks.labelled_course_rows, 2),
        (dashboard.student_semester_view, 1),
        (features.stratified_split, 0),
        (features.imputed_records, 0),
        (features.balanced_class_weights, 0),
        (evaluation.classification_metrics, 1),
        (scoring.prediction_contributions, 1),
        (what_if.what_if_prediction, 0),
        (what_if.what_if_semester_projection, 0),
    ],
)
def test_query_plans_have_expected_shuffle_count(
    spark, tiny_dir, capsys, query, n_shuffles
):
    with force_large_table_plans(spark):
        plan = get_query_plan(query(spark, tiny_dir), capsys)
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search("Broadcast|Cartesian|EvalPython|Window", plan)


@pytest.mark.parametrize(
    "query", [dashboard.correlation_matrix, dashboard.run_summaries, evaluation.roc_auc]
)
def test_reports_scan_once_and_partially_aggregate_before_shuffle(
    spark, tiny_dir, capsys, query
):
    plan = get_query_plan(query(spark, tiny_dir), capsys)
    first_stage = plan.rpartition("Exchange ")[2]
    assert plan.count("FileScan") == 1
    assert "partial_count" in first_stage
    assert "Join" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_query_plan(dashboard.risk_by_department(spark, tiny_dir), capsys)
    scanned_columns = re.findall(
        r"(\w+)#\d+", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "record_id",
        "student_id",
        "semester",
        "department",
        "scholarship_at_risk",
    ]
    assert "PushedFilters: [IsNotNull(student_id), IsNotNull(semester)]" in plan


def test_evaluation_is_exact_across_arrow_batches_and_shuffles_scores_twice(
    spark, capsys
):
    scores_df = spark.range(3_000).selectExpr(
        "nullif(id % 3, 0) AS model",
        "round(rand(1), 2) AS score",
        f"int(rand(2) < score) AS {LABEL}",
    )
    scores_pdf = scores_df.toPandas().fillna(0)
    with force_large_table_plans(spark), configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        metrics_df = evaluate(scores_df, ["model"])
        assert get_query_plan(metrics_df, capsys).count("Exchange ") == 3
        results = metrics_df.collect()
    assert len(results) == 3
    for result in results:
        group_pdf = scores_pdf[scores_pdf.model == (result.model or 0)]
        assert result.roc_auc == pytest.approx(
            compute_pairwise_auc(group_pdf[LABEL], group_pdf.score), abs=1e-12
        )
        assert (result.n_rows, result.tp) == (
            len(group_pdf),
            group_pdf[group_pdf.score > 0.5][LABEL].sum(),
        )
