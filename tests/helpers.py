"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql.types import StructType
from gradewatch.session import create_local_dataframe
from gradewatch.sources.tables import SCHEMAS

NAN = float("nan")


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise Stop


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL string and tuples, or from a StructType and dicts (omitted columns are null)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
        rows = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return create_local_dataframe(spark, rows, schema)


def create_records_df(spark, columns, rows, **shared_values):
    """Create academic records from the given columns, with IDs from 0 and a default run, student and semester."""
    defaults = {"run_id": "r", "student_id": "s", "semester": 1} | shared_values
    records = (
        dict(zip(columns.split(), row, strict=True), record_id=index)
        for index, row in enumerate(rows)
    )
    return create_df(
        spark, SCHEMAS["academic_records"], [defaults | record for record in records]
    )


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def run_sql(query, data_dir):
    """Run a DuckDB query over a folder of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _to_sorted_tuples(table):
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 8))
    return (0,) if value is None else (2, value)


def _values_match(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def compute_pairwise_auc(labels, scores):
    """Compute a reference ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    if not positives.size or not negatives.size:
        return 0.0
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


@contextmanager
def configured(spark, settings):
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_large_table_plans(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large-table query plans."""
    return configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


@contextmanager
def rows_read(spark):
    """Count the rows that tasks read from files within a block, appending the total to the yielded list on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    any_status = spark._jvm.java.util.ArrayList()
    counts = []

    def iter_stage_inputs():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(any_status, False, False, no_quantiles, any_status)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.inputRecords()

    last_stage_id, _ = next(iter_stage_inputs(), (-1, 0))
    yield counts
    counts.append(
        sum(
            n_rows
            for _, n_rows in takewhile(
                lambda stage: stage[0] > last_stage_id, iter_stage_inputs()
            )
        )
    )
