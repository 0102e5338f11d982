"""Tests that streaming output matches batch output across micro-batches and failures around commits."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gradewatch.plans import streams_sql
from gradewatch.plans.workspace import Workspace
from gradewatch.schema import ACADEMIC_RECORDS
from gradewatch.sources import files
from gradewatch.sources.tables import SCHEMAS, read_stream
from gradewatch.streaming import records
from tests.helpers import assert_matches_sql, stop, collect_sorted_tuples


@pytest.fixture
def work(spark, awkward_dir):
    return Workspace(spark, awkward_dir)


@pytest.fixture
def replay(spark, work, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, injecting failures just before one commit and just after another."""
    original_rename = files.rename

    def rename_then_fail(*args):
        original_rename(*args)
        stop()

    def replay_table(table_name, start_query):
        table = pq.read_table(f"{work.tables.path}/{table_name}.parquet")
        batch_size = table.num_rows // 3 + 1

        def run_query():
            start_query(
                read_stream(spark, str(tmp_path), SCHEMAS[table_name])
            ).awaitTermination()

        for batch_index, failing_rename in enumerate([stop, rename_then_fail]):
            pq.write_table(
                table.slice(batch_index * batch_size, batch_size),
                tmp_path / f"{batch_index}.parquet",
            )
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                patch.setattr(files, "rename", failing_rename)
                run_query()
        run_query()
        pq.write_table(table.slice(2 * batch_size), tmp_path / "2.parquet")
        run_query()
        run_query()
        assert work.output.last_commit() == 3

    return replay_table


def test_each_new_run_is_announced_exactly_once(work, replay):
    ledger_df = work.tables.flagged_ledger()
    replay(
        "academic_records",
        lambda stream_df: records.announce_new_runs(stream_df, ledger_df, work.output),
    )
    new_runs_df = work.output.read(records.NEW_RUNS)
    assert_matches_sql(new_runs_df, streams_sql.NEW_RUNS, work.tables.path)
    assert collect_sorted_tuples(
        work.output.read(records.ANNOUNCEMENTS), "run_id"
    ) == collect_sorted_tuples(new_runs_df, "run_id")
