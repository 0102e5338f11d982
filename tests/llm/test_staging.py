from functools import partial

import pytest

from gradewatch.llm import staging
from gradewatch.session import get_shared_folder
from gradewatch.sources import files
from tests.helpers import force_large_table_plans, collect_sorted_tuples
from tests.llm.corpora import get_physical_plan


def test_checkpointed_result_survives_staging_cleanup(spark):
    with staging.staging(spark, "trial") as stage:
        result = staging.checkpoint_result(stage(spark.range(5).repartition(2)))
        assert files.find(spark, f"{get_shared_folder(spark)}/gradewatch-trial-*")
    assert not files.find(spark, f"{get_shared_folder(spark)}/gradewatch-trial-*")
    assert result.count() == 5
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.mark.parametrize("limit, is_broadcast", [(1000, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", limit)
    with force_large_table_plans(spark):
        joined = staging.broadcast_or_salted_join(
            spark.range(10), spark.range(7, 12), ["id"]
        )
        assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast
        assert collect_sorted_tuples(joined) == [(7,), (8,), (9,)]


def test_write_if_absent_is_atomic_and_idempotent(spark, tmp_path):
    def write_then_fail(path):
        staging.write_step(spark.range(1), path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        staging.write_if_absent(spark, str(tmp_path), "step", write_then_fail)
    assert list(tmp_path.iterdir()) == []
    path = staging.write_if_absent(
        spark, str(tmp_path), "step", partial(staging.write_step, spark.range(3))
    )
    assert (
        staging.write_if_absent(spark, str(tmp_path), "step", write_then_fail) == path
    )
    assert spark.read.parquet(path).count() == 3
