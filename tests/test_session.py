"""Tests for scratch and checkpoint locations and concurrent execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gradewatch.session import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)
from tests.helpers import Stop, stop


def mock_session_without_checkpoint_dir(master):
    return Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_session_without_checkpoint_dir(master))


def test_local_mode_defaults_to_temporary_folder(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_folder(mock_session_without_checkpoint_dir("local[2]"))).parent
        == tmp_path
    )


def test_scratch_paths_and_checkpoints_use_shared_folder(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    assert Path(new_scratch_path(spark, "test")).parent == shared_folder

    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5).select(F.uuid()))
    assert len(set(shared_folder.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert checkpointed_df.union(checkpointed_df).distinct().count() == 5


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(Stop):
        run_concurrently(spark, [spark.range(2).count, stop])
