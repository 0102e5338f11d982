"""Tests for publishing results to a stable output path."""

import pandas as pd
import pytest

from gradewatch.sources.publication import Publication
from tests.helpers import Stop


@pytest.fixture
def output(spark, tmp_path):
    return Publication(spark, f"{tmp_path}/reports/out/")


def read_published_ids(tmp_path):
    return sorted(pd.read_parquet(tmp_path / "reports/out").id)


def test_publish_replaces_output_and_backs_up_previous_version(spark, output, tmp_path):
    output.publish(numbers=spark.range(3))
    output.publish(numbers=spark.range(7, 9))
    assert read_published_ids(tmp_path) == [7, 8]
    assert sorted(pd.read_parquet(tmp_path / "reports/out.replaced").id) == [0, 1, 2]


def test_failed_job_leaves_output_unchanged(spark, output, tmp_path):
    output.publish(numbers=spark.range(1))
    with pytest.raises(Stop), output.replacement("numbers") as staging_dir:
        spark.range(5).write.parquet(staging_dir)
        raise Stop
    assert read_published_ids(tmp_path) == [0]
    assert not list((tmp_path / "reports/out.replaced").iterdir())


@pytest.mark.parametrize("path", ["reports/out/thesis.txt", "reports/out"])
def test_publish_does_not_overwrite_unrelated_files(spark, output, tmp_path, path):
    (tmp_path / path).parent.mkdir(parents=True)
    (tmp_path / path).write_text("keep")
    with pytest.raises(FileExistsError):
        output.publish(numbers=spark.range(1))
    assert (tmp_path / path).read_text() == "keep"


def test_publish_does_not_overwrite_output_of_another_job(spark, output, tmp_path):
    (tmp_path / "reports/out").mkdir(parents=True)
    output.publish(numbers=spark.range(1))
    with pytest.raises(FileExistsError):
        output.publish(others=spark.range(2))
