import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gradewatch.session import build_session
from gradewatch.sources.tables import SCHEMAS, TableFolder
from tests.awkward_tables import write_edge_case_tables
from tests.made_up_tables import write_synthetic_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    """Path to a dataset of about 2,000 records."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a dataset of about 20,000 records."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    """Path to the tiny dataset with nulls, edge cases, duplicates, key skew and a random forest in production."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    """Path to about 1,000 synthetic records generated from a known rule, plus some edge cases."""
    folder = tmp_path_factory.mktemp("made_up")
    write_synthetic_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    """Path to a dataset with saved models and training markers, but empty data tables."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        is_model_table = name in ("model_registry", "model_artifacts", "train_markers")
        pq.write_table(
            table if is_model_table else table.slice(0, 0), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def tiny(spark, tiny_dir):
    return TableFolder(spark, tiny_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return TableFolder(spark, awkward_dir)
