"""Staging of intermediate results in multi-step jobs, and size-aware lookup joins.

Results are written to the cluster's shared storage, so losing an executor recomputes at most one step. A step's
shuffle files are deleted once its result is persisted, so disk usage is bounded by the largest step, not their sum.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.operators.skew import lookup_join
from gradewatch.session import checkpoint
from gradewatch.sources.files import list_folder, rename, temporary_folder

Stage = Callable[[DataFrame], DataFrame]

# Maximum table size for a broadcast join, measured as serialized JSON.
MAX_BROADCAST_BYTES = 16 << 20
_SMALL_BATCH_BYTES = 4 << 20


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action in the block finishes, without waiting for garbage collection."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes. By default, the JVM and Python each hold several 64 MB copies."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_SMALL_BATCH_BYTES)
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # When blocks overlap, only the first one entered restores the setting.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Materialize a job's result as a reliable checkpoint so that it outlives the job's staging tables."""
    with shuffle_cleanup(rows.sparkSession):
        return checkpoint(rows)


def write_step(rows: DataFrame, path: str) -> None:
    """Write the result of one job step to a new Parquet table."""
    with shuffle_cleanup(rows.sparkSession), small_arrow_batches(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")


def write_if_absent(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Return the path of ``name`` in ``folder``, calling ``write`` to create it unless a previous run completed it.

    ``write`` receives a temporary path that is renamed only on success, so the final path never holds partial output.
    """
    path = f"{folder}/{name}"
    if list_folder(spark, path) is None:
        with temporary_folder(spark, "unfinished", folder) as temp_folder:
            write(f"{temp_folder}/{name}")
            rename(spark, f"{temp_folder}/{name}", path)
    return path


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to a staging table and reads it back. Tables are deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        step_ids = count()

        def stage(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{next(step_ids)}"
            write_step(rows, path)
            return spark.read.schema(rows.schema).parquet(path)

        yield stage


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with unique keys. Broadcast it if small, otherwise use a salted join."""
    n_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(rows, lookup_df, keys, how)
