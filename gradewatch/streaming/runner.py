"""Run streaming queries with exactly-once micro-batch commits."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradewatch.sources.journal import Journal

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A streaming query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def start(
    stream_df: DataFrame,
    name: str,
    journal: Journal,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, token)`` with each micro-batch's new or updated rows.

    ``process_batch`` must commit to ``journal`` with the token. When Spark replays the last micro-batch after a
    restart, it is skipped if that commit exists. The checkpoint is stored in the journal's folder under ``name``
    so the two stay in sync. With a ``trigger_interval`` such as "1 minute", the query runs until stopped;
    otherwise it processes all available data and terminates.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        token = f"{name}-{batch_id}"
        if journal.has(token):
            # A streaming aggregation only commits its state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, token)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{journal.path}/progress/{name}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    Late rows are never dropped, so state never expires and must be kept off the executors' heaps.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
