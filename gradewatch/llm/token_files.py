"""ORC storage for token ids, supporting parallel, sequential and per-document reads during training.

Each row is one document: ``doc_id``, ``serial`` (monotonically increasing), ``n_tokens`` and ``token_ids``.
ORC stores a stripe's ids as one run-length encoded integer stream, and each stripe can be read by a separate
task. Files, stripes and row groups cover ascending ranges of ``doc_id``; their statistics and a Bloom filter
per row group let readers skip most of the data when filtering by document.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.llm.arrays import to_list_array
from gradewatch.llm.columns import make_text_udf, with_struct_fields
from gradewatch.llm.encoder import Encoder
from gradewatch.llm.staging import shuffle_cleanup, small_arrow_batches
from gradewatch.operators.ordering import with_running_totals
from gradewatch.session import SizeLimitExceededError

TOKEN_ROW_SCHEMA = "doc_id long, serial long, n_tokens long, token_ids array<int>"
MAX_TOKENIZER_BYTES = 64 << 20
# Each chunk is matched against the encoder's entire segment cache, so a small batch should fit in one chunk.
_CHUNK_BYTES = 6 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control the granularity of splits and data skipping."""

    stripe_bytes: int = 32 << 20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01


def with_token_ids(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Add ``token_ids``, the full encoded text followed by ``eos_id``, and its length ``n_tokens``.

    Null or empty text encodes to just ``eos_id``. The tokenizer's JSON file only needs to exist on the driver.
    """
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise SizeLimitExceededError(
            f"the tokenizer has more than {MAX_TOKENIZER_BYTES} bytes"
        )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> list:
        # Workers reuse broadcast values across tasks, which also preserves the encoder and its cache.
        worker_cache = broadcast_tokenizer.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        ids, offsets = worker_cache["encoder"].encode(texts)
        return [
            np.diff(offsets) + 1,
            to_list_array(
                np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
            ),
        ]

    return with_struct_fields(
        docs,
        make_text_udf(encode, "n_tokens long, token_ids array<int>", _CHUNK_BYTES)(
            "text"
        ),
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize every row and write the result to ``path``, sorted by ascending ``doc_id``. The path must not exist.

    Null ids sort first. Rows with duplicate ids are all written, ordered by text hash, and a heavily repeated id is
    spread across files. Other columns are dropped, and empty input produces a readable, empty dataset.
    """
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_df = docs.select(F.col("doc_id").cast("long"), "text").withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    encoded_df = with_token_ids(
        keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        tokenizer_path,
        eos_id,
    )
    output_df = encoded_df.select(
        "doc_id",
        F.monotonically_increasing_id().alias("serial"),
        "n_tokens",
        "token_ids",
    )
    options = {
        # Format 0.12 uses version 2 of the integer run-length encoding (RLEv2).
        "orc.write.format": "0.12",
        "orc.stripe.size": layout.stripe_bytes,
        "orc.rows.between.memory.checks": layout.rows_per_index_entry,
        "orc.row.index.stride": layout.rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": layout.bloom_false_positives,
    }
    with shuffle_cleanup(docs.sparkSession), small_arrow_batches(docs.sparkSession):
        output_df.write.options(**options).orc(path, compression="zstd")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read the token files, optionally filtered to ``doc_ids``. The filter is pushed down to the ORC indexes."""
    tokens_df = spark.read.schema(TOKEN_ROW_SCHEMA).orc(path)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def with_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Add ``start``, the token count of all preceding rows. This triggers a shuffle, so drop ``token_ids`` first."""
    cumulative_df = with_running_totals(
        tokens_df.drop("start"), [], ["serial"], {"start": F.col("n_tokens")}
    )
    return cumulative_df.withColumn("start", F.col("start") - F.col("n_tokens")).drop(
        "start_total"
    )
