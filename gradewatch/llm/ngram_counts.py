"""Count the n-grams of a corpus and give each block of documents the corpus-wide counts of its own n-grams.

The count table grows with the corpus, so it is never collected or broadcast. Documents are tokenised once into
*blocks* of a few megabytes. Each block pre-aggregates its n-grams, so even the most frequent one is shuffled only
once per block, and then receives their corpus-wide totals.

Words and n-grams are identified by 64-bit hashes, so a hash collision merges their counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    lengths_to_segment_ids,
    mix64,
    stable_argsort,
)
from gradewatch.llm.columns import iter_text_chunks
from gradewatch.llm.staging import Stage, checkpoint_result
from gradewatch.llm.totals import (
    FAN_IN,
    Routing,
    group_round_robin,
    exchange_counts,
    plan_routing,
    read_totals,
)
from gradewatch.llm.words import split_words
from gradewatch.session import get_shuffle_partitions, union_all

BLOCK_BYTES = 4 << 20
# Id and hash of the end-of-document token. In an n-gram's context it marks the start of a document.
END = 0

_BLOCK_SCHEMA = "turn long, doc_ids array<long>, is_training array<boolean>, word_hashes binary, n_tokens long, tokens binary"
# Use several short tasks per shuffle partition to keep each task's input small.
_TASKS_PER_PARTITION = 4


class TokenBlock(NamedTuple):
    """A batch of documents as one token stream: a leading ``END``, then each document's words followed by ``END``."""

    doc_ids: pa.Array
    is_training: np.ndarray
    word_hashes: np.ndarray
    """Hashes of the distinct tokens in ascending order. A token id is an index into this array."""
    tokens: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Start offset of each document in ``tokens[1:]``."""
        return np.flatnonzero(self.tokens == END)


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a block, sorted by their tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    """Number of occurrences of each n-gram in the block's training documents."""
    last_token: np.ndarray
    context: np.ndarray
    """Index of the (n-1)-gram obtained by dropping the last token."""
    suffix: np.ndarray
    """Index of the (n-1)-gram obtained by dropping the first token."""


@dataclass(frozen=True)
class CountedCorpus:
    """The token blocks of a corpus, with the corpus-wide training counts of each block's n-grams."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    routing: Routing
    n_tasks: int
    n_training_tokens: int
    n_distinct_training_tokens: int

    def map_blocks(
        self,
        func: Callable[[TokenBlock, list[NGrams], list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block, its n-grams of each order, and their corpus-wide totals."""
        order, routing = self.order, self.routing

        def process_block(block_row: pa.Table, global_counts: pa.Table) -> pa.Table:
            block = _deserialize_block(block_row, 0)
            ngrams = list(iter_distinct_ngrams(block, order))
            counts_by_order = (
                global_counts.filter(pc.equal(global_counts["order"], n + 1))
                for n in range(order)
            )
            totals = [
                read_totals(rows, order_ngrams.hashes, routing)
                for rows, order_ngrams in zip(counts_by_order, ngrams, strict=True)
            ]
            return func(block, ngrams, totals)

        grouped_blocks = group_round_robin(self.blocks, "block", self.n_tasks)
        grouped_counts = group_round_robin(self.answers, "sender", self.n_tasks)
        return grouped_blocks.cogroup(grouped_counts).applyInArrow(
            process_block, schema
        )


def count_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int,
    stage: Stage,
    block_bytes: int,
    fan_in: int = FAN_IN,
) -> CountedCorpus:
    """Count the n-grams up to ``order`` of all documents for which ``is_training`` is true, one order at a time."""

    def tokenise(batches):
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_text_chunks(batch["text"], block_bytes)
        )
        return (
            _serialize_block(chunk, chunk_index)
            for chunk_index, chunk in enumerate(chunks)
        )

    flagged = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    checkpointed = checkpoint_result(
        flagged.mapInArrow(tokenise, _BLOCK_SCHEMA).withColumn(
            "origin", F.spark_partition_id()
        )
    )
    # Block ids are nearly contiguous, so round-robin assignment distributes blocks evenly across tasks.
    blocks = checkpointed.withColumn(
        "block",
        (F.col("turn") * checkpointed.rdd.getNumPartitions() + F.col("origin")).cast(
            "int"
        ),
    )
    n_block_ids = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    routing = plan_routing(n_block_ids, fan_in)
    n_tasks = min(
        n_block_ids, _TASKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    )
    counts_by_order = [
        stage(_aggregate_ngram_counts(blocks, n, routing, n_tasks))
        for n in range(1, order + 1)
    ]
    n_tokens, n_distinct = (
        counts_by_order[0].agg(F.sum("grand_total"), F.sum("n_positive")).first()
    )
    return CountedCorpus(
        blocks,
        union_all(counts_by_order),
        order,
        routing,
        n_tasks,
        n_tokens or 0,
        n_distinct or 0,
    )


def iter_distinct_ngrams(block: TokenBlock, order: int) -> Iterator[NGrams]:
    """Yield the block's distinct n-grams for n = 1 to ``order``. N-grams never cross document boundaries."""
    tokens = block.tokens
    vocab_size = len(block.word_hashes)
    lengths = np.diff(block.offsets)
    is_training_token = np.append(False, np.repeat(block.is_training, lengths))
    n_tokens_before = np.append(0, concat_ranges(1, lengths)).astype(np.int32)

    empty_context = np.zeros(vocab_size, np.int32)
    word_counts = np.bincount(tokens[is_training_token], minlength=vocab_size)
    ngrams = NGrams(
        block.word_hashes,
        word_counts,
        np.arange(vocab_size, dtype=np.int32),
        empty_context,
        empty_context,
    )
    yield ngrams

    # Keep end positions sorted by n-gram, so each higher order needs only one more stable sort.
    ngram_id_by_position = tokens.copy()
    ends = stable_argsort(tokens)
    for context_length in range(1, order):
        ends = ends[n_tokens_before[ends] >= context_length]
        ends = ends[stable_argsort(tokens[ends - context_length])]
        context = ngram_id_by_position[ends - 1]
        suffix = ngram_id_by_position[ends]
        is_new = np.ones(len(ends), bool)
        is_new[1:] = (context[1:] != context[:-1]) | (suffix[1:] != suffix[:-1])
        ngram_id_by_position[ends] = ngram_ids = np.cumsum(is_new, dtype=np.int32) - 1

        context = context.compress(is_new)
        suffix = suffix.compress(is_new)
        last_token = ngrams.last_token.take(suffix)
        hashes = mix64(
            (mix64(ngrams.hashes) * GOLDEN_RATIO_64).take(context)
            + block.word_hashes.take(last_token)
        )
        counts = np.bincount(
            ngram_ids.compress(is_training_token[ends]), minlength=len(hashes)
        )
        ngrams = NGrams(hashes, counts, last_token, context, suffix)
        yield ngrams


def _aggregate_ngram_counts(
    blocks: DataFrame, order: int, routing: Routing, n_tasks: int
) -> DataFrame:
    def count_block_ngrams(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            *_, ngrams = iter_distinct_ngrams(_deserialize_block(batch, row), order)
            yield block_id, ngrams.hashes, ngrams.counts

    return exchange_counts(blocks, count_block_ngrams, routing, n_tasks).withColumn(
        "order", F.lit(order)
    )


def _serialize_block(docs: pa.RecordBatch, chunk_index: int) -> pa.RecordBatch:
    words = split_words(docs["text"], fold_case=True)
    word_hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
    tokens = np.full(len(word_ids) + len(docs) + 1, END, np.int32)
    tokens[np.arange(len(word_ids)) + lengths_to_segment_ids(words.counts) + 1] = (
        word_ids + 1
    )
    # Byte-shuffle the ids (all first bytes, then all second bytes, ...): small integers compress far better that way.
    compressed = pa.compress(
        tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )
    return pa.record_batch(
        {
            "turn": [chunk_index],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "is_training": pa.ListArray.from_arrays([0, len(docs)], docs["trains"]),
            "word_hashes": [np.append(np.uint64(END), word_hashes).tobytes()],
            "n_tokens": [len(tokens)],
            "tokens": [compressed],
        }
    )


def _deserialize_block(blocks: pa.RecordBatch | pa.Table, row: int) -> TokenBlock:
    byte_planes = pa.decompress(
        blocks["tokens"][row].as_buffer(), 4 * blocks["n_tokens"][row].as_py(), "zstd"
    )
    return TokenBlock(
        blocks["doc_ids"][row].values,
        blocks["is_training"][row].values.to_numpy(zero_copy_only=False),
        np.frombuffer(blocks["word_hashes"][row].as_py(), np.uint64),
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
        .view(np.int32)
        .ravel(),
    )
