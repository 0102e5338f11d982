"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality,
toxic) and ``benchmark.parquet`` (item_id, text). Tokenizer files are read from ``tokenizer_dir``, which defaults to
the TOKENIZER_DIR environment variable.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.llm.arrays import lengths_to_offsets
from gradewatch.llm.decontamination import with_benchmark_overlap
from gradewatch.llm.fingerprints import with_fingerprints
from gradewatch.llm.language_model import score_by_language_model
from gradewatch.llm.line_dedup import remove_repeated_lines
from gradewatch.llm.minmax_hashing import SimilaritySettings
from gradewatch.llm.mixing import MixtureSettings, source_domain, mix_sources
from gradewatch.llm.near_dedup import find_near_duplicate_groups
from gradewatch.llm.quality import fit_quality, with_quality
from gradewatch.llm.staging import checkpoint_result, small_arrow_batches
from gradewatch.llm.token_counts import read_rank_file, with_token_counts
from gradewatch.llm.token_files import (
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from gradewatch.llm.toxicity import fit_toxicity, with_toxicity
from gradewatch.session import new_scratch_path

END_ID = 0
# Shifts weight from web data towards curated sources, and from English towards other languages.
TRAINING_MIX = MixtureSettings(
    domain_of_source={f"src{number}": "books" for number in range(12, 18)}
    | {"src18": "wiki", "src19": "wiki"},
    domain_weights={"web": 55, "books": 30, "wiki": 15},
    language_weights={"en": 55, "de": 15, "es": 15, "fr": 15},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased as ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``. Folds use the id's CRC-32, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality(docs, read_labels(spark, data_dir, "quality").filter(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and extract its most toxic clause, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").filter(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "worst_clause",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with trigram and unigram models trained on six sevenths of the corpus."""
    scores = score_by_language_model(
        read_table(spark, data_dir, "documents"), ~in_fold(2, 7)
    )
    return scores.withColumn("is_training", ~F.col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a SHA-256 digest of the matched item ids."""
    overlap = with_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint: the positions and hashes of its closed syncmers."""
    return with_fingerprints(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and subword tokens, using greedy longest match on a 50,000-entry vocabulary."""
    vocab = read_rank_file(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    token_counts = with_token_counts(read_table(spark, data_dir, "documents"), vocab)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown_words")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines, which differ from an earlier line by at most one word, from every document."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to ``TRAINING_MIX``, returning one row per selected document and epoch."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mixed.withColumn("domain", source_domain(TRAINING_MIX))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 85%, and flag the smallest id in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySettings(percent=85)
    )


def token_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as token files and return their manifest."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def write_tokens(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Write token files to a new directory using the 50,000-entry byte-level BPE tokenizer."""
    write_token_files(
        docs, path, _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), END_ID
    )


def export_tokens(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new directory and return their manifest."""
    write_tokens(docs, path, tokenizer_dir)
    return list_tokens(docs.sparkSession, path)


def list_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token files and return a manifest of each document's ``start``, ``n_tokens``, checksum and ``file``.

    The checksum is the CRC-32 of the document's token ids as little-endian unsigned 32-bit integers.
    """
    token_rows = read_token_files(spark, path).withColumn(
        "file", F.col("_metadata.file_path")
    )
    checksums = token_rows.mapInArrow(
        _compute_checksums,
        "doc_id long, serial long, n_tokens long, file string, ids_crc32 long",
    )
    # Range partitioning scans its input twice, so checkpoint first to read the files only once.
    with small_arrow_batches(spark):
        checksums = checkpoint_result(checksums)
    return with_start_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file"
    )


def _compute_checksums(batches):
    for batch in batches:
        ids = batch["token_ids"].flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(batch["token_ids"].value_lengths().to_numpy())
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.int64(),
        )
        yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
