"""From raw documents to token files: filter by quality, deduplicate, decontaminate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

``spark-submit corpus_pipeline.py TABLES OUTPUT`` runs a resumable corpus build in the given output directory.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewatch.llm.decontamination import remove_benchmark_passages
from gradewatch.llm.mixing import mix_sources
from gradewatch.llm.near_dedup import drop_near_duplicates
from gradewatch.llm.quality import fit_quality, keep_good_documents
from gradewatch.llm.queries import (
    TRAINING_MIX,
    export_tokens,
    list_tokens,
    read_labels,
    read_table,
    write_tokens,
)
from gradewatch.llm.staging import (
    write_if_absent,
    checkpoint_result,
    staging,
    write_step,
)
from gradewatch.session import build_session, new_scratch_path

log = logging.getLogger("gradewatch.corpus_pipeline")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents, and drop the documents that it rejects."""
    return keep_good_documents(
        docs, fit_quality(docs, read_labels(spark, sf_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of at least 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, drop the documents left empty, and recompute ``n_chars``."""
    cleaned_df = remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target weights; a document that is used in two epochs has two rows."""
    return mix_sources(docs, TRAINING_MIX, epoch_column=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids as ORC to a new shared directory, and return a manifest of document locations."""
    return export_tokens(docs, new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Returns the manifest of encoded documents. Token files are kept; intermediate tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark, "corpus") as materialize:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_result(docs)


def build(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but persist everything under ``output``: each stage's table, ``tokens`` and their ``manifest``.

    Stages whose results already exist in ``output`` are skipped, so an interrupted build resumes at the unfinished
    stage. Use a new directory whenever the input or settings change.
    """

    def write_stage(
        stage: Callable[..., DataFrame], input_df: DataFrame, path: str
    ) -> None:
        write_step(stage(spark, input_df, sf_dir), path)

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = spark.read.parquet(
            write_if_absent(spark, output, name, partial(write_stage, stage, docs))
        )
        log.info("%s gave %d rows", name, docs.count())
    tokens_path = write_if_absent(spark, output, "tokens", partial(write_tokens, docs))
    manifest_path = write_if_absent(
        spark,
        output,
        "manifest",
        lambda path: write_step(list_tokens(spark, tokens_path), path),
    )
    return spark.read.parquet(manifest_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder, or that of a stopped build of the same tables"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    build(
        SparkSession.getActiveSession() or build_session(),
        options.tables,
        options.output,
    )


if __name__ == "__main__":
    main()
