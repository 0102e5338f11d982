"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.staging import broadcast_or_salted_join, checkpoint_result


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a seeded sample of at most ``max_rows`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are ignored. Ids are
    deduplicated, keeping the highest label and the first text in sort order; a null text becomes empty. Sampling
    happens before the join to avoid shuffling the text of unsampled documents.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = checkpoint_result(
        deduplicated_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
            max_rows
        )
    )
    labelled_docs = broadcast_or_salted_join(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
    )
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.coalesce(F.min("text"), F.lit("")).alias("text")
    )
