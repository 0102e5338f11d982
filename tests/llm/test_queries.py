import os
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gradewatch.llm import queries, queries_sql
from tests.helpers import (
    assert_matches_sql,
    compute_pairwise_auc,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["overlap", "components"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


@pytest.mark.parametrize(
    "query, label, n_folds, fold",
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, query, label, n_folds, fold
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = query(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    if label == "toxic":
        # Low-quality documents inherit the label of their source text, even if no abusive words remain.
        held_out = held_out[held_out.quality == 1]
    assert compute_pairwise_auc(held_out[label], held_out.score) > 0.98
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.97


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert (held_out.score - held_out.base_score).median() > 0


def test_manifest_matches_token_ids_of_each_document(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet").sort_values("doc_id")
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in docs.text.fillna("")
    ]
    expected = zip(
        docs.doc_id,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
        strict=False,
    )
    assert collect_sorted_tuples(
        queries.token_file_manifest(spark, tiny_dir).drop("file")
    ) == list(expected)


def test_mixture_matches_domain_weights(spark, sample_dir):
    word_count = F.sum(F.size(F.split("text", r"\s+")))
    domain_sizes = pd.Series(
        dict(
            queries.source_mixture(spark, sample_dir)
            .groupBy("domain")
            .agg(word_count)
            .collect()
        )
    )
    assert dict(100 * domain_sizes / domain_sizes.sum()) == pytest.approx(
        dict(queries.TRAINING_MIX.domain_weights), abs=2
    )


@pytest.mark.parametrize(
    "query", [queries.word_piece_counts, queries.deduplicated_lines]
)
def test_returns_one_row_per_document(spark, tiny_dir, query):
    docs = queries.read_table(spark, tiny_dir, "documents")
    assert collect_sorted_tuples(
        query(spark, tiny_dir), "doc_id"
    ) == collect_sorted_tuples(docs, "doc_id")
