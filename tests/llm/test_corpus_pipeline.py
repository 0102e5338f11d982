import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gradewatch.llm.mixing import MixtureSettings
from tests.helpers import create_df
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(900, 25)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)} | {
    60: generate_text(60, 300_000)
}
# Synthetic navigation menus, duplicates and benchmark-contaminated documents.
LOW_QUALITY_DOCS = {
    100 + i: generate_text(100 + i, 80).replace(" ", " | ") for i in range(20)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: apply_random_edits(CLEAN_DOCS[2], 2, 0)}
CONTAMINATED_DOCS = {
    300: f"{generate_text(300, 90)} start {BENCHMARK_ITEM} end",
    301: BENCHMARK_ITEM,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in (
            CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
        ).items()
    ]
    rows += [
        rows[5],
        (None, generate_text(400, 50), None, None, None),
        (400, generate_text(401, 50), None, None, None),
    ]
    rows += [(401, None, "en", "src0", None), (402, "", "en", "src0", 0)]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*range(30), *range(100, 110))]
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def two_epochs(monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "TRAINING_MIX",
        MixtureSettings(total_tokens=10**9, max_epochs=2),
    )


def assert_contains_clean_text_twice(spark, manifest):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    stored = (
        spark.read.orc(sorted({row.file for row in manifest}))
        .orderBy("serial")
        .collect()
    )
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids[:-1])) for row in stored]

    expected = CLEAN_DOCS | {
        300: f"{generate_text(300, 90)} start […] end",
        400: generate_text(401, 50),
    }
    assert [row for row in decoded if row[1]] == sorted([*expected.items()] * 2)
    assert len(manifest) == len(stored)


def test_token_files_contain_only_text_that_passes_every_stage(
    spark, corpus_dir, two_epochs
):
    assert_contains_clean_text_twice(
        spark, corpus_pipeline.run(spark, corpus_dir).collect()
    )


def test_interrupted_build_resumes_without_rerunning_completed_stages(
    spark, corpus_dir, two_epochs, monkeypatch, tmp_path
):
    def interrupt(*_):
        raise InterruptedError

    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(spark, corpus_dir, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {
        "quality_classifier",
        "minhash_near_dedup",
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    corpus_pipeline.main([corpus_dir, str(tmp_path)])
    manifest = spark.read.parquet(f"{tmp_path}/manifest").collect()
    assert all(f"{tmp_path}/tokens/" in row.file for row in manifest)
    assert_contains_clean_text_twice(spark, manifest)


def test_stages_accept_empty_input_and_all_but_last_preserve_schema(spark, corpus_dir):
    empty_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, []))
    results = [
        stage(spark, empty_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
