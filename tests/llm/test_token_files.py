import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from gradewatch.llm import encoder
from gradewatch.llm.token_files import (
    OrcLayout,
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from tests.helpers import force_large_table_plans, configured, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    to_string_array,
    with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE_PATH = str(TOKENIZER_DIR / "byte_bpe_50k.json")
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\N{EM SPACE}",
    "the",
    "é",
    "'s",
    "'",
    "s",
    "12",
    "!",
    "<",
    "🙂",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, ".", ",", "\r", "<|endoftext|>"]), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(BYTE_BPE_PATH)


@pytest.fixture(scope="module")
def byte_level_encoder():
    return encoder.Encoder(Path(BYTE_BPE_PATH).read_text())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_encoding(text_encoder, tokenizer, texts):
    token_ids, offsets = text_encoder.encode(to_string_array(texts))
    assert [list(part) for part in np.split(token_ids, offsets)[1:-1]] == [
        encode_text(tokenizer, text) for text in texts
    ]


@given(st.lists(st.none() | TRICKY_TEXTS | st.text(max_size=8), max_size=6))
@example(EDGE_CASE_TEXTS)
@settings(max_examples=500)
def test_segmented_encoding_matches_full_text_encoding(
    byte_level_encoder, tokenizer, texts
):
    assert_same_encoding(byte_level_encoder, tokenizer, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(encoder, "MAX_REMEMBERED_SEGMENTS", 50)
    text_encoder = encoder.Encoder((TOKENIZER_DIR / name).read_text())
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / name))
    for seed in range(3):
        assert_same_encoding(
            text_encoder, tokenizer, [*EDGE_CASE_TEXTS, generate_text(seed, 3000)]
        )


def test_token_files_contain_all_rows_in_order(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000) * 150,
        *(generate_text(seed, seed) for seed in range(80)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(texts),
        (2**62, "last"),
    ]
    with force_large_table_plans(spark):
        write_token_files(
            with_conflicting_columns(create_documents_df(spark, rows[::-1])),
            str(tmp_path / "ids"),
            BYTE_BPE_PATH,
            7,
        )
        sizes_df = read_token_files(spark, str(tmp_path / "ids")).drop("token_ids")
        actual_offsets = collect_sorted_tuples(
            with_start_offsets(sizes_df), "start", "doc_id"
        )

    paths = sorted(tmp_path.glob("ids/*.orc"))
    stored = [
        (row["doc_id"], row["token_ids"])
        for path in paths
        for row in orc.read_table(path).to_pylist()
    ]
    assert len(paths) > 1
    assert stored == [
        (doc_id, [*encode_text(tokenizer, text), 7]) for doc_id, text in rows
    ]
    expected_offsets = accumulate(
        (len(token_ids) for _, token_ids in stored), initial=0
    )
    assert actual_offsets == [
        (start, doc_id)
        for start, (doc_id, _) in zip(expected_offsets, rows, strict=False)
    ]


def test_stripes_are_read_in_parallel_and_indexes_skip_rows(spark, tmp_path):
    path = str(tmp_path / "ids")
    layout = OrcLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-4)
    even_id_docs = spark.range(0, 16_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    write_token_files(even_id_docs, path, BYTE_BPE_PATH, 0, layout)
    (orc_path,) = Path(path).glob("*.orc")
    assert orc.ORCFile(orc_path).nstripes > 2

    def count_scanned_rows(doc_ids):
        matched_df = read_token_files(spark, path, doc_ids)
        assert [row.doc_id for row in matched_df.collect()] == [
            doc_id for doc_id in doc_ids if doc_id % 2 == 0
        ]
        return (
            matched_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows([9000]) <= layout.rows_per_index_entry
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows([9001]) == 0
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        assert (
            read_token_files(spark, path)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )


def test_empty_table_produces_empty_files(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path / "ids"), BYTE_BPE_PATH, 0
    )
    assert (
        with_start_offsets(read_token_files(spark, str(tmp_path / "ids"))).collect()
        == []
    )
