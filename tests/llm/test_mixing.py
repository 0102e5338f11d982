from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gradewatch.llm import staging
from gradewatch.llm.mixing import (
    MixtureSettings,
    apply_mixture,
    mix_sources,
    plan_mixture,
)
from tests.helpers import force_large_table_plans, create_df, collect_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_shortfall_is_redistributed_to_siblings_then_up_the_hierarchy(spark):
    available_tokens = {
        ("en", "crawl"): 9000,
        ("en", "forum"): 50,
        ("en", "spam"): 500,
        ("de", "crawl"): 9000,
        ("fr", "crawl"): 20,
        ("en", "novels"): 100,
        ("en", "papers"): 9000,
    }
    settings = MixtureSettings(
        domain_of_source={"novels": "books", "papers": "science"},
        domain_weights={"web": 3, "books": 4, "science": 1.0, "absent": 5},
        language_weights={"en": 3},
        source_weights={"spam": 0},
        total_tokens=1800,
    )
    rows = [(1, *leaf, n) for leaf, n in available_tokens.items()]
    docs = create_df(spark, "doc_id long, lang string, source string, n long", rows)
    # Books can supply only 200 of their 900 tokens; the remaining budget is split 3:1 between web and science.
    # French supplies 40 of the 1200 web tokens; the rest is split 3:1 between English and German.
    assert collect_sorted_tuples(
        plan_mixture(docs, settings, F.col("n")),
        "domain",
        "lang",
        "source",
        "budget",
        "full_epochs",
    ) == [
        ("books", "en", "novels", 200, 2),
        ("science", "en", "papers", 400, 0),
        ("web", "de", "crawl", 290, 0),
        ("web", "en", "crawl", 770, 0),
        ("web", "en", "forum", 100, 2),
        ("web", "en", "spam", 0, 0),
        ("web", "fr", "crawl", 40, 2),
    ]


def test_each_leaf_selects_epoch_prefix_closest_to_budget(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (n, "w " * (n * 7 % 23), "en", "hot" if n % 5 else f"small{n % 2}")
        for n in range(1500)
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    settings = MixtureSettings(source_weights={"hot": 2}, max_epochs=4, seed=9)
    with force_large_table_plans(spark):
        plan = plan_mixture(docs, settings)
        mixed = apply_mixture(docs, plan, settings)
        selected = collect_sorted_tuples(mixed, "source", "epoch", "doc_id")

    docs_with_epoch = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2, 3])))
    ordered_rows = docs_with_epoch.orderBy(
        "epoch", F.xxhash64(F.lit(9), "epoch", "doc_id")
    ).collect()
    expected = []
    total_tokens = sum(len(row[1].split()) for row in rows)
    for leaf in plan.collect():
        assert leaf.budget == pytest.approx(
            total_tokens / (2 if leaf.source == "hot" else 4), abs=0.5
        )
        source_rows = [row for row in ordered_rows if row.source == leaf.source]
        cumulative_tokens = list(
            accumulate((len(row.text.split()) for row in source_rows), initial=0)
        )
        prefix_length = min(
            range(len(cumulative_tokens)),
            key=lambda length: (abs(cumulative_tokens[length] - leaf.budget), -length),
        )
        expected += [
            (row.source, row.epoch, row.doc_id) for row in source_rows[:prefix_length]
        ]
    assert selected == sorted(expected)
    assert not any(
        operator in get_physical_plan(mixed) for operator in ("Python", "Arrow")
    )


def test_handles_edge_case_rows_and_budget_exceeding_corpus_size(spark):
    rows = [
        (None, "a b", None, None),
        (1, None, None, None),
        (2, "w " * 500_000, "en", None),
        *[(3, "a", None, "s")] * 2,
        (4, "", "de", "wordless"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    mixed = mix_sources(docs, MixtureSettings(total_tokens=10**12), epoch_column=None)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.select("doc_id").collect()) == {
        None: 2,
        1: 2,
        2: 2,
        3: 4,
    }
    assert_conflicting_columns_preserved(mixed.drop("text").collect())


def test_empty_table(spark):
    assert (
        mix_sources(create_df(spark, DOCUMENTS_SCHEMA, []), MixtureSettings()).collect()
        == []
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureSettings(source_weights={"a": -1})
