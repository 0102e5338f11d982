import random
from itertools import combinations

import numpy as np
import pytest

from gradewatch.llm import near_dedup, staging
from gradewatch.llm.components import connected_components
from gradewatch.llm.minmax_hashing import (
    SimilaritySettings,
    SketchFilter,
    build_parity_sketches,
    build_shingle_sets,
    compute_signatures,
)
from gradewatch.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import create_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    to_string_array,
    with_conflicting_columns,
    words_of,
)


def shingles(text):
    words = words_of(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def make_numbered_words(start, end):
    return " ".join(f"n{number}" for number in range(start, end))


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    shingle_sets = build_shingle_sets(
        to_string_array([make_numbered_words(0, 304), make_numbered_words(100, 404)]), 5
    )
    left, right = compute_signatures(shingle_sets, 4000, seed=1).T
    assert (left == right).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.5, 0.5], abs=0.03
    )
    assert (left == right).reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        0.5**4, abs=0.02
    )


def test_lsh_bands_meet_false_negative_bound():
    for percent in (50, 80, 85, 100):
        n_bands = 2 * SimilaritySettings(percent).n_permutations // 6
        assert (1 - (percent / 100) ** 6) ** n_bands <= 1e-6


@pytest.mark.parametrize("n_words", [12, 260, 4100])
def test_sketch_filter_keeps_all_matches_and_prunes_dissimilar_pairs(n_words):
    texts = [
        apply_random_edits(generate_text(0, n_words), seed * n_words // 600, seed)
        for seed in range(60)
    ]
    hashed_sets = build_shingle_sets(to_string_array(texts), 5)
    exact_sets = list(map(shingles, texts))
    sketches = build_parity_sketches(hashed_sets).to_pylist()
    sketch_filter = SketchFilter(hashed_sets.sizes, sketches, 80)
    for doc_shingles, sketch in zip(exact_sets, sketches, strict=True):
        candidates = set(
            sketch_filter.passing(len(doc_shingles), sketch, np.ones(len(texts), bool))
        )
        assert candidates >= {
            index
            for index, other in enumerate(exact_sets)
            if meets_jaccard_threshold(doc_shingles, other, 80)
        }
        assert all(
            meets_jaccard_threshold(doc_shingles, exact_sets[index], 60)
            for index in candidates
        )


@pytest.mark.parametrize("links_per_task", [1000, 60])
def test_connected_components_of_chain_and_star_graphs(spark, links_per_task):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 200)
    edges = [
        *zip(nodes[:80], nodes[1:81], strict=True),
        *((nodes[100], node) for node in nodes[100:]),
    ]
    with staging.staging(spark, "test") as stage:
        edges_df = create_df(spark, "a long, b long", [*edges, edges[0], (None, 5)])
        actual = dict(connected_components(edges_df, stage, links_per_task).collect())
    assert actual == {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }


@pytest.mark.parametrize(
    "percent, tile_rows, broadcast_bytes", [(85, 512, 1 << 20), (80, 6, 0)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, percent, tile_rows, broadcast_bytes
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    variants = [
        apply_random_edits(generate_text(1, 130), seed % 6, seed) for seed in range(90)
    ]
    sliding_windows = [
        make_numbered_words(1000 + 7 * step, 1104 + 7 * step) for step in range(30)
    ]
    boundary_cases = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 4 + percent),
        make_numbered_words(101 - percent, 104),
    ]
    shared_prefix_texts = [
        generate_text(2, 60) + " " + generate_text(100 + seed, seed)
        for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        *variants,
        *sliding_windows,
        *boundary_cases,
        *shared_prefix_texts,
    ]
    random.Random(0).shuffle(texts)

    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    groups = find_near_duplicate_groups(
        create_documents_df(spark, texts), SimilaritySettings(percent), tile_rows
    )
    assert collect_sorted_tuples(groups) == [
        (n, len(doc_shingles), component_ids[n], component_ids[n] == n)
        for n, doc_shingles in enumerate(shingle_sets)
    ]


def test_exhaustive_passes_alone_find_all_near_duplicates(spark, monkeypatch):
    original_own_tiles = near_dedup._own_tiles
    monkeypatch.setattr(
        near_dedup, "_own_tiles", lambda *args: original_own_tiles(*args).limit(0)
    )
    texts = [
        f"{generate_text(seed, 200)} tail{number}"
        for seed in (1, 2)
        for number in range(25)
    ]
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(create_documents_df(spark, texts)),
            "component_id",
        )
        == [(0,)] * 25 + [(25,)] * 25
    )


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    original_confirm = near_dedup._confirm
    candidate_counts = []

    def confirm_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    long_text = generate_text(3, 400_000)
    cluster = [(10 + n, f"{generate_text(1, 80)} tail{n // 2}") for n in range(4000)]
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, long_text),
        (3, long_text + " x"),
        (4, None),
        *cluster,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows[::-1]))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        rows[1],
        rows[3],
        rows[5],
        cluster[0],
    ]
    assert sum(candidate_counts) < 5 * len(cluster)
    assert_conflicting_columns_preserved(deduplicated.drop("text").collect())


def test_pages_sharing_only_a_template_are_not_compared_exhaustively(
    spark, monkeypatch
):
    original_all_tiles = near_dedup._all_tiles
    large_bucket_row_counts = []

    def all_tiles_spy(members, tile_rows):
        large_bucket_row_counts.append(
            members.filter(f"n_members > {tile_rows}").count()
        )
        return original_all_tiles(members, tile_rows)

    monkeypatch.setattr(near_dedup, "_all_tiles", all_tiles_spy)
    pages = [
        f"{make_numbered_words(0, 200)} {make_numbered_words(1000 * n, 1000 * n + 30)}"
        for n in range(1, 400)
    ]
    groups = find_near_duplicate_groups(
        create_documents_df(spark, [*pages, *(page + " again" for page in pages)]),
        tile_rows=50,
    )
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == [
        (n, n % len(pages)) for n in range(2 * len(pages))
    ]
    assert set(large_bucket_row_counts) == {0}


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
