"""Group near-duplicate documents with LSH on min-max signatures, verifying every link on the full shingle sets.

1. Documents with identical shingle sets are linked up front, and only one representative is processed further.
2. Documents whose signatures match in a band share a *bucket*. Only documents in the same bucket are compared.
3. Buckets are split into *tiles* of bounded size. Each document gets a few candidates: the lowest ids in its tiles
   that pass the parity sketch filter. This connects even a very large cluster of duplicates in linear time.
4. In oversized buckets that still span several components, documents that share too few shingles with other
   components to match are pruned. This removes pages that only share a template, also in linear time.
5. In the remaining buckets, documents outside the largest component are compared against all tiles. The candidate
   limit grows with each pass, until a pass emits all remaining candidates.

No task has to hold a whole bucket, and pairs within a component are not compared again. The cost is quadratic only
for documents that pass step 4 but remain unlinked, and for those it is a bitmap comparison that emits no rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.llm.arrays import to_list_array
from gradewatch.llm.columns import make_text_udf, with_struct_fields
from gradewatch.llm.components import connected_components
from gradewatch.llm.minmax_hashing import (
    SimilaritySettings,
    SketchFilter,
    compute_band_keys,
    build_parity_sketches,
    compute_set_digests,
    build_shingle_sets,
)
from gradewatch.llm.staging import (
    Stage,
    broadcast_or_salted_join,
    checkpoint_result,
    staging,
)
from gradewatch.schema import make_unique_column_name
from gradewatch.session import get_shuffle_partitions

TILE_ROWS = 512
# Maximum candidates per document before any components are known.
_INITIAL_CANDIDATE_LIMIT = 4
# Maximum candidates per document and tile in the first exhaustive pass, and the multiplier for each later pass.
_CANDIDATE_GROWTH_FACTOR = 16
_MEMBER_COLUMNS = ("bucket", "doc_id", "component", "n_shingles", "sketch")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Shingles are built from whitespace-separated words, with A to Z lower-cased, and compared by 64-bit hash. Null or
    blank text has no shingles and is never linked. The similarity threshold is inclusive. Rows with the same id count
    as one document, which can match through any of its texts and reports the largest shingle count. Rows with a null
    id are dropped. ``tile_rows`` bounds task memory and does not affect the result.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )

    def compute_signatures(chunk: pa.Array) -> list:
        sets = build_shingle_sets(chunk, similarity.shingle_words)
        return [
            sets.sizes,
            compute_set_digests(sets),
            compute_band_keys(sets, similarity),
        ]

    with staging(docs.sparkSession, "near-dedup") as stage:
        fields = make_text_udf(
            compute_signatures, "n_shingles long, digest binary, bands array<long>"
        )("text")
        signatures = stage(with_struct_fields(texts, fields).drop("text"))
        components = _find_components(
            texts,
            signatures.filter(F.col("n_shingles") > 0),
            similarity,
            tile_rows,
            stage,
        )
        sizes = signatures.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        groups = checkpoint_result(
            _with_component(sizes, components).withColumnRenamed(
                "component", "component_id"
            )
        )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unchanged row per group from ``find_near_duplicate_groups``: the first by id, then by text."""
    kept_ids = (
        find_near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    row_number_col = make_unique_column_name("turn", docs)
    id_window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    unique_docs = (
        docs.withColumn(row_number_col, F.row_number().over(id_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return unique_docs.join(
        kept_ids, unique_docs["doc_id"] == kept_ids["doc_id"], "left_semi"
    )


def _find_components(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: SimilaritySettings,
    tile_rows: int,
    stage: Stage,
) -> DataFrame:
    """Map each document to the smallest id in its connected component, omitting documents that map to themselves."""
    distinct_signatures = stage(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.first("bands").alias("bands"),
        )
    )
    duplicate_digests = distinct_signatures.filter(
        F.col("first_id") < F.col("last_id")
    ).select("digest", "first_id")
    exact_match_edges = broadcast_or_salted_join(
        signatures, duplicate_digests, ["digest"]
    ).select("doc_id", "first_id")

    members = _build_lsh_buckets(distinct_signatures, stage)
    sets = stage(
        _compute_shingle_sets(
            texts, stage(members.select("doc_id").distinct()), similarity
        )
    )
    members = stage(members.join(sets.drop("shingles"), "doc_id"))

    def merge_verified_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            edges.union(_confirm(pairs, sets, similarity.percent)), stage
        )

    initial_pairs = _deduplicate_pairs(
        _generate_candidate_pairs(_own_tiles(members, tile_rows), 1, similarity.percent)
    )
    components = merge_verified_pairs(
        exact_match_edges, _limit_candidates_per_doc(initial_pairs)
    )
    unresolved = _find_unresolved_members(_with_component(members, components), stage)
    is_oversized = F.col("n_members") > tile_rows
    if not unresolved.filter(is_oversized).isEmpty():
        pruned = _filter_by_overlap_bound(
            unresolved.filter(is_oversized), sets, similarity.percent, stage
        )
        unresolved = _find_unresolved_members(
            unresolved.filter(~is_oversized).union(pruned), stage
        )

    max_candidates = _CANDIDATE_GROWTH_FACTOR
    while True:
        candidates = stage(
            _generate_candidate_pairs(
                _all_tiles(unresolved, tile_rows), max_candidates, similarity.percent
            )
        )
        components = merge_verified_pairs(components, _deduplicate_pairs(candidates))
        if candidates.filter("has_more").isEmpty():
            return components
        pending_buckets = stage(
            candidates.filter("has_more").select("bucket").distinct()
        )
        remaining = broadcast_or_salted_join(
            unresolved.drop("component"), pending_buckets, ["bucket"], "left_semi"
        )
        unresolved = _find_unresolved_members(
            _with_component(remaining, components), stage
        )
        max_candidates *= _CANDIDATE_GROWTH_FACTOR


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _build_lsh_buckets(distinct_signatures: DataFrame, stage: Stage) -> DataFrame:
    """Return ``bucket``, ``n_members`` and ``doc_id`` for buckets of two or more, deduplicated by membership."""
    entries = distinct_signatures.select(
        F.col("first_id").alias("doc_id"), F.explode("bands").alias("bucket")
    )
    shared_buckets = stage(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .filter(F.col("n_members") > 1)
    )
    members = stage(broadcast_or_salted_join(entries, shared_buckets, ["bucket"]))
    membership_hashes = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first_id"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20)")).alias("roster"),
    )
    unique_buckets = stage(
        membership_hashes.groupBy("first_id", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return stage(
        broadcast_or_salted_join(members, unique_buckets, ["bucket"], "left_semi")
    )


def _compute_shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def compute_shingle_fields(chunk: pa.Array) -> list:
        sets = build_shingle_sets(chunk, similarity.shingle_words)
        return [
            sets.sizes,
            to_list_array(sets.hashes.view(np.int64), sets.offsets),
            build_parity_sketches(sets),
        ]

    selected_texts = broadcast_or_salted_join(
        texts, doc_ids, ["doc_id"], "left_semi"
    ).distinct()
    fields = make_text_udf(
        compute_shingle_fields, "n_shingles long, shingles array<long>, sketch binary"
    )("text")
    return with_struct_fields(selected_texts, fields).drop("text")


def _assign_chunks(count_col: str, tile_rows: int) -> tuple[Column, Column]:
    """Hash a bucket's ``count_col`` documents into chunks, salted by bucket. Return (own chunk, all chunks)."""
    n_chunks = F.ceil(F.col(count_col) / tile_rows)
    return F.pmod(F.xxhash64("bucket", "doc_id"), n_chunks), F.sequence(
        F.lit(0).cast("long"), n_chunks - 1
    )


def _tile_assignment(
    row: Column, column: Column, is_probe_side: bool, is_build_side: bool
) -> Column:
    roles = F.lit(is_probe_side).alias("asks"), F.lit(is_build_side).alias("answers")
    return F.struct(row.alias("row"), column.alias("column"), *roles)


def _assign_to_tiles(members: DataFrame, assignments: Column) -> DataFrame:
    return members.select(*_MEMBER_COLUMNS, F.inline(assignments))


def _own_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each document to one tile per bucket, on both the probe side (``asks``) and build side (``answers``)."""
    chunk, _ = _assign_chunks("n_members", tile_rows)
    return _assign_to_tiles(
        members.withColumn("component", F.col("doc_id")),
        F.array(_tile_assignment(chunk, chunk, True, True)),
    )


def _find_unresolved_members(members: DataFrame, stage: Stage) -> DataFrame:
    """Return members of multi-component buckets, with the ``largest`` component and ``n_outside``, the count not in it."""
    members = stage(members.select(*_MEMBER_COLUMNS))
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
    )
    return broadcast_or_salted_join(
        members, stage(bucket_stats.filter(F.col("n_outside") > 0)), ["bucket"]
    )


def _filter_by_overlap_bound(
    members: DataFrame, sets: DataFrame, percent: int, stage: Stage
) -> DataFrame:
    """Keep members that could match, using the shingles shared with other components as an upper bound on overlap."""
    docs = members.select("doc_id", "component").distinct().join(sets, "doc_id")
    postings = docs.select(
        "doc_id", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_postings = broadcast_or_salted_join(
        postings,
        stage(shingle_flags.filter("is_shared").select("shingle")),
        ["shingle"],
        "left_semi",
    )
    n_shared = F.col("count")
    size = F.col("n_shingles")
    candidate_docs = (
        shared_postings.groupBy("doc_id", "n_shingles")
        .count()
        .filter(100 * n_shared >= percent * size)
    )

    # Tighten the bound: a match is no smaller than the bucket's smallest set, and its unshared shingles add to the union.
    remaining = stage(members.join(candidate_docs, ["doc_id", "n_shingles"]))
    with_min_size = broadcast_or_salted_join(
        remaining,
        stage(remaining.groupBy("bucket").agg(F.min(size).alias("smallest"))),
        ["bucket"],
    )
    eligible = with_min_size.filter(
        (100 + percent) * n_shared >= percent * (size + F.col("smallest"))
    )
    return eligible.select(*members.columns)


def _all_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Tile each bucket as a grid: members outside the largest component (rows) probe all members (columns)."""
    own_row, rows = _assign_chunks("n_outside", tile_rows)
    own_column, columns = _assign_chunks("n_members", tile_rows)
    build_tiles = F.transform(
        rows, lambda row: _tile_assignment(row, own_column, False, True)
    )
    probe_tiles = F.transform(
        columns, lambda column: _tile_assignment(own_row, column, True, False)
    )
    is_outside_largest = F.col("component") != F.col("largest")
    return _assign_to_tiles(
        members,
        F.when(is_outside_largest, F.concat(build_tiles, probe_tiles)).otherwise(
            build_tiles
        ),
    )


def _generate_candidate_pairs(
    tiles: DataFrame, max_candidates: int, percent: int
) -> DataFrame:
    """Return candidate (``asker``, ``partner``) pairs by ``bucket``; ``has_more`` flags truncated candidate lists."""

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        build_side = tile.filter(tile["answers"]).sort_by("doc_id")
        ids = build_side["doc_id"].to_numpy()
        components = build_side["component"].to_numpy()
        sketch_filter = SketchFilter(
            build_side["n_shingles"].to_numpy(),
            build_side["sketch"].to_pylist(),
            percent,
        )
        bucket, candidates = tile["bucket"][0].as_py(), []
        for probe in tile.filter(tile["asks"]).to_pylist():
            # When documents are on both sides, emit each pair only once, from the higher id.
            eligible_mask = (
                ids < probe["doc_id"]
                if probe["answers"]
                else components != probe["component"]
            )
            candidate_ids = ids[
                sketch_filter.passing(
                    probe["n_shingles"], probe["sketch"], eligible_mask
                )
            ].tolist()
            has_more = len(candidate_ids) > max_candidates
            candidates += [
                (bucket, probe["doc_id"], candidate_id, has_more)
                for candidate_id in candidate_ids[:max_candidates]
            ]
        row_type = pa.struct(
            {
                "bucket": pa.int64(),
                "asker": pa.int64(),
                "partner": pa.int64(),
                "has_more": pa.bool_(),
            }
        )
        return pa.Table.from_struct_array(pa.array(candidates, row_type))

    # Repartition explicitly: tiles are CPU-heavy for their size, so AQE would coalesce them into a few long tasks.
    keys = ("bucket", "row", "column")
    by_tile = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *keys
    ).groupBy(*keys)
    return by_tile.applyInArrow(
        find_tile_candidates, "bucket long, asker long, partner long, has_more boolean"
    )


def _deduplicate_pairs(proposals: DataFrame) -> DataFrame:
    ordered_ids = F.greatest("asker", "partner").alias("later"), F.least(
        "asker", "partner"
    ).alias("earlier")
    return proposals.select(*ordered_ids).distinct()


def _limit_candidates_per_doc(proposals: DataFrame) -> DataFrame:
    """Cap each document's candidates across buckets. A few usually suffice; the exhaustive passes find the rest."""
    row_number = F.row_number().over(Window.partitionBy("later").orderBy("earlier"))
    return (
        proposals.withColumn("turn", row_number)
        .filter(F.col("turn") <= _INITIAL_CANDIDATE_LIMIT)
        .drop("turn")
    )


def _confirm(proposals: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the candidate pairs whose full shingle sets meet the Jaccard similarity threshold."""
    for side in ("later", "earlier"):
        proposals = proposals.join(
            sets.select("doc_id", "shingles").toDF(side, f"{side}_set"), side
        )
    n_shared = F.size(F.array_intersect("later_set", "earlier_set")).cast("long")
    total_size = F.size("later_set").cast("long") + F.size("earlier_set")
    return proposals.filter((100 + percent) * n_shared >= percent * total_size).select(
        "later", "earlier"
    )
