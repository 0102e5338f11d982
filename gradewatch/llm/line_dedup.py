"""Corpus-wide line deduplication that removes exact and near duplicates of earlier lines.

This catches boilerplate with a varying name or date, which exact matching misses. Near duplicates are found with a
deletion-neighbourhood join (Bocek et al., 2007): each line emits its variants as hashed join keys, and matches are
verified by word-level edit distance. Two lossless steps keep the join small: identical lines are deduplicated first,
and a line is a candidate only if it shares a segment with another line, as any near duplicate must.
Each line is compared only with the earliest line for each of its keys, so the number of comparisons is linear in
the number of times a template occurs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_segment_ids,
    to_list_array,
)
from gradewatch.llm.columns import iter_text_chunks, make_text_udf, with_struct_fields
from gradewatch.llm.line_variants import HashedLines, is_within_edit_distance
from gradewatch.llm.staging import (
    Stage,
    broadcast_or_salted_join,
    checkpoint_result,
    staging,
)
from gradewatch.operators.skew import lookup_join
from gradewatch.schema import make_unique_column_name

_LINES_SCHEMA = (
    "doc_id long, text_hash long, line_no long, digest binary, segments array<long>"
)


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for treating two lines as duplicates."""

    max_edits: int = 1
    """Maximum word-level Levenshtein distance. A line of n words has about (2n) ** max_edits / max_edits! variants."""
    min_words: int = 8
    """Lines with fewer words are deduplicated only when their words match exactly."""

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_words:
            raise ValueError("max_edits must be at least 0 and less than min_words")


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove lines that duplicate an earlier line from ``text``, and add ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds, numbered from 0 and compared case-sensitively by their whitespace-delimited words.
    They are ordered by ``doc_id``, then line number; the earlier line of a match may itself be removed.
    Blank lines are always kept. A null text stays null and has no lines. Rows with a null id are excluded from
    matching and passed through. Duplicate rows count as one document and get the same output; different texts with
    the same id are ordered by hash. Every input row is returned, even if its text ends up empty.
    """
    key_col = make_unique_column_name("document", docs)
    removed_col = make_unique_column_name("gone", docs)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        _document_key().alias("document"), "text"
    )
    with staging(docs.sparkSession, "line-dedup") as stage:
        removals = checkpoint_result(
            _find_duplicate_lines(texts, settings, stage).toDF(key_col, removed_col)
        )

    lines = F.split("text", "\n")
    remaining = F.get(
        F.transform(
            F.array(lines), lambda doc_lines: _drop_lines(doc_lines, F.col(removed_col))
        ),
        0,
    )
    return (
        broadcast_or_salted_join(
            docs.withColumn(key_col, _document_key()), removals, [key_col], "left"
        )
        .withColumns(
            {
                "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
                    F.array_join(remaining, "\n")
                ),
                "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
                "removed_lines": F.coalesce(removed_col, F.array()),
            }
        )
        .drop(key_col, removed_col)
    )


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    return F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
        lambda i: lines[i],
    )


def _find_duplicate_lines(
    texts: DataFrame, settings: LineDedupSettings, stage: Stage
) -> DataFrame:
    """Return each document that has duplicate lines, with the line numbers to remove."""
    location = F.struct(
        F.struct("doc_id", "text_hash").alias("document"),
        F.col("line_no").cast("int").alias("line_no"),
    )
    lines = stage(_hash_lines(texts, settings)).withColumn("place", location)
    unique_lines = stage(
        lines.groupBy("digest").agg(
            F.min("place").alias("earliest"),
            F.count("*").alias("n_copies"),
            F.first("segments").alias("segments"),
        )
    )
    near_dups = stage(
        _find_near_duplicates(
            _find_candidate_lines(unique_lines, texts, stage), settings.max_edits, stage
        )
    )

    # Keep the first occurrence of a line that only has exact duplicates; drop every occurrence of a near duplicate.
    exact_dups = (
        unique_lines.filter(F.col("n_copies") > 1)
        .join(near_dups, "digest", "left_anti")
        .select("digest", "earliest")
    )
    duplicates = exact_dups.unionByName(near_dups, allowMissingColumns=True)
    occurrences = lookup_join(lines.select("digest", "place"), duplicates, ["digest"])
    removed = occurrences.filter(~F.col("place").eqNullSafe(F.col("earliest")))
    return removed.groupBy("place.document").agg(
        F.array_sort(F.collect_set("place.line_no"))
    )


def _hash_lines(texts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    def hash_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
        doc_lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
        n_lines = doc_lines.value_lengths().to_numpy()
        hashed = HashedLines(doc_lines.flatten())
        has_min_words = hashed.n_words >= settings.min_words
        keys = hashed.segment_keys(np.flatnonzero(has_min_words), settings.max_edits)
        columns = {
            name: docs[name].take(lengths_to_segment_ids(n_lines))
            for name in ("doc_id", "text_hash")
        } | {
            "line_no": concat_ranges(0, n_lines),
            "digest": hashed.digests(),
            "segments": to_list_array(
                keys.ravel(), lengths_to_offsets(has_min_words * keys.shape[1])
            ),
        }
        return pa.record_batch(columns).filter(hashed.n_words > 0)

    def hash_batches(batches):
        for batch in batches:
            yield from (
                hash_chunk(batch[rows]) for rows in iter_text_chunks(batch["text"])
            )

    return texts.select("document.*", "text").mapInArrow(hash_batches, _LINES_SCHEMA)


def _find_candidate_lines(
    unique_lines: DataFrame, texts: DataFrame, stage: Stage
) -> DataFrame:
    """Return each distinct ``line`` that shares a segment with another, with a ``serial`` increasing in corpus order."""
    segments = unique_lines.select(
        "earliest", F.explode(F.array_distinct("segments")).alias("segment")
    )
    shared_segments = stage(
        segments.groupBy("segment").count().filter(F.col("count") > 1).select("segment")
    )
    locations = broadcast_or_salted_join(
        segments, shared_segments, ["segment"], "left_semi"
    )
    line_numbers = stage(
        locations.groupBy("earliest.document").agg(
            F.collect_set("earliest.line_no").alias("numbers")
        )
    )

    matched_docs = broadcast_or_salted_join(
        texts, line_numbers, ["document"]
    ).withColumn("lines", F.split("text", "\n"))
    lines = matched_docs.select(
        "document", "lines", F.explode("numbers").alias("line_no")
    ).select("document", "line_no", F.col("lines")[F.col("line_no")].alias("line"))
    sorted_lines = stage(lines.distinct()).orderBy("document", "line_no")
    return stage(
        sorted_lines.select(F.monotonically_increasing_id().alias("serial"), "line")
    )


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, stage: Stage
) -> DataFrame:
    """Return the ``digest`` of each candidate line that is within ``max_edits`` of an earlier one."""

    def emit_variants(batches):
        for batch in batches:
            for rows in iter_text_chunks(batch["line"]):
                for line_indices, keys in HashedLines(batch["line"][rows]).variants(
                    max_edits
                ):
                    yield pa.record_batch(
                        {
                            "variant": keys,
                            "serial": batch["serial"][rows].take(line_indices),
                        }
                    )

    def verify_pairs(lines: pa.Array, earlier_lines: pa.Array) -> list:
        words = (
            map(bytes.split, side.cast(pa.binary()).to_pylist())
            for side in (lines, earlier_lines)
        )
        return [
            [
                is_within_edit_distance(*pair, max_edits)
                for pair in zip(*words, strict=True)
            ],
            HashedLines(lines).digests(),
        ]

    variants = stage(candidates.mapInArrow(emit_variants, "variant long, serial long"))
    serial_ranges = variants.groupBy("variant").agg(
        F.min("serial").alias("earlier"), F.max("serial").alias("latest")
    )
    first_serials = stage(
        serial_ranges.filter(F.col("earlier") < F.col("latest")).drop("latest")
    )
    matches = broadcast_or_salted_join(variants, first_serials, ["variant"]).filter(
        F.col("earlier") < F.col("serial")
    )
    pairs = stage(
        matches.select("serial", "earlier").distinct().join(candidates, "serial")
    )

    line_pairs = broadcast_or_salted_join(
        pairs, candidates.toDF("earlier", "earlier_line"), ["earlier"]
    )
    match_result = make_text_udf(verify_pairs, "is_near boolean, digest binary")(
        "line", "earlier_line"
    )
    return (
        with_struct_fields(line_pairs, match_result)
        .filter("is_near")
        .select("digest")
        .distinct()
    )
