"""Document fingerprinting with closed syncmers (Edgar, 2021), using native Spark expressions.

A *k-mer* is ``k`` consecutive words and contains ``k - s + 1`` *s-mers* of ``s`` words. It is an *anchor* if its
first or last s-mer has the minimum hash. Selection depends only on the k-mer itself, so a passage has the same
anchors regardless of its position, and at least one of any ``k - s`` consecutive k-mers is selected. Two documents
that share ``2k - s - 1`` consecutive words therefore share an anchor, whose positions can be used to align them.

Text is lowercased and tokenized on whitespace; each Chinese or Japanese character counts as a word. Both ends are
padded with ``k - 1`` padding tokens, so that even a single word has an anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.operators.skew import lookup_join

# Unicode blocks from the CJK radicals through the unified ideographs, including kana.
_IDEOGRAPHS = r"\x{2E80}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_IDEOGRAPHS}]+|[{_IDEOGRAPHS}]"
# Wide enough to avoid collisions between two book-length texts, while keeping a fingerprint smaller than its text.
_HASH_BITS = 40


@dataclass(frozen=True)
class SyncmerSettings:
    """K-mer and s-mer lengths in words. About ``2 / (k - s + 1)`` of all k-mers are anchors."""

    k: int = 8
    s: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")


def with_fingerprints(
    docs: DataFrame, settings: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """Add ``anchors`` and their serialized form ``fingerprint``, computed over the full text without a shuffle.

    Identical texts get identical fingerprints regardless of id. A null text or one without words has no anchors and
    an empty fingerprint. If the minimum s-mer occurs several times in a k-mer, one occurrence at either end is enough.
    """
    return docs.withColumn(
        "anchors", extract_anchors(F.col("text"), settings)
    ).withColumn("fingerprint", format_fingerprint(F.col("anchors")))


def extract_anchors(
    text: Column, settings: SyncmerSettings = SyncmerSettings()
) -> Column:
    """Return a text's anchors in order, as structs of ``position`` (first word, negative in padding) and ``hash``."""
    k, s = settings.k, settings.s
    padding = F.array_repeat(F.lit(0).cast("long"), k - 1)
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )

    def hash_smers(hashes: Column) -> Column:
        return F.transform(
            _window_starts(hashes, s),
            lambda i: F.xxhash64(*(hashes[i + step] for step in range(s))),
        )

    def select_anchors(smers: Column) -> Column:
        def is_closed_syncmer(i: Column) -> Column:
            window = [smers[i + step] for step in range(k - s + 1)]
            return F.least(*window).isin(window[0], window[-1])

        def build_anchor(i: Column) -> Column:
            covering_smers = (smers[i + step] for step in (*range(0, k - s, s), k - s))
            kmer_hash = F.shiftrightunsigned(
                F.xxhash64(*covering_smers), 64 - _HASH_BITS
            )
            return F.struct((i - (k - 1)).alias("position"), kmer_hash.alias("hash"))

        has_words = F.size(smers) > 2 * (k - 1) - (s - 1)
        syncmer_starts = F.filter(_window_starts(smers, k - s + 1), is_closed_syncmer)
        return F.when(has_words, F.transform(syncmer_starts, build_anchor)).otherwise(
            F.array()
        )

    padded_hashes = F.concat(
        padding, F.transform(words, lambda word: F.xxhash64(word)), padding
    )
    return _bind(_bind(padded_hashes, hash_smers), select_anchors)


def format_fingerprint(anchors: Column) -> Column:
    """Serialize anchors as space-separated ``POSITION:HASH`` entries, with the hash in hexadecimal."""
    return F.array_join(
        F.transform(
            anchors, lambda a: F.concat(a["position"], F.lit(":"), F.hex(a["hash"]))
        ),
        " ",
    )


def parse_fingerprint(fingerprint: Column) -> Column:
    """Parse a ``fingerprint`` string into an array of anchors."""

    def parse_anchor(entry: Column) -> Column:
        position, hex_hash = (F.substring_index(entry, ":", side) for side in (1, -1))
        return F.struct(
            position.cast("int").alias("position"),
            F.conv(hex_hash, 16, 10).cast("long").alias("hash"),
        )

    return F.transform(F.array_remove(F.split(fingerprint, " "), ""), parse_anchor)


def jaccard_similarity(left_anchors: Column, right_anchors: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' anchor hashes, or 1 if neither text has any words."""
    left = left_anchors["hash"]
    right = right_anchors["hash"]
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_shared_passages(
    pairs: DataFrame,
    fingerprinted: DataFrame,
    settings: SyncmerSettings = SyncmerSettings(),
) -> DataFrame:
    """Align the given document pairs (``left_id``, ``right_id``) using the ``anchors`` from ``with_fingerprints``.

    Returns one row per run of overlapping anchors with a constant offset between the documents: the two ids, the start
    positions ``left_word`` and ``right_word``, and the length ``n_words`` (including padding at a shared start or end).
    Each occurrence on the left is matched to the first on the right, which keeps the cost linear for repetitive texts.
    Pairs are deduplicated, and those with a null or unknown id produce no rows. Pairs with a skewed join key, such
    as the first document of a large duplicate cluster, are distributed across all tasks.
    """
    pair_cols = ["left_id", "right_id"]
    distinct_pairs = pairs.select(*pair_cols).distinct()

    def explode_anchors(side: str) -> DataFrame:
        doc_anchors = fingerprinted.select(
            F.col("doc_id").alias(f"{side}_id"), "anchors"
        )
        exploded = lookup_join(distinct_pairs, doc_anchors, [f"{side}_id"]).select(
            *pair_cols, F.inline("anchors")
        )
        return exploded.withColumnRenamed("position", f"{side}_word")

    first_on_right = (
        explode_anchors("right")
        .groupBy(*pair_cols, "hash")
        .agg(F.min("right_word").alias("right_word"))
    )
    matches = explode_anchors("left").join(first_on_right, [*pair_cols, "hash"])
    diagonals = matches.groupBy(
        *pair_cols, (F.col("right_word") - F.col("left_word")).alias("shift")
    ).agg(F.array_sort(F.collect_set("left_word")).alias("words"))
    positions, k = F.col("words"), settings.k
    starts = F.filter(
        positions,
        lambda pos, i: F.coalesce(pos - F.get(positions, i - 1) > k, F.lit(True)),
    )
    ends = F.filter(
        positions,
        lambda pos, i: F.coalesce(F.get(positions, i + 1) - pos > k, F.lit(True)),
    )
    runs = diagonals.select(
        *pair_cols,
        "shift",
        F.inline(F.arrays_zip(starts.alias("first"), ends.alias("last"))),
    )
    return runs.select(
        *pair_cols,
        F.col("first").alias("left_word"),
        (F.col("first") + F.col("shift")).alias("right_word"),
        (F.col("last") - F.col("first") + k).alias("n_words"),
    )


def _window_starts(values: Column, width: int) -> Column:
    return F.sequence(F.lit(0), F.size(values) - width)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``. Referencing it directly in a lambda re-evaluates it per element."""
    return F.transform(F.array(value), func)[0]
