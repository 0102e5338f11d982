"""Train/test splits and class weights.

Rows are assigned by a seeded hash of their id, so splits are deterministic regardless of row order or task
retries. The rows are never shuffled: a split needs only a few counts and a per-row predicate.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.schema import LABEL
from gradewatch.session import collect_bounded

DEFAULT_SEED = 42
TEST_SHARE = 0.2

_HASH_BITS = 64
_BITS_PER_PASS = 11
_MIN_HASH = -(1 << (_HASH_BITS - 1))


def seeded_hash(id_column: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash of each id. Distinct bigint ids never collide."""
    return F.xxhash64(F.lit(seed), id_column)


def count_labels(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label in ``df``."""
    return dict(collect_bounded(df.groupBy(LABEL).count(), 2, "distinct labels"))


def _lookup_by_label(
    values: dict[int, int] | dict[int, float], data_type: str
) -> Column:
    cases = [F.when(F.col(LABEL) == label, value) for label, value in values.items()]
    return F.coalesce(*cases, F.lit(None).cast(data_type))


def class_weight(label_counts: dict[int, int]) -> Column:
    """Return balanced row weights from ``count_labels`` output: each label has the same total, and the mean is 1."""
    n_rows = sum(label_counts.values())
    return _lookup_by_label(
        {
            label: n_rows / (len(label_counts) * count)
            for label, count in label_counts.items()
        },
        "double",
    )


def grouped_split(
    df: DataFrame,
    group_column: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test``, assigned per group so that no group spans both sets. Null groups go to the training set."""
    cutoff = _MIN_HASH + int(_to_fraction(test_share) * (1 << _HASH_BITS))
    return df.withColumn(
        "is_test",
        F.isnotnull(group_column) & (seeded_hash(group_column, seed) < cutoff),
    )


def stratified_split(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag exactly ``test_share`` of the rows (rounded up) as ``is_test``, stratified by label to within one row.

    Each label's test rows are those with the lowest hashes. The cutoff is found using histograms of progressively
    narrower hash ranges, which takes two passes over id and label for a million rows and four for a
    trillion. The label must not be null and ``record_id`` must be unique.
    """
    row_hash = seeded_hash("record_id", seed)
    hashes = df.select(LABEL, row_hash.alias("draw"))
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _count_prefixes(hashes, shift)
    label_counts = {
        label: sum(histogram.values()) for label, histogram in histograms.items()
    }
    cutoffs = {
        label: _CutoffRange(quota)
        for label, quota in _allocate_test_quotas(label_counts, test_share).items()
        if quota
    }

    unresolved = dict(cutoffs)
    while True:
        unresolved = {
            label: cutoff
            for label, cutoff in unresolved.items()
            if cutoff.narrow(histograms[label], shift)
        }
        if not unresolved:
            break
        if shift == 0:
            raise ValueError("cannot split exactly, because record_id values repeat")
        prefixes = _lookup_by_label(
            {label: cutoff.prefix for label, cutoff in unresolved.items()}, "long"
        )
        candidates = hashes.filter(F.shiftright("draw", shift) == prefixes)
        shift = max(shift - _BITS_PER_PASS, 0)
        histograms = _count_prefixes(candidates, shift)

    max_test_hash = _lookup_by_label(
        {label: cutoff.last_draw for label, cutoff in cutoffs.items()}, "long"
    )
    return df.withColumn("is_test", F.coalesce(row_hash <= max_test_hash, F.lit(False)))


@dataclass
class _CutoffRange:
    """The hash range, identified by its bit prefix, that contains a label's remaining ``wanted`` test rows."""

    wanted: int
    prefix: int = 0
    last_draw: int = 0

    def narrow(self, histogram: dict[int, int], shift: int) -> bool:
        """Narrow to the subrange containing the cutoff, and return whether it still includes training rows."""
        for prefix in sorted(histogram):
            self.prefix = prefix
            if histogram[prefix] >= self.wanted:
                break
            self.wanted -= histogram[prefix]
        self.last_draw = ((self.prefix + 1) << shift) - 1
        return histogram[self.prefix] > self.wanted


def _count_prefixes(hashes: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    counts = hashes.groupBy(LABEL, F.shiftright("draw", shift)).count()
    histograms: dict[int, dict[int, int]] = {}
    for label, prefix, count in collect_bounded(
        counts, 2 << _BITS_PER_PASS, "ranges of draws"
    ):
        histograms.setdefault(label, {})[prefix] = count
    return histograms


def _to_fraction(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    return Fraction(str(test_share))


def _allocate_test_quotas(
    label_counts: dict[int, int], test_share: float
) -> dict[int, int]:
    """Allocate test rows across labels using the largest remainder method."""
    exact_quotas = {
        label: count * _to_fraction(test_share) for label, count in label_counts.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    n_unallocated = math.ceil(sum(exact_quotas.values())) - sum(quotas.values())
    for label in sorted(exact_quotas, key=lambda x: (quotas[x] - exact_quotas[x], x))[
        :n_unallocated
    ]:
        quotas[label] += 1
    return quotas
