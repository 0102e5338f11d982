"""Aggregate counts by hash across all senders, and return to each sender the global totals for its hashes.

This is equivalent to a sum by key joined back to its input, but the data from one sender to one reducer (the
``adder`` column) is shuffled as a single row of packed arrays, at about nine bytes per key. A reducer receives from
at most ``fan_in`` senders. Beyond that, reducers forward partial sums to another level of reducers, with each hop
resolving one digit of a hash's final reducer id, and the totals return along the same route. This keeps rows large
and groups small at any scale, even for a hot key shared by every sender.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from gradewatch.llm.arrays import (
    from_binary_array,
    mix64,
    stable_argsort,
    to_binary_array,
)

FAN_IN = 1024
# Nearly all counts are small, so each is packed into one byte; this marker means the full value is in ``large``.
_OVERFLOW_MARKER = 255
_REQUEST_SCHEMA = "adder int, sender int, hashes binary, small binary, large binary"
_RESPONSE_SCHEMA = "adder int, sender int, small binary, large binary, grand_total long, n_positive long"


class Routing(NamedTuple):
    """A routing plan in which sender and reducer ids have ``n_hops`` digits in base ``radix``."""

    radix: int
    n_hops: int

    def adders(self, sender_id: int, hashes: np.ndarray, hop: int) -> np.ndarray:
        """Return each hash's reducer id: the sender id with this hop's digit replaced by one derived from the hash."""
        digits = (
            ((mix64(hashes + hop) if hop else hashes) >> 32) * self.radix >> 32
        ).astype(np.int32)
        place_value = self.radix**hop
        return (
            sender_id + (digits - sender_id // place_value % self.radix) * place_value
        )


def plan_routing(n_senders: int, fan_in: int = FAN_IN) -> Routing:
    """Return the routing plan with the fewest hops for sender ids 0 to ``n_senders - 1``."""
    n_hops = max(1, math.ceil(math.log(n_senders, fan_in)))
    return Routing(
        next(radix for radix in range(1, fan_in + 2) if radix**n_hops >= n_senders),
        n_hops,
    )


def exchange_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray, np.ndarray]]],
    routing: Routing,
    n_partitions: int,
) -> DataFrame:
    """Sum counts by hash. For each batch of ``df``, ``count_fn`` yields (sender id, distinct hashes, counts) tuples.

    Group the result by ``sender`` and pass each group to ``read_totals``. Across all result rows, ``grand_total``
    sums to the total of all counts and ``n_positive`` to the number of distinct hashes with a positive count.
    """

    def emit_requests(batches):
        return (
            _build_requests(*sender_counts, routing, hop=0)
            for batch in batches
            for sender_counts in count_fn(batch)
        )

    return _reduce_requests(
        df.mapInArrow(emit_requests, _REQUEST_SCHEMA), routing, 0, n_partitions
    )


def read_totals(
    responses: pa.Table, hashes: np.ndarray, routing: Routing, hop: int = 0
) -> np.ndarray:
    """Return the global total for each of a sender's hashes, given all responses to that sender."""
    totals = np.empty(len(hashes), np.int64)
    totals[stable_argsort(routing.adders(0, hashes, hop))] = _unpack_counts(
        responses.sort_by("adder")
    )
    return totals


def group_round_robin(df: DataFrame, id_column: str, n_partitions: int) -> GroupedData:
    """Group by a column of consecutive ids, assigned to partitions round-robin to avoid hash partitioning skew."""
    return df.repartitionById(n_partitions, id_column).groupBy(id_column)


def _reduce_requests(
    requests_df: DataFrame, routing: Routing, hop: int, n_partitions: int
) -> DataFrame:
    def respond_with_totals(requests: pa.Table) -> pa.Table:
        _, inverse_indices, totals = _sum_by_hash(requests)
        return _build_responses(
            requests, totals[inverse_indices], totals.sum(), np.count_nonzero(totals)
        )

    def forward_partial_sums(requests: pa.Table) -> pa.Table:
        hashes, _, partial_sums = _sum_by_hash(requests)
        return pa.table(
            _build_requests(
                requests["adder"][0].as_py(), hashes, partial_sums, routing, hop + 1
            )
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, inverse_indices, _ = _sum_by_hash(requests)
        stats = (
            responses[name].to_numpy().sum() for name in ("grand_total", "n_positive")
        )
        return _build_responses(
            requests,
            read_totals(responses, hashes, routing, hop + 1)[inverse_indices],
            *stats
        )

    by_reducer = group_round_robin(requests_df, "adder", n_partitions)
    if hop == routing.n_hops - 1:
        return by_reducer.applyInArrow(respond_with_totals, _RESPONSE_SCHEMA)
    responses_df = _reduce_requests(
        by_reducer.applyInArrow(forward_partial_sums, _REQUEST_SCHEMA),
        routing,
        hop + 1,
        n_partitions,
    )
    return by_reducer.cogroup(
        group_round_robin(responses_df, "sender", n_partitions)
    ).applyInArrow(relay_responses, _RESPONSE_SCHEMA)


def _build_requests(
    sender_id: int, hashes: np.ndarray, counts: np.ndarray, routing: Routing, hop: int
) -> pa.RecordBatch:
    reducer_ids = routing.adders(sender_id, hashes, hop)
    sort_indices = stable_argsort(reducer_ids)
    starts = np.flatnonzero(np.diff(reducer_ids[sort_indices], prepend=-1))
    offsets = np.append(starts, len(reducer_ids))
    return pa.record_batch(
        {
            "adder": reducer_ids[sort_indices[starts]],
            "sender": np.full(len(starts), sender_id, np.int32),
            "hashes": to_binary_array(hashes[sort_indices], offsets).cast(pa.binary()),
            **_pack_counts(counts[sort_indices], offsets),
        }
    )


def _sum_by_hash(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, each input hash's index into them, and the summed count per distinct hash."""
    hashes, inverse_indices = np.unique(
        from_binary_array(requests["hashes"], np.uint64)[0], return_inverse=True
    )
    return (
        hashes,
        inverse_indices,
        np.bincount(inverse_indices, _unpack_counts(requests)).astype(np.int64),
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, grand_total: int, n_positive: int
) -> pa.Table:
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "adder": requests["adder"],
            "sender": requests["sender"],
            **_pack_counts(totals, from_binary_array(requests["small"])[1]),
            "grand_total": is_first * grand_total,
            "n_positive": is_first * n_positive,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return {
        "small": to_binary_array(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ).cast(pa.binary()),
        "large": to_binary_array(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ).cast(pa.binary()),
    }


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    counts = from_binary_array(packed["small"])[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = from_binary_array(packed["large"], np.int64)[0]
    return counts
