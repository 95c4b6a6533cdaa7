"""Merge intervals from multiple shards into one sorted list of maximal spans per document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lurescan.llm.exchange import Exchange, Inbox
from lurescan.llm.kernels import (
    change_mask,
    dense_ranks,
    merge_intervals,
    mix64,
    stable_lexsort,
)

SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


def build_span_packets(
    exchange: Exchange,
    ids: np.ndarray,
    digests: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    kind: int = 0,
) -> pa.RecordBatch:
    """Build packets that route half-open intervals to their document's shard."""
    shard_ids = exchange.shard_of(mix64((ids ^ digests).view(np.uint64)))
    return exchange.packets(shard_ids, [ids, digests, starts, ends - starts], kind)


def gather_spans(exchange: Exchange, packets_df: DataFrame) -> DataFrame:
    """Return ``id, digest, spans`` for each document with spans, merging overlapping and adjacent intervals."""

    def merge_shard_spans(_: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        ids, digests, starts, lengths = inbox[0]
        # A document's intervals are contiguous within a packet, so only the first key of each run needs ranking.
        is_run_start = change_mask(ids, digests)
        keys = (
            np.unique(column[is_run_start], return_inverse=True)[1]
            for column in (ids, digests)
        )
        doc_idx = dense_ranks(*keys)[0][np.cumsum(is_run_start) - 1]
        order = stable_lexsort(doc_idx, starts)
        first_idx, starts, ends = merge_intervals(
            doc_idx[order], starts[order], (starts + lengths)[order]
        )
        row_idx = order[first_idx]
        offsets = np.flatnonzero(change_mask(doc_idx[row_idx]))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        span_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(row_idx)).astype(np.int32), spans
        )
        yield pa.record_batch(
            {
                "id": ids[row_idx[offsets]],
                "digest": digests[row_idx[offsets]],
                "spans": span_lists,
            }
        )

    return exchange.deliver(
        packets_df, merge_shard_spans, f"id long, digest long, spans {SPAN_ARRAY_TYPE}"
    )


def find_gaps(spans: list[dict[str, int]], size: int) -> list[tuple[int, int]]:
    """Return the non-empty intervals in ``[0, size)`` not covered by ``spans``, which must be sorted and disjoint."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), size]
    return [(start, end) for start, end in zip(starts, ends) if start < end]
