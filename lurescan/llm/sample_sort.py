"""Distributed sample sort: records generated from numeric blocks are range-partitioned by sampled splitters.

Shard s receives the records between splitters s - 1 and s. Shards are processed in a few waves, so that only a subset
of the records is on disk at any time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lurescan.llm.exchange import (
    PACKETS_SCHEMA,
    Columns,
    Exchange,
    Inbox,
    decode_shard_packet,
    encode_shard_packet,
)
from lurescan.llm.storing import MaterializedTable, materialize

_SAMPLES_PER_SHARD = 64
_MAX_SAMPLES = 1 << 22
_MIN_SAMPLED_BLOCKS = 8
_BLOCK_SAMPLING_FACTOR = 16
_SUMMARY_KIND = 99


@dataclass(frozen=True)
class Records:
    """Records of one kind, whose sort ``key`` is compared with the splitter columns selected by ``against``.

    ``columns`` builds the records for the given row indices on demand, since each wave shuffles only a subset.
    """

    kind: int
    key: Columns
    against: slice
    columns: Callable[[np.ndarray], Columns]


@dataclass(frozen=True)
class SortPlan:
    """Callbacks that extract splitter candidates and records from a block, and process the records of a shard.

    ``finish`` returns the shard's output packets and a short numeric summary.
    """

    splitter_columns: Callable[[int, Columns], Columns]
    records: Callable[[int, Columns], Iterable[Records]]
    finish: Callable[[int, Inbox], tuple[Iterable[pa.RecordBatch], Sequence[int]]]


@dataclass(frozen=True)
class SortResult:
    """Materialized packets for all shards, plus a summary of each non-empty shard in ascending ``shards`` order."""

    tables: list[MaterializedTable]
    shards: np.ndarray
    summaries: np.ndarray

    @property
    def packets(self) -> DataFrame:
        return _union(self.tables).filter(col("kind") != _SUMMARY_KIND)

    def discard(self) -> None:
        for table in self.tables:
            table.discard()


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each block's id and decoded columns from a table with one payload per block."""
    for batch in batches:
        for block_id, payload in zip(batch["route"].to_pylist(), batch["payload"]):
            yield block_id, decode_shard_packet(payload.as_py())


def sample_sort(
    blocks_df: DataFrame,
    num_blocks: int,
    plan: SortPlan,
    num_shards: int,
    num_waves: int,
) -> SortResult:
    """Sort the blocks' records. Blocks must be numbered from 0 and randomly filled, so a subset is representative."""
    spark = blocks_df.sparkSession
    exchange = Exchange(num_shards)
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(blocks_df, num_blocks, plan, num_shards)
    )

    def process_shard(shard_id: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        packets, summary = plan.finish(shard_id, inbox)
        yield from packets
        yield encode_shard_packet(
            shard_id, [np.array(summary, np.int64)], _SUMMARY_KIND
        )

    def run_wave(start_shard: int, end_shard: int) -> MaterializedTable:
        def partition_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            splitter_indexes = {}
            for block_id, columns in iter_blocks(batches):
                for records in plan.records(block_id, columns):
                    if records.kind not in splitter_indexes:
                        splitter_indexes[records.kind] = _SplitterIndex(
                            splitters.value[records.against]
                        )
                    row_idx, shard_ids = splitter_indexes[records.kind].place(
                        records.key, start_shard, end_shard
                    )
                    yield exchange.packets(
                        shard_ids, records.columns(row_idx), records.kind
                    )

        sorted_df = exchange.deliver(
            blocks_df.mapInArrow(partition_records, PACKETS_SCHEMA),
            process_shard,
            PACKETS_SCHEMA,
        )
        return materialize(
            sorted_df, "sorted-shards", packed=True, partition_by=("kind",)
        )

    tables = [
        run_wave(*shard_range)
        for shard_range in pairwise(
            sorted({num_shards * i // num_waves for i in range(num_waves + 1)})
        )
    ]
    summaries = (
        _union(tables).filter(col("kind") == _SUMMARY_KIND).toArrow().sort_by("route")
    )
    summary_values = [columns[0] for _, columns in iter_blocks(summaries.to_batches())]
    return SortResult(tables, summaries["route"].to_numpy(), np.array(summary_values))


def _union(tables: list[MaterializedTable]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))


def _sample_splitters(
    blocks_df: DataFrame, num_blocks: int, plan: SortPlan, num_shards: int
) -> np.ndarray:
    """Return sampled splitters as an array with one row per key column and one column per splitter."""
    stride = min(math.ceil(num_blocks / _MIN_SAMPLED_BLOCKS), _BLOCK_SAMPLING_FACTOR)
    samples_per_block = math.ceil(
        min(_SAMPLES_PER_SHARD * num_shards, _MAX_SAMPLES) * stride / num_blocks
    )

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, columns in iter_blocks(batches):
            candidates = plan.splitter_columns(block_id, columns)
            row_idx = np.random.default_rng(block_id).integers(
                len(candidates[0]), size=min(samples_per_block, len(candidates[0]))
            )
            yield encode_shard_packet(
                block_id, [column[row_idx] for column in candidates]
            )

    if num_shards == 1:
        return np.empty((0, 0), np.int64)
    sample_packets = (
        blocks_df.filter(col("route") % stride == 0)
        .mapInArrow(sample_keys, PACKETS_SCHEMA)
        .toArrow()
    )
    sample = np.hstack(
        [columns for _, columns in iter_blocks(sample_packets.to_batches())] or [[[]]]
    )
    order = np.lexsort(sample[::-1])
    return (
        sample[:, order[np.arange(1, num_shards) * len(order) // num_shards]]
        if len(order)
        else sample
    )


class _SplitterIndex:
    """Binary search index over splitters, sorted lexicographically by a subset of their key columns."""

    def __init__(self, splitters: np.ndarray):
        self._columns = (
            splitters[:, np.lexsort(splitters[::-1])] if splitters.size else []
        )
        # NumPy orders complex numbers by real, then imaginary part, so use them to encode (prefix rank, next column).
        self._rungs = list(self._columns[:1])
        for column in self._columns[1:]:
            self._rungs.append(
                np.searchsorted(self._rungs[-1], self._rungs[-1]) + 1j * column
            )

    def place(
        self, key: Columns, start_shard: int, end_shard: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and shard ids of the rows assigned to shards in ``[start_shard, end_shard)``."""
        is_candidate = np.ones(len(key[0]), bool)
        for first_level in self._rungs[:1]:
            if start_shard > 0:
                is_candidate &= key[0] >= first_level[start_shard - 1]
            if end_shard <= len(first_level):
                is_candidate &= key[0] <= first_level[end_shard - 1]
        row_idx = np.flatnonzero(is_candidate)
        shard_ids = np.zeros(len(row_idx), np.int64)
        tied_idx = np.arange(len(row_idx))
        for depth, (level, column) in enumerate(zip(self._rungs, key)):
            probes = (
                shard_ids[tied_idx] + 1j * column[row_idx[tied_idx]]
                if depth
                else column[row_idx]
            )
            shard_ids[tied_idx] = positions = np.searchsorted(level, probes)
            tied_idx = tied_idx[level.take(positions, mode="clip") == probes]
        in_range = (shard_ids >= start_shard) & (shard_ids < end_shard)
        return row_idx[in_range], shard_ids[in_range]
