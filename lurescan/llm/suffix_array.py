"""Generalized suffix array built with the distributed difference-cover (DC3) algorithm (Kärkkäinen and Sanders, 2003).

Strings are concatenated into blocks of bounded size. At each level, the triples at positions 1 and 2 modulo 3 are
sorted across all blocks, and each triple's rank becomes its lexicographic name. A block's names form its string at the
next level. The ranks returned by that level allow any two suffixes to be compared in constant time, so one more sort
merges in the suffixes at positions 0 modulo 3. The recursion ends once a few symbols cover the required sort depth.
Only suffixes at least that long are ranked, and at deeper levels only the suffixes that those ranks depend on.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lurescan.llm.corpus import KEY_COLUMNS
from lurescan.llm.exchange import (
    PACKETS_SCHEMA,
    Columns,
    Exchange,
    Inbox,
    encode_shard_packet,
)
from lurescan.llm.kernels import (
    RollingHash,
    lengths_to_offsets,
    change_mask,
    dense_ranks,
    merge_intervals,
    concat_ranges,
    stable_lexsort,
)
from lurescan.llm.sample_sort import (
    Records,
    SortResult,
    SortPlan,
    iter_blocks,
    sample_sort,
)
from lurescan.llm.storing import MaterializedTable, materialize
from lurescan.llm.words import get_bytes_and_offsets
from lurescan.session import get_task_slots

SHARD_SIZE = 1 << 20
_SHARDS_PER_BLOCK = 2
# Records per sort wave, as a fraction of the input byte count. Waves are larger if cores would otherwise be idle.
_WAVE_SHARE = 0.5
# One sort on this many symbols shuffles less data than another level, which needs three sorts on about three keys each.
_MAX_SORTED_SYMBOLS = 9
_SYMBOLS, _LAYOUT, _REPLIES = range(3)


def compute_suffix_ranks(
    strings: DataFrame, depth: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return the inverse suffix array as ``id, digest, start, rank`` for each suffix of at least ``depth`` bytes.

    ``strings`` must have unique ``id, digest`` keys and UTF-8 bytes in ``data``, none much longer than ``shard_size``.
    Segments of one text may share a key if they provide their ``offset`` in it, which is added to their positions.
    Suffixes that differ within ``depth`` bytes are ranked lexicographically; ties are broken arbitrarily.
    """
    sorter, blocks = _partition_into_blocks(strings, depth, shard_size)

    def emit_rank_rows(_: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        ids, digests, *extents = inbox[_LAYOUT]
        positions, shard_ids, local_ranks = inbox[_REPLIES]
        string_idx, starts = _locate_positions(*extents, positions)
        columns = [
            ids[string_idx],
            digests[string_idx],
            starts,
            offsets[shard_ids] + local_ranks,
        ]
        yield pa.record_batch(columns, [*KEY_COLUMNS, "start", "rank"])

    schema = "id long, digest long, start long, rank long"
    if not sorter.size:
        return strings.sparkSession.createDataFrame([], schema)
    merged = sorter.merge_bytes(blocks, sorter.reply_with_ranks)
    offsets = _rank_offsets(merged)
    return sorter.homes.deliver(
        merged.packets, emit_rank_rows, schema, _filter_by_kind(blocks, _LAYOUT)
    )


def repeated_spans(
    strings: DataFrame, length: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``id, digest, start, end`` for each maximal span covered by repeated substrings of ``length`` bytes.

    Suffixes with a common prefix are adjacent in the suffix array, so each is only compared with the next, using a
    64-bit fingerprint of that prefix. See ``compute_suffix_ranks`` for the requirements on ``strings``.
    """
    spark, (sorter, blocks) = strings.sparkSession, _partition_into_blocks(
        strings, length, shard_size
    )
    block_exchange = sorter.homes

    def compare_neighbours(
        _: int, inbox: Inbox
    ) -> tuple[list[pa.RecordBatch], np.ndarray]:
        order = stable_lexsort(np.concatenate(list(_merged_ranks(inbox).values())))
        block_ids, positions, prefix_hashes = (
            np.concatenate([columns[i] for columns in inbox.values()])
            for i in (0, 1, -1)
        )
        match_idx = np.flatnonzero(~change_mask(prefix_hashes[order]))
        is_repeated = np.zeros(len(order), bool)
        is_repeated[order[match_idx]] = is_repeated[order[match_idx - 1]] = True
        boundary_idx = order[[0, -1]]
        boundaries = np.stack(
            [
                prefix_hashes[boundary_idx].view(np.int64),
                block_ids[boundary_idx],
                positions[boundary_idx],
            ],
            axis=1,
        )
        return [
            block_exchange.packets(
                block_ids[is_repeated], [positions[is_repeated]], _REPLIES
            )
        ], boundaries.ravel()

    def build_spans(_: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        if _REPLIES in inbox:
            ids, digests, *extents = inbox[_LAYOUT]
            string_idx, starts = _locate_positions(
                *extents, np.sort(inbox[_REPLIES][0])
            )
            rows, starts, ends = merge_intervals(string_idx, starts, starts + length)
            yield pa.record_batch(
                [ids[string_idx[rows]], digests[string_idx[rows]], starts, ends],
                [*KEY_COLUMNS, "start", "end"],
            )

    schema = "id long, digest long, start long, end long"
    if not sorter.size:
        return spark.createDataFrame([], schema)
    merged = sorter.merge_bytes(blocks, compare_neighbours)
    last_suffixes = merged.summaries[:-1, 3:]
    next_suffixes = merged.summaries[1:, :3]
    _, block_ids, positions = np.vstack(
        [
            boundary[last_suffixes[:, 0] == next_suffixes[:, 0]]
            for boundary in (last_suffixes, next_suffixes)
        ]
    ).T
    cross_shard_df = spark.createDataFrame(
        pa.table(block_exchange.packets(block_ids, [positions], _REPLIES)),
        PACKETS_SCHEMA,
    )
    matches_df = merged.packets.union(cross_shard_df)
    spans = materialize(
        block_exchange.deliver(
            matches_df, build_spans, schema, _filter_by_kind(blocks, _LAYOUT)
        ),
        "repeats",
    )
    merged.discard()
    blocks.discard()
    return spans.rows


def _partition_into_blocks(
    strings: DataFrame, depth: int, shard_size: int
) -> tuple["_Sorter", MaterializedTable]:
    """Hash-partition strings into blocks, each with its symbols, a mask of suffixes to rank, and its string layout."""
    strings = strings.filter(F.length("data") >= depth)
    total_bytes = strings.agg(F.sum(F.length("data"))).first()[0] or 0
    block_exchange = Exchange(
        max(1, math.ceil(total_bytes / shard_size / _SHARDS_PER_BLOCK))
    )

    def build_block(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        data, bounds = get_bytes_and_offsets(group["data"].combine_chunks())
        required_mask = np.zeros(len(data), bool)
        required_mask[concat_ranges(bounds[:-1], np.diff(bounds) - depth + 1)] = True
        layout = [
            *(group[name].to_numpy() for name in (*KEY_COLUMNS, "offset")),
            np.diff(bounds),
        ]
        # UTF-8 never uses byte 255, so symbols shifted by one still fit in a byte, reserving 0 for block padding.
        block = key[0].as_py()
        symbols = np.minimum(data, 254) + 1
        return pa.Table.from_batches(
            [
                encode_shard_packet(block, [symbols, required_mask], _SYMBOLS),
                encode_shard_packet(block, layout, _LAYOUT),
            ]
        )

    offset_col = "offset" if "offset" in strings.columns else lit(0).alias("offset")
    bucketed_df = strings.select(
        pmod(xxhash64(*KEY_COLUMNS), lit(block_exchange.shards)).alias("block"),
        *KEY_COLUMNS,
        offset_col,
        "data"
    )
    blocks = materialize(
        bucketed_df.groupBy("block").applyInArrow(build_block, PACKETS_SCHEMA),
        "blocks",
        packed=True,
        partition_by=("kind",),
    )
    return _Sorter(block_exchange, total_bytes, depth, shard_size), blocks


@dataclass(frozen=True)
class _Sorter:
    """Recursive DC3 suffix sorter. Each level has one packet per block: its symbols and a mask of required suffixes."""

    homes: Exchange
    size: int
    depth: int
    shard_size: int

    def merge_bytes(
        self, blocks: MaterializedTable, finalize_shard: Callable
    ) -> SortResult:
        """Sort the required suffixes with their prefix fingerprints, and pass each shard to ``finalize_shard``."""

        def encode_triples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Three bytes packed into an integer already form an order-preserving name, so no sort is needed.
            for block, (symbols, required_mask) in iter_blocks(batches):
                first, second, third = _extract_triples(
                    symbols, _sample_positions(len(symbols))
                )
                yield encode_shard_packet(
                    block,
                    [
                        (first << 16 | second << 8 | third) + 1,
                        _required_sample_mask(required_mask),
                    ],
                    _SYMBOLS,
                )

        def build_records(block: int, columns: Columns) -> Iterator[Records]:
            return _iter_suffix_records(
                block, columns, rolling_hash(columns[0].view(np.uint64), self.depth)
            )

        symbols_df = _filter_by_kind(blocks, _SYMBOLS)
        rolling_hash = RollingHash()
        triple_names = materialize(
            symbols_df.mapInArrow(encode_triples, PACKETS_SCHEMA), "names", packed=True
        )
        return self._merge(
            self._with_sample_ranks(symbols_df, self._rank(triple_names, 1)),
            0,
            build_records,
            finalize_shard,
        )

    def reply_with_ranks(
        self, shard: int, inbox: Inbox
    ) -> tuple[list[pa.RecordBatch], list[int]]:
        ranks = _merged_ranks(inbox)
        return [self._reply(shard, inbox[kind], ranks[kind]) for kind in inbox], [
            sum(map(len, ranks.values()))
        ]

    def _rank(self, symbols: MaterializedTable, level: int) -> SortResult:
        """Rank the suffixes of one level and discard its ``symbols`` table."""
        if self._symbols_to_depth(level) <= _MAX_SORTED_SYMBOLS:
            sort_result = self._sort_triples(symbols.rows, level, is_last=True)
            symbols.discard()
            return sort_result
        state = self._with_sample_ranks(
            symbols.rows, self._rank(self._names(symbols.rows, level), level + 1)
        )
        symbols.discard()
        return self._merge(state, level, _iter_suffix_records, self.reply_with_ranks)

    def _symbols_to_depth(self, level: int) -> int:
        return math.ceil(self.depth / 3**level)

    def _names(self, symbols_df: DataFrame, level: int) -> MaterializedTable:
        """Build the next level's symbols from the dense ranks of the sampled triples."""
        sort_result = self._sort_triples(symbols_df, level, is_last=False)
        # Equal triples may span several shards and must still get the same name.
        shared_with_next = (
            sort_result.summaries[1:, 1:4] == sort_result.summaries[:-1, 4:7]
        ).all(axis=1)
        offsets = _rank_offsets(sort_result, np.append(shared_with_next, False))

        def assemble_block(block: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
            positions, shard_ids, local_ranks, required_mask = inbox[_REPLIES]
            columns = np.empty((2, len(positions)), np.int64)
            columns[0, positions], columns[1, positions] = (
                offsets[shard_ids] + local_ranks,
                required_mask,
            )
            yield encode_shard_packet(block, columns, _SYMBOLS)

        return self._next_table(sort_result, assemble_block, None)

    def _sort_triples(
        self, symbols_df: DataFrame, level: int, is_last: bool
    ) -> SortResult:
        """Dense-rank the sampled triples or, at the last level, uniquely rank all required suffixes to full depth.

        The sort key includes block and position to avoid skew: a frequent triple can span as many shards as it needs.
        """
        width = max(self._symbols_to_depth(level), 3) if is_last else 3

        def build_sort_key(block: int, columns: Columns) -> Columns:
            symbols, required_mask = columns
            positions = (
                np.flatnonzero(required_mask)
                if is_last
                else _sample_positions(len(symbols))
            )
            output_positions = positions if is_last else np.arange(len(positions))
            return [
                *_extract_triples(symbols, positions, width),
                np.full(len(positions), block),
                output_positions,
            ]

        def build_records(block: int, columns: Columns) -> Iterator[Records]:
            sort_key = build_sort_key(block, columns)
            payload = [
                *sort_key[width:],
                *sort_key[:width],
                *([] if is_last else [_required_sample_mask(columns[1])]),
            ]
            yield Records(
                0,
                sort_key,
                slice(None),
                lambda rows: [column[rows] for column in payload],
            )

        def rank_shard(
            shard: int, inbox: Inbox
        ) -> tuple[list[pa.RecordBatch], list[int]]:
            triples = inbox[0][2 : 2 + width]
            if is_last:
                row_by_rank = stable_lexsort(*triples)
                ranks = np.empty_like(row_by_rank)
                ranks[row_by_rank] = np.arange(len(row_by_rank))
            else:
                ranks, row_by_rank = dense_ranks(*triples)
            boundaries = [
                column[row] for row in row_by_rank[[0, -1]] for column in triples
            ]
            return [self._reply(shard, inbox[0], ranks, *inbox[0][2 + width :])], [
                len(row_by_rank),
                *boundaries,
            ]

        return self._sort(
            symbols_df,
            SortPlan(build_sort_key, build_records, rank_shard),
            level if is_last else level + 1,
            width / 3,
        )

    def _with_sample_ranks(
        self, symbols_df: DataFrame, sort_result: SortResult
    ) -> MaterializedTable:
        """Append the ranks of the sampled suffixes to a level, as a column in ``_order_by_residue`` order."""
        offsets = _rank_offsets(sort_result)

        def assemble_block(block: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
            size, (sample_idx, shard_ids, local_ranks) = (
                len(inbox[_SYMBOLS][0]),
                inbox[_REPLIES],
            )
            ranks = np.zeros(size + 1, np.int64)
            ranks[_sample_positions(size)[sample_idx]] = (
                offsets[shard_ids] + local_ranks
            )
            yield encode_shard_packet(
                block, [*inbox[_SYMBOLS], _order_by_residue(ranks[:size])], _SYMBOLS
            )

        return self._next_table(sort_result, assemble_block, symbols_df)

    def _merge(
        self,
        state: MaterializedTable,
        level: int,
        build_records: Callable,
        finalize_shard: Callable,
    ) -> SortResult:
        """Sort suffixes of all residues together. Splitters come from residue 1, whose key is comparable with all."""

        def build_splitter_columns(_: int, columns: Columns) -> Columns:
            symbols, required_mask, ranks = columns
            positions = 1 + 3 * np.flatnonzero(required_mask[1::3])
            return [
                _rank_at(ranks, positions, 1),
                symbols[positions],
                _rank_at(ranks, positions + 1, 2),
            ]

        merged = self._sort(
            state.rows,
            SortPlan(build_splitter_columns, build_records, finalize_shard),
            level,
        )
        state.discard()
        return merged

    def _sort(
        self, blocks: DataFrame, plan: SortPlan, level: int, weight: float = 1
    ) -> SortResult:
        """Sort at most one record per symbol of a level. A wide record counts as ``weight`` records in shard sizing."""
        num_records = self.size * (2 / 3) ** level * weight
        num_shards = math.ceil(num_records / self.shard_size)
        num_waves = min(
            math.ceil(num_records / (self.size * _WAVE_SHARE)),
            num_shards // (2 * get_task_slots(blocks.sparkSession)),
        )
        return sample_sort(
            blocks, self.homes.shards, plan, num_shards, max(num_waves, 1)
        )

    def _next_table(
        self,
        sort_result: SortResult,
        assemble_block: Callable,
        block_packets: DataFrame | None,
    ) -> MaterializedTable:
        table = materialize(
            self.homes.deliver(
                sort_result.packets, assemble_block, PACKETS_SCHEMA, block_packets
            ),
            "level",
            packed=True,
        )
        sort_result.discard()
        return table

    def _reply(
        self, shard: int, records: Columns, ranks: np.ndarray, *more: np.ndarray
    ) -> pa.RecordBatch:
        return self.homes.packets(
            records[0], [records[1], np.full(len(ranks), shard), ranks, *more], _REPLIES
        )


def _filter_by_kind(blocks: MaterializedTable, kind: int) -> DataFrame:
    return blocks.rows.filter(col("kind") == kind)


def _sample_positions(size: int) -> np.ndarray:
    """Return positions 1 modulo 3, then 2 modulo 3. The first group ends in padding, which separates the two."""
    return np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])


def _required_sample_mask(required_mask: np.ndarray) -> np.ndarray:
    """Return, for each sampled position, whether a required suffix starts there or up to two positions earlier."""
    padded = np.concatenate([[False, False], required_mask > 0, [False]])
    return (padded[2:] | padded[1:-1] | padded[:-2])[
        _sample_positions(len(required_mask))
    ]


def _extract_triples(
    symbols: np.ndarray, positions: np.ndarray, width: int = 3
) -> Columns:
    """Return the ``width`` symbols starting at each position, zero-padded past the end."""
    padded = np.append(symbols, [0] * width)
    return [padded[shift:][positions] for shift in range(width)]


def _order_by_residue(values: np.ndarray) -> np.ndarray:
    """Reorder values by position modulo 3, so that unused positions take no space when packed."""
    return np.concatenate([values[residue::3] for residue in range(3)])


def _rank_at(ranks: np.ndarray, positions: np.ndarray, residue: int) -> np.ndarray:
    """Look up positions of one residue in ranks stored by ``_order_by_residue``. Empty suffixes past the end get 0."""
    start, end = lengths_to_offsets([(len(ranks) + 2 - r) // 3 for r in range(3)])[
        residue : residue + 2
    ]
    return np.append(ranks[start:end], 0)[positions // 3]


# For each pair of residues, the smallest shift that moves both suffixes to sampled positions.
_SHIFTS = {(0, 1): 1, (0, 2): 2, (1, 2): 0}


def _shifts_for_residue(residue: int) -> list[int]:
    return sorted(shift for pair, shift in _SHIFTS.items() if residue in pair)


def _iter_suffix_records(
    block: int, columns: Columns, *extra: np.ndarray
) -> Iterator[Records]:
    symbols, required_mask, ranks = columns
    for residue in range(3):
        yield _build_residue_records(
            block,
            symbols,
            ranks,
            residue,
            residue + 3 * np.flatnonzero(required_mask[residue::3]),
            *extra
        )


def _build_residue_records(
    block: int,
    symbols: np.ndarray,
    ranks: np.ndarray,
    residue: int,
    positions: np.ndarray,
    *extra: np.ndarray
) -> Records:
    """Build one residue's suffix records: block, position, ranks at both shifts, leading symbols, and ``extra``."""
    shifts = _shifts_for_residue(residue)
    padded = np.append(symbols, 0)

    def get_shifted_ranks(shift: int, starts: np.ndarray) -> np.ndarray:
        return _rank_at(ranks, starts + shift, (residue + shift) % 3)

    def build_payload(rows: np.ndarray) -> Columns:
        starts = positions[rows]
        return [
            np.full(len(starts), block),
            starts,
            *(get_shifted_ranks(shift, starts) for shift in shifts),
            *(padded[shift:][starts] for shift in range(shifts[-1])),
            *(column[starts] for column in extra),
        ]

    if residue:
        return Records(
            residue, [get_shifted_ranks(0, positions)], slice(0, 1), build_payload
        )
    return Records(
        residue,
        [symbols[positions], get_shifted_ranks(1, positions)],
        slice(1, 3),
        build_payload,
    )


def _suffix_sort_key(columns: Columns, residue: int, shift: int) -> Columns:
    """Return the first ``shift`` symbols of each suffix, followed by the rank of its remainder."""
    return [
        *columns[4 : 4 + shift],
        columns[2 + _shifts_for_residue(residue).index(shift)],
    ]


def _merged_ranks(inbox: Inbox) -> dict[int, np.ndarray]:
    """Return the zero-based rank of each suffix within its shard, grouped by residue.

    No single sort key orders all three residues, so they are merged pairwise, each pair on its own key.
    """
    ranks = {}
    for pair, shift in _SHIFTS.items():
        residues = [residue for residue in pair if residue in inbox]
        if not residues:
            continue
        order = stable_lexsort(
            *map(
                np.concatenate,
                zip(
                    *(
                        _suffix_sort_key(inbox[residue], residue, shift)
                        for residue in residues
                    )
                ),
            )
        )
        offset = 0
        for residue in residues:
            size = len(inbox[residue][0])
            positions = np.flatnonzero((order >= offset) & (order < offset + size))
            # Count predecessors of the same residue only in the first of its two merges.
            num_preceding = (
                positions - np.arange(size) if residue in ranks else positions
            )
            ranks.setdefault(residue, np.zeros(size, np.int64))[
                order[positions] - offset
            ] += num_preceding
            offset += size
    return {residue: ranks[residue] for residue in inbox}


def _rank_offsets(
    sort_result: SortResult, shared_with_next: np.ndarray | int = 0
) -> np.ndarray:
    """Return the per-shard offsets that convert local ranks to one-based global ranks."""
    offsets = np.zeros(sort_result.shards[-1] + 1, np.int64)
    offsets[sort_result.shards] = (
        1 + lengths_to_offsets(sort_result.summaries[:, 0] - shared_with_next)[:-1]
    )
    return offsets


def _global_ranks(inbox: Inbox, offsets: np.ndarray) -> np.ndarray:
    positions, shard_ids, local_ranks = inbox[_REPLIES]
    global_ranks = np.empty(len(positions), np.int64)
    global_ranks[positions] = offsets[shard_ids] + local_ranks
    return global_ranks


def _locate_positions(
    offsets: np.ndarray, lengths: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each block position to a string index and a position in that string, shifted by the string's offset."""
    bounds = lengths_to_offsets(lengths)
    string_idx = np.searchsorted(bounds, positions, "right") - 1
    return string_idx, positions - (bounds[:-1] - offsets)[string_idx]
