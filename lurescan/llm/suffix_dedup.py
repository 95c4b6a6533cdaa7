"""Suffix-array deduplication: remove every byte of a long substring that is repeated anywhere in the corpus.

Suffix sorting shuffles about fifty bytes per byte of text, so two lossless steps reduce the input first. Winnowing
(Schleimer et al., 2003) assigns each substring of the target length an anchor that depends only on its content; a
substring whose anchor is unique in the corpus can't be a duplicate. The remaining segments are split into pieces by
content-defined chunking, and identical pieces are deduplicated and counted. The suffix array then finds the repeats
among pieces that still share an anchor. It covers all their distinct substrings, but sorts a shared passage only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from lurescan.functions.text import null_to_empty
from lurescan.llm.corpus import (
    KEY_COLUMNS,
    Census,
    sort_merge_join,
    select_keyed_texts,
    select_sorted_texts,
    attach_results,
)
from lurescan.llm.exchange import PACKETS_SCHEMA, Exchange, Inbox
from lurescan.llm.kernels import (
    RollingHash,
    change_mask,
    argsort_hashes,
    merge_intervals,
    mix64,
)
from lurescan.llm.spans import find_gaps, gather_spans, build_span_packets
from lurescan.llm.storing import materialize
from lurescan.llm.suffix_array import SHARD_SIZE, repeated_spans
from lurescan.llm.words import get_bytes_and_offsets, rebatch_by_text_bytes
from lurescan.operators.partitioning import lookup_join

MIN_REPEAT_BYTES = 200
_HASHED_BYTES = 256_000
_SENT_BYTES = 8 << 20
# On average, one in this many anchors starts a piece. Pieces longer than _LONG_PIECE are split again, and
# _LONGEST_PIECE is the approximate upper bound on the start positions in a piece.
_ANCHORS_PER_PIECE = 32
_LONG_PIECE = 1 << 10
_LONGEST_PIECE = 1 << 16
_ANCHORS, _SETTLED = 1, 2
_PIECE_HASH_COLUMNS = ("piece_high", "piece_low")


def find_repeated_bytes(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` per row: the maximal removed UTF-8 byte spans and the remaining bytes.

    A byte is removed if it is part of a ``length``-byte substring that also starts at another position in any row,
    including its own, so no occurrence is retained. Substrings never cross rows and are matched against the original
    input. A duplicate row counts as another occurrence, regardless of id. Null texts are treated as empty. ``kept`` is
    binary because a span may end mid-character; use Spark's ``make_valid_utf8`` to convert it to text. Each task holds
    at most about ``shard_size`` records.
    """

    @arrow_udf("binary")
    def remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        def get_remaining_bytes(
            text_bytes: bytes, removed_spans: list[dict[str, int]]
        ) -> bytes:
            return b"".join(
                text_bytes[start:end]
                for start, end in find_gaps(removed_spans, len(text_bytes))
            )

        rows = zip(data, spans.to_pylist())
        return pa.array(
            [
                (
                    get_remaining_bytes(text_bytes.as_py(), removed_spans)
                    if removed_spans
                    else None
                )
                for text_bytes, removed_spans in rows
            ],
            pa.binary(),
        )

    docs = docs.select("doc_id", "text")
    data = null_to_empty("row.text").cast("binary")
    return attach_results(
        docs, _find_removed_spans(docs, length, shard_size), "left"
    ).select(
        "row.doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(
            remove_spans(when(col("spans").isNotNull(), data), "spans"), data
        ).alias("kept"),
    )


def _find_removed_spans(docs: DataFrame, length: int, shard_size: int) -> DataFrame:
    corpus_stats = Census.of(docs)
    exchange = Exchange(
        corpus_stats.shards(shard_size * (_anchor_candidate_count(length) + 1) // 2)
    )
    candidates = materialize(
        corpus_stats.with_short_key(
            select_sorted_texts(docs), partial(_find_candidate_starts, length, exchange)
        ),
        "suspects",
    )
    pieces = materialize(
        _split_into_pieces(
            sort_merge_join(select_keyed_texts(docs), candidates.rows), length
        ),
        "pieces",
    )
    piece_locations_df = materialize(pieces.rows.drop("data"), "piece-places").rows
    distinct_pieces = materialize(
        pieces.rows.groupBy(*_PIECE_HASH_COLUMNS, "data")
        .count()
        .toDF(*KEY_COLUMNS, "data", "copies"),
        "distinct-pieces",
    )
    candidates.discard()
    pieces.discard()

    duplicate_pieces_df = distinct_pieces.rows.filter("copies > 1").select(
        *KEY_COLUMNS, lit(0), F.length("data")
    )
    piece_texts_df = distinct_pieces.rows.select(
        *KEY_COLUMNS, col("data").alias("text")
    )
    shared_anchor_df = sort_merge_join(
        distinct_pieces.rows,
        _find_candidate_starts(length, exchange, piece_texts_df),
        "left_semi",
    )
    pieces_with_runs = materialize(
        sort_merge_join(
            shared_anchor_df,
            _find_first_occurrence_runs(piece_texts_df, length),
            "left",
        ),
        "related",
    )
    repeats_df = _find_repeated_intervals(
        pieces_with_runs.rows, length, shard_size
    ).union(duplicate_pieces_df)
    piece_spans_df = _merge_spans(exchange, repeats_df).toDF(
        *_PIECE_HASH_COLUMNS, "spans"
    )
    # With both join sides materialized, Spark can split the skewed partition of a heavily duplicated piece.
    doc_spans_df = lookup_join(
        piece_locations_df,
        materialize(piece_spans_df, "piece-spans").rows,
        _PIECE_HASH_COLUMNS,
        "inner",
    )
    doc_spans_df = doc_spans_df.select(
        *KEY_COLUMNS, "offset", inline("spans")
    ).selectExpr(*KEY_COLUMNS, "offset + start", "offset + end")
    removed_spans_df = materialize(
        _merge_spans(exchange, doc_spans_df.toDF(*repeats_df.columns)), "removed-spans"
    ).rows
    distinct_pieces.discard()
    pieces_with_runs.discard()
    return removed_spans_df


def _merge_spans(exchange: Exchange, intervals: DataFrame) -> DataFrame:
    """Merge rows of ``id, digest, start, end`` into maximal ``spans`` per key."""

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield build_span_packets(
                exchange, *(column.to_numpy() for column in batch.columns)
            )

    return gather_spans(
        exchange,
        intervals.sortWithinPartitions(*intervals.columns).mapInArrow(
            emit_spans, PACKETS_SCHEMA
        ),
    )


def _find_first_occurrence_runs(pieces: DataFrame, length: int) -> DataFrame:
    """Return the ``runs`` that first occur in each piece, with their occurrence counts in ``copies``.

    A run is a sequence of consecutive substrings that share an anchor. Anchors depend only on content, so the interior
    of a passage splits into the same runs wherever it occurs.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling_hash = RollingHash()
        for batch in rebatch_by_text_bytes(batches, _HASHED_BYTES):
            piece_idx, starts, run_lengths, _ = _select_anchors(
                batch["text"], length, rolling_hash
            )
            _, hash_halves = _slice_and_hash(
                batch["text"], piece_idx, starts, starts + run_lengths + length - 1
            )
            keys = (batch[name].to_numpy()[piece_idx] for name in KEY_COLUMNS)
            yield pa.record_batch(
                [*keys, starts, starts + run_lengths, *hash_halves],
                [*KEY_COLUMNS, "start", "end", "high", "low"],
            )

    return (
        pieces.mapInArrow(
            hash_runs, "id long, digest long, start long, end long, high long, low long"
        )
        .groupBy("high", "low")
        .agg(
            F.min(struct(*KEY_COLUMNS, "start", "end")).alias("first"),
            count("*").alias("copies"),
        )
        .select("first.*", "copies")
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end", "copies"))).alias("runs"))
    )


def _find_repeated_intervals(
    pieces: DataFrame, length: int, shard_size: int
) -> DataFrame:
    """Return ``id, digest, start, end`` intervals that cover the repeated bytes of each piece.

    ``pieces`` must include the ``runs`` from ``_find_first_occurrence_runs``. Later occurrences of a run add no new
    substrings, so they don't need sorting. Every occurrence of a duplicated run counts as a repeat.
    """
    runs = coalesce("runs", array())
    num_starts = F.length("data").cast("long") - length + 1
    # Only skip long gaps: each extra segment overlaps by up to ``length`` bytes, costlier than sorting a few duplicates.
    skipped_spans = F.filter(
        _complement_spans(runs, num_starts),
        lambda gap: gap["end"] - gap["start"] >= length // 2,
    )
    start = col("start")
    end = col("end") + length - 1
    segment = substring("data", (start + 1).cast("int"), (end - start).cast("int"))
    segments_df = pieces.select(
        *KEY_COLUMNS, "data", inline(_complement_spans(skipped_spans, num_starts))
    )
    repeats_df = repeated_spans(
        segments_df.select(*KEY_COLUMNS, start.alias("offset"), segment.alias("data")),
        length,
        shard_size,
    )
    duplicate_runs_df = pieces.select(
        *KEY_COLUMNS,
        inline(
            _complement_spans(
                F.filter(runs, lambda run: run["copies"] == 1), num_starts
            )
        ),
    )
    return repeats_df.union(duplicate_runs_df.select(*KEY_COLUMNS, start, end))


def _complement_spans(spans: Column, size: Column) -> Column:
    """Return the non-empty intervals of ``[0, size)`` not covered by a column of sorted, disjoint spans."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], size)
    return F.filter(
        arrays_zip(starts.alias("start"), ends.alias("end")),
        lambda gap: gap["start"] < gap["end"],
    )


def _anchor_candidate_count(length: int) -> int:
    """Return the winnowing window size: the number of overlapping k-grams from which an anchor is selected."""
    return max(length // 3, 1)


def _find_candidate_starts(
    length: int, exchange: Exchange, texts: DataFrame
) -> DataFrame:
    """Return per-document spans of the start positions of substrings whose anchor occurs more than once.

    Each batch resolves its own duplicate anchors locally and sends each distinct anchor only once, to avoid hot keys.
    """

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling_hash = RollingHash()
        for batch in rebatch_by_text_bytes(batches, _SENT_BYTES):
            anchor_batches = []
            for sub_batch in rebatch_by_text_bytes([batch], _HASHED_BYTES):
                text_idx, *runs = _select_anchors(
                    sub_batch["text"], length, rolling_hash
                )
                anchor_batches.append(
                    [
                        *(sub_batch[name].to_numpy()[text_idx] for name in KEY_COLUMNS),
                        *runs,
                    ]
                )
            ids, digests, starts, run_lengths, hashes = columns = list(
                map(np.concatenate, zip(*anchor_batches))
            )
            is_first, is_duplicate = _first_and_duplicate_masks(hashes)
            shard_ids = exchange.shard_of(mix64(hashes[is_first]))
            yield exchange.packets(
                shard_ids, [column[is_first] for column in columns], _ANCHORS
            )
            text_idx = np.cumsum(starts == 0)[is_duplicate]
            rows, run_starts, run_ends = merge_intervals(
                text_idx, starts[is_duplicate], (starts + run_lengths)[is_duplicate]
            )
            yield build_span_packets(
                exchange,
                ids[is_duplicate][rows],
                digests[is_duplicate][rows],
                run_starts,
                run_ends,
                _SETTLED,
            )

    def find_duplicates(_: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        for kind, (ids, digests, starts, run_lengths, *hashes) in inbox.items():
            duplicates = (
                _first_and_duplicate_masks(*hashes)[1]
                if kind == _ANCHORS
                else slice(None)
            )
            yield build_span_packets(
                exchange,
                ids[duplicates],
                digests[duplicates],
                starts[duplicates],
                (starts + run_lengths)[duplicates],
            )

    return gather_spans(
        exchange,
        exchange.deliver(
            texts.mapInArrow(emit_anchors, PACKETS_SCHEMA),
            find_duplicates,
            PACKETS_SCHEMA,
        ),
    )


def _select_anchors(
    texts: pa.Array, length: int, rolling_hash: RollingHash
) -> list[np.ndarray]:
    """Return the text index, start position, run length and anchor hash of each run of substrings sharing an anchor.

    A substring's anchor is its leftmost k-gram with the minimum hash, comparing only the upper 32 bits. Equal
    substrings therefore have equal anchors, at different positions.
    """
    data, bounds = get_bytes_and_offsets(texts)
    num_candidates = _anchor_candidate_count(length)
    low_mask = np.uint64(0xFFFFFFFF)
    hashes = rolling_hash(data, length - num_candidates + 1)
    window_min = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < num_candidates:
        step = min(window_size, num_candidates - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    is_run_start = change_mask(window_min)
    is_run_start[bounds[bounds < len(window_min)]] = True
    run_starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(bounds, run_starts, "right") - 1
    run_lengths = np.minimum(
        np.diff(run_starts, append=len(window_min)),
        bounds[text_idx + 1] - length + 1 - run_starts,
    )
    run_starts = run_starts[run_lengths > 0]
    text_idx = text_idx[run_lengths > 0]
    run_lengths = run_lengths[run_lengths > 0]
    return [
        text_idx,
        run_starts - bounds[text_idx],
        run_lengths,
        hashes[window_min[run_starts] & low_mask],
    ]


def _first_and_duplicate_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the first occurrence of each hash and of all hashes that occur more than once."""
    order = argsort_hashes(hashes)
    is_group_start = change_mask(hashes[order])
    is_first = np.empty_like(is_group_start)
    is_duplicate = np.empty_like(is_group_start)
    is_first[order], is_duplicate[order] = is_group_start, ~(
        is_group_start & np.roll(is_group_start, -1)
    )
    return is_first, is_duplicate


def _split_into_pieces(candidates: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping pieces with 128-bit hashes, so that each candidate substring is in exactly one."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling_hash = RollingHash()
        for batch in rebatch_by_text_bytes(batches, _HASHED_BYTES):
            segment_idx, starts, run_lengths, hashes = _select_anchors(
                batch["text"], length, rolling_hash
            )
            first_run_idx = _find_piece_starts(
                starts, run_lengths, mix64(hashes), length
            )
            segment_idx, starts, ends = (
                segment_idx[first_run_idx],
                starts[first_run_idx],
                starts[first_run_idx] + np.add.reduceat(run_lengths, first_run_idx),
            )
            data, hash_halves = _slice_and_hash(
                batch["text"], segment_idx, starts, ends + length - 1
            )
            ids, digests, offsets = (
                batch[name].to_numpy()[segment_idx] for name in (*KEY_COLUMNS, "start")
            )
            yield pa.record_batch(
                [ids, digests, offsets + starts, *hash_halves, data],
                [*KEY_COLUMNS, "offset", *_PIECE_HASH_COLUMNS, "data"],
            )

    segments_df = candidates.select(
        *KEY_COLUMNS, col("text").cast("binary"), inline("spans")
    )
    position = (col("start") + 1).cast("int")
    size = (col("end") - col("start") + length - 1).cast("int")
    segments_df = segments_df.select(
        *KEY_COLUMNS, "start", substring("text", position, size).alias("text")
    )
    return segments_df.mapInArrow(
        split_segments,
        "id long, digest long, offset long, piece_high long, piece_low long, data binary",
    )


def _slice_and_hash(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the given byte ranges of the texts and the two 64-bit halves of their 128-bit hashes."""
    text_bytes = texts.to_pylist()
    slices = [
        text_bytes[row][start:end]
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
    ]
    return (
        slices,
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, slices)), np.int64)
        .reshape(-1, 2)
        .T,
    )


def _find_piece_starts(
    starts: np.ndarray, run_lengths: np.ndarray, anchors: np.ndarray, length: int
) -> np.ndarray:
    """Return the index of each piece's first run, selected by anchor so that duplicates get the same boundaries.

    A long piece is split again where its minimum anchor recurs, which turns periodic text into identical pieces.
    """
    is_piece_start = (starts == 0) | change_mask(starts // _LONGEST_PIECE)
    candidate_idx = np.flatnonzero(is_piece_start | (anchors % _ANCHORS_PER_PIECE == 0))
    is_piece_start[candidate_idx[1:][np.diff(starts[candidate_idx]) >= length]] = True

    first_run_idx = np.flatnonzero(is_piece_start)
    piece_idx = np.cumsum(is_piece_start) - 1
    is_long = np.add.reduceat(run_lengths, first_run_idx) > _LONG_PIECE
    min_anchor_idx = np.flatnonzero(
        is_long[piece_idx]
        & (anchors == np.minimum.reduceat(anchors, first_run_idx)[piece_idx])
    )
    occurrence = np.arange(len(min_anchor_idx)) - np.searchsorted(
        piece_idx[min_anchor_idx], piece_idx[min_anchor_idx]
    )
    period = np.maximum(np.diff(starts[min_anchor_idx], prepend=0), 1)
    is_piece_start[
        min_anchor_idx[(occurrence > 0) & (occurrence % -(-length // period) == 0)]
    ] = True
    return np.flatnonzero(is_piece_start)
