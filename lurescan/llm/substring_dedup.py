"""Substring deduplication: remove word sequences that also occur in an earlier document, using Rabin-Karp hashes.

Every window of every document is hashed and counted. Two independent hashes are used: one selects the shard and the
other is compared within it, so the false positive rate, about 1e-13 per window, doesn't grow with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, when

from lurescan.llm.corpus import (
    Census,
    select_sorted_texts,
    attach_results,
    replace_text,
)
from lurescan.llm.exchange import PACKETS_SCHEMA, Exchange, Inbox
from lurescan.llm.kernels import (
    SECOND_BASE,
    RollingHash,
    change_mask,
    argsort_hashes,
    merge_intervals,
    concat_ranges,
)
from lurescan.llm.spans import (
    SPAN_ARRAY_TYPE,
    find_gaps,
    gather_spans,
    build_span_packets,
)
from lurescan.llm.storing import materialize
from lurescan.llm.words import Words, rebatch_by_text_bytes

WINDOW_WORDS = 50
SHARD_BYTES = 6 << 20
_BATCH_BYTES = 3 << 20
_WINDOWS, _SETTLED = 1, 2


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    *,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_windows`` from each text, preserving all other columns.

    A document whose words are all removed is kept with an empty text, unless ``drop_emptied`` is set.
    """
    removals_df = _with_removals(docs, window, shard_bytes)
    deduped_text = col("removal.text")
    return replace_text(
        (
            removals_df.filter(~deduped_text.eqNullSafe(""))
            if drop_emptied
            else removals_df
        ),
        deduped_text,
    )


def find_repeated_windows(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id, text, spans, kept_text`` per row; ``spans`` are the maximal half-open ranges of removed words.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id.
    Windows are matched against the original input. Rows with equal ids are not deduplicated against each other, and
    null ids sort last. ``kept_text`` preserves the whitespace between retained words. Null texts and texts shorter than
    a window are unchanged. Each shard counts the windows of about ``shard_bytes`` of text.
    """
    removals_df = _with_removals(docs.select("doc_id", "text"), window, shard_bytes)
    return removals_df.select(
        "row.*",
        coalesce("removal.spans", array()).alias("spans"),
        coalesce("removal.text", "row.text").alias("kept_text"),
    )


def _with_removals(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return each document as ``row``, with its removed spans and remaining text in ``removal`` (null if unchanged)."""

    @arrow_udf(f"struct<spans: {SPAN_ARRAY_TYPE}, text: string>")
    def remove_windows(texts: pa.Array, repeated_starts: pa.Array) -> pa.Array:
        rolling_hash = RollingHash()
        removals = [
            (
                _remove_windows_from_text(
                    Words(texts.slice(row, 1)), starts, window, rolling_hash
                )
                if starts
                else None
            )
            for row, starts in enumerate(repeated_starts.to_pylist())
        ]
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.array(
            removals, pa.struct({"spans": pa.list_(span_type), "text": pa.string()})
        )

    corpus_stats = Census.of(docs)
    find_starts = partial(
        _find_repeated_starts, window, Exchange(corpus_stats.shards(shard_bytes))
    )
    repeats_df = materialize(
        corpus_stats.with_short_key(select_sorted_texts(docs), find_starts),
        "repeated-windows",
    ).rows
    affected_text = when(col("spans").isNotNull(), col("row.text"))
    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for a filter on its result.
    removal_udf = remove_windows.asNondeterministic()
    return attach_results(docs, repeats_df, "left").select(
        "row", removal_udf(affected_text, "spans").alias("removal")
    )


def _find_repeated_starts(
    window: int, exchange: Exchange, texts: DataFrame
) -> DataFrame:
    """Return per-document spans of repeated window start positions, at least one for each repeated word sequence.

    Each batch sends its distinct windows once and resolves later duplicates locally. This limits skew: even a passage
    that occurs in a third of all documents reaches its shard only once per batch.
    """

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_hash = RollingHash()
        shard_hash = RollingHash(SECOND_BASE)
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            words = Words(batch["text"])
            ids = batch["id"].to_numpy()
            digests = batch["digest"].to_numpy()
            word_hashes, (text_idx, positions) = words.hashes(), words.windows(window)
            hashes = match_hash(word_hashes, window)[positions]
            starts = positions - words.bounds[text_idx]
            first_idx = _first_occurrence_indices(hashes)
            distinct_idx = np.flatnonzero(first_idx == np.arange(len(hashes)))
            shard_ids = exchange.shard_of(
                shard_hash(word_hashes, window)[positions[distinct_idx]]
            )
            yield exchange.packets(
                shard_ids,
                [
                    ids[text_idx[distinct_idx]],
                    digests[text_idx[distinct_idx]],
                    starts[distinct_idx],
                    hashes[distinct_idx],
                ],
                _WINDOWS,
            )
            dup_idx = np.flatnonzero(ids[text_idx] > ids[text_idx[first_idx]])
            rows, run_starts, run_ends = merge_intervals(
                text_idx[dup_idx], starts[dup_idx], starts[dup_idx] + 1
            )
            run_text_idx = text_idx[dup_idx[rows]]
            yield build_span_packets(
                exchange,
                ids[run_text_idx],
                digests[run_text_idx],
                run_starts,
                run_ends,
                _SETTLED,
            )

    def find_duplicates(_: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        if _SETTLED in inbox:
            ids, digests, starts, lengths = inbox[_SETTLED]
            yield build_span_packets(exchange, ids, digests, starts, starts + lengths)
        if _WINDOWS in inbox:
            ids, digests, starts, hashes = inbox[_WINDOWS]
            group_idx = _first_occurrence_indices(hashes)
            min_ids = ids.copy()
            np.minimum.at(min_ids, group_idx, ids)
            dup_idx = np.flatnonzero(ids > min_ids[group_idx])
            yield build_span_packets(
                exchange,
                ids[dup_idx],
                digests[dup_idx],
                starts[dup_idx],
                starts[dup_idx] + 1,
            )

    return gather_spans(
        exchange,
        exchange.deliver(
            texts.mapInArrow(emit_windows, PACKETS_SCHEMA),
            find_duplicates,
            PACKETS_SCHEMA,
        ),
    )


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return, for each hash, the index of its first occurrence."""
    order = argsort_hashes(hashes)
    is_group_start = change_mask(hashes[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_idx


def _remove_windows_from_text(
    words: Words,
    repeated_starts: list[dict[str, int]],
    window: int,
    rolling_hash: RollingHash,
) -> dict:
    """Remove every window of one text that matches a window starting within the ``repeated_starts`` spans."""
    known_starts, known_ends = np.array(
        [(span["start"], span["end"]) for span in repeated_starts]
    ).T
    hashes = rolling_hash(words.hashes(), window)
    match_starts = np.flatnonzero(
        np.isin(hashes, hashes[concat_ranges(known_starts, known_ends - known_starts)])
    )
    _, starts, ends = merge_intervals(
        np.zeros_like(match_starts), match_starts, match_starts + window
    )
    spans = [
        {"start": start, "end": end}
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    byte_offsets = np.concatenate([[0], words.starts[1:], [len(words.data) - 1]])
    kept_segments = (
        words.data[byte_offsets[start] : byte_offsets[end]].tobytes()
        for start, end in find_gaps(spans, len(words.starts))
    )
    return {"spans": spans, "text": b"".join(kept_segments).decode()}
