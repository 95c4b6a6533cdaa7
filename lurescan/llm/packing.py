"""Pack tokenised documents into training sequences using multiway differencing (Karmarkar and Karp, 1982).

A document is split only if it exceeds the sequence length. Each task packs its own documents a few thousand at a time,
which is enough to produce sequences of near-equal length. This avoids shuffling tokens and rules out hot keys.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from lurescan.llm.corpus import KEY_COLUMNS, select_keyed_texts
from lurescan.llm.kernels import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from lurescan.llm.tokenizing import BatchEncoder
from lurescan.llm.words import split_at_offsets, rebatch_by_text_bytes
from lurescan.session import estimate_size_bytes

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 2 << 20
_GROUP_DOCUMENTS = 16_384
_GROUP_TOKENS = 4 << 20
# Coalesce very small partitions, since each partition may end with a nearly empty sequence.
_MIN_PARTITION_BYTES = 1 << 20


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenise and pack documents, returning one ``PIECES_SCHEMA`` row per piece. Each token is in exactly one piece.

    A document is its token ids followed by ``end_id``, so null or empty text yields only ``end_id``. Every row is a
    document, including duplicates and rows with a null ``doc_id``. ``ids`` holds little-endian uint32 values, and
    ``start`` is their token offset in the document. A sequence's pieces are contiguous from ``offset`` 0 and total at
    most ``capacity`` tokens. Sequence ids are unique but not consecutive, and depend on how ``docs`` is partitioned.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, token_counts, token_ids in _tokenize_in_groups(
            batches, tokenizer_broadcast.value, end_id
        ):
            pieces_per_doc = -(-token_counts // capacity)
            doc_indices = lengths_to_run_ids(pieces_per_doc)
            starts = capacity * concat_ranges(
                np.zeros_like(pieces_per_doc), pieces_per_doc
            )
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            sequence_ids = np.empty_like(lengths)
            offsets = np.empty_like(lengths)
            for piece_indices in bin_pack(lengths.tolist(), capacity):
                sequence_ids[piece_indices], offsets[piece_indices] = (
                    next_sequence_id,
                    lengths_to_offsets(lengths[piece_indices])[:-1],
                )
                next_sequence_id += 1
            pieces = split_at_offsets(
                token_ids.view(np.uint8),
                lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
            ).cast(pa.binary())
            columns = [
                doc_ids.take(doc_indices),
                starts,
                lengths,
                pieces,
                token_counts[doc_indices],
                sequence_ids,
                offsets,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
            )

    max_partitions = min(
        max(estimate_size_bytes(docs) // _MIN_PARTITION_BYTES, 1), 2**31 - 1
    )
    return (
        select_keyed_texts(docs)
        .coalesce(max_partitions)
        .sortWithinPartitions(*KEY_COLUMNS)
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each ``sequence_id`` with its piece start ``offsets``, ``n_tokens`` and ``ids`` padded to ``capacity``."""
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped_df.select(
        "sequence_id",
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        padded_ids.alias("ids"),
    )


def bin_pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins of size ``capacity`` and return each bin's item indices. No item may exceed ``capacity``.

    Differencing starts from the lower bound on the number of bins. Bins within capacity are closed, and the items in
    overfull bins are redistributed across a larger number of bins until everything fits.
    """
    closed_bins = [[item] for item, length in enumerate(lengths) if length == capacity]
    pending_items, num_bins = [
        item for item, length in enumerate(lengths) if length < capacity
    ], 0
    while pending_items:
        num_bins = max(
            num_bins + 1,
            math.ceil(sum(lengths[item] for item in pending_items) / capacity),
        )
        bins = karmarkar_karp_partition(
            [(lengths[item], item) for item in pending_items], num_bins
        )
        closed_bins += [items for total, items in bins if total <= capacity]
        overfull_bins = [items for total, items in bins if total > capacity]
        pending_items, num_bins = [
            item for items in overfull_bins for item in items
        ], len(overfull_bins)
    return closed_bins


@dataclass
class _Partial:
    """A partition of a subset of items: a min-heap of its non-empty (total, items) bins, and the largest total."""

    windows: list[tuple[int, list[int]]]
    largest: int

    def imbalance(self, num_bins: int) -> int:
        return self.largest - (
            self.windows[0][0] if len(self.windows) == num_bins else 0
        )

    def absorb(self, other: "_Partial", num_bins: int) -> None:
        """Merge in ``other``, pairing each partition's fullest bins with the other's emptiest, including empty bins."""
        num_pairs = max(0, len(self.windows) + len(other.windows) - num_bins)
        self_bins = [heapq.heappop(self.windows) for _ in range(num_pairs)]
        other_bins = [heapq.heappop(other.windows) for _ in range(num_pairs)]
        merged_bins = [
            (a + b, a_items + b_items)
            for (a, a_items), (b, b_items) in zip(self_bins, reversed(other_bins))
        ]
        for bin_entry in merged_bins + other.windows:
            heapq.heappush(self.windows, bin_entry)
            self.largest = max(self.largest, bin_entry[0])


def karmarkar_karp_partition(
    items: Iterable[tuple[int, int]], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition (length, item) pairs into at most ``num_bins`` (total, items) bins with near-equal totals.

    Each item starts in its own partition. The two most imbalanced partitions are repeatedly merged so that their
    imbalances offset each other, until one remains. Ties are broken by the lower item index.
    """
    heap = [
        (-length, item, _Partial([(length, [item])], length)) for length, item in items
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(first.windows) < len(second.windows):
            first, second = second, first
        first.absorb(second, num_bins)
        heapq.heappush(heap, (-first.imbalance(num_bins), tiebreaker, first))
    return heap[0][2].windows if heap else []


def _tokenize_in_groups(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenise documents in bounded-size groups, yielding ``doc_id`` values, token counts and flattened token ids."""
    encoder = None
    doc_ids = []
    token_counts = []
    token_ids = []
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        if (
            sum(map(len, doc_ids)) >= _GROUP_DOCUMENTS
            or sum(map(len, token_ids)) >= _GROUP_TOKENS
        ):
            yield pa.concat_arrays(doc_ids), np.concatenate(
                token_counts
            ), np.concatenate(token_ids, dtype=_TOKEN_ID_DTYPE)
            doc_ids, token_counts, token_ids = [], [], []
        encoder = encoder or BatchEncoder(tokenizer_json)
        tokens, offsets = encoder(batch["text"])
        doc_ids.append(batch["doc_id"])
        token_counts.append(np.diff(offsets) + 1)
        token_ids.append(np.insert(tokens, offsets[1:], end_id))
    if doc_ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(token_counts), np.concatenate(
            token_ids, dtype=_TOKEN_ID_DTYPE
        )
