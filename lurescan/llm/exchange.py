"""Shuffle small per-token or per-byte corpus records by packing thousands of them into each row.

Shuffling a row costs about 30 bytes and a microsecond, several times the cost of the record itself. Tasks therefore
pack each shard's records into a compressed, columnar packet, and Spark shuffles the packets.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lurescan.llm.kernels import change_mask
from lurescan.session import get_task_slots

PACKETS_SCHEMA = "route long, kind int, payload binary"
FAN_OUT = 1024
_SHARDS_PER_TASK = 6

Columns = Sequence[np.ndarray]
Inbox = dict[int, list[np.ndarray]]
ShardFunction = Callable[[int, Inbox], Iterable[pa.RecordBatch]]

# The table header holds the record and column counts. Each column header holds the dtype kind, a delta encoding
# flag, the width in bytes and the minimum value.
_TABLE_HEADER_FORMAT = "<qB"
_COLUMN_HEADER_FORMAT = "<c?BQ"


def pack_columns(
    columns: Columns, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress equal-length numeric columns one byte plane at a time. Non-decreasing columns are delta-encoded."""
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj()
    chunks = [
        stream.compress(
            struct.pack(_TABLE_HEADER_FORMAT, len(columns[0]), len(columns))
        )
    ]
    for column in columns:
        dtype_kind = column.dtype.kind if column.itemsize == 8 else "i"
        bits = np.ascontiguousarray(column, f"<{dtype_kind}8").view(np.uint64)
        min_value, max_value = (bits.min(), bits.max()) if len(bits) else (0, 0)
        use_delta = bool(
            min_value < max_value
            and bits[0] == min_value
            and (bits[1:] >= bits[:-1]).all()
        )
        residuals = bits - min_value if min_value < max_value else bits[:0]
        if use_delta:
            np.subtract(bits[1:], bits[:-1], out=residuals[1:])
        width = (
            int(residuals.max() if use_delta else max_value - min_value).bit_length()
            + 7
        ) // 8
        chunks.append(
            stream.compress(
                struct.pack(
                    _COLUMN_HEADER_FORMAT,
                    dtype_kind.encode(),
                    use_delta,
                    width,
                    min_value,
                )
            )
        )
        for plane in _byte_planes(residuals)[:width]:
            chunks += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def unpack_columns(
    payloads: Sequence[bytes], first_column: int = 0
) -> list[np.ndarray]:
    """Decode and concatenate payloads with the same schema into 64-bit columns, starting at ``first_column``."""
    decompressor = zstandard.ZstdDecompressor()
    tables = [decompressor.decompressobj().decompress(payload) for payload in payloads]
    row_counts, column_counts = zip(
        *(struct.unpack_from(_TABLE_HEADER_FORMAT, data) for data in tables)
    )
    columns = [
        np.zeros(sum(row_counts), np.uint64)
        for _ in range(first_column, column_counts[0])
    ]
    dtype_kinds = {}
    for data, (start, end) in zip(tables, pairwise(accumulate(row_counts, initial=0))):
        offset = struct.calcsize(_TABLE_HEADER_FORMAT)
        for index in range(-first_column, len(columns)):
            dtype_kinds[index], use_delta, width, min_value = struct.unpack_from(
                _COLUMN_HEADER_FORMAT, data, offset
            )
            planes = np.frombuffer(
                data,
                np.uint8,
                width * (end - start),
                offset + struct.calcsize(_COLUMN_HEADER_FORMAT),
            )
            offset += struct.calcsize(_COLUMN_HEADER_FORMAT) + len(planes)
            if index >= 0:
                bits = columns[index][start:end]
                for target, plane in zip(
                    _byte_planes(bits), planes.reshape(width, end - start)
                ):
                    target[:] = plane
                if use_delta:
                    np.cumsum(bits, out=bits)
                bits += np.uint64(min_value)
    return [
        bits.view(f"<{dtype_kinds[index].decode()}8")
        for index, bits in enumerate(columns)
    ]


def _byte_planes(bits: np.ndarray) -> np.ndarray:
    return bits.view(np.uint8).reshape(-1, 8).T


def encode_shard_packet(shard: int, columns: Columns, kind: int = 0) -> pa.RecordBatch:
    """Encode a shard's records of one kind as one ``PACKETS_SCHEMA`` row, to store and later route directly to it."""
    return _build_packet_batch(
        [shard], kind, [pack_columns([np.zeros(len(columns[0]), np.int64), *columns])]
    )


def decode_shard_packet(payload: bytes) -> list[np.ndarray]:
    """Decode the columns of a payload produced by ``encode_shard_packet``."""
    return unpack_columns([payload], first_column=1)


def _build_packet_batch(
    routes: list[int], kind: int, payloads: list[bytes]
) -> pa.RecordBatch:
    schema = pa.schema(
        {"route": pa.int64(), "kind": pa.int32(), "payload": pa.binary()}
    )
    return pa.record_batch([routes, [kind] * len(routes), payloads], schema)


@dataclass(frozen=True)
class Exchange:
    """A shuffle of records to ``shards`` numbered shards, each small enough to fit in one task's memory.

    A batch is split into at most ``FAN_OUT`` packets; otherwise packets would shrink to single records as the corpus
    grows. With more shards than that, records pass through multiple shuffle stages, each narrowing the shard range.
    """

    shards: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition unsigned 64-bit hashes evenly across the shards, preserving their order."""
        return ((hashes >> 32) * np.uint64(self.shards) >> 32).view(np.int64)

    def packets(
        self, shard: np.ndarray, columns: Columns, kind: int = 0
    ) -> pa.RecordBatch:
        """Pack records into ``PACKETS_SCHEMA`` rows routed to their shards. ``kind`` identifies the record schema."""
        return self._split(self._strides()[0], kind, [shard, *columns])

    def deliver(
        self,
        packets: DataFrame,
        shard_fn: ShardFunction,
        schema: str,
        shard_packets: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle the packets and return the output of ``shard_fn(shard, {kind: columns})`` for each receiving shard.

        ``shard_packets``, from ``encode_shard_packet``, skip the intermediate shuffle stages.
        """
        for stride in self._strides()[1:]:
            packets = self._by_route(
                packets, self._relay(stride), PACKETS_SCHEMA, first_column=0
            )
        return self._by_route(
            packets if shard_packets is None else packets.union(shard_packets),
            shard_fn,
            schema,
            first_column=1,
        )

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * FAN_OUT < self.shards:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides

    def _split(self, stride: int, kind: int, columns: Columns) -> pa.RecordBatch:
        range_ids = columns[0] // stride if stride > 1 else columns[0]
        # A batch's shard range ids are within FAN_OUT of each other, and NumPy sorts 16-bit integers in linear time.
        order = np.argsort(range_ids.astype(np.uint16), kind="stable")
        range_ids = range_ids[order]
        compressor = zstandard.ZstdCompressor(level=1)
        routes = []
        payloads = []
        for start, end in pairwise(
            [*np.flatnonzero(change_mask(range_ids)), len(range_ids)]
        ):
            payloads.append(
                pack_columns(
                    [column.take(order[start:end]) for column in columns], compressor
                )
            )
            # Any shard in a range can forward that range's records, so balance the load across all of them.
            first_shard = int(range_ids[start]) * stride
            routes.append(
                first_shard
                + zlib.crc32(payloads[-1]) % min(stride, self.shards - first_shard)
            )
        return _build_packet_batch(routes, kind, payloads)

    def _relay(self, stride: int) -> ShardFunction:
        return lambda _, columns_by_kind: (
            self._split(stride, kind, columns)
            for kind, columns in columns_by_kind.items()
        )

    def _by_route(
        self,
        packets: DataFrame,
        shard_fn: ShardFunction,
        schema: str,
        first_column: int,
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(
                    batch["route"].to_pylist(),
                    batch["kind"].to_pylist(),
                    batch["payload"],
                )
            )
            for route, route_packets in groupby(rows, itemgetter(0)):
                yield from shard_fn(route, _decode_packets(route_packets, first_column))

        num_partitions = min(
            self.shards,
            max(
                2 * get_task_slots(packets.sparkSession),
                self.shards // _SHARDS_PER_TASK,
            ),
        )
        partitioned = packets.repartitionById(
            num_partitions, (col("route") % num_partitions).cast("int")
        )
        return partitioned.sortWithinPartitions("route").mapInArrow(
            process_partition, schema
        )


def _decode_packets(
    packets: Iterable[tuple[int, int, pa.Scalar]], first_column: int
) -> Inbox:
    """Decode a shard's packets by kind, in sorted rather than arrival order so task retries are deterministic."""
    payloads = defaultdict(list)
    for _, kind, payload in packets:
        payloads[kind].append(payload.as_py())
    return {
        kind: unpack_columns(sorted(payloads[kind]), first_column)
        for kind in sorted(payloads)
    }
