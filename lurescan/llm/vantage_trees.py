"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

The top levels of each tree are built from a sample and partition the fingerprints into shards. Each fingerprint is
indexed in one shard and also queries any shard whose boundary is within its search radius. Tasks build the subtree
below their shard.

Over all 64 bits, two in three queries of radius 4 are so close to a node's boundary that they must search both
branches. The bits are therefore split into fields, with one tree per field. A matching pair differs by at most one bit
in one of the fields, and in that field's tree only one query in three searches both branches.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lurescan.llm.exchange import PACKETS_SCHEMA, Exchange, Inbox
from lurescan.llm.kernels import lengths_to_offsets, mix64

SHARD_SIZE = 32_768
_LEAF_SIZE = 32
_SAMPLES_PER_SHARD = 64
_MAX_SAMPLES = 1 << 18
_QUERIES_PER_POINT = 8
_MAX_PENDING_PAIRS = 1 << 20
_RESIDENTS, _VISITORS = 0, 1


class BitField(NamedTuple):
    """A fingerprint bit mask and the Hamming radius within which a tree must find all pairs on those bits."""

    mask: np.uint64
    reach: int


def bit_fields_for_radius(radius: int) -> list[tuple[BitField, BitField]]:
    """Return each tree's primary bit field and a 64-bit fallback for points that are equal in the primary field.

    A pair that exceeds the radius of every primary field differs in more than ``radius`` bits.
    """
    radii = [1] * ((radius + 1) // 2) + [0] * ((radius + 1) % 2)
    offsets = lengths_to_offsets(np.add(radii, 2)).tolist()
    masks = (
        (1 << 64 * end // offsets[-1]) - (1 << 64 * start // offsets[-1])
        for start, end in pairwise(offsets)
    )
    return [
        (BitField(np.uint64(mask), r), BitField(np.uint64(2**64 - 1), radius))
        for mask, r in zip(masks, radii)
    ]


@dataclass
class Tree:
    """A tree node: a leaf with an ID and points, or branches with their min and max distance to a vantage point."""

    leaf: int | None = None
    points: np.ndarray | None = None
    vantage: np.uint64 | None = None
    measured: BitField | None = None
    branches: list[tuple[int, int, "Tree"]] = field(default_factory=list)

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        fields: Sequence[BitField],
        leaf_size: int,
        leaf_ids: count | None = None,
    ) -> "Tree":
        """Recursively split distinct points at the median distance to a vantage point, in the first differing field."""
        leaf_ids = leaf_ids or count()
        if len(points) <= leaf_size:
            return cls(leaf=next(leaf_ids), points=points)
        vantage = points[mix64(points + np.uint64(len(points))).argmin()]
        diff_bits = points ^ vantage
        split_field = next(
            candidate for candidate in fields if (diff_bits & candidate.mask).any()
        )
        distances = np.bitwise_count(diff_bits & split_field.mask)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        near = cls.grow(points[distances <= radius], fields, leaf_size, leaf_ids)
        far = cls.grow(points[distances > radius], fields, leaf_size, leaf_ids)
        return cls(
            vantage=vantage,
            measured=split_field,
            branches=[(0, radius, near), (radius + 1, 64, far)],
        )

    def leaf_count(self) -> int:
        return sum(branch.leaf_count() for _, _, branch in self.branches) or 1

    def visit(
        self, queries: np.ndarray, *, home_only: bool = False
    ) -> Iterator[tuple["Tree", np.ndarray]]:
        """Yield each leaf with the queries that may have a match in it, pruning by the triangle inequality."""
        if not len(queries):
            return
        if not self.branches:
            yield self, queries
            return
        radius = 0 if home_only else self.measured.reach
        distances = np.bitwise_count(
            (queries ^ self.vantage) & self.measured.mask
        ).view(np.int8)
        for min_distance, max_distance, branch in self.branches:
            in_range = (distances >= min_distance - radius) & (
                distances <= max_distance + radius
            )
            yield from branch.visit(queries.compress(in_range), home_only=home_only)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``one, other`` spanning the connected components of distinct fingerprints within ``radius`` bits.

    Every matching pair is found, but each task reduces its pairs to one edge per fingerprint, so the edge count of a
    dense cluster is linear in its size. Large shards are tiled, so no task holds more than a few times ``shard_size``.
    """
    fraction = min(
        _SAMPLES_PER_SHARD / shard_size,
        _MAX_SAMPLES / max(fingerprints.count(), 1),
        1.0,
    )
    sample = (
        fingerprints.sample(fraction, seed=0)
        .toArrow()
        .column(0)
        .to_numpy()
        .view(np.uint64)
    )
    layouts = [
        _TreeLayout(fields, sample, shard_size * fraction)
        for fields in bit_fields_for_radius(radius)
    ]
    tile_offsets = lengths_to_offsets([layout.first_tile[-1] for layout in layouts])
    exchange = Exchange(int(tile_offsets[-1]))

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout, tile_offset in zip(layouts, tile_offsets):
                for kind, assignments in layout.deal(
                    batch.column(0).to_numpy().view(np.uint64)
                ).items():
                    tiles, values = zip(*assignments)
                    tile_ids = tile_offset + np.repeat(tiles, list(map(len, values)))
                    yield exchange.packets(tile_ids, [np.concatenate(values)], kind)

    def search_tile(tile: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        if _RESIDENTS in inbox and _VISITORS in inbox:
            fields = bit_fields_for_radius(radius)[
                np.searchsorted(tile_offsets, tile, "right") - 1
            ]
            tree = Tree.grow(inbox[_RESIDENTS][0], fields, _LEAF_SIZE)
            src, dst = _build_spanning_edges(
                _find_pairs_within_radius(tree, inbox[_VISITORS][0], radius)
            ).view(np.int64)
            yield pa.record_batch({"one": src, "other": dst})

    packets = fingerprints.sortWithinPartitions(*fingerprints.columns).mapInArrow(
        route_to_tiles, PACKETS_SCHEMA
    )
    return exchange.deliver(packets, search_tile, "one long, other long")


class _TreeLayout:
    """The top levels of one tree, with a tile grid per shard: blocks of indexed points by blocks of queries."""

    def __init__(
        self, fields: Sequence[BitField], sample: np.ndarray, samples_per_block: float
    ):
        self.tree = Tree.grow(sample, fields, _SAMPLES_PER_SHARD)
        sample_counts = np.zeros((2, self.tree.leaf_count()))
        for kind, shard, values in self._assign(sample):
            sample_counts[kind, shard] = len(values)
        samples_per_tile = samples_per_block * np.array([[1], [_QUERIES_PER_POINT]])
        self.blocks = np.maximum(np.ceil(sample_counts / samples_per_tile), 1).astype(
            np.int64
        )
        self.first_tile = lengths_to_offsets(self.blocks.prod(axis=0))

    def _assign(self, values: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each shard's indexed points and queries. A pair is searched only in its higher-numbered shard."""
        values = np.sort(values)
        home_shards = np.empty(len(values), np.int64)
        for shard, points in self.tree.visit(values, home_only=True):
            home_shards[np.searchsorted(values, points)] = shard.leaf
            yield _RESIDENTS, shard.leaf, points
        for shard, queries in self.tree.visit(values):
            yield _VISITORS, shard.leaf, queries[
                home_shards[np.searchsorted(values, queries)] <= shard.leaf
            ]

    def deal(self, values: np.ndarray) -> dict[int, list[tuple[int, np.ndarray]]]:
        """Assign values to tiles, returning ``(tile, values)`` pairs keyed by kind (indexed points or queries)."""
        assignments = {}
        for kind, shard, shard_values in self._assign(values):
            grid_shape = self.blocks[:, shard].tolist()
            block_ids = mix64(shard_values) % np.uint64(grid_shape[kind])
            blocks = [
                shard_values[block_ids == block_id]
                for block_id in range(grid_shape[kind])
            ]
            for tile, coords in enumerate(
                product(*map(range, grid_shape)), self.first_tile[shard]
            ):
                assignments.setdefault(kind, []).append((tile, blocks[coords[kind]]))
        return assignments


def _find_pairs_within_radius(
    tree: Tree, queries: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` arrays of the point-query pairs within Hamming distance ``radius``."""
    for leaf, leaf_queries in tree.visit(queries):
        for block in np.array_split(leaf_queries, math.ceil(len(leaf_queries) / 2048)):
            matches = np.flatnonzero(
                np.bitwise_count(leaf.points[:, None] ^ block) <= radius
            )
            if len(matches):
                yield np.stack(
                    [leaf.points[matches // len(block)], block[matches % len(block)]]
                )


def _build_spanning_edges(pair_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce a stream of pairs to edges with the same connected components, in bounded memory."""
    buffer = [np.empty((2, 0), np.uint64)]
    num_pending = 0
    for batch in pair_batches:
        buffer.append(batch)
        num_pending += batch.shape[1]
        if num_pending > _MAX_PENDING_PAIRS:
            buffer = [_build_star_edges(np.hstack(buffer))]
            num_pending = 0
    return _build_star_edges(np.hstack(buffer))


def _build_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Connect each value to the minimum of its connected component."""
    values = np.unique(pairs)
    edges = np.searchsorted(values, pairs)
    root = np.arange(len(values))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    is_non_root = root != np.arange(len(values))
    return np.stack([values[is_non_root], values[root[is_non_root]]])
