"""Tests for the array kernels and packet shuffle against pure Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurescan.llm import exchange as packets
from lurescan.llm.kernels import (
    FIRST_BASE,
    RollingHash,
    argsort_hashes,
    merge_intervals,
    stable_lexsort,
)
from lurescan.llm.words import Words, rebatch_by_text_bytes
from tests.llm.corpora import split_words

fast_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)
numbers = st.one_of(st.integers(0, 3), st.integers(0, 2**63 - 1))
texts_strategy = st.lists(
    st.text(" \t\n\x0b\x1cabÄ😀 ", max_size=12), min_size=1, max_size=8
)


@fast_settings
@given(st.lists(st.tuples(numbers, numbers, numbers), min_size=1))
def test_stable_lexsort_matches_builtin_sort(rows):
    assert stable_lexsort(*np.array(rows).T).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@fast_settings
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1))))
def test_argsort_orders_hashes_differing_only_in_low_bits(values):
    assert argsort_hashes(np.array(values, np.uint64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


@fast_settings
@given(st.lists(st.integers(0, 2**64 - 1), max_size=20), st.integers(1, 6))
def test_rolling_hash_matches_polynomial_hash_of_each_window(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(value * FIRST_BASE**i for i, value in enumerate(window)) % 2**64
        for window in windows
    ]
    assert RollingHash()(np.array(values, np.uint64), width).tolist() == expected


def test_merges_overlapping_and_adjacent_intervals_only_within_group():
    groups, starts, ends = np.array(
        [(0, 0, 9), (0, 2, 3), (0, 9, 10), (0, 11, 12), (1, 0, 1), (3, 1, 2)]
    ).T
    merged = [column.tolist() for column in merge_intervals(groups, starts, ends)]
    assert merged == [[0, 3, 4, 5], [0, 11, 0, 1], [10, 12, 1, 2]]


@fast_settings
@given(texts_strategy)
def test_splits_words_only_on_ascii_whitespace(some):
    words = Words(pa.array(["skipped", *some]).slice(1))
    expected = [split_words(text) for text in some]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spaced[0].tobytes().decode() == "".join(
        f"{word} " for text in expected for word in text
    )


@fast_settings
@given(st.lists(texts_strategy, max_size=4), st.integers(1, 90))
def test_rebatching_preserves_rows_and_respects_byte_limit(batches, max_bytes):
    actual = [
        batch["text"].to_pylist()
        for batch in rebatch_by_text_bytes(map(_make_record_batch, batches), max_bytes)
    ]
    assert sum(actual, []) == sum(batches, [])
    assert all(
        len(batch) == 1 or 0 < len(batch) and len("".join(batch).encode()) <= max_bytes
        for batch in actual
    )


@fast_settings
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**64 - 1),
            st.floats(allow_nan=False),
        )
    )
)
def test_pack_and_unpack_columns_round_trip(rows):
    columns = [
        np.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(("i8", "u8", "f8"))
    ]
    columns += [np.sort(columns[1]), np.arange(len(rows), dtype=np.int32)]
    assert [
        column.tolist()
        for column in packets.unpack_columns([packets.pack_columns(columns)])
    ] == [c.tolist() for c in columns]


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_routes_records_to_shards_with_single_or_multistage_shuffle(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    exchange = packets.Exchange(23)

    def emit_packets(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            packet_batch = exchange.packets(values % 23, [values])
            assert len(packet_batch) <= fan_out
            yield packet_batch

    def sum_shard(shard, received):
        yield pa.record_batch({"shard": [shard], "total": [received[0][0].sum()]})

    actual_df = exchange.deliver(
        spark.range(5000).mapInArrow(emit_packets, packets.PACKETS_SCHEMA),
        sum_shard,
        "shard long, total long",
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (shard, sum(range(shard, 5000, 23))) for shard in range(23)
    ]


def _make_record_batch(some):
    return pa.record_batch({"text": some})
