"""Tests for Karmarkar-Karp partitioning and lossless packing of token IDs into sequences."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lurescan.llm import packing, tokenizing
from lurescan.llm.packing import (
    assemble_sequences,
    karmarkar_karp_partition,
    bin_pack,
    pack_documents,
)
from lurescan.llm.queries import default_tokenizer, packed_sequences
from tests.llm.corpora import make_edge_case_rows, sort_rows, make_documents_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def expected_chunks(rows, ids_of, capacity):
    for doc_id, text in rows:
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes(), len(ids)


def sequence_lengths(chunks):
    length_by_sequence = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == length_by_sequence[chunk.sequence_id]
        length_by_sequence[chunk.sequence_id] += chunk.length
    return list(length_by_sequence.values())


def test_karmarkar_karp_matches_hand_computed_partitions():
    bins = karmarkar_karp_partition([(length, length) for length in (8, 7, 6, 5, 4)], 3)
    assert sorted(sorted(items) for _, items in bins) == [[4, 7], [5, 6], [8]]
    assert sorted(
        total
        for total, _ in karmarkar_karp_partition(
            [(length, length) for length in (8, 7, 6, 5, 4)], 2
        )
    ) == [14, 16]


def test_bin_pack_adds_bins_until_all_items_fit():
    assert len(bin_pack([6] * 10, 10)) == 10


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_bin_pack_assigns_each_item_once_and_respects_capacity(lengths):
    bins = bin_pack(lengths, 30)
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in bin_items) <= 30 for bin_items in bins)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    encode = tokenizing.BatchEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragment_strategy = st.sampled_from(
        [*"  \n\t\r'é7!.\u00a0\x85😀", "the", "'s", "<|endoftext|>"]
    )

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(fragment_strategy, max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


def test_packs_entire_corpus_with_low_padding_overhead(
    spark, medium_dir, corpus_duck, ids_of
):
    actual = packed_sequences(spark, medium_dir).collect()
    expected = expected_chunks(
        corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall(), ids_of, 2048
    )
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (*row[:3], zlib.crc32(row[3]), row[4]) for row in expected
    )
    lengths = sequence_lengths(actual)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)


def test_packs_edge_case_rows_in_multiple_groups_and_pads_sequences(
    spark, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "_BATCH_BYTES", 1000)
    monkeypatch.setattr(packing, "_GROUP_DOCUMENTS", 3)
    chunks_df = pack_documents(
        make_documents_df(spark, make_edge_case_rows()),
        default_tokenizer(),
        end_id=1,
        capacity=100,
    )
    actual = chunks_df.collect()
    expected = expected_chunks(make_edge_case_rows(), ids_of, 100)
    assert sort_rows(
        (*row[:3], bytes(row.ids), row.doc_tokens) for row in actual
    ) == sort_rows(expected)
    assert max(sequence_lengths(actual)) <= 100
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, pad_id=7, capacity=100).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            100 - row.n_tokens
        )


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), default_tokenizer(), end_id=1
        ).count()
        == 0
    )
