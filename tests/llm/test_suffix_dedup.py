"""Test the suffix array against a naive suffix sort, and deduplication against brute-force substring counts."""

import hashlib
import random
from collections import Counter
from itertools import pairwise

import numpy as np

from lurescan.llm import exchange, suffix_array, suffix_dedup
from lurescan.llm.queries import repeated_byte_strings
from lurescan.llm.sample_sort import sample_sort
from lurescan.llm.suffix_array import repeated_spans, compute_suffix_ranks
from lurescan.llm.suffix_dedup import find_repeated_bytes
from lurescan.sources.tables import create_literal_df
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
)


def expected_dedup_rows(rows, length):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + length]
        for _, data in texts
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removed[start : start + length] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        yield doc_id, len(data), list(zip(bounds[::2], bounds[1::2])), np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()


def assert_matches_brute_force(spark, rows, length, shard_size):
    results = find_repeated_bytes(
        make_documents_df(spark, rows), length, shard_size
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(expected_dedup_rows(rows, length))


def generate_repetitive_texts():
    rng = random.Random(2)
    return [
        "a" * 900,
        "abc" * 200,
        *("".join(rng.choices("ab\x00", [9, 5, 1], k=size)) for size in range(90)),
    ]


def make_byte_strings_df(spark, texts):
    rows = [(text_id, 0, text.encode()) for text_id, text in enumerate(texts)]
    return create_literal_df(spark, rows, "id long, digest long, data binary")


def test_ranks_order_all_suffixes_across_blocks_shards_and_waves(spark):
    texts = generate_repetitive_texts()
    ranked = compute_suffix_ranks(
        make_byte_strings_df(spark, texts), depth=28, shard_size=150
    ).collect()
    expected_keys = [
        (text_id, 0, start)
        for text_id, text in enumerate(texts)
        for start in range(len(text) - 27)
    ]
    assert sort_rows(row[:3] for row in ranked) == sort_rows(expected_keys)
    sorted_suffixes = sorted(
        (texts[row.id][row.start : row.start + 28], row.rank) for row in ranked
    )
    assert all(
        prev[0] == curr[0] or prev[1] < curr[1]
        for prev, curr in pairwise(sorted_suffixes)
    )


def test_depth_of_200_bytes_requires_six_sorts(spark, monkeypatch):
    def spy_sample_sort(blocks, block_count, plan, shards, waves):
        shards_per_sort.append(shards)
        return sample_sort(blocks, block_count, plan, shards, waves)

    shards_per_sort = []
    monkeypatch.setattr(suffix_array, "sample_sort", spy_sample_sort)
    # Synthetic strings whose first differing byte falls on either side of the depth limit.
    texts = [
        "",
        "a" * 199,
        "ab" * 300,
        *("a" * size + end + "a" * 200 for size in (198, 199, 230) for end in "\x00b"),
    ]
    ranked = compute_suffix_ranks(
        make_byte_strings_df(spark, texts), depth=200, shard_size=700
    ).collect()
    assert len(shards_per_sort) == 6
    assert len(ranked) == sum(max(len(text) - 199, 0) for text in texts)
    sorted_suffixes = sorted(
        (texts[row.id][row.start : row.start + 200], row.rank) for row in ranked
    )
    assert all(
        prev[0] == curr[0] or prev[1] < curr[1]
        for prev, curr in pairwise(sorted_suffixes)
    )


def test_suffix_array_finds_repeats_across_shards(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 32)
    texts = generate_repetitive_texts()
    actual = (
        repeated_spans(make_byte_strings_df(spark, texts), length=9, shard_size=20)
        .drop("digest")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (n, *span)
        for n, _, spans, _ in expected_dedup_rows(enumerate(texts), 9)
        for span in spans
    )


def test_repeated_byte_strings_match_brute_force_on_corpus(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in expected_dedup_rows(rows, 200)
    ]
    assert sort_rows(repeated_byte_strings(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_edge_case_rows_and_minimum_length_boundary(spark):
    short, exact, longer = (
        "".join(random.Random(size).choices("xyz", k=size)) for size in (199, 200, 300)
    )
    rows = [
        (1, f"1{short}2{exact}3"),
        (2, f"4{short}5{exact}"),
        (3, longer[:150]),
        (4, longer[150:]),
        (5, longer),
    ]
    rows += [
        (6, "q" * 200),
        (7, "r" * 201),
        (8, generate_text(901, 30_000)[5000:9000] + "é"),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 200, 4000)


def test_prefiltering_and_chunking_preserve_all_repeats(spark, monkeypatch):
    small_chunk_limits = {
        "_ANCHORS_PER_PIECE": 4,
        "_LONG_PIECE": 30,
        "_LONGEST_PIECE": 300,
    }
    for name, value in (
        small_chunk_limits | {"_SENT_BYTES": 700, "_HASHED_BYTES": 200}
    ).items():
        monkeypatch.setattr(suffix_dedup, name, value)
    assert_matches_brute_force(
        spark, list(enumerate(generate_repetitive_texts())), 16, 500
    )


def test_passage_shared_by_different_chunks_is_sorted_once(spark, monkeypatch):
    def spy_repeated_spans(strings_df, *args):
        sort_inputs.extend(bytes(row.data) for row in strings_df.collect())
        return repeated_spans(strings_df, *args)

    # Synthetic near-duplicates: each omits a different word from the same passage.
    words = generate_text(3, 120).split()
    sort_inputs = []
    variants = [(i, " ".join(words[:i] + words[i + 1 :])) for i in range(0, 120, 3)]
    edge_cases = [
        (None, variants[0][1]),
        (3, variants[5][1][:-9]),
        variants[7],
        (500, None),
        (None, None),
        (501, ""),
    ]
    monkeypatch.setattr(suffix_dedup, "repeated_spans", spy_repeated_spans)
    monkeypatch.setattr(suffix_dedup, "_ANCHORS_PER_PIECE", 1 << 40)
    assert_matches_brute_force(spark, variants + edge_cases, 24, 4000)

    passage = " ".join(words).encode()
    suffixes = [
        data[start : start + 24]
        for data in sort_inputs
        for start in range(len(data) - 23)
    ]
    assert set(suffixes) >= {
        passage[start : start + 24] for start in range(len(passage) - 23)
    }
    assert len(suffixes) < 4 * len(passage)


def test_handles_input_without_repeats(spark):
    assert_matches_brute_force(spark, [], 200, 1000)
    assert_matches_brute_force(spark, [(1, generate_text(1, 100))], 200, 1000)
