"""Test SimHash fingerprints, the vantage-point tree join and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from lurescan.llm.components import connected_components
from lurescan.llm.queries import simhash_groups
from lurescan.llm.simhash import drop_near_duplicates, group_near_duplicates
from lurescan.llm.vantage_trees import Tree, bit_fields_for_radius, find_hamming_edges
from lurescan.sources.tables import create_literal_df
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
    rank_of,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def group_by_hamming_distance(values, radius=4):
    values = np.array(sorted(set(values)), np.uint64)
    pairs = values[np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)]
    return groups(values.tolist(), pairs.tolist())


def expected_components(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = group_by_hamming_distance(fp for _, fp in fingerprints)
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in components[fp]
                ),
                key=rank_of,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_simhash_groups_match_brute_force_on_corpus(spark, medium_dir, corpus_duck):
    expected = expected_components(
        corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert sort_rows(simhash_groups(spark, medium_dir).collect()) == sort_rows(
        (a, f"{b:016x}", c) for a, b, c in expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(5, 3000)
    rows = [
        *make_edge_case_rows(),
        (7, long_text + " more"),
        (5, long_text),
        (6, long_text.replace("a", "A")),
    ]
    docs = make_documents_df(spark, rows)
    expected = expected_components(rows)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in group_near_duplicates(docs).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    deduplicated = deduplicated.collect()
    assert set(deduplicated) <= set(docs.collect())
    expected_ids = [-3, 5, 9001, 9004, 9005, 9006, 9007, 9008, 9008, 2**62, None]
    assert sorted((row.doc_id for row in deduplicated), key=rank_of) == expected_ids


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("shard_size", [150, 100_000])
def test_edges_preserve_components_across_shards_and_in_dense_clusters(
    spark, shard_size
):
    rng = random.Random(3)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(900)]
    values += [flip_random_bits(value, 4 + i % 2) for i, value in enumerate(values)]
    values = sorted(
        {*values, *(flip_random_bits(values[0], rng.randint(1, 3)) for _ in range(900))}
    )
    signed_rows = [
        (value,) for value in np.array(values, np.uint64).view(np.int64).tolist()
    ]
    edges = find_hamming_edges(
        create_literal_df(spark, signed_rows, "fingerprint long"), 4, shard_size
    ).collect()
    assert groups(
        values, [(src % 2**64, dst % 2**64) for src, dst in edges]
    ) == group_by_hamming_distance(values)
    assert len(edges) < 10 * len(values)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64)
    trees = [Tree.grow(points, fields, 32) for fields in bit_fields_for_radius(4)]
    comparisons = sum(
        len(leaf.points) * len(queries)
        for tree in trees
        for leaf, queries in tree.visit(points[:200])
    )
    assert comparisons < 0.05 * 200 * len(points)


@pytest.mark.parametrize("reach", range(9))
def test_bit_fields_cover_every_pair_within_radius(reach):
    primary = [fields[0] for fields in bit_fields_for_radius(reach)]
    assert (
        sum(int(field.mask) for field in primary) == 2**64 - 1
        and sum(field.reach + 1 for field in primary) == reach + 1
    )


def test_connected_components_with_long_chain_hub_and_duplicate_edges(spark):
    chain = random.Random(4).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (500, 100),
        (700, 700),
    ]
    actual = connected_components(
        create_literal_df(spark, edges, "one long, other long")
    ).collect()
    expected = groups({node for edge in edges for node in edge}, edges)
    assert sort_rows(actual) == sort_rows(
        (node, min(group)) for node, group in expected.items() if node != min(group)
    )
