"""Tests for containment search against a brute-force comparison of every benchmark item with every document."""

import random
from fractions import Fraction

from lurescan.llm import decontamination, queries_sql, storing
from lurescan.llm.decontamination import drop_contaminated, find_contamination
from lurescan.llm.queries import benchmark_contamination
from lurescan.sources.tables import create_literal_df
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql


def extract_shingles(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_matches(rows, items):
    shingled_items = [(item_id, extract_shingles(text)) for item_id, text in set(items)]
    for doc_id, text in set(rows):
        doc_shingles = extract_shingles(text)
        for item_id, item_shingles in shingled_items:
            if item_shingles and Fraction(
                len(doc_shingles & item_shingles), len(item_shingles)
            ) >= Fraction(4, 5):
                yield doc_id, item_id, len(item_shingles), len(
                    doc_shingles & item_shingles
                )


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def assert_matches_brute_force(spark, rows, items):
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    actual = actual.select(
        "doc_id", "item_id", "item_shingles", "shared_shingles"
    ).collect()
    assert actual and sort_rows(actual) == sort_rows(expected_matches(rows, items))


def test_matches_reference_sql_on_corpus(spark, medium_dir, corpus_duck):
    assert_matches_sql(
        benchmark_contamination(spark, medium_dir),
        corpus_duck,
        queries_sql.BENCHMARK_CONTAMINATION,
    )


def test_threshold_boundary_across_item_sizes_without_broadcast(
    spark, monkeypatch, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(storing, "MOST_BROADCAST_ROWS", -1)
    rng = random.Random(1)
    items = [(size, generate_text(size, size)) for size in range(5, 140, 3)]
    rows = []
    for size, text in items:
        for offset in (-1, 0, 1):
            words = text.split()[max((size - 4) // 5 + offset, 0) :]
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            generate_text(rng.random(), 200),
                            *words,
                            generate_text(rng.random(), 9),
                        ]
                    ),
                )
            )
    assert_matches_brute_force(spark, rows, items)


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "ONE"),
        (4, "again"),
        (None, generate_text(900, 20)),
        (5, "again " * 9),
    ]
    items += [
        (6, generate_text(902, 30)),
        (6, generate_text(902, 30)),
        (7, generate_text(902, 30)),
        (7, generate_text(905, 30)),
    ]
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(901, 30_000) + " " + generate_text(905, 30)),
    ]
    assert_matches_brute_force(spark, rows, items)
    docs_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.dtypes == docs_df.dtypes
    assert sort_rows(clean_df.collect()) == sort_rows(
        row for row in docs_df.collect() if not list(expected_matches([row[:2]], items))
    )


def test_detects_document_containing_entire_benchmark(spark):
    items = [(item_id, generate_text(item_id, 30)) for item_id in range(5000)]
    assert_matches_brute_force(
        spark,
        [(1, "\n".join(text for _, text in items)), (2, generate_text(-0.5, 500))],
        items,
    )


def test_shared_instruction_prefix_adds_no_spurious_candidates(spark, monkeypatch):
    original_compare = decontamination._compare
    candidate_counts = []

    def compare_spy(texts, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(texts, candidates_df, *args)

    monkeypatch.setattr(decontamination, "_compare", compare_spy)
    instruction = generate_text(1000, 40)
    items = [
        (item_id, f"{instruction} {generate_text(item_id, 25)}")
        for item_id in range(200)
    ]
    rows = [
        (doc_id, f"{instruction} {generate_text(doc_id, 80)}")
        for doc_id in range(300, 400)
    ]
    assert_matches_brute_force(
        spark, [*rows, (1, items[7][1])], [*items, (200, instruction)]
    )
    assert candidate_counts == [len(rows) + 2]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, generate_text(1, 9))]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, generate_text(1, 9))]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
