"""Test word-window deduplication against a brute-force comparison of the windows."""

import pytest

from lurescan.llm import queries_sql, substring_dedup
from lurescan.llm.queries import repeated_word_windows
from lurescan.llm.substring_dedup import find_repeated_windows, remove_repeated_windows
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
    rank_of,
    split_words,
)
from tests.support import assert_matches_sql


def expected_dedup_rows(rows, window_size):
    def get_windows(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank_of(row[0])):
        for window in get_windows(text):
            min_rank.setdefault(window, rank_of(doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate(get_windows(text))
            if min_rank[window] < rank_of(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, sorted(removed), [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]


def assert_matches_brute_force(spark, rows, window_size, shard_bytes):
    results = find_repeated_windows(
        make_documents_df(spark, rows), window_size, shard_bytes
    ).collect()
    assert all(
        left.end < right.start
        for row in results
        for left, right in zip(row.spans, row.spans[1:])
    )
    removed = ([pos for span in row.spans for pos in range(*span)] for row in results)
    actual = [
        (row.doc_id, positions, split_words(row.kept_text))
        for row, positions in zip(results, removed)
    ]
    assert sort_rows(actual) == sort_rows(expected_dedup_rows(rows, window_size))


def test_repeated_word_windows_match_sql_on_corpus(spark, medium_dir, corpus_duck):
    assert_matches_sql(
        repeated_word_windows(spark, medium_dir),
        corpus_duck,
        queries_sql.REPEATED_WORD_WINDOWS,
    )


def test_edge_case_rows_and_window_size_boundary(spark):
    short = generate_text(1, 49)
    exact = generate_text(2, 50)
    rows = [
        (1, f"{short} x {exact}"),
        (2, f"{short} y {exact} z\t{exact}"),
        (9100, "again " * 120),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 50, 20_000)


@pytest.mark.parametrize("batch_bytes", [100, 1 << 20])
def test_finds_overlapping_repeats_regardless_of_batch_size(
    spark, monkeypatch, batch_bytes
):
    monkeypatch.setattr(substring_dedup, "_BATCH_BYTES", batch_bytes)
    assert_matches_brute_force(
        spark,
        [(n * 37 % 101, generate_text(n, n % 40, vocabulary=4)) for n in range(120)],
        5,
        500,
    )


def test_removal_preserves_whitespace_and_schema(spark):
    docs = make_documents_df(
        spark,
        [(1, "a b c"), (2, " x\n\ny a  b\tc z\n"), (3, "a b c"), (4, None), (5, "")],
    )
    cleaned_df = remove_repeated_windows(docs, 3)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [
        (1, "a b c", 5),
        (2, " x\n\ny z\n", 8),
        (3, "", 0),
        (4, None, None),
        (5, "", 0),
    ]
    assert (
        sort_rows(cleaned_df.select("doc_id", "text", "n_chars").collect()) == expected
    )
    assert {
        row.doc_id
        for row in remove_repeated_windows(docs, 3, drop_emptied=True).collect()
    } == {1, 2, 4, 5}


def test_handles_empty_input(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).count() == 0
