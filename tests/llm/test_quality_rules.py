"""Tests for base quality metrics and boilerplate removal by cross-document line frequency."""

from collections import Counter

from lurescan.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    evaluate_documents,
)
from lurescan.llm.queries import quality_verdicts
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_corpus_metrics_match_reference_and_valid_documents_are_retained(
    spark, medium_dir, corpus_duck
):
    actual = quality_verdicts(spark, medium_dir).collect()
    documents = corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall()
    assert sort_rows(row[: len(BASE_COLUMNS)] for row in actual) == sort_rows(
        expected_base_metrics(*row) for row in documents
    )
    assert not any(row.kept for row in actual if row.base_failed)
    retained_flags = [row.kept for row in actual if not row.base_failed]
    assert sum(retained_flags) >= 0.98 * len(retained_flags)
    assert any(row.n_removed_lines for row in actual)


def test_edge_case_metrics_match_reference_and_retained_rows_are_unchanged(spark):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    assert sort_rows(
        evaluate_documents(docs_df).select(*BASE_COLUMNS).collect()
    ) == sort_rows(expected_base_metrics(*row) for row in rows)
    filtered_df = apply_quality_rules(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(filtered_df.collect()) == sort_rows(
        row for row in docs_df.collect() if not expected_base_metrics(*row[:2])[-1]
    )


def test_removes_lines_by_distinct_document_frequency_per_host(spark):
    footer = generate_text(1, 60)
    menu = "Page {} of  the MENU"
    rows = [
        (n, f"{menu.format(n)}\n{generate_text(n + 10, 60)}\n\n{footer}", "shop")
        for n in range(6)
    ]
    rows += [
        (
            6,
            f"{footer.upper().replace('SS', 'ß').replace('É', 'é')} \n{generate_text(7, 10)}",
            "shop",
        )
    ]
    rows += [
        (10 + n, f"{generate_text(n + 20, 60)}\n{footer}\n", "blog") for n in range(5)
    ]
    rows += [(20 + n, generate_text(2, 60), "shop") for n in range(30)]
    docs_df = make_documents_df(spark, rows)
    verdicts = {row.doc_id: row for row in evaluate_documents(docs_df).collect()}
    assert (
        verdicts[0].removed_lines,
        verdicts[0].n_removed_words,
        verdicts[0].kept,
    ) == ([0, 3], 65, True)
    assert (verdicts[6].base_failed, verdicts[6].depleted, verdicts[6].kept) == (
        False,
        True,
        False,
    )

    actual = {
        row.doc_id: (row.text, row.n_chars)
        for row in apply_quality_rules(docs_df).collect()
    }
    expected_texts = {n: generate_text(n + 10, 60) + "\n" for n in range(6)} | {
        row[0]: row[1] for row in rows[7:]
    }
    assert actual == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert (
        evaluate_documents(docs_df, QualityRules(max_line_share=0.9))
        .filter("n_removed_words > 0")
        .count()
        == 0
    )


def test_removes_boilerplate_but_keeps_coincidental_repeats_on_large_host(spark):
    footer = generate_text(1, 12)
    notice = generate_text(2, 2)
    rare_line = generate_text(3, 12)
    doc_count_by_line = {
        footer: 200,
        notice: 6,
        rare_line: 5,
        "Advertisement": 101,
        "Yes.": 100,
    }
    trailing_lines = [
        line for line, count in doc_count_by_line.items() for _ in range(count)
    ]
    rows = [
        (n, f"{generate_text(n + 10, 60)}\n{line}", "large")
        for n, line in enumerate(trailing_lines)
    ]
    rows += [(n, generate_text(n + 10, 4), "large") for n in range(len(rows), 50_000)]
    rows += [
        (n, f"{generate_text(n + 10, 60)}\nHome", "small")
        for n in range(50_000, 50_006)
    ]
    retained_rows = apply_quality_rules(make_documents_df(spark, rows)).collect()
    assert Counter(row.text.partition("\n")[2] for row in retained_rows) == {
        "": 200 + 6 + 101 + 6,
        rare_line: 5,
        "Yes.": 100,
    }


def test_handles_empty_input(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).count() == 0
