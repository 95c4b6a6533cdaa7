"""Tests for the distributed Katz backoff model against an in-memory textbook implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import lit, pmod

from lurescan.llm.katz import KatzModel, good_turing_discounts, train_and_score
from lurescan.llm.queries import language_model_scores
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    split_words,
)

START, END = " start", " end"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.discounts = []
        for size in range(order):
            count_of_counts = Counter(
                n
                for context, word_counts in self.after.items()
                if len(context) == size
                for n in word_counts.values()
            )
            self.discounts.append(
                good_turing_discounts([count_of_counts[count] for count in range(1, 7)])
            )
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def events(self, text):
        tokens = [START] * (self.order - 1) + split_words(ascii_lower(text)) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def _seen(self, context):
        counts = self.after[context]
        discounted_counts = {
            word: self.discounts[len(context)][min(count, 6)] * count
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        return {
            word: discounted_count / total
            for word, discounted_count in discounted_counts.items()
        }

    def _weight(self, context):
        lower_order_mass = (
            math.fsum(
                self.probability(context[1:], word) for word in self.seen(context)
            )
            if context
            else 0
        )
        return (1 - math.fsum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        ngrams = self.events(text)
        unigram_counts = self.after[()]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        base_score = sum(
            math.log10((unigram_counts[word] + 1) / smoothed_total)
            for _, word in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            base_score,
            score,
        )


def generate_zipf_texts(count):
    rng = random.Random(1)
    words = [f"W{rank}" for rank in range(1, 700)]
    return [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 700)], k=n % 30))
        for n in range(count)
    ]


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:-2] == expected_row[:-2] and actual_row[
            -2:
        ] == pytest.approx(expected_row[-2:], rel=1e-9, abs=1e-9)


def test_discounts_match_hand_computed_values_and_reserve_singleton_mass():
    discounts = good_turing_discounts([100, 30, 10])
    assert discounts == pytest.approx((0, 3 / 7, 2 / 7, 1))
    assert (1 - discounts[1]) * 100 + (1 - discounts[2]) * 2 * 30 == pytest.approx(100)
    assert (
        good_turing_discounts([0, 4, 4])
        == good_turing_discounts([5, 0, 0])
        == (0, 1, 1, 1)
    )


def test_reference_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    model = ReferenceKatzModel(generate_zipf_texts(200) + ["x y z"] * 9, 3)
    for context in [
        (START, START),
        ("w1", "w2"),
        ("x", "y"),
        ("unseen", "w1"),
        ("unseen", "unseen"),
    ]:
        assert math.fsum(
            model.probability(context, word) for word in [*model.after[()], "unseen"]
        ) == pytest.approx(1)


def test_scores_match_reference_on_corpus(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    model = ReferenceKatzModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 2
    )
    scores = {doc_id: model.scores(text) for doc_id, text in rows}
    actual = language_model_scores(spark, small_dir).collect()
    assert_close(
        actual,
        [
            (n, held_out[n], *row[:2], model.after[()].total(), *row[2:])
            for n, row in scores.items()
        ],
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_chunked_trigram_model_matches_reference_on_edge_cases_and_after_reload(
    spark, tmp_path
):
    rows = [
        *enumerate(generate_zipf_texts(300) + ["x y z"] * 12),
        *make_edge_case_rows(),
    ]
    train_mask = [doc_id is not None and doc_id % 4 != 2 for doc_id, _ in rows]
    reference = ReferenceKatzModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], 3
    )
    model, scores_df = train_and_score(
        make_documents_df(spark, rows), pmod("doc_id", lit(4)) != 2, 3, chunk_bytes=9000
    )
    assert_close(
        scores_df.collect(),
        [
            (n, is_train, *reference.scores(text))
            for (n, text), is_train in zip(rows, train_mask)
        ],
    )

    model.save(str(tmp_path / "model"))
    new_rows = list(
        enumerate([*generate_zipf_texts(340)[300:], "x y w1 never z", None])
    )
    scores_df = KatzModel.load(spark, str(tmp_path / "model")).score(
        make_documents_df(spark, new_rows)
    )
    assert_close(
        scores_df.collect(),
        [(n, False, *reference.scores(text)) for n, text in new_rows],
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert train_and_score(make_documents_df(spark, []), lit(True))[1].count() == 0
    assert sort_rows(
        train_and_score(make_documents_df(spark, [(1, "a")]), lit(False))[1].collect()
    ) == [(1, False, 2, 0, 0.0, 0.0)]
