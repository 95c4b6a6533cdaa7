"""Tests for the quality classifier's feature extraction, FTRL updates and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lurescan.llm.quality_classifier import FtrlConfig, HashedNgrams, QualityClassifier
from lurescan.llm.queries import quality_scores
from lurescan.sources.tables import create_literal_df
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
)


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


def test_ngram_features_are_l2_normalized_log_counts_per_document():
    offsets, features, values = HashedNgrams()(pa.array(["a b a", "", "b"]))
    assert np.diff(offsets).tolist() == [4 + 7, 7, 1 + 7]
    repeated_term_weight = 1 + math.log(2)
    assert sorted(values[:4]) == pytest.approx(
        np.array([1, 1, 1, repeated_term_weight])
        / math.sqrt(3 + repeated_term_weight**2)
    )
    assert values[4:11].tolist() == [3 / 5, 2 / 5, 0, 0, 0, 0, 1] and values[
        11:18
    ].tolist() == [0] * 6 + [1]
    assert features[18] in features[:4] and values[18] == 1


def test_ftrl_updates_match_hand_computed_values():
    ftrl, (z, n) = FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=1), np.zeros((2, 3))
    ftrl.update(z, n, np.array([0, 1]), np.array([1.0, 0.2]), label=1)
    assert ftrl.weights(z, n) == pytest.approx([0.075, 0, 0])
    ftrl.update(z, n, np.array([0]), np.array([1.0]), label=0)
    gradient = 1 / (1 + math.exp(-0.075))
    assert z[0] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) / 0.5 * 0.075
    )


def test_held_out_accuracy_beats_majority_class_baseline(
    spark, medium_dir, corpus_duck
):
    corpus_duck.register("scores", quality_scores(spark, medium_dir).toArrow())
    valid_count_sql = "SELECT count(*) FROM scores WHERE score BETWEEN 0 AND 1 AND predicted = (score >= 0.3)::INT"
    assert (
        corpus_duck.sql(valid_count_sql).fetchall()[0]
        == corpus_duck.sql("SELECT count(*) FROM documents").fetchall()[0]
    )
    held_out = corpus_duck.sql("FROM scores JOIN labels USING (doc_id) WHERE held_out")
    ((accuracy, majority_baseline),) = held_out.aggregate(
        "avg((predicted = quality)::INT), avg(quality)"
    ).fetchall()
    assert accuracy >= 0.9 and accuracy > majority_baseline


def test_model_is_invariant_to_partitioning_and_duplicates_and_scores_edge_cases(
    spark, tmp_path
):
    rows = [
        (n, generate_text(n, 40, 60).replace(" ", " " if n % 2 else "$$$ "))
        for n in range(200)
    ] + make_edge_case_rows()
    label_rows = [(n, n % 2) for n in range(160)] + [
        (9001, 0),
        (9008, 1),
        (9008, 0),
        (None, 1),
        (170, None),
        (171, 7),
    ]
    docs_df = make_documents_df(spark, rows)
    ftrl = FtrlConfig(epochs=2, max_examples=150, shard_examples=60)
    classifier = QualityClassifier.train(
        docs_df, labels(spark, label_rows), method=ftrl
    )
    retrained = QualityClassifier.train(
        docs_df.union(docs_df).repartition(5),
        labels(spark, label_rows * 2),
        method=ftrl,
    )
    assert np.array_equal(classifier.weights, retrained.weights)
    classifier.save(spark, str(tmp_path / "model"))
    scores = (
        QualityClassifier.load(spark, str(tmp_path / "model")).score(docs_df).collect()
    )
    assert sort_rows(row[:1] for row in scores) == sort_rows(row[:1] for row in rows)
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(
        round(row.score) == row.doc_id % 2
        for row in scores
        if row.doc_id in range(160, 200)
    )


def test_handles_empty_labels_and_empty_documents(spark):
    classifier = QualityClassifier.train(
        make_documents_df(spark, [(1, "a")]), labels(spark, [])
    )
    assert sort_rows(
        classifier.score(make_documents_df(spark, [(1, "a")])).collect()
    ) == [(1, 0.5)]
    assert classifier.score(make_documents_df(spark, [])).count() == 0
