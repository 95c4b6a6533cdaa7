"""Test fitting, tuning, saving and loading the classifiers."""

import numpy as np
import pytest
from lurescan.operators.splits import with_balanced_weights, with_folds
from lurescan.plans import classifiers
from lurescan.sources.scratch import materialize
from lurescan.sources.tables import create_literal_df
from tests.support import collect_sorted_rows

SMALL_ENSEMBLES = {
    "random_forest": {"trees": 80, "max_depth": 3},
    "boosted_trees": {"trees": 4, "row_share": 0.8},
}


def make_labelled_df(spark, features, labels):
    rows = zip(
        range(len(labels)),
        np.asarray(labels, int).tolist(),
        np.asarray(features, float).tolist(),
    )
    return create_literal_df(
        spark, rows, "row_id bigint, label int, features array<double>"
    )


def predict_scores(model, df):
    return np.array(collect_sorted_rows(model.predict(df).select("row_id", "score")))[
        :, 1
    ]


@pytest.fixture(scope="module")
def odd_rows(spark, odd_dir):
    """Return a small training set with duplicates, conflicting labels, an extreme outlier and collinear features."""
    return materialize(classifiers.load_feature_vectors(spark, odd_dir, "training"))


def test_feature_importances_sum_to_one(spark, odd_dir):
    importances = (
        classifiers.tree_feature_importances(spark, odd_dir)
        .toPandas()
        .groupby("model")
        .importance
    )
    assert dict(importances.count()) == {"decision_tree": 27, "random_forest": 27}
    assert (
        list(importances.sum()) == pytest.approx([1, 1])
        and importances.min().min() >= 0
    )


def test_random_search_lists_all_candidates_and_flags_first_with_best_f1(
    spark, medium_dir
):
    candidates = sorted(classifiers.random_search_cv(spark, medium_dir).collect())
    assert [row.candidate for row in candidates] == list(range(1, 37))
    assert all(
        len(row.fold_f1) == 3 and row.mean_f1 == pytest.approx(np.mean(row.fold_f1))
        for row in candidates
    )
    best = max(candidates, key=lambda row: row.mean_f1)
    assert [row for row in candidates if row.is_best] == [best] and best.mean_f1 >= 0.85
