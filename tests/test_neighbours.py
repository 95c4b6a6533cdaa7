"""Test the nearest-neighbour join and k-NN classifier against a brute-force search."""

import numpy as np
import pytest
from lurescan.plans import classifiers, preparation_sql
from tests.support import collect_sorted_rows


def brute_force_neighbours(query, points, ids, k, norm_order):
    distances = np.linalg.norm(points - query, norm_order, axis=1)
    nearest = np.lexsort((ids, distances.round(6)))[:k]
    return nearest, distances[nearest]


def generate_lattice_points(size, seed):
    """Generate lattice points with many distance ties: a third are identical and one is an extreme outlier."""
    points = np.random.default_rng(seed).integers(0, 6, (size, 4)) * np.array(
        [1, 0.1, 3, 0.5]
    )
    points[::3], points[1] = [2, 0.2, 6, 1], 1_000 + seed
    return points


@pytest.fixture(scope="module")
def scaled(duck):
    """Return the row IDs, labels and scaled vectors for the training and evaluation sets."""
    df = duck.sql(preparation_sql.SCALED_VECTORS).df().sort_values("row_id")
    splits = (df[df.dataset == dataset] for dataset in ("training", "evaluation"))
    return [
        (split.row_id.to_numpy(), split.label.to_numpy(), np.stack(split.scaled))
        for split in splits
    ]


def test_knn_predictions_match_brute_force(spark, data_dir, scaled):
    (ids, labels, points), (query_ids, _, queries) = scaled
    actual = collect_sorted_rows(classifiers.knn_classifier(spark, data_dir))
    assert [row[0] for row in actual] == list(query_ids)
    for (_, _, pred_label, score), query in zip(actual, queries):
        nearest, distances = brute_force_neighbours(query, points, ids, 5, 2)
        weights = distances == 0 if (distances == 0).any() else 1 / distances
        assert score == pytest.approx(
            weights[labels[nearest] == 0].sum() / weights.sum()
        )
        assert pred_label == (score < 0.5)


def test_approximate_neighbours_have_high_recall(spark, data_dir, scaled):
    (ids, labels, points), (_, _, queries) = scaled
    actual = np.array(
        collect_sorted_rows(classifiers.approx_nearest_neighbours(spark, data_dir))
    ).reshape(len(queries), 5, -1)
    hits = []
    for pairs, query in zip(actual, queries):
        _, ranks, neighbour_ids, neighbour_labels, distances = pairs.T
        indices = np.searchsorted(ids, neighbour_ids)
        assert (
            list(ranks) == [1, 2, 3, 4, 5]
            and len(set(indices)) == 5
            and list(distances) == sorted(distances)
        )
        assert list(neighbour_labels) == list(labels[indices])
        np.testing.assert_allclose(
            distances, np.linalg.norm(points[indices] - query, axis=1), atol=1e-6
        )
        hits += list(
            distances
            <= brute_force_neighbours(query, points, ids, 5, 2)[1].max() + 1e-6
        )
    assert np.mean(hits) >= 0.9
