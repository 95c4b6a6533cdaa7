"""Test hyperparameter searches that train all random forest or boosted tree candidates in shared passes."""

import gc
import weakref
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from lurescan.sources.scratch import carried, materialize
from tests.test_classifiers import make_labelled_df
from tests.test_lost_executors import unpersist_all_rdds


@pytest.fixture(scope="module")
def folded(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(0, (9, 5, 3, 1), (6_000, 4))
    df = make_labelled_df(
        spark,
        points,
        points[:, 0] + 2 * points[:, 1] + rng.normal(0, 3, len(points)) > 8,
    )
    return materialize(df.selectExpr("*", "INT(row_id % 2) AS fold"))


def test_iterative_state_survives_cache_loss_and_cleans_up_checkpoints(spark):
    checkpoint_uris = set()
    with carried(
        spark, spark.sparkContext.parallelize([0, 10], 2), steps_per_checkpoint=2
    ) as step:
        for iteration in range(1, 8):
            state = step(lambda value: value + 1)
            assert state.collect() == [iteration, 10 + iteration]
            checkpoint_uris.add(state.getCheckpointFile())
            unpersist_all_rdds(spark)
        checkpoint_dirs = [Path(urlparse(uri).path) for uri in checkpoint_uris - {None}]
        assert sorted(path.exists() for path in checkpoint_dirs) == [False, False, True]
    assert not any(path.exists() for path in checkpoint_dirs)
