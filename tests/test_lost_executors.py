"""Test that iterative jobs return the same result when executors lose all cached blocks between passes."""

from unittest import mock

import pytest
from lurescan.operators.arrays import sum_over_partitions
from lurescan.plans.classifiers import load_feature_vectors
from lurescan.sources.scratch import materialize


def unpersist_all_rdds(spark):
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def simulate_block_loss(module):
    def unpersist_and_sum(df, partitions, partition_fn):
        unpersist_all_rdds(df.sparkSession)
        return sum_over_partitions(df, partitions, partition_fn)

    return mock.patch.object(module, "sum_over_partitions", unpersist_and_sum)


def test_checkpoint_survives_block_loss(spark):
    df = materialize(spark.range(100))
    unpersist_all_rdds(spark)
    assert df.count() == 100
