"""Tests for deterministic stratified splits with exact sizes."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc

from lurescan.operators.splits import (
    compute_holdout_sizes,
    with_balanced_weights,
    with_folds,
    with_split,
)
from lurescan.plans import preparation
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(1_003).select(
        col("id").alias("row_id"), (col("id") >= 401).cast("int").alias("label")
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((5, 5), (1, 1)),
        ((2, 2), (1, 0)),
        ((1, 3), (0, 1)),
        ((0, 6), (0, 2)),
        ((0, 0), (0, 0)),
    ],
)
def test_holdout_sizes_use_largest_remainder_method(sizes, expected):
    assert (
        tuple(compute_holdout_sizes(dict(enumerate(sizes)), Fraction(1, 5)).values())
        == expected
    )


def test_splits_have_exact_sizes_regardless_of_partitioning(rows):
    split_rows = collect_sorted_rows(with_split(rows, ["test", "validation"]))
    assert Counter(row[1:] for row in split_rows) == {
        (0, "test"): 80,
        (1, "test"): 121,
        (0, "validation"): 64,
        (1, "validation"): 97,
        (0, "train"): 257,
        (1, "train"): 384,
    }
    assert (
        collect_sorted_rows(
            with_split(
                rows.orderBy(desc("row_id")).repartition(5), ["test", "validation"]
            )
        )
        == split_rows
    )
    assert (
        collect_sorted_rows(with_split(rows, ["test", "validation"], seed=1))
        != split_rows
    )


def test_split_and_fold_assignment_avoids_shuffle(rows):
    assert "Exchange" not in get_physical_plan(with_folds(with_split(rows)))


def test_folds_differ_by_at_most_one_row_per_class(rows):
    sizes = Counter(row[1:] for row in collect_sorted_rows(with_folds(rows)))
    assert [sizes[label, fold] for label in (0, 1) for fold in range(3)] == [
        134,
        134,
        133,
        201,
        201,
        200,
    ]


def test_split_plans_cover_valid_rows_and_share_test_set(spark, odd_dir):
    two_way_df = preparation.stratified_split(spark, odd_dir)
    three_way_df = preparation.train_validation_test_split(spark, odd_dir)
    assert collect_sorted_rows(
        two_way_df.filter("split = 'test'")
    ) == collect_sorted_rows(three_way_df.filter("split = 'test'"))
    valid_rows = collect_sorted_rows(
        preparation.balanced_class_weights(spark, odd_dir).drop("weight")
    )
    for result_df in (
        two_way_df,
        three_way_df,
        preparation.stratified_folds(spark, odd_dir),
    ):
        assert collect_sorted_rows(result_df.select("row_id", "label")) == valid_rows


def test_single_class_has_weight_one(rows):
    assert collect_sorted_rows(
        with_balanced_weights(rows.filter("label = 1")).select("weight").distinct()
    ) == [(1.0,)]
