"""Tests for distributed ranking, running totals and skewed joins."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
)

from lurescan.operators import arrays, partitioning
from lurescan.operators.ranking import RangedOrder, top_n_per_group
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with most rows in one group and values clustered around zero."""
    return spark.range(2_000).select(
        "id",
        least(col("id") % 7, lit(2)).alias("part"),
        F.pow((col("id") - 1_000) / 100, 9).alias("value"),
        (col("id") % 3 + 1).alias("weight"),
    )


def test_running_totals_match_window_functions(rows):
    window = Window.partitionBy("part")
    expected_df = rows.select(
        "id",
        F.sum("weight").over(window.orderBy("value")),
        F.sum("weight").over(window),
        lead("weight").over(window.orderBy("value")),
    )
    actual_df = RangedOrder.by_value(rows, col("value")).running_totals(
        ["part"], ["weight"]
    )
    assert collect_sorted_rows(
        actual_df.select("id", "weight_so_far", "weight_total", "next.weight")
    ) == collect_sorted_rows(expected_df)


def test_running_totals_stop_at_per_group_limit(rows):
    limit = col("part") * 100
    preceding_total = F.sum("weight").over(
        Window.partitionBy("part").orderBy("value")
    ) - col("weight")
    expected_df = rows.withColumn("before", preceding_total).filter(
        col("before") < limit
    )
    actual_df = RangedOrder.by_value(rows, col("value")).up_to(
        ["part"], "weight", limit
    )
    assert collect_sorted_rows(actual_df.select("id")) == collect_sorted_rows(
        expected_df.select("id")
    )


def test_ranking_empty_input_returns_no_rows(rows):
    assert RangedOrder.by_value(rows.limit(0), col("value")).ranks().count() == 0


def test_shuffled_ranks_are_independent_of_partitioning(rows, settings):
    ranks = collect_sorted_rows(
        RangedOrder.shuffled(rows, ["id"], seed=1).ranks().select("id", "rank")
    )
    settings("spark.sql.shuffle.partitions", 50)
    assert (
        collect_sorted_rows(
            RangedOrder.shuffled(rows.repartition(3), ["id"], seed=1)
            .ranks()
            .select("id", "rank")
        )
        == ranks
    )
    assert sorted(rank for _, rank in ranks) == list(range(1, 2_001))
    assert abs(np.corrcoef(np.transpose(ranks))[0, 1]) < 0.1


def test_selected_ranks_match_full_ranking(rows):
    order = RangedOrder.shuffled(rows, ["id"], seed=1)
    selected_ranks = [0, 1, 286, 287, 1_428]
    assert collect_sorted_rows(
        order.ranks(["part"], selected_ranks)
    ) == collect_sorted_rows(
        order.ranks(["part"]).filter(col("rank").isin(selected_ranks))
    )


@pytest.mark.parametrize(("most_rows", "is_broadcast"), [(2_000, True), (1_999, False)])
def test_broadcasts_only_within_row_limit(
    spark, rows, settings, most_rows, is_broadcast
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(5_000).join(
        partitioning.broadcast_if_small(rows, most_rows), "id"
    )
    assert (
        "BroadcastHashJoin" in get_physical_plan(joined_df)
    ) == is_broadcast and joined_df.count() == 2_000


def test_top_n_applies_partial_limit_before_shuffle(rows):
    assert "row_number(), 5, Partial" in get_physical_plan(
        top_n_per_group(rows, ["part"], ["value"], 5)
    )


def test_salted_top_n_ranks_correctly_for_large_n(rows):
    largest_group_df = (
        top_n_per_group(rows, ["part"], ["id"], 1_200)
        .filter("part = 2")
        .select("id", "place")
    )
    ids = [row_id for row_id in range(2_000) if row_id % 7 >= 2]
    assert collect_sorted_rows(largest_group_df) == list(zip(ids, range(1, 1_201)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_spreads_hot_keys_across_partitions(
    spark, settings, monkeypatch, how
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(partitioning, "SKEW_MATTERS_FROM_BYTES", 0)
    join_key = when(col("id") % 3 < 2, col("id") % 3).otherwise(col("id"))
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        join_key.alias("key"), "id"
    )
    lookup_df = spark.range(0, 60_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )

    joined_df = partitioning.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    hot_keys_df = joined_df.withColumn("task", spark_partition_id()).filter("key < 2")
    assert (
        min(
            num_partitions
            for _, num_partitions in hot_keys_df.groupBy("key")
            .agg(count_distinct("task"))
            .collect()
        )
        > 2
    )


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    def count_and_sum_ids(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return np.array([len(ids), sum(ids)])

    monkeypatch.setattr(arrays, "FAN_IN", 3)
    assert arrays.sum_over_partitions(
        spark.range(0, 7, numPartitions=11), 11, count_and_sum_ids
    ).tolist() == [7, 21]
