"""Partitioning helpers that parallelize small inputs and mitigate data skew in joins and shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lurescan.functions.text import quoted
from lurescan.session import (
    estimate_size_bytes,
    get_shuffle_parallelism,
    get_task_slots,
)

# Spark's minimum file split size per scan task, regardless of the processing cost per row.
_SCAN_TASK_BYTES = 4 << 20
_REPARTITION_TASK_BYTES = 32 << 10
_SMALL_TABLE_PARTITIONS = 8

# Below this size, skew cannot stall a join. The threshold is low because duplicate keys compress very well.
SKEW_MATTERS_FROM_BYTES = 8 << 20
_HOT_KEY_SAMPLE_FRACTION = 0.01
_HOT_KEY_ROWS = 10_000
_MAX_HOT_KEYS = 500

LARGE_TABLE_BYTES = 64 << 20
_MAX_BROADCAST_KEY_BYTES = 2 << 20


def choose_partition_count(row_count: int, min_rows: int, max_rows: int) -> int:
    """Choose a partition count for iterative workloads, ignoring cluster size so that models stay reproducible."""
    return max(
        2,
        min(row_count // min_rows, _SMALL_TABLE_PARTITIONS),
        math.ceil(row_count / max_rows),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small for its scan to use all cores, ahead of expensive per-row work.

    Larger inputs are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    size_bytes = estimate_size_bytes(df)
    slots = get_task_slots(df.sparkSession)
    num_partitions = min(slots, size_bytes // _REPARTITION_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < slots * _SCAN_TASK_BYTES
        else df
    )


def sort_hash(keys: Sequence[str]) -> Column:
    """Return a hash to use as the leading sort key when sorting only to group equal keys.

    Spark sorts on an eight-byte prefix of the first key and compares full rows on ties. Nearly all URLs share that
    prefix, whereas hashes rarely do.
    """
    return xxhash64(*map(quoted, keys))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Collect and broadcast a narrow DataFrame if it has at most ``max_rows`` rows; otherwise return it unchanged."""
    head = df.limit(max_rows + 1).toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(head, df.schema))
        if len(head) <= max_rows
        else df
    )


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large lookup table to the keys of a small ``df``, so a micro-batch need not shuffle the whole table.

    Applies only when the keys are well below Spark's auto-broadcast threshold.
    """
    if (
        estimate_size_bytes(lookup_df) < LARGE_TABLE_BYTES
        or estimate_size_bytes(df.select(key)) > _MAX_BROADCAST_KEY_BYTES
    ):
        return lookup_df
    return lookup_df.join(df.select(key).distinct(), key, "left_semi")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with one row per join key.

    Hot keys are salted across tasks, and only their lookup rows are replicated. Hot keys are detected by sampling,
    which affects partitioning but never the result. ``how`` must be an inner, left, semi or anti join.
    """
    key_hash = sort_hash(keys)
    hot_hashes = (
        _find_hot_key_hashes(df.select(key_hash))
        if estimate_size_bytes(df) >= SKEW_MATTERS_FROM_BYTES
        else []
    )
    if not hot_hashes:
        return df.join(lookup_df, list(keys), how)
    num_salts = when(
        key_hash.isin(hot_hashes), get_shuffle_parallelism(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_lane", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def collapse_hot_key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate duplicate rows of hot keys into a ``count`` column to avoid skew in a later shuffle by ``keys``.

    Identical rows of a hot key collapse into one. All other rows get a count of 1 and are not shuffled here.
    """
    key_hash = sort_hash(keys)
    unit_count_df = df.withColumn("count", lit(1).cast("long"))
    hot_hashes = (
        _find_hot_key_hashes(df.select(key_hash))
        if estimate_size_bytes(df) >= SKEW_MATTERS_FROM_BYTES
        else []
    )
    if not hot_hashes:
        return unit_count_df
    hot_counts_df = (
        df.filter(key_hash.isin(hot_hashes)).groupBy(*map(quoted, df.columns)).count()
    )
    return unit_count_df.filter(~key_hash.isin(hot_hashes)).union(hot_counts_df)


def _find_hot_key_hashes(hashes_df: DataFrame) -> list[int]:
    counts_df = (
        hashes_df.toDF("hash")
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys_df = counts_df.filter(
        col("count") >= _HOT_KEY_ROWS * _HOT_KEY_SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [row.hash for row in hot_keys_df.take(_MAX_HOT_KEYS)]
