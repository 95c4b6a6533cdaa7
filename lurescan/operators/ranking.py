"""Exact ranks and running totals over groups that are far too large for one task.

A window over a whole class, model or table would sort it in a single task. Instead, rows are first bucketed into
ranges of the sort key. Each range is summed, the sums of earlier ranges give its offset, and row-level windows are
partitioned by range.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    min_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from lurescan.operators.partitioning import broadcast_if_small
from lurescan.session import get_shuffle_parallelism
from lurescan.sources.scratch import materialize

_RANGE = "_range"
_NEXT_RANGE_START = "_next_range_start"
_RANGES_PER_TASK = 4
_MAX_RANGES = 20_000


class RangedOrder:
    """Ordered rows, partitioned into ranges of roughly equal size. Group columns must not be null."""

    def __init__(self, df: DataFrame, order_by: Sequence[Column | str]):
        self._rows = df
        self._order = list(order_by)

    @classmethod
    def by_value(
        cls, df: DataFrame, value: Column, tiebreakers: Sequence[Column | str] = ()
    ) -> "RangedOrder":
        """Order by ascending ``value`` and then by ``tiebreakers``, using quantiles as range boundaries.

        ``value`` must be a finite, non-null number. Equal values share a range, so values that may repeat without
        bound should be aggregated first to avoid skew.
        """
        # Adding zero normalizes -0.0 to 0.0: a sort treats them as equal, but Bucketizer's split search does not.
        df = materialize(df.withColumn("_position", value.cast("double") + 0.0))
        num_ranges = _num_ranges(df)
        boundaries = df.approxQuantile(
            "_position",
            [i / num_ranges for i in range(1, num_ranges)],
            0.25 / num_ranges,
        )
        splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol="_position", outputCol=_RANGE
        ).transform(df)
        return cls(
            bucketed_df.drop("_position").withColumn(_RANGE, col(_RANGE).cast("int")),
            [value, *tiebreakers],
        )

    @classmethod
    def shuffled(cls, df: DataFrame, keys: Sequence[str], seed: int) -> "RangedOrder":
        """Order by the ``seeded_hash`` of the keys, breaking ties by the keys themselves."""
        key_hash = seeded_hash(keys, seed)
        leading_bits = math.ceil(math.log2(_num_ranges(df)))
        return cls(
            df.withColumn(_RANGE, shiftright(key_hash, 64 - leading_bits)),
            [key_hash, *keys],
        )

    def running_totals(
        self, group_cols: Sequence[str], weight_cols: Sequence[str]
    ) -> DataFrame:
        """Add the inclusive running total ``<weight>_so_far`` and the group total ``<weight>_total``.

        The ``next`` struct holds the weights of the next row in the group; it is only computed if used.
        """
        range_window = Window.partitionBy(*group_cols, _RANGE).orderBy(*self._order)
        next_row = coalesce(
            lead(struct(*weight_cols)).over(range_window), _NEXT_RANGE_START
        )
        return self._totals_in(
            self._offsets(group_cols, weight_cols),
            group_cols,
            weight_cols,
            next_row.alias("next"),
        )

    def up_to(
        self, group_cols: Sequence[str], weight_col: str, limit: Column
    ) -> DataFrame:
        """Return each group's running totals until its weight reaches ``limit``. Later ranges are not shuffled."""
        offsets_df = _filter_ranges(
            self._offsets(group_cols, [weight_col]),
            col(f"_{weight_col}_before") < limit,
        )
        totals_df = self._totals_in(offsets_df, group_cols, [weight_col])
        return totals_df.filter(col(f"{weight_col}_so_far") - col(weight_col) < limit)

    def ranks(
        self, group_cols: Sequence[str] = (), only: Sequence[int] | None = None
    ) -> DataFrame:
        """Add ``rank``, the one-based row number within each group.

        If ``only`` is given, return just those ranks and shuffle just the ranges that contain them.
        """
        weighted_order = RangedOrder(self._rows.withColumn("one", lit(1)), self._order)
        offsets_df = weighted_order._offsets(group_cols, ["one"])
        if only is not None:
            predicates = (
                lit(rank).between(col("_one_before") + 1, col("_one_after"))
                for rank in only
            )
            offsets_df = _filter_ranges(offsets_df, reduce(or_, predicates, lit(False)))
        totals_df = weighted_order._totals_in(offsets_df, group_cols, ["one"])
        ranked_df = totals_df.withColumnRenamed("one_so_far", "rank").drop(
            "one", "one_total"
        )
        return (
            ranked_df
            if only is None
            else ranked_df.filter(col("rank").isin(list(only)))
        )

    def _offsets(
        self, group_cols: Sequence[str], weight_cols: Sequence[str]
    ) -> DataFrame:
        """Compute each group's running totals before and after each range. The windows see one row per range."""
        range_sums_df = self._rows.groupBy(*group_cols, _RANGE).agg(
            *(F.sum(name).alias(name) for name in weight_cols),
            min_by(struct(*weight_cols), struct(*self._order)).alias("_start"),
        )
        group_window = Window.partitionBy(*group_cols).orderBy(_RANGE)
        unbounded_frame = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = [lead("_start").over(group_window).alias(_NEXT_RANGE_START)]
        for name in weight_cols:
            end_offset = F.sum(name).over(group_window)
            columns += [
                (end_offset - col(name)).alias(f"_{name}_before"),
                end_offset.alias(f"_{name}_after"),
            ]
            columns.append(F.sum(name).over(unbounded_frame).alias(f"{name}_total"))
        return range_sums_df.select(*group_cols, _RANGE, *columns)

    def _totals_in(
        self,
        offsets_df: DataFrame,
        group_cols: Sequence[str],
        weight_cols: Sequence[str],
        *extra_cols: Column,
    ) -> DataFrame:
        """Compute running totals for the rows in the ranges listed in ``offsets_df``."""
        range_window = Window.partitionBy(*group_cols, _RANGE).orderBy(*self._order)
        frame = range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self._rows.join(offsets_df, [*group_cols, _RANGE]).select(
            *(name for name in self._rows.columns if name != _RANGE),
            *(
                (col(f"_{name}_before") + F.sum(name).over(frame)).alias(
                    f"{name}_so_far"
                )
                for name in weight_cols
            ),
            *(f"{name}_total" for name in weight_cols),
            *extra_cols,
        )


def seeded_hash(keys: Sequence[Column | str], seed: int) -> Column:
    """Return a pseudo-random hash that depends only on the keys and seed, not on row order or partitioning."""
    return xxhash64(lit(seed), *keys)


def _filter_ranges(offsets_df: DataFrame, predicate: Column) -> DataFrame:
    """Filter the offsets so that joining them prunes the rows of all other ranges before any shuffle."""
    return broadcast_if_small(offsets_df.filter(predicate).drop(_NEXT_RANGE_START))


def _num_ranges(df: DataFrame) -> int:
    return min(_MAX_RANGES, _RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Keep the first ``n`` rows of each group and add their one-based row number as ``place``.

    Every input partition is limited to ``n`` rows per group before the shuffle, so skewed groups are safe. Spark
    applies that limit automatically for small ``n``; larger values use a salted first pass.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partition_rank = row_number().over(
            Window.partitionBy(*group_cols, "_partition").orderBy(*order_by)
        )
        df = df.withColumn("_partition", spark_partition_id()).withColumn(
            "place", partition_rank
        )
        df = df.filter(col("place") <= n).drop("_partition")
    group_rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", group_rank).filter(col("place") <= n)
