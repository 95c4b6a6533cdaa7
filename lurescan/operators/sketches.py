"""Single-pass, fixed-memory approximate profiles for tables where exact profiling is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from lurescan.functions.text import quoted
from lurescan.operators.profiling import column_name, unpivot_columns, zero_counts

# 2^14 retained hashes give a standard error of 0.8%, and an exact count below that many values.
_LOG_SKETCH_SIZE = 14

# Together these bound the rank error to 1/10,000 + 1/4,000 of the row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES_PER_BUCKET = 2_000

# Per-partition sketches are first merged into this many buckets, so that no single task receives all of them.
_MERGING_LANES = 512


def approximate_distinct_counts(
    df: DataFrame,
    names: Sequence[str],
    columns: Sequence[str],
    union_name: str = "both",
) -> DataFrame:
    """Estimate each column's distinct count per named dataset and, by merging their sketches, across all datasets.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    hashes = array(
        *(
            expr(f"if({name} IS NULL, NULL, xxhash64({name}))")
            for name in map(quoted, columns)
        )
    )
    sketches_df = (
        df.select(
            "dataset",
            posexplode(hashes).alias("column_no", "hash"),
            lit(1).alias("count"),
        )
        .unionByName(
            zero_counts(df.sparkSession, names, columns), allowMissingColumns=True
        )
        .groupBy("dataset", "column_no", spark_partition_id() % _MERGING_LANES)
        .agg(
            F.sum("count").alias("rows"),
            theta_sketch_agg("hash", _LOG_SKETCH_SIZE).alias("sketch"),
        )
    )
    return (
        sketches_df.withColumn("dataset", explode(array("dataset", lit(union_name))))
        .groupBy("dataset", column_name(columns).alias("column_name"))
        .agg(
            F.sum("rows").alias("row_count"),
            theta_sketch_estimate(theta_union_agg("sketch", _LOG_SKETCH_SIZE)).alias(
                "distinct_estimate"
            ),
        )
    )


def approximate_distribution(
    df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return each group's ``row_count`` and its approximate CDF at a bounded number of values.

    ``below`` and ``up_to`` are the exclusive and inclusive cumulative fractions, accurate to within 0.035%. Each
    bucket of partitions is reduced to evenly spaced quantiles weighted by its row count, so the input to a group's
    task stays bounded regardless of the number of partitions.
    """
    fractions_sql = ", ".join(
        f"{(n + 0.5) / _QUANTILES_PER_BUCKET}D" for n in range(_QUANTILES_PER_BUCKET)
    )
    buckets_df = df.groupBy(*group_cols, spark_partition_id() % _MERGING_LANES).agg(
        count("*").alias("weight"),
        percentile_approx(
            value, expr(f"array({fractions_sql})"), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles_df = buckets_df.select(
        *group_cols, "weight", explode("quantiles").alias(value)
    )
    group_window = Window.partitionBy(*group_cols)
    total = F.sum("weight").over(group_window)
    running_total = F.sum("weight").over(group_window.orderBy(value))
    return (
        quantiles_df.groupBy(*group_cols, value)
        .agg(F.sum("weight").alias("weight"))
        .select(
            *group_cols,
            value,
            F.round(total / _QUANTILES_PER_BUCKET).cast("long").alias("row_count"),
            ((running_total - col("weight")) / total).alias("below"),
            (running_total / total).alias("up_to"),
        )
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles per dataset and column, as observed values with a relative rank error of at most 0.035%."""
    fraction = col("percent") / 100
    fraction_below = col("below")
    return (
        approximate_distribution(
            unpivot_columns(df, ["dataset"], columns), ["dataset", "column_no"], "value"
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter(
            ((fraction_below < fraction) | (fraction_below == 0))
            & (fraction <= col("up_to"))
        )
        .select(
            "dataset",
            column_name(columns).alias("feature"),
            "percent",
            "row_count",
            "value",
        )
        .withColumnRenamed("value", "estimate")
    )
