"""Exact per-dataset statistics for numeric columns.

Most start from value counts. That single aggregation reduces any table to a few values per column before the
shuffle, and quantiles, histograms and distances between distributions can all be derived from it exactly.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from lurescan.functions.text import quoted
from lurescan.labels import CLASS_NAMES
from lurescan.operators.arrays import as_matrix
from lurescan.operators.ranking import RangedOrder, top_n_per_group
from lurescan.operators.splits import lookup_by_label
from lurescan.sources.scratch import materialize
from lurescan.sources.tables import create_literal_df


def unpivot_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, with the group columns, a zero-based ``column_no`` and a double ``value``."""
    return df.select(
        *group_cols,
        posexplode(array(*columns).cast("array<double>")).alias("column_no", "value"),
    )


def column_name(columns: Sequence[str]) -> Column:
    """Return the column name at index ``column_no``."""
    return lit(list(columns))[col("column_no")]


def value_counts(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the ``rows`` per group, ``column_no`` and non-null ``value``."""
    unpivoted_df = unpivot_columns(df, group_cols, columns).filter(
        col("value").isNotNull()
    )
    return unpivoted_df.groupBy(*group_cols, "column_no", "value").agg(
        count("*").alias("rows")
    )


def zero_counts(
    spark: SparkSession, dataset_names: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return a zero ``count`` per ``dataset`` and ``column_no``, so empty datasets still appear in a profile."""
    rows = ((name, index, 0) for name in dataset_names for index in range(len(columns)))
    return create_literal_df(spark, rows, "dataset string, column_no int, count bigint")


def cumulative_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the running totals of ``rows``, ordered by ``value``, that ``exact_quantile`` requires."""
    return RangedOrder.by_value(counts_df, col("value")).running_totals(
        group_cols, ["rows"]
    )


def exact_quantile(percent: int) -> Column:
    """Aggregate ``cumulative_counts`` to the quantile at position p(n - 1), using linear interpolation."""
    scaled_position = (col("rows_total") - 1) * percent

    def get_value_at(position_in_hundredths: Column) -> Column:
        return F.min(
            when(col("rows_so_far") * 100 > position_in_hundredths, col("value"))
        )

    lower = get_value_at(scaled_position)
    upper = get_value_at(scaled_position + 99)
    return lower + (upper - lower) * F.max(scaled_position % 100) / 100


def preview_datasets(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of each dataset by ``row_id``."""
    return top_n_per_group(df, ["dataset"], ["row_id"], num_rows).drop("place")


def class_balance(df: DataFrame) -> DataFrame:
    """Compute the row count and percentage of each label in each dataset."""
    counts_df = df.groupBy("dataset", "label").agg(count("*").alias("row_count"))
    percentage = (
        100 * col("row_count") / F.sum("row_count").over(Window.partitionBy("dataset"))
    )
    return counts_df.select(
        "dataset",
        "label",
        lookup_by_label(CLASS_NAMES).alias("class_name"),
        "row_count",
        percentage.alias("percentage"),
    )


def means_by_label(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and the mean of each column per label."""
    means_df = (
        unpivot_columns(df, ["label"], columns)
        .groupBy("label", "column_no")
        .agg(count("*").alias("row_count"), avg("value").alias("mean"))
    )
    return means_df.select(
        "label", column_name(columns).alias("feature"), "row_count", "mean"
    )


def profile_columns(
    df: DataFrame, dataset_names: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's type, non-null count and exact distinct count per named dataset, including empty ones."""
    data_types = [dict(df.dtypes)[name] for name in columns]
    cells_sql = ", ".join(
        (
            f"named_struct('number', double({name}), 'text', string(NULL))"
            if data_type in ("int", "double")
            else f"named_struct('number', double(NULL), 'text', string({name}))"
        )
        for name, data_type in zip(map(quoted, columns), data_types)
    )
    value_counts_df = (
        df.selectExpr("dataset", f"posexplode(array({cells_sql})) AS (column_no, cell)")
        .select("dataset", "column_no", "cell.*")
        .dropna("all", subset=["number", "text"])
        .groupBy("dataset", "column_no", "number", "text")
        .count()
    )
    counts_df = (
        value_counts_df.drop("number", "text")
        .unionByName(zero_counts(df.sparkSession, dataset_names, columns))
        .groupBy("dataset", "column_no")
        .agg(
            F.sum("count").alias("non_null_count"),
            count_if(col("count") > 0).alias("distinct_count"),
        )
    )
    return counts_df.select(
        "dataset",
        column_name(columns).alias("column_name"),
        (col("column_no") + 1).alias("column_no"),
        lit(data_types)[col("column_no")].alias("data_type"),
        "non_null_count",
        "distinct_count",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per dataset and column."""
    group_cols = ["dataset", "column_no"]
    counts_df = cumulative_counts(value_counts(df, ["dataset"], columns), group_cols)
    value, freq = col("value"), col("rows")
    mean = F.sum(value * freq) / F.sum(freq)
    sum_of_squares = when(
        F.min(value) < F.max(value),
        F.sum(value * value * freq) - mean * F.sum(value * freq),
    )
    return counts_df.groupBy("dataset", column_name(columns).alias("column_name")).agg(
        F.sum(freq).alias("row_count"),
        mean.alias("mean"),
        sqrt(try_divide(greatest(sum_of_squares, lit(0.0)), F.sum(freq) - 1)).alias(
            "std"
        ),
        F.min(value).alias("min_value"),
        *(exact_quantile(percent).alias(f"q{percent}") for percent in (25, 50, 75)),
        F.max(value).alias("max_value"),
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 50
) -> DataFrame:
    """Count rows in equal-width bins from each column's minimum to its maximum, including empty bins.

    The last bin includes its upper edge, and a constant column spans its value plus and minus 0.5.
    """
    keys = ["dataset", "column_no"]
    counts_df = materialize(value_counts(df, ["dataset"], columns))
    pad = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = counts_df.groupBy(*keys).agg(
        (F.min("value") - pad).alias("low"), (F.max("value") + pad).alias("high")
    )
    low = col("low")
    width = col("high") - col("low")
    bin_index = least(
        floor((col("value") - low) * bins / width).cast("int"), lit(bins - 1)
    )
    binned_df = (
        counts_df.join(bounds_df, keys).withColumn("bin", bin_index).drop("value")
    )
    zeros_df = bounds_df.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).withColumn("rows", lit(0))
    totals_df = (
        binned_df.unionByName(zeros_df)
        .groupBy(*keys, "low", "high", "bin")
        .agg(F.sum("rows").alias("row_count"))
    )
    return totals_df.select(
        "dataset",
        column_name(columns).alias("column_name"),
        "bin",
        (low + col("bin") * width / bins).alias("lower_edge"),
        (low + (col("bin") + 1) * width / bins).alias("upper_edge"),
        "row_count",
    )


def compute_distribution_shift(
    df: DataFrame, dataset_a: str, dataset_b: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the means of two datasets and the Kolmogorov-Smirnov distance between them, per label and column."""
    group_cols = ["label", "column_no"]
    dataset_names = [dataset_a, dataset_b]
    counts_df = (
        unpivot_columns(df, ["dataset", "label"], columns)
        .groupBy(*group_cols, "value")
        .agg(*(count_if(col("dataset") == name).alias(name) for name in dataset_names))
    )
    cdfs = [col(f"{name}_so_far") / col(f"{name}_total") for name in dataset_names]
    return (
        RangedOrder.by_value(counts_df, col("value"))
        .running_totals(group_cols, dataset_names)
        .filter(least(*(f"{name}_total" for name in dataset_names)) > 0)
        .groupBy("label", column_name(columns).alias("feature"))
        .agg(
            *(
                (F.sum(col("value") * col(name)) / F.sum(name)).alias(f"{name}_mean")
                for name in dataset_names
            ),
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("max_gap"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation per dataset and ordered pair of non-null columns; null if either is constant.

    Each task reduces its rows to sums of products with a matrix multiplication, and Spark merges the partial sums.
    The equivalent SQL aggregates would evaluate several hundred expressions per row.
    """
    vectors_df = df.select(
        "dataset", array(*columns).cast("array<double>").alias("vector")
    )
    partials_df = vectors_df.mapInArrow(
        _sums_of_products,
        "dataset string, a int, b int, n double, sum_a double, sum_b double, sum_aa double, sum_bb double, "
        "sum_ab double, min_a double, max_a double, min_b double, max_b double",
    )

    def co_moment(x: str, y: str) -> Column:
        return F.sum(f"sum_{x}{y}") - F.sum(f"sum_{x}") * F.sum(f"sum_{y}") / F.sum("n")

    has_variance = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    coefficient = try_divide(
        co_moment("a", "b"), sqrt(co_moment("a", "a") * co_moment("b", "b"))
    )
    names = lit(list(columns))
    return partials_df.groupBy(
        "dataset", names[col("a")].alias("column_a"), names[col("b")].alias("column_b")
    ).agg(
        when(has_variance, greatest(lit(-1.0), least(lit(1.0), coefficient))).alias(
            "correlation"
        )
    )


def _sums_of_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram_matrices = {}
    min_by_dataset = {}
    max_by_dataset = {}
    for batch in batches:
        for dataset in batch["dataset"].unique().to_pylist():
            values = as_matrix(
                batch["vector"].filter(pc.equal(batch["dataset"], dataset))
            )
            augmented = np.column_stack([values, np.ones(len(values))])
            gram_matrices[dataset] = (
                gram_matrices.get(dataset, 0) + augmented.T @ augmented
            )
            min_by_dataset[dataset] = np.minimum(
                min_by_dataset.get(dataset, np.inf), values.min(axis=0)
            )
            max_by_dataset[dataset] = np.maximum(
                max_by_dataset.get(dataset, -np.inf), values.max(axis=0)
            )
    for dataset, sums in gram_matrices.items():
        min_values = min_by_dataset[dataset]
        max_values = max_by_dataset[dataset]
        a, b = np.indices((len(min_values), len(min_values)), np.int32).reshape(2, -1)
        yield pa.record_batch(
            {
                "dataset": [dataset] * len(a),
                "a": a,
                "b": b,
                "n": np.full(len(a), sums[-1, -1]),
                "sum_a": sums[a, -1],
                "sum_b": sums[b, -1],
                "sum_aa": sums[a, a],
                "sum_bb": sums[b, b],
                "sum_ab": sums[a, b],
                "min_a": min_values[a],
                "max_a": max_values[a],
                "min_b": min_values[b],
                "max_b": max_values[b],
            }
        )
