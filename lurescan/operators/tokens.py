"""Tokenization and token frequencies for decoded URLs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    spark_partition_id,
)

from lurescan.operators.ranking import top_n_per_group

# Tokens that are too common in URLs to be informative.
STOP_WORDS = ("com", "http", "www")

_TOKEN = r"[\p{L}\p{N}_]+"
_NUMBER = r"^\p{N}+\z"

# The error of a frequent-items sketch is at most 3.5 / slots of the total token count.
_SKETCH_SLOTS_PER_REPORTED_TOKEN = 20

# Maximum number of sketches remaining after each level of the tree aggregation.
_MERGING_LANES = (4_096, 64, 1)


def tokens(
    decoded_df: DataFrame,
    group_cols: Sequence[str] = (),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return one row per lowercase ``token`` (a run of letters, digits and '_'), excluding numbers and stop words."""
    matches_df = decoded_df.select(
        *group_cols, explode(regexp_extract_all("url", lit(_TOKEN), 0)).alias("run")
    )
    tokens_df = matches_df.filter(~col("run").rlike(_NUMBER)).select(
        *group_cols, lower("run").alias("token")
    )
    return tokens_df.filter(~col("token").isin(list(stop_words)))


def top_tokens(
    datasets_df: DataFrame, n: int = 200, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the top ``n`` tokens per dataset with their exact count (``occurrences``) and rank (``place``)."""
    tokens_df = tokens(datasets_df, ["dataset"], stop_words)
    counts_df = tokens_df.groupBy("dataset", "token").agg(
        count("*").alias("occurrences")
    )
    return top_n_per_group(counts_df, ["dataset"], [desc("occurrences"), "token"], n)


def frequent_tokens(
    decoded_df: DataFrame,
    min_support: float = 0.002,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return every token with a relative frequency of at least ``min_support``, and none below half of that.

    Each task shuffles one fixed-size sketch instead of its full vocabulary. The frequency error is less than a tenth
    of ``min_support``, so a threshold midway between the two bounds separates them. Sketches are merged by tree
    aggregation, so no single task receives all of them.
    """
    top_k = round(2 / min_support)
    sketch_size = top_k * _SKETCH_SLOTS_PER_REPORTED_TOKEN
    initial_bucket_count, *merge_bucket_counts = _MERGING_LANES
    bucketed_df = tokens(decoded_df, stop_words=stop_words).withColumn(
        "lane", spark_partition_id() % initial_bucket_count
    )
    sketches_df = bucketed_df.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(token, {sketch_size}) AS sketch"),
        count("*").alias("total_tokens"),
    )
    for bucket_count in merge_bucket_counts:
        sketches_df = sketches_df.groupBy(
            (col("lane") % bucket_count).alias("lane")
        ).agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("total_tokens").alias("total_tokens"),
        )
    top_k_estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "token", "estimated_count"
    )
    estimates_df = sketches_df.select(top_k_estimates, "total_tokens")
    return estimates_df.filter(
        col("estimated_count") >= 0.75 * min_support * col("total_tokens")
    )
