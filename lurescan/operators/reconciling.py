"""Reconciliation of two URL tables, such as the ground truth and a detector's verdicts.

Where duplicate keys would cause a many-to-many join, each side is counted per URL and the counts are multiplied.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from lurescan.functions.text import quoted
from lurescan.labels import LABELS, LEGITIMATE, PHISHING
from lurescan.operators.cleaning import clean_urls, decode_urls
from lurescan.operators.partitioning import sort_hash
from lurescan.operators.ranking import top_n_per_group
from lurescan.sources.verdict_log import LOG_ORDER


def union_tables(
    tables: Mapping[str, DataFrame], name_col: str = "dataset"
) -> DataFrame:
    """Union tables that have the same columns, adding each table's name as the first column."""
    tagged_dfs = (
        df.select(lit(name).alias(name_col), "*") for name, df in tables.items()
    )
    return reduce(lambda left, right: left.unionByName(right), tagged_dfs)


def reconcile(
    truth_df: DataFrame, verdicts_df: DataFrame, decode_verdicts: bool = False
) -> DataFrame:
    """Deduplicate and inner join both tables on the stripped URL, keeping each side's first row as a struct.

    The first row is the earliest in a verdict log, and otherwise the one with the lowest ``row_id``, nulls last;
    without either, read order is used. Feature tables hold decoded URLs and verdict logs raw ones, so percent-encoded
    URLs are dropped by the join unless ``decode_verdicts`` is set.
    """

    def deduplicate(df: DataFrame, side: str) -> DataFrame:
        keyed_df = clean_urls(df).withColumn("_hash", sort_hash(["url"]))
        if not (
            order_by := [name for name in (*LOG_ORDER, "row_id") if name in df.columns]
        ):
            keyed_df = keyed_df.withColumn("_as_read", monotonically_increasing_id())
            order_by = ["_as_read"]
        deduplicated_df = top_n_per_group(
            keyed_df, ["_hash", "url"], list(map(asc_nulls_last, order_by)), 1
        )
        return deduplicated_df.select(
            "_hash", "url", struct(*map(quoted, df.columns)).alias(side)
        )

    if decode_verdicts:
        verdicts_df = decode_urls(clean_urls(verdicts_df))
    return (
        deduplicate(truth_df, "truth")
        .join(deduplicate(verdicts_df, "verdict"), ["_hash", "url"])
        .drop("_hash")
    )


def summarize_verdict_history(log_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Return each logged URL's earliest verdict, latest label, verdict count and first ground-truth label, if any.

    The blacklist is evaluated as of the first lookup, so a later hit never replaces an initial miss.
    """
    sort_key = struct(*LOG_ORDER)
    verdict = struct(
        *(col(name).alias(f"first_{name}") for name in ("source", "source_id", "label"))
    )
    grouped_by_url = clean_urls(log_df).groupBy("url")
    history_df = grouped_by_url.agg(
        min_by(verdict, sort_key).alias("first"),
        max_by("label", sort_key).alias("last_label"),
        count("*").alias("verdict_count"),
    )
    labels_df = (
        clean_urls(truth_df)
        .groupBy("url")
        .agg(min_by("label", "row_id").alias("true_label"))
    )
    return history_df.join(labels_df, "url", "left").select(
        "url", "first.*", "last_label", "verdict_count", "true_label"
    )


def select_reconciled_labels(reconciled_df: DataFrame) -> DataFrame:
    """Select the row ids and labels of both sides from the output of ``reconcile``."""
    return reconciled_df.select(
        "url",
        col("truth.row_id").alias("evaluation_row_id"),
        col("truth.label").alias("true_label"),
        col("verdict.row_id").alias("verdict_row_id"),
        col("verdict.label").alias("pred_label"),
    )


def label_counts(rows: DataFrame) -> DataFrame:
    """Return the row ``count`` per ``url`` and valid ``label``."""
    return rows.filter(col("label").isin(*LABELS)).groupBy("url", "label").count()


def count_label_pairs(
    truth_counts_df: DataFrame, verdict_counts_df: DataFrame
) -> DataFrame:
    """Count the (ground truth, verdict) row pairs per URL and label pair, given two ``label_counts`` results."""
    truth_df = truth_counts_df.toDF("url", "true_label", "truth_rows")
    verdicts_df = verdict_counts_df.toDF("url", "pred_label", "verdict_rows")
    pair_count = (col("truth_rows") * col("verdict_rows")).alias("pair_count")
    return truth_df.join(verdicts_df, "url").select(
        "url", "true_label", "pred_label", pair_count
    )


def find_label_conflicts(df: DataFrame) -> DataFrame:
    """Return the URLs that have both labels within one ``dataset``, with the row count of each label."""
    counts_df = df.groupBy("dataset", "url").agg(
        count(when(col("label") == PHISHING, col("url"))).alias("phishing_rows"),
        count(when(col("label") == LEGITIMATE, col("url"))).alias("legitimate_rows"),
    )
    return counts_df.filter((col("phishing_rows") > 0) & (col("legitimate_rows") > 0))


def compute_coverage(
    truth_df: DataFrame, verdict_sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the URL overlap between each verdict set and the ground truth, sharing one shuffle across all sets."""
    url_dfs = {
        name: df.select("url")
        for name, df in {"_truth": truth_df, **verdict_sets}.items()
    }
    count_exprs = (count_if(col("side") == name).alias(name) for name in url_dfs)
    url_counts_df = union_tables(url_dfs, "side").groupBy("url").agg(*count_exprs)

    def build_metrics(name: str) -> Column:
        truth_rows = col("_truth")
        verdict_rows = col(name)
        return struct(
            lit(name).alias("verdict_set"),
            zeroifnull(F.sum(truth_rows)).alias("truth_rows"),
            count_if(truth_rows > 0).alias("truth_urls"),
            zeroifnull(F.sum(verdict_rows)).alias("verdict_rows"),
            count_if(verdict_rows > 0).alias("verdict_urls"),
            count_if((truth_rows > 0) & (verdict_rows > 0)).alias("shared_urls"),
            zeroifnull(F.sum(truth_rows * verdict_rows)).alias("matched_pairs"),
        )

    return url_counts_df.agg(
        array(*map(build_metrics, verdict_sets)).alias("lines")
    ).select(inline("lines"))
