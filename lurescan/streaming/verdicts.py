"""Streaming verdict tables, updated incrementally as Parquet files arrive in any order.

Each micro-batch is aggregated by URL before it is joined to a static table, so hot URLs do not skew the join.
The target table serves as the state: merging partial aggregates into it is associative and commutative.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from lurescan.operators import metrics
from lurescan.operators.blacklist import with_blacklist_label
from lurescan.operators.cleaning import clean_urls
from lurescan.operators.reconciling import label_counts, count_label_pairs
from lurescan.sources.blacklists import read_blacklist
from lurescan.sources.keyed_table import KeyedTable
from lurescan.sources.scratch import materialize
from lurescan.sources.tables import read_stream_with_schema
from lurescan.streaming import batches
from lurescan.streaming.batches import ON_ARRIVAL, Pace


def verdict_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of ``upsert_verdicts``."""
    return KeyedTable(spark, path, partial(_aggregate_by_url, label=F.min("label")))


def confusion_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of ``track_confusion``."""
    return KeyedTable(spark, path, _count_confusion_cells)


def upsert_verdicts(
    spark: SparkSession,
    landing_path: str,
    blacklist_path: str,
    table_path: str,
    checkpoint_path: str,
    trigger: Pace = ON_ARRIVAL,
) -> StreamingQuery:
    """Start a stream that upserts each requested URL's first request, request count and label into a ``KeyedTable``.

    A URL that was blacklisted at the time of any lookup keeps its phishing label.
    """
    table = verdict_table(spark, table_path)

    def upsert_batch(requests_df: DataFrame, batch_token: str) -> None:
        cleaned_df = (
            clean_urls(requests_df)
            .withColumnRenamed("row_id", "first_row_id")
            .fillna("")
        )
        aggregated_df = _aggregate_by_url(
            cleaned_df.withColumn("request_count", lit(1))
        )
        labelled_df = with_blacklist_label(
            aggregated_df, read_blacklist(spark, blacklist_path)
        ).drop("match_json")
        table.upsert(labelled_df, batch_token)

    requests_df = read_stream_with_schema(
        spark, landing_path, "lookup_requests", trigger.files_per_batch
    )
    return batches.start(requests_df, upsert_batch, checkpoint_path, trigger)


def _aggregate_by_url(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the first request and request count for each URL, followed by any additional aggregates."""
    aggregated_df = rows.groupBy("url").agg(
        F.min(struct("first_row_id", "discover_time", "pulled_time")).alias("first"),
        F.sum("request_count").alias("request_count"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated_df.select("url", "first.*", "request_count", *aggregates)


def track_confusion(
    spark: SparkSession,
    landing_path: str,
    truth_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger: Pace = ON_ARRIVAL,
) -> StreamingQuery:
    """Maintain a 2x2 confusion matrix of streaming ``url, label`` verdicts against ground truth in a ``KeyedTable``."""
    table = confusion_table(spark, table_path)
    truth_counts_df = materialize(label_counts(truth_df))

    def upsert_batch(verdicts_df: DataFrame, batch_token: str) -> None:
        table.upsert(
            count_label_pairs(truth_counts_df, label_counts(verdicts_df)), batch_token
        )

    verdicts_df = read_stream_with_schema(
        spark, landing_path, "external_predictions", trigger.files_per_batch
    )
    return batches.start(verdicts_df, upsert_batch, checkpoint_path, trigger)


def _count_confusion_cells(pairs: DataFrame) -> DataFrame:
    cells_df = metrics.confusion_matrix(
        metrics.compute_confusion_matrix(pairs, weight=col("pair_count"))
    )
    return cells_df.select(
        "true_label", "pred_label", col("row_count").alias("pair_count")
    )
