"""Streaming jobs that check submitted URLs against the blacklist as posts arrive in Parquet files.

Posts can be duplicated or arbitrarily late. Deduplication uses no watermark, since that would drop late posts.
The cost is one state store entry per post, which the RocksDB provider keeps off the heap.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from lurescan.functions.times import truncate_to_utc_hour
from lurescan.labels import PHISHING
from lurescan.operators import blacklist
from lurescan.operators.submissions import parse_submitted_requests, unreadable_posts
from lurescan.sources.blacklists import read_blacklist
from lurescan.sources.keyed_table import KeyedTable
from lurescan.sources.publishing import append_idempotent
from lurescan.sources.tables import read_stream_with_schema
from lurescan.sources.verdict_log import VerdictLog
from lurescan.streaming import batches
from lurescan.streaming.batches import ON_ARRIVAL, Pace

log = logging.getLogger(__name__)


def unreadable_path(log_path: str) -> str:
    """Return the path of the Parquet quarantine directory for malformed posts, next to the verdict log."""
    return f"{log_path.rstrip('/')}.unreadable"


def ingest_posts(
    spark: SparkSession,
    landing_path: str,
    blacklist_path: str,
    log_path: str,
    checkpoint: str,
    pace: Pace = ON_ARRIVAL,
) -> StreamingQuery:
    """Append a verdict for each submitted URL to the log, quarantining malformed posts without failing the query."""
    verdict_log = VerdictLog(spark, log_path)

    def process_posts(posts_df: DataFrame, idempotency_key: str) -> None:
        requests_df = parse_submitted_requests(posts_df).drop("received_at")
        verdict_log.append(
            blacklist.build_verdicts(
                requests_df, read_blacklist(spark, blacklist_path)
            ),
            "post",
            idempotency_key,
        )
        malformed_df = unreadable_posts(posts_df)
        if malformed_count := malformed_df.count():
            log.warning(
                "%d posts hold no JSON array; see %s",
                malformed_count,
                unreadable_path(log_path),
            )
            append_idempotent(
                spark,
                unreadable_path(log_path),
                idempotency_key,
                malformed_df.write.parquet,
            )

    return batches.start(
        _read_deduplicated_posts(spark, landing_path, pace),
        process_posts,
        checkpoint,
        pace,
    )


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the hourly aggregate table maintained by ``track_hourly_verdicts``."""
    return KeyedTable(spark, path, _sum_hourly_counts)


def track_hourly_verdicts(
    spark: SparkSession,
    landing_path: str,
    blacklist_path: str,
    table_path: str,
    checkpoint: str,
    pace: Pace = ON_ARRIVAL,
) -> StreamingQuery:
    """Upsert post, verdict and blacklist hit counts per UTC hour. Late posts update the hour of their ``received_at``."""
    counts_table = hourly_table(spark, table_path)

    def upsert_hourly_counts(posts_df: DataFrame, idempotency_key: str) -> None:
        per_post_counts_df = (
            blacklist.with_blacklist_label(
                parse_submitted_requests(posts_df),
                read_blacklist(spark, blacklist_path),
            )
            .groupBy(truncate_to_utc_hour("received_at").alias("hour_start"), "post_id")
            .agg(
                count("*").alias("verdict_count"),
                count_if(col("label") == PHISHING).alias("hits"),
            )
            .withColumn("post_count", lit(1))
        )
        counts_table.upsert(per_post_counts_df, idempotency_key)

    return batches.start(
        _read_deduplicated_posts(spark, landing_path, pace),
        upsert_hourly_counts,
        checkpoint,
        pace,
    )


def _read_deduplicated_posts(
    spark: SparkSession, landing_path: str, pace: Pace
) -> DataFrame:
    return read_stream_with_schema(
        spark, landing_path, "ingest_posts", pace.files_per_batch
    ).dropDuplicates(["post_id"])


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("post_count", "verdict_count", "hits")
    )
    return (
        counts.groupBy("hour_start")
        .agg(*sum_exprs)
        .withColumn("hit_rate", col("hits") / col("verdict_count"))
    )
