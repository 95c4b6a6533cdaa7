"""Stream-stream join of threat service calls and responses, which arrive as Parquet files in any order.

Either side can be arbitrarily late, so the join has no watermark and its state store retains every call and response.
The RocksDB state store provider keeps this state off the heap.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lurescan.operators import threat_service
from lurescan.sources import publishing
from lurescan.sources.tables import read_with_schema, read_stream_with_schema
from lurescan.streaming import batches
from lurescan.streaming.batches import ON_ARRIVAL, Pace

log = logging.getLogger(__name__)


def log_reply_verdicts(
    spark: SparkSession,
    calls_path: str,
    responses_path: str,
    log_path: str,
    checkpoint: str,
    trigger: Pace = ON_ARRIVAL,
) -> StreamingQuery:
    """Append verdicts for a call's URLs to a Parquet log once both the call and a successful response have arrived."""
    calls_df = read_stream_with_schema(
        spark, calls_path, "lookup_batches", trigger.files_per_batch
    )
    responses_df = read_stream_with_schema(
        spark, responses_path, "lookup_responses", trigger.files_per_batch
    )

    def append_verdicts(joined_df: DataFrame, idempotency_key: str) -> None:
        publishing.append_idempotent(
            spark,
            log_path,
            idempotency_key,
            threat_service.build_call_verdicts(joined_df).write.parquet,
        )
        if failed_count := threat_service.filter_failed_responses(joined_df).count():
            log.warning(
                "%d calls got a failed reply and have no verdicts", failed_count
            )

    return batches.start(
        calls_df.join(responses_df.drop("received_at"), "response_id"),
        append_verdicts,
        checkpoint,
        trigger,
    )


def report_unanswered(
    spark: SparkSession, calls_path: str, responses_path: str, report_path: str
) -> None:
    """Replace the Parquet report with the calls whose response failed or is still missing."""
    calls_df = read_with_schema(spark, calls_path, "lookup_batches")
    responses_df = read_with_schema(spark, responses_path, "lookup_responses")
    publishing.replace(
        spark,
        report_path,
        threat_service.find_unanswered_calls(calls_df, responses_df).write.parquet,
    )
