"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lurescan.sources.scratch import cached


@dataclass(frozen=True)
class Pace:
    """The trigger interval and maximum number of files per micro-batch.

    If the interval is None, the query processes all available files and then stops.
    """

    interval_seconds: int | None
    files_per_batch: int = 1_000


AVAILABLE_NOW = Pace(None)
ON_ARRIVAL = Pace(0)


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: Pace,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and an idempotency key that repeats only on replay.

    Each batch is materialized once, even if ``handler`` skips it, because stateful operators commit their state only
    when their output is consumed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    if trigger.interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger.interval_seconds} seconds").start()
