"""Jobs that query or maintain the blacklist."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lurescan.jobs.url_lists import read_url_list
from lurescan.operators import blacklist, threat_service
from lurescan.sources.blacklists import read_blacklist, open_threat_table
from lurescan.sources.verdict_log import VERDICT_COLUMNS, VerdictLog

log = logging.getLogger(__name__)


def check_urls(
    spark: SparkSession,
    input_path: str,
    blacklist_path: str,
    log_path: str,
    now: datetime | None = None,
) -> int:
    """Append a verdict for each request in a CSV list to the verdict log. Returns the number of rows written."""
    requests = read_url_list(spark, input_path, blacklist.REQUEST_COLUMNS)
    verdicts = blacklist.build_verdicts(
        blacklist.clean_requests(requests), read_blacklist(spark, blacklist_path), now
    )
    rows_written = VerdictLog(spark, log_path).append(verdicts, "bulk")
    log.info("appended %d verdicts to %s", rows_written, log_path)
    return rows_written


def migrate_log(spark: SparkSession, old_path: str, log_path: str) -> int:
    """Copy a plain CSV log into a verdict log in ``row_id`` order (file order if absent). Returns the row count."""
    return VerdictLog(spark, log_path).append(
        read_url_list(spark, old_path, VERDICT_COLUMNS), "migrated"
    )


def flatten_replies(responses: DataFrame, dead_letter_path: str) -> DataFrame:
    """Return the matches in threat service responses. Failed responses are appended to Parquet for later retry."""
    threat_service.filter_failed_responses(responses).write.mode("append").parquet(
        dead_letter_path
    )
    log.info("set the failed replies aside in %s", dead_letter_path)
    return threat_service.parse_response_matches(responses)


def seed_threat_table(entries: DataFrame, table_path: str) -> None:
    """Upsert each URL's first blacklist entry into a threat table, which any job here can use as its blacklist."""
    open_threat_table(entries.sparkSession, table_path).upsert(
        threat_service.build_initial_threats(entries)
    )


def merge_replies(responses: DataFrame, table_path: str) -> None:
    """Upsert the matches from responses into a threat table. Failed responses are ignored."""
    open_threat_table(responses.sparkSession, table_path).upsert(
        threat_service.build_threat_updates(responses)
    )
