"""Plans that check URLs against the blacklist and update it from a threat service."""

from pyspark.sql import DataFrame, SparkSession

from lurescan.jobs import blacklist as jobs
from lurescan.operators import blacklist, submissions, threat_service
from lurescan.operators.partitioning import repartition_if_small
from lurescan.plans import inputs
from lurescan.sources.blacklists import open_threat_table
from lurescan.sources.scratch import materialize, new_scratch_path
from lurescan.sources.tables import read_table, table_path
from lurescan.sources.verdict_log import VerdictLog


def read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup requests that have a URL."""
    return blacklist.clean_requests(read_table(spark, data_dir, "lookup_requests"))


def build_request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the verdict log rows for the lookup requests."""
    return blacklist.build_verdicts(
        read_accepted_requests(spark, data_dir),
        read_table(spark, data_dir, "threat_entries"),
    )


def blacklist_bulk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all lookup requests against the blacklist and return the verdict log."""
    requests_path = inputs.as_csv(read_table(spark, data_dir, "lookup_requests"))
    log_path = new_scratch_path(spark, "verdicts")
    jobs.check_urls(
        spark, requests_path, table_path(data_dir, "threat_entries"), log_path
    )
    return VerdictLog(spark, log_path).read_source("bulk")


def first_threat_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the blacklist by URL, keeping the first entry."""
    return blacklist.get_first_matches(read_table(spark, data_dir, "threat_entries"))


def verdict_metadata_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each submitted URL's verdict to the timestamps of every request for that URL in the same post."""
    posts_df = read_table(spark, data_dir, "ingest_posts").dropDuplicates(["post_id"])
    requests_df = materialize(submissions.parse_submitted_requests(posts_df))
    return submissions.join_verdicts_with_request_times(
        requests_df, read_table(spark, data_dir, "threat_entries")
    )


def lookup_batch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the threat service JSON payloads for all lookup requests, in batches of 500 URLs."""
    return threat_service.build_batch_payloads(read_accepted_requests(spark, data_dir))


def lookup_response_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the threat service responses to one row per match, quarantining failed responses."""
    responses_df = repartition_if_small(read_table(spark, data_dir, "lookup_responses"))
    return jobs.flatten_replies(
        responses_df, new_scratch_path(spark, "failed-replies")
    ).drop("received_at")


def failed_lookup_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threat service's error and malformed responses, whose URLs must be retried."""
    return threat_service.filter_failed_responses(
        repartition_if_small(read_table(spark, data_dir, "lookup_responses"))
    )


def unanswered_lookup_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threat service calls that must be retried because of a failed or missing response."""
    calls_df, responses_df = (
        read_table(spark, data_dir, table)
        for table in ("lookup_batches", "lookup_responses")
    )
    return threat_service.find_unanswered_calls(calls_df, responses_df)


def unreadable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions that produced no verdicts because their body is not a JSON array."""
    return submissions.unreadable_posts(
        repartition_if_small(read_table(spark, data_dir, "ingest_posts"))
    ).dropDuplicates(["post_id"])


def threat_list_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a threat table from the blacklist, upsert the service responses and return each URL's merge status."""
    threats_path = new_scratch_path(spark, "threats")
    jobs.seed_threat_table(read_table(spark, data_dir, "threat_entries"), threats_path)
    jobs.merge_replies(
        repartition_if_small(read_table(spark, data_dir, "lookup_responses")),
        threats_path,
    )
    status = threat_service.threat_status().alias("status")
    return (
        open_threat_table(spark, threats_path)
        .read()
        .select("url", "threat_type", "response_id", status)
    )
