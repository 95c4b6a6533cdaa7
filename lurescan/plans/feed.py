"""Plans that analyse the snapshot history of the phishing feed."""

from pyspark.sql import DataFrame, SparkSession

from lurescan.operators import blacklist, feed
from lurescan.sources.tables import read_table


def feed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added in each snapshot."""
    return feed.new_entries(_read_feed_snapshots(spark, data_dir)).drop("pulled_at")


def feed_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert new entries to blacklist lookup requests, formatting the feed's UTC timestamps in Berlin local time."""
    return feed.as_lookup_requests(
        feed.new_entries(_read_feed_snapshots(spark, data_dir))
    )


def feed_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, new, returning and outgoing entries in each snapshot."""
    return feed.churn(_read_feed_snapshots(spark, data_dir))


def feed_url_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous intervals during which each URL was in the feed."""
    return feed.url_spells(_read_feed_snapshots(spark, data_dir))


def blacklist_hit_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blacklist hit rate for new entries, bucketed by time since discovery."""
    new_entries_df = feed.new_entries(_read_feed_snapshots(spark, data_dir))
    return blacklist.hit_rate_by_age(
        new_entries_df, read_table(spark, data_dir, "threat_entries")
    )


def blacklist_coverage_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of feed URLs that are blacklisted for each impersonated brand."""
    return blacklist.coverage_by_brand(
        _read_feed_snapshots(spark, data_dir),
        read_table(spark, data_dir, "threat_entries"),
    )


def _read_feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_snapshots")
