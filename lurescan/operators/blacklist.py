"""URL lookups against a blacklist with the columns ``entry_id``, ``url`` and ``match_json``.

URLs are matched exactly: case, escapes and whitespace all matter. The blacklist may be as large as the requests, so
it never gets a broadcast hint; it is deduplicated by URL and joined with salting for skewed request keys.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    unix_seconds,
    when,
)

from lurescan.functions import variants
from lurescan.functions.text import null_to_empty, strip
from lurescan.functions.times import current_log_time, parse_feed_time
from lurescan.labels import LEGITIMATE, PHISHING
from lurescan.operators.cleaning import clean_urls
from lurescan.operators.partitioning import lookup_join, prefilter_by_keys

REQUEST_COLUMNS = ("url", "discover_time", "pulled_time")

# Exclusive upper bound of each age band, in seconds.
_AGE_BANDS = {"negative": 0, "under_10m": 600, "under_1h": 3_600, "under_1d": 86_400}


def get_first_matches(blacklist: DataFrame) -> DataFrame:
    """Return the first entry for each blacklisted URL, with its ``threat_type`` and the URL's ``match_count``."""
    first_entries = (
        blacklist.filter(col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.min("entry_id").alias("entry_id"),
            min_by("match_json", "entry_id").alias("match_json"),
            count("*").alias("match_count"),
        )
    )
    threat_type = variants.get_string_field(
        variants.parse_json(first_entries, "match_json"), "$.threatType"
    )
    return first_entries.select(
        "url", "entry_id", "match_json", threat_type.alias("threat_type"), "match_count"
    )


def with_blacklist_label(
    df: DataFrame, blacklist: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Add a label (phishing if ``url`` is blacklisted) and the first entry's ``match_json`` (null if unmatched)."""
    matches = get_first_matches(prefilter_by_keys(df, blacklist, "url")).select(
        "url", "match_json", lit(PHISHING).alias(label_col)
    )
    return lookup_join(df, matches, ["url"]).fillna(LEGITIMATE, [label_col])


def clean_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with a null or empty URL and strip the remaining URLs; a whitespace-only URL is kept as ''."""
    return requests.filter(col("url") != "").withColumn("url", strip("url"))


def build_verdicts(
    requests: DataFrame, blacklist: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build one verdict log row per accepted request, with the request's identifying columns first."""
    id_cols = [name for name in requests.columns if name not in REQUEST_COLUMNS]
    return with_blacklist_label(requests, blacklist).select(
        *id_cols,
        "url",
        coalesce("match_json", lit("{}")).alias("match_json_obj"),
        null_to_empty("discover_time").alias("discover_time"),
        null_to_empty("pulled_time").alias("pulled_time"),
        current_log_time(now).alias("request_time"),
        "label",
    )


def hit_rate_by_age(entries: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute the blacklist hit rate of cleaned feed entries, bucketed by the time from discovery to poll."""
    age = col("age")
    age_band = when(age.isNull(), "unknown")
    for name, upper_bound in _AGE_BANDS.items():
        age_band = age_band.when(age < upper_bound, name)
    url_counts = (
        entries.filter(col("url") != "")
        .withColumn(
            "age",
            unix_seconds("pulled_at") - unix_seconds(parse_feed_time("discover_time")),
        )
        .groupBy(age_band.otherwise("older").alias("age_band"), "url")
        .agg(count("*").alias("weight"))
    )
    return _weighted_hit_rate(url_counts, blacklist, ["age_band"]).toDF(
        "age_band", "row_count", "hits", "hit_rate"
    )


def coverage_by_brand(snapshots: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute the fraction of distinct feed URLs that are blacklisted for each impersonated brand."""
    urls = (
        clean_urls(snapshots)
        .select(lower(null_to_empty(strip("brand"))).alias("brand"), "url")
        .distinct()
    )
    hit_rates = _weighted_hit_rate(
        urls.withColumn("weight", lit(1)), blacklist, ["brand"]
    )
    return hit_rates.toDF("brand", "url_count", "listed_count", "coverage")


def _weighted_hit_rate(
    weighted_df: DataFrame, blacklist: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the total weight, the weight of blacklisted URLs and the hit rate for each group."""
    hits = F.sum(when(col("label") == PHISHING, col("weight")).otherwise(0))
    total = F.sum("weight")
    return (
        with_blacklist_label(weighted_df, blacklist)
        .groupBy(*group_cols)
        .agg(total, hits, hits / total)
    )
