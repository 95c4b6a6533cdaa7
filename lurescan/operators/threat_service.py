"""External threat service integration: batched requests, JSON response parsing and blacklist updates."""

from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get_json_object,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

import lurescan
from lurescan.functions import variants
from lurescan.functions.times import format_log_time
from lurescan.labels import LEGITIMATE, PHISHING
from lurescan.operators.blacklist import get_first_matches, with_blacklist_label
from lurescan.operators.ranking import RangedOrder
from lurescan.sources.scratch import materialize

# A service takes a batch of URLs and returns its response as a JSON string.
LookupService = Callable[[list[str]], str]

# The maximum number of URLs per request, and the match types to query.
MAX_BATCH_SIZE = 500
THREAT_TYPES = (
    "MALWARE",
    "SOCIAL_ENGINEERING",
    "UNWANTED_SOFTWARE",
    "POTENTIALLY_HARMFUL_APPLICATION",
    "THREAT_TYPE_UNSPECIFIED",
)
PLATFORM_TYPES = ("ANY_PLATFORM",)
ENTRY_TYPES = ("URL",)


class LookupFailed(RuntimeError):
    """The threat service returned an error, so the status of the requested URLs is unknown."""


def build_batch_payloads(
    requests_df: DataFrame, batch_size: int = MAX_BATCH_SIZE
) -> DataFrame:
    """Split cleaned requests into consecutive batches in ``row_id`` order and build each batch's JSON payload."""
    _validate_batch_size(batch_size)
    ranked_df = RangedOrder.by_value(
        requests_df.select("row_id", "url"), col("row_id")
    ).ranks()
    batches_df = ranked_df.groupBy(
        expr(f"(rank - 1) div {batch_size} + 1").alias("batch_no")
    ).agg(
        count("*").cast("int").alias("url_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        sort_array(collect_list(struct("rank", "url"))).getField("url").alias("urls"),
    )
    return batches_df.withColumn("payload", _build_payload(col("urls")))


def _build_payload(urls: Column) -> Column:
    client = struct(
        lit(lurescan.__name__).alias("clientId"),
        lit(lurescan.__version__).alias("clientVersion"),
    )
    threat_info = struct(
        lit(list(THREAT_TYPES)).alias("threatTypes"),
        lit(list(PLATFORM_TYPES)).alias("platformTypes"),
        lit(list(ENTRY_TYPES)).alias("threatEntryTypes"),
        transform(urls, lambda url: struct(url.alias("url"))).alias("threatEntries"),
    )
    return to_json(struct(client.alias("client"), threat_info.alias("threatInfo")))


def _is_successful(response: Column) -> Column:
    is_object = response.isNotNull() & col("body").rlike(r"^\s*\{")
    return is_object & variants.get_field(response, "$.error").isNull()


def filter_failed_responses(responses_df: DataFrame) -> DataFrame:
    """Return responses whose ``body`` is missing, is not a JSON object or reports an error.

    A failed response must never be treated as 'no match'.
    """
    return responses_df.filter(
        ~_is_successful(variants.parse_json(responses_df, "body"))
    )


def parse_response_matches(responses_df: DataFrame) -> DataFrame:
    """Explode successful responses to one row per match: ``pos``, ``url``, ``threat_type`` and full ``match_json``."""
    id_cols = [name for name in responses_df.columns if name != "body"]
    matches = when(
        _is_successful(col("reply")), variants.get_array_field("reply", "$.matches")
    )
    return (
        responses_df.withColumn("reply", variants.parse_json(responses_df, "body"))
        .select(*id_cols, posexplode_outer(matches).alias("pos", "match"))
        .select(
            *id_cols,
            "pos",
            variants.get_string_field("match", "$.threat.url").alias("url"),
            variants.get_string_field("match", "$.threatType").alias("threat_type"),
            to_json("match").alias("match_json"),
        )
        .filter(col("match_json").startswith("{"))
    )


def build_call_verdicts(calls_df: DataFrame) -> DataFrame:
    """Build a verdict for each non-null element of a call's ``urls`` from its first match in that call's response.

    Each input row has a call's ``response_id``, ``sent_at``, ``urls`` and response ``body``. Failed responses are
    skipped.
    """
    successful_df = calls_df.filter(
        _is_successful(variants.parse_json(calls_df, "body"))
    )
    urls_df = successful_df.select(
        "response_id", "sent_at", posexplode("urls").alias("pos", "url")
    ).dropna(subset="url")
    first_match = min_by(struct("threat_type", "match_json"), "pos").alias("match")
    matches_df = (
        parse_response_matches(calls_df.select("response_id", "body"))
        .groupBy("response_id", "url")
        .agg(first_match)
    )
    return urls_df.join(matches_df, ["response_id", "url"], "left").select(
        "response_id",
        "pos",
        "url",
        when(col("match").isNull(), LEGITIMATE).otherwise(PHISHING).alias("label"),
        "match.threat_type",
        coalesce("match.match_json", lit("{}")).alias("match_json_obj"),
        format_log_time(col("sent_at")).alias("request_time"),
    )


def find_unanswered_calls(calls_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the calls to retry, with a ``reason`` stating whether the response 'failed' or is 'missing'."""
    succeeded = _is_successful(variants.parse_json(responses_df, "body"))
    outcomes_df = calls_df.join(
        responses_df.select("response_id", succeeded.alias("succeeded")),
        "response_id",
        "left",
    )
    reason = when(col("succeeded").isNull(), "missing").otherwise("failed")
    return outcomes_df.filter("succeeded IS NOT true").select(
        *calls_df.columns, reason.alias("reason")
    )


def lookup_urls(
    requests_df: DataFrame,
    service: LookupService,
    batch_size: int = MAX_BATCH_SIZE,
    connections: int | None = None,
) -> DataFrame:
    """Add ``label``, ``threat_type`` and ``match_json`` to cleaned requests by calling a service from the executors.

    Each distinct URL is looked up once, from at most ``connections`` tasks, and the responses are checkpointed so that
    reading the result does not call the service again. Raises ``LookupFailed`` if any response failed.
    """
    _validate_batch_size(batch_size)

    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_urls = chain.from_iterable(
            batch["url"].to_pylist() for batch in batches
        )
        while urls := list(islice(pending_urls, batch_size)):
            yield pa.record_batch({"body": pa.array([service(urls)], pa.string())})

    distinct_urls_df = requests_df.select("url").distinct()
    if connections:
        distinct_urls_df = distinct_urls_df.repartition(connections)
    responses_df = materialize(distinct_urls_df.mapInArrow(call_service, "body string"))
    if failure := filter_failed_responses(responses_df).first():
        raise LookupFailed(f"the threat service answered: {failure.body}")
    blacklist_df = parse_response_matches(responses_df).withColumnRenamed(
        "pos", "entry_id"
    )
    return with_blacklist_label(requests_df, blacklist_df).withColumn(
        "threat_type", get_json_object("match_json", "$.threatType")
    )


def _validate_batch_size(batch_size: int) -> None:
    if not 1 <= batch_size <= MAX_BATCH_SIZE:
        raise ValueError(f"a batch holds 1 to {MAX_BATCH_SIZE} URLs, not {batch_size}")


def build_initial_threats(blacklist_df: DataFrame) -> DataFrame:
    """Build the threat table's seed rows: the first entry of each blacklisted URL, with null response metadata."""
    return get_first_matches(blacklist_df).select(
        "url",
        "match_json",
        "threat_type",
        lit(None).cast("timestamp").alias("received_at"),
        lit(None).cast("bigint").alias("response_id"),
        lit(None).cast("int").alias("pos"),
        lit(True).alias("is_seeded"),
    )


def build_threat_updates(responses_df: DataFrame) -> DataFrame:
    """Convert response matches to rows to upsert into the threat table."""
    return (
        parse_response_matches(responses_df)
        .filter(col("url").isNotNull())
        .withColumn("is_seeded", lit(False))
    )


def latest_threats(candidates: DataFrame) -> DataFrame:
    """Deduplicate stored threats and updates by URL, keeping the latest response's first match, or else the seed row.

    The merge is idempotent and independent of the order in which responses are applied.
    """
    recency = struct("received_at", "response_id", -col("pos"))
    entry = struct("match_json", "threat_type", "received_at", "response_id", "pos")
    latest_df = candidates.groupBy("url").agg(
        max_by(entry, recency).alias("entry"), bool_or("is_seeded").alias("is_seeded")
    )
    return latest_df.select("url", "entry.*", "is_seeded")


def threat_status() -> Column:
    """Return a threat table row's upsert status relative to the seed data: 'kept', 'updated' or 'inserted'."""
    return (
        when(col("response_id").isNull(), "kept")
        .when(col("is_seeded"), "updated")
        .otherwise("inserted")
    )
