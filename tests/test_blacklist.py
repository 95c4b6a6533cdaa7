"""Test feed timestamps, threat lookups and the persisted threat table, using a fake service and responses."""

import json

import pytest
from pyspark.sql.functions import col

from lurescan.functions.times import format_log_time, parse_feed_time
from lurescan.jobs.blacklist import check_urls, merge_replies, seed_threat_table
from lurescan.operators import partitioning
from lurescan.operators.threat_service import LookupFailed, lookup_urls
from lurescan.plans.blacklist import build_request_verdicts
from lurescan.sources.blacklists import read_blacklist, open_threat_table
from lurescan.sources.tables import read_table, create_literal_df, table_path
from tests.support import get_physical_plan, collect_sorted_rows

FEED_TIMES = {
    "01-07-2025 12:00:00 UTC": "01/07/25 14:00:00",
    " 1-12-2025 2:0:0UTC ": "01/12/25 03:00:00",
    "26-10-2025 00:30:00": "26/10/25 02:30:00",
    "26-10-2025 01:30:00": "26/10/25 02:30:00",
    "09-03-2025 01:30:00": "09/03/25 02:30:00",
    "29-02-2025 00:00:00": None,
    "01-07-2025 12:60:00": None,
    "01-07-2025 12:00:60": None,
    "01-07-25 12:00:00": None,
    "01-07-2025 12:00:00 CET": None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_feed_times_format_as_berlin_time_in_any_session_timezone(
    spark, settings, zone
):
    settings("spark.sql.session.timeZone", zone)
    times_df = create_literal_df(spark, zip(FEED_TIMES), "given string").select(
        "given", format_log_time(parse_feed_time("given"))
    )
    assert dict(times_df.collect()) == FEED_TIMES


@pytest.fixture
def requests(spark):
    return spark.range(100).select(
        col("id").alias("row_id"), (col("id") % 40).cast("string").alias("url")
    )


def test_looks_up_each_url_once_in_bounded_batches(spark, requests):
    lookup_count = spark.sparkContext.accumulator(0)

    def fake_service(urls):
        lookup_count.add(len(urls))
        matches = [
            {"threatType": threat_type, "threat": {"url": url}}
            for threat_type in "BA"
            for url in urls
            if "7" in url
        ]
        return json.dumps(
            {"matches": matches} if len(urls) <= 3 else {"error": "too many"}
        )

    result_df = lookup_urls(requests, fake_service, batch_size=3, connections=2)
    assert result_df.count() == 100
    for row in result_df.collect():
        assert (row.label, row.threat_type) == (
            (0, "B") if "7" in row.url else (1, None)
        )
    assert lookup_count.value == 40


@pytest.mark.parametrize("reply", ['{"error": {"code": 429}}', "<html>", "[]", None])
def test_lookup_raises_on_error_or_malformed_response(requests, reply):
    with pytest.raises(LookupFailed):
        lookup_urls(requests, lambda urls: reply)


def test_rejects_oversized_batches(requests):
    with pytest.raises(ValueError, match="1 to 500"):
        lookup_urls(requests, lambda urls: "{}", batch_size=501)


def test_merge_replies_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    entries, responses = (
        read_table(spark, odd_dir, name)
        for name in ("threat_entries", "lookup_responses")
    )
    bulk_path = str(tmp_path / "at_once")
    incremental_path = str(tmp_path / "piecemeal")
    seed_threat_table(entries, bulk_path)
    merge_replies(responses, bulk_path)
    merge_replies(responses.filter("response_id >= 60"), incremental_path)
    seed_threat_table(entries, incremental_path)
    merge_replies(responses.filter("response_id < 120"), incremental_path)

    merged = collect_sorted_rows(open_threat_table(spark, bulk_path).read())
    assert (
        collect_sorted_rows(open_threat_table(spark, incremental_path).read()) == merged
    )
    assert collect_sorted_rows(read_blacklist(spark, bulk_path).drop("entry_id")) == [
        row[:2] for row in merged
    ]


def test_large_blacklist_is_prefiltered_with_semi_join(spark, odd_dir, monkeypatch):
    def build_verdicts():
        return build_request_verdicts(spark, odd_dir).drop("request_time")

    expected = collect_sorted_rows(build_verdicts())
    monkeypatch.setattr(partitioning, "LARGE_TABLE_BYTES", 0)
    assert "LeftSemi, BuildRight" in get_physical_plan(build_verdicts())
    assert collect_sorted_rows(build_verdicts()) == expected


def test_rejects_url_list_missing_timestamp_column(spark, odd_dir, tmp_path):
    (tmp_path / "list.csv").write_text("url,pulled_time\na,b\n")
    with pytest.raises(ValueError, match="discover_time"):
        check_urls(
            spark,
            str(tmp_path / "list.csv"),
            table_path(odd_dir, "threat_entries"),
            str(tmp_path / "log"),
        )
