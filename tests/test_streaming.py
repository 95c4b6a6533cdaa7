"""Tests that streaming results match batch results regardless of file arrival order, crashes and restarts."""

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from lurescan.plans import feed_sql, replays_sql
from lurescan.plans.blacklist_sql import MALFORMED_POSTS
from lurescan.plans.classifiers import load_feature_vectors
from lurescan.plans.evaluation import load_ground_truth
from lurescan.sources.csv_tables import read_text_csv
from lurescan.sources.folders import Location
from lurescan.sources.keyed_table import KeyedTable
from lurescan.sources.snapshots import write_history_to_landing
from lurescan.sources.tables import read_table, table_path
from lurescan.sources.verdict_log import VerdictLog
from lurescan.streaming import feed, lookups, submissions, verdicts
from lurescan.streaming.batches import AVAILABLE_NOW, Pace
from tests.support import (
    assert_matches_sql,
    open_duckdb,
    collect_sorted_rows,
    fail_on_call,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(None, files_per_batch=1)


@pytest.fixture(scope="module")
def duck(odd_dir):
    with open_duckdb(odd_dir) as connection:
        yield connection


@pytest.fixture
def blacklist(odd_dir):
    return table_path(odd_dir, "threat_entries")


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def run_roughly(odd_dir, tmp_path):
    """Return a runner that streams a table from three files in reverse row order, with a restart and a crash."""

    def run(table_name, start_query, injected_failure):
        reversed_table = pq.read_table(table_path(odd_dir, table_name))[::-1]
        rows_per_file = len(reversed_table) // 3 + 1
        (tmp_path / "landing").mkdir()
        pq.write_table(reversed_table[:rows_per_file], tmp_path / "landing/0.parquet")
        start_query().awaitTermination()
        for index in (1, 2):
            pq.write_table(
                reversed_table.slice(index * rows_per_file, rows_per_file),
                tmp_path / f"landing/{index}.parquet",
            )
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def fail_after_version_commit():
    return fail_on_call(KeyedTable, "_remove_own_versions", 1)


def write_landing_file(tmp_path, snapshot_seq, *lines):
    snapshot_dir = tmp_path / f"landing/snapshot_seq={snapshot_seq}"
    snapshot_dir.mkdir(parents=True)
    (snapshot_dir / "feed.csv").write_text("\n".join(lines) + "\n")


def test_watch_feed_handles_empty_snapshots_reappearing_urls_and_duplicates(
    spark, tmp_path, at
):
    blacklist_path = write_table(
        tmp_path / "listed.parquet",
        "threat_entries",
        [(2, "c", "later"), (1, "c", "first")],
    )

    def run_watcher():
        query = feed.watch_feed(
            spark,
            at("landing"),
            blacklist_path,
            at("archive"),
            at("log"),
            at("state"),
            AVAILABLE_NOW,
        )
        query.awaitTermination()
        return collect_sorted_rows(
            VerdictLog(spark, at("log"))
            .read()
            .select("source_id", "url", "match_json_obj", "label")
        )

    header = "url,discover_time,target.name"
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive/old.csv").write_text("target.name,sector,url\nx,y,z\n")
    write_landing_file(tmp_path, 7, header, "a,,A", "b,,B")
    assert run_watcher() == []
    write_landing_file(tmp_path, 8, header, " b ,,B", "c,,C", "c,,C", ",,D")
    assert run_watcher() == [(8, "c", "first", 0)] * 2
    (tmp_path / "landing/snapshot_seq=7").rename(tmp_path / "cleared")
    write_landing_file(tmp_path, 9, header, "a,,A", "c,,C")
    write_landing_file(tmp_path, 10, header)
    write_landing_file(tmp_path, 11, header, "a,,A")
    assert run_watcher()[2:] == [(9, "a", "{}", 1), (11, "a", "{}", 1)]
    expected_archive = (
        [("A", "", "a")] * 2 + [("C", "", "c")] * 2 + [("D", "", ""), ("x", "y", "z")]
    )
    assert collect_sorted_rows(read_text_csv(spark, at("archive"))) == expected_archive


def test_snapshot_can_span_micro_batches(spark, tmp_path, at, blacklist):
    for seq in range(5):
        write_landing_file(
            tmp_path, seq, "url", "always", f"first of {seq}", f"second of {seq - 1}"
        )
        (tmp_path / f"landing/snapshot_seq={seq}/more.csv").write_text(
            f"url\nsecond of {seq}\n"
        )
    trigger = Pace(None, files_per_batch=7)
    feed.watch_feed(
        spark, at("landing"), blacklist, at("archive"), at("log"), at("state"), trigger
    ).awaitTermination()
    expected = [
        (f"{prefix} of {seq}",) for prefix in ("first", "second") for seq in range(1, 5)
    ]
    assert collect_sorted_rows(read_text_csv(spark, at("archive"))) == expected


def test_feed_without_discover_time_is_only_archived(
    spark, tmp_path, at, blacklist, caplog
):
    write_landing_file(tmp_path, 0, "url")
    write_landing_file(tmp_path, 1, "url", "a")
    with caplog.at_level(logging.WARNING):
        query = feed.watch_feed(
            spark,
            at("landing"),
            blacklist,
            at("archive"),
            at("log"),
            at("state"),
            Pace(1),
        )
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(read_text_csv(spark, at("archive"))) == [("a",)]
    assert not (tmp_path / "log").exists()
    assert "discover_time" in caplog.text


def test_watch_feed_handles_empty_landing_dir_and_schema_drift(
    spark, tmp_path, at, caplog
):
    blacklist_path = write_table(
        tmp_path / "listed.parquet", "threat_entries", [(1, "c", "{}")]
    )

    def run_watcher():
        query = feed.watch_feed(
            spark,
            at("landing"),
            blacklist_path,
            at("archive"),
            at("log"),
            at("state"),
            AVAILABLE_NOW,
        )
        query.awaitTermination()

    for dir_name in ("landing", "archive"):
        (tmp_path / dir_name).mkdir()
    (tmp_path / "archive/start.csv").write_text("url,discover_time,ip\n")
    run_watcher()
    write_landing_file(tmp_path, 1, "url,discover_time", "a,t")
    write_landing_file(tmp_path, 2, "url,discover_time,ip", "a,t,1", "b,t,2")
    run_watcher()
    write_landing_file(tmp_path, 3, "ip,url,discover_time", "1,a,t", "9,b,t", "3,c,t")
    write_landing_file(tmp_path, 4, "url,ip", "c,3", "d,4")
    write_landing_file(tmp_path, 5, "url,discover_time,ip", "d,t,4", "e,t,5")
    write_landing_file(tmp_path, 6, "url,discover_time,ip", "f,t,6")
    with caplog.at_level(logging.WARNING):
        run_watcher()
    expected_archive = [
        ("b", "t", ""),
        ("b", "t", "9"),
        ("c", "t", "3"),
        ("d", "", "4"),
        ("e", "", "5"),
        ("f", "t", "6"),
    ]
    assert collect_sorted_rows(read_text_csv(spark, at("archive"))) == expected_archive
    log_df = VerdictLog(spark, at("log")).read().select("source_id", "url", "label")
    assert collect_sorted_rows(log_df) == [
        (2, "b", 1),
        (3, "b", 1),
        (3, "c", 0),
        (6, "f", 1),
    ]
    assert [
        record.args[0] for record in caplog.records if "only archived" in record.message
    ] == [4, 5]


def test_out_of_order_requests_join_responses_after_crash(
    spark, odd_dir, duck, at, run_roughly
):
    paths = at("landing"), table_path(odd_dir, "lookup_responses")
    run_roughly(
        "lookup_batches",
        lambda: lookups.log_reply_verdicts(
            spark, *paths, at("log"), at("state"), ONE_FILE_PER_BATCH
        ),
        fail_on_call(Location, "move_to", 2),
    )
    log_df = spark.read.parquet(at("log"))
    assert_matches_sql(
        log_df.drop("match_json_obj"), duck, replays_sql.RESPONSE_VERDICTS
    )
    assert collect_sorted_rows(
        log_df.selectExpr("label", "match_json_obj = '{}'").distinct()
    ) == [(0, False), (1, True)]


def test_watch_feed_recovers_from_crash_between_archive_and_log_writes(
    spark, odd_dir, duck, at, blacklist
):
    def start_watcher():
        return feed.watch_feed(
            spark,
            at("landing"),
            blacklist,
            at("archive"),
            at("log"),
            at("state"),
            Pace(None, 3),
        )

    write_history_to_landing(
        read_table(spark, odd_dir, "feed_snapshots"), at("landing")
    )
    with fail_on_call(VerdictLog, "append", 2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_watcher().awaitTermination()
    start_watcher().awaitTermination()
    log_df = VerdictLog(spark, at("log")).read_source("feed")
    assert_matches_sql(log_df.drop("request_time"), duck, replays_sql.FEED_VERDICTS)
    expected_archive_sql = (
        f"SELECT * EXCLUDE (snapshot_seq) FROM ({feed_sql.FEED_SNAPSHOT_DIFF})"
    )
    assert_matches_sql(read_text_csv(spark, at("archive")), duck, expected_archive_sql)


def test_posts_are_logged_exactly_once(spark, duck, at, blacklist, run_roughly):
    run_roughly(
        "ingest_posts",
        lambda: submissions.ingest_posts(
            spark, at("landing"), blacklist, at("log"), at("state"), ONE_FILE_PER_BATCH
        ),
        fail_on_call(submissions, "unreadable_posts", 1),
    )
    log_df = VerdictLog(spark, at("log")).read_source("post")
    assert_matches_sql(log_df.drop("request_time"), duck, replays_sql.POST_VERDICTS)
    assert_matches_sql(
        spark.read.parquet(submissions.unreadable_path(at("log"))),
        duck,
        MALFORMED_POSTS,
    )


def test_late_and_duplicate_posts_are_counted_once_in_hourly_window(
    spark, duck, at, blacklist, run_roughly
):
    paths = at("landing"), blacklist, at("table"), at("state")
    run_roughly(
        "ingest_posts",
        lambda: submissions.track_hourly_verdicts(spark, *paths, ONE_FILE_PER_BATCH),
        fail_after_version_commit(),
    )
    assert_matches_sql(
        submissions.hourly_table(spark, at("table")).read(),
        duck,
        replays_sql.VERDICT_HOURLY_STREAM,
    )


def test_requests_are_upserted_exactly_once(spark, duck, at, blacklist, run_roughly):
    run_roughly(
        "lookup_requests",
        lambda: verdicts.upsert_verdicts(
            spark,
            at("landing"),
            blacklist,
            at("table"),
            at("state"),
            ONE_FILE_PER_BATCH,
        ),
        fail_after_version_commit(),
    )
    assert_matches_sql(
        verdicts.verdict_table(spark, at("table")).read(),
        duck,
        replays_sql.VERDICT_UPSERT_STREAM,
    )


def test_confusion_matrix_counts_verdicts_exactly_once(
    spark, odd_dir, duck, at, run_roughly
):
    labels_df = load_ground_truth(spark, odd_dir)
    run_roughly(
        "external_predictions",
        lambda: verdicts.track_confusion(
            spark,
            at("landing"),
            labels_df,
            at("table"),
            at("state"),
            ONE_FILE_PER_BATCH,
        ),
        fail_after_version_commit(),
    )
    assert_matches_sql(
        verdicts.confusion_table(spark, at("table")).read(),
        duck,
        replays_sql.DETECTOR_CONFUSION_STREAM,
    )
