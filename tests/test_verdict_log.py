"""Tests for the ordered, multi-source verdict log and its upstream JSON parsing. All inputs are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from lurescan.functions import variants
from lurescan.jobs.blacklist import check_urls, migrate_log
from lurescan.jobs.evaluation import reconcile_tables
from lurescan.operators import submissions, threat_service
from lurescan.operators.blacklist import get_first_matches
from lurescan.operators.features import with_features
from lurescan.operators.host_rules import HostRules
from lurescan.operators.reconciling import summarize_verdict_history
from lurescan.sources.csv_tables import write_csv
from lurescan.sources.tables import SCHEMAS, create_literal_df
from lurescan.sources.verdict_log import VERDICT_COLUMNS, VerdictLog
from lurescan.streaming.batches import AVAILABLE_NOW
from lurescan.streaming.feed import watch_feed
from lurescan.streaming.submissions import ingest_posts
from tests.odd_tables import START_TIME
from tests.support import collect_sorted_rows, write_table

DUPLICATE_KEY_JSON = '[{"url": "a"}, {"url": "lost", "x": 1, "x": 2, "url": "b"}]'
FORGED_SENTINEL_BODIES = [
    '[{"url": "c"}], {"end of text": true}] junk',
    '[{"url": "c"}], "0123"] junk',
]


def make_input_df(spark, table_name, rows):
    return create_literal_df(spark, rows, SCHEMAS[table_name])


def test_keeps_earliest_verdict_per_url_as_blacklist_grows(spark, tmp_path):
    def get_path(name):
        return str(tmp_path / name)

    def write_blacklist(*urls):
        return write_table(
            tmp_path / f"listed-{len(urls)}",
            "threat_entries",
            [(1, url, "{}") for url in urls],
        )

    def ingest_snapshot(snapshot_seq, blacklist_path, *urls):
        (tmp_path / f"feed/snapshot_seq={snapshot_seq}").mkdir(parents=True)
        lines = "".join(f"{url},{snapshot_seq}\n" for url in urls)
        (tmp_path / f"feed/snapshot_seq={snapshot_seq}/feed.csv").write_text(
            f"url,discover_time\n{lines}"
        )
        watch_feed(
            spark,
            get_path("feed"),
            blacklist_path,
            get_path("archive"),
            get_path("log"),
            get_path("watcher"),
            AVAILABLE_NOW,
        ).awaitTermination()

    (tmp_path / "asked.csv").write_text(
        "row_id,url,discover_time,pulled_time\n900,a,,\n"
    )
    check_urls(spark, get_path("asked.csv"), write_blacklist(), get_path("log"))
    ingest_snapshot(8, write_blacklist("a"))
    ingest_snapshot(9, write_blacklist("a"), "a", "b")
    ingest_snapshot(10, write_blacklist("a", "b"), "b", *["c"] * 50)
    bodies = [DUPLICATE_KEY_JSON, *FORGED_SENTINEL_BODIES, '[{"url": "d"}]']
    posts_path = write_table(
        tmp_path / "posts",
        "ingest_posts",
        [(n, START_TIME, body) for n, body in enumerate(bodies)],
    )
    ingest_posts(
        spark.newSession(),
        posts_path,
        write_blacklist(*"abcd"),
        get_path("log"),
        get_path("ingest"),
        AVAILABLE_NOW,
    ).awaitTermination()

    log = VerdictLog(spark, get_path("log"))
    ground_truth_df = make_input_df(
        spark, "evaluation_urls", [(n, url, 0) for n, url in enumerate("abd")]
    )
    assert collect_sorted_rows(
        summarize_verdict_history(log.read(), ground_truth_df)
    ) == [
        ("a", "bulk", 900, 1, 0, 3, 0),
        ("b", "feed", 9, 1, 0, 3, 0),
        ("c", "feed", 10, 1, 1, 50, None),
        ("d", "post", 3, 0, 0, 1, 0),
    ]
    write_csv(with_features(ground_truth_df, HostRules({})), get_path("features"))
    for _ in range(2):
        reconcile_tables(spark, get_path("features"), get_path("log"))
        assert collect_sorted_rows(log.read().select("url", "label")) == [
            ("a", 1),
            ("b", 1),
            ("d", 0),
        ]
        check_urls(spark, get_path("asked.csv"), write_blacklist("a"), get_path("log"))
    assert collect_sorted_rows(log.read().filter("url = 'a'").select("append_no")) == [
        (1,),
        (6,),
    ]


def test_single_file_log_is_migrated_without_modifying_source(spark, tmp_path):
    content = ",".join(VERDICT_COLUMNS) + "\na,{},,,,1\na,{},,,,0\n"
    (tmp_path / "old.csv").write_text(content)
    with pytest.raises(ValueError, match="migrate-log"):
        VerdictLog(spark, str(tmp_path / "old.csv"))
    assert migrate_log(spark, str(tmp_path / "old.csv"), str(tmp_path / "log")) == 2
    assert collect_sorted_rows(
        VerdictLog(spark, str(tmp_path / "log")).read().select("source_id", "label")
    ) == [(1, 1), (2, 0)]
    assert (tmp_path / "old.csv").read_text() == content


def test_json_parsing_accepts_duplicate_keys_and_rejects_trailing_text(spark):
    session = spark.newSession()
    posts_df = make_input_df(
        session,
        "ingest_posts",
        [
            (n, START_TIME, body)
            for n, body in enumerate([DUPLICATE_KEY_JSON, *FORGED_SENTINEL_BODIES])
        ],
    )
    assert collect_sorted_rows(
        submissions.parse_submitted_requests(posts_df).select("post_id", "pos", "url")
    ) == [(0, 0, "a"), (0, 1, "b")]
    assert collect_sorted_rows(
        submissions.unreadable_posts(posts_df).select("post_id")
    ) == [(1,), (2,)]

    match_json = '{"threatType": "MALWARE", "x": 1, "x": 2, "threat": {"url": "a"}}'
    responses_df = make_input_df(
        session, "lookup_responses", [(1, START_TIME, f'{{"matches": [{match_json}]}}')]
    )
    assert threat_service.filter_failed_responses(responses_df).count() == 0
    assert collect_sorted_rows(
        threat_service.parse_response_matches(responses_df).select("url", "threat_type")
    ) == [("a", "MALWARE")]
    assert (
        get_first_matches(
            make_input_df(session, "threat_entries", [(1, "a", match_json)])
        )
        .first()
        .threat_type
        == "MALWARE"
    )


def test_unparseable_body_over_size_threshold_raises(spark, monkeypatch):
    monkeypatch.setattr(variants, "SURELY_READABLE_BYTES", 10)
    assert (
        submissions.unreadable_posts(
            make_input_df(spark, "ingest_posts", [(1, START_TIME, DUPLICATE_KEY_JSON)])
        ).count()
        == 0
    )
    with pytest.raises(PySparkException, match="too large"):
        submissions.unreadable_posts(
            make_input_df(
                spark, "ingest_posts", [(1, START_TIME, DUPLICATE_KEY_JSON[:-1])]
            )
        ).count()


def test_verdict_join_spreads_hot_url_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    schema = (
        "post_id bigint, pos int, url string, discover_time string, pulled_time string"
    )
    requests_df = create_literal_df(
        spark, ((1, pos, "a", "", "") for pos in range(2_000)), schema
    )
    joined_df = submissions.join_verdicts_with_request_times(
        requests_df, make_input_df(spark, "threat_entries", [])
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000**2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )
