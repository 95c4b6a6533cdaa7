"""Tests for feed, crawl, profiling and comparison operators using synthetic data and hand-computed results."""

from datetime import timedelta

import pytest

from lurescan.operators import profiling
from lurescan.operators.host_rules import HostRules
from lurescan.operators.url_parts import with_domain_parts
from lurescan.sources.tables import SCHEMAS, create_literal_df
from tests.odd_tables import START_TIME
from tests.support import collect_sorted_rows

# 'a' persists, drops out, then reappears duplicated; 'b' is added then removed; 'c' is only in the last snapshot.
POLLS = {1: "a", 2: "ab", 3: "b", 4: "aac"}
ENTRIES = {
    "a": ("26-10-2025 00:30:00 UTC", " Bank"),
    "b": ("26-10-2025 00:45:00", "bank"),
    "c": ("soon", None),
}


@pytest.fixture
def history(spark):
    rows = [
        (seq, START_TIME + timedelta(minutes=10 * seq), url, *ENTRIES[url], "")
        for seq, urls in POLLS.items()
        for url in urls
    ]
    return create_literal_df(spark, rows, SCHEMAS["feed_snapshots"])


def test_summary_statistics_histograms_and_distribution_shift(spark):
    rows = [("old", 0, x) for x in (1, 2, 3, 10)] + [("new", 0, x) for x in (3, 11)]
    datasets_df = create_literal_df(spark, rows, "dataset string, label int, x int")
    baseline_df = datasets_df.filter("dataset = 'old'")
    assert profiling.describe(baseline_df, ["x"]).first()[2:] == pytest.approx(
        (4, 4, (50 / 3) ** 0.5, 1, 1.75, 2.5, 4.75, 10)
    )
    histogram_df = profiling.compute_histograms(baseline_df, ["x"], bins=3).drop(
        "dataset", "column_name"
    )
    assert collect_sorted_rows(histogram_df) == [
        (0, 1, 4, 3),
        (1, 4, 7, 0),
        (2, 7, 10, 1),
    ]
    assert collect_sorted_rows(
        profiling.compute_distribution_shift(datasets_df, "old", "new", ["x"])
    ) == [(0, "x", 4, 7, 0.5)]


@pytest.mark.parametrize("most_inline", [100, 0])
def test_suffix_wildcard_matches_one_label_at_any_position(spark, most_inline):
    entries = [(entry, "public") for entry in ("*.*.xa", "a.*.xb", "!own.*.xa")]
    rules = HostRules.from_table(
        create_literal_df(spark, entries, SCHEMAS["host_rules"]), most_inline
    )
    suffix_by_host = {
        "d.c.B.xa": "c.B.xa",
        "b.xa": "",
        "d.own.b.xa": "b.xa",
        "d.A.z.xb": "A.z.xb",
        "d.b.z.xb": "",
    }
    domain_parts_df = with_domain_parts(
        create_literal_df(spark, zip(suffix_by_host), "url string"), rules
    )
    assert dict(domain_parts_df.select("url", "suffix").collect()) == suffix_by_host
