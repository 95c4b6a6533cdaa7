"""Test table reconciliation and detector evaluation against hand-computed examples."""

import pytest

from lurescan.jobs.evaluation import evaluate_detector, reconcile_tables
from lurescan.operators.features import with_features
from lurescan.operators.host_rules import HostRules
from lurescan.plans import inputs, profile
from lurescan.sources import csv_tables
from lurescan.sources.folders import Location
from lurescan.sources.tables import create_literal_df
from tests.support import Stopped, collect_sorted_rows, fail_on_call

LABEL_SCHEMA = "url string, label int"


def test_detector_report_has_expected_metrics(spark, tmp_path):
    truth_df = create_literal_df(
        spark,
        [("a", 0), ("a", 0), ("b", 0), ("b", 1), ("c", 1), ("unjudged", 1)],
        LABEL_SCHEMA,
    )
    verdicts_df = create_literal_df(
        spark,
        [("a", 0), ("b", 1), ("c", 0), ("c", 2), ("x", 0), ("x", 1), (None, 0)],
        LABEL_SCHEMA,
    )
    report = evaluate_detector(truth_df, verdicts_df, str(tmp_path))

    assert collect_sorted_rows(report.confusion_matrix) == [
        (0, 0, 2, 0.6),
        (0, 1, 1, 0.6),
        (1, 0, 1, 0.6),
        (1, 1, 1, 0.6),
    ]
    expected_f1 = {
        "phishing": 2 / 3,
        "legitimate": 1 / 2,
        "macro": 7 / 12,
        "weighted": 0.6,
    }
    assert dict(report.summary.select("line", "f1").collect()) == pytest.approx(
        expected_f1
    )
    assert report.summary.first().auc == pytest.approx(7 / 12)
    assert collect_sorted_rows(report.roc_points) == [(0, 0), (1 / 3, 1 / 2), (1, 1)]
    assert collect_sorted_rows(report.class_balance) == [
        (0, "Phishing (0)", 3, 50),
        (1, "Legit (1)", 3, 50),
    ]
    audit = spark.read.parquet(str(tmp_path / "audit")).first()
    assert (audit.truth_rows, audit.verdict_rows, audit.matched_rows) == (6, 7, 5)
    assert (
        audit.truth_conflicting_urls,
        audit.verdict_conflicting_urls,
        audit.verdict_invalid_labels,
    ) == (1, 1, 1)


def test_empty_input_yields_zero_metrics_and_null_auc(spark, tmp_path):
    empty_df = create_literal_df(spark, [], LABEL_SCHEMA)
    summary = evaluate_detector(empty_df, empty_df, str(tmp_path)).summary
    assert [row[1:] for row in summary.collect()] == [(0, 0, 0, 0, 0, 0, None)] * 4


def test_hot_key_on_both_sides_is_counted_without_join_explosion(spark, tmp_path):
    duplicates_df = spark.range(1_000_000).selectExpr("'a' AS url", "0 AS label")
    assert (
        evaluate_detector(duplicates_df, duplicates_df, str(tmp_path))
        .audit.first()
        .matched_rows
        == 10**12
    )


def test_reconcile_keeps_first_rows_intact_and_recovers_from_crash(spark, tmp_path):
    features_path = str(tmp_path / "features")
    log_path = str(tmp_path / "log")
    urls_df = create_literal_df(
        spark,
        [(2, "a", 1), (1, "a ", 0), (3, "b", 1)],
        f"row_id bigint, {LABEL_SCHEMA}",
    )
    features_df = with_features(urls_df, HostRules({}))
    csv_tables.write_csv(features_df, features_path)
    (tmp_path / "log").write_text("url,note,label\nc,,0\na,first,1\na,second,0\n")

    with fail_on_call(Location, "move_to", 3), pytest.raises(Stopped):
        reconcile_tables(spark, features_path, log_path)
    for _ in range(2):
        assert reconcile_tables(spark, features_path, log_path) == 1
        assert collect_sorted_rows(csv_tables.read_typed_csv(spark, log_path)) == [
            ("a", "first", 1)
        ]
        assert collect_sorted_rows(
            csv_tables.read_feature_table(spark, features_path)
        ) == [(1, "a", *collect_sorted_rows(features_df)[0][2:])]


def test_preview_returns_first_rows_of_each_feature_table(spark, odd_dir):
    all_rows = collect_sorted_rows(inputs.load_all_features(spark, odd_dir))
    first_rows = [
        [row for row in all_rows if row[0] == dataset][:5]
        for dataset in ("evaluation", "training")
    ]
    assert (
        collect_sorted_rows(profile.preview_features(spark, odd_dir))
        == first_rows[0] + first_rows[1]
    )
