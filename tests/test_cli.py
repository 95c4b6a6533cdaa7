"""Test the CLI commands end to end, in the order a user would run them."""

import pytest

from lurescan import cli
from lurescan.plans.classifiers import load_feature_vectors
from lurescan.sources.csv_tables import (
    read_feature_table,
    read_text_csv,
    read_typed_csv,
)
from lurescan.sources.tables import read_table, table_path
from lurescan.streaming.submissions import hourly_table
from lurescan.streaming.verdicts import confusion_table, verdict_table
from tests.support import collect_sorted_rows, write_table


def run_cli(command, **options):
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"lurescan {command}" in capsys.readouterr().out


def test_blacklist_evaluation_pipeline_end_to_end(spark, small_dir, tmp_path):
    features = tmp_path / "features"
    log = tmp_path / "log"
    rules = table_path(small_dir, "host_rules")
    blacklist = write_table(
        tmp_path / "listed.parquet", "threat_entries", [(1, "http://bad.test/1", "{}")]
    )
    (tmp_path / "mixed.csv").write_text(
        "URL, Label\nhttp://bad.test/1,0\n http://bad.test/2 ,0.0\nx.test,1\n,0\n"
    )
    (tmp_path / "asked.csv").write_text(
        "url,discover_time,pulled_time\nhttp://bad.test/1,,\nhttp://bad.test/2,,\n"
    )

    run_cli(
        "split-by-label",
        urls=tmp_path / "mixed.csv",
        phishing=tmp_path / "bad",
        legitimate=tmp_path / "good",
    )
    run_cli(
        "sample-crawl",
        crawl=table_path(small_dir, "crawl_pages"),
        output=tmp_path / "sample",
        target=10,
        limit=4,
    )
    run_cli(
        "extract-features",
        label=0,
        urls=tmp_path / "bad",
        rules=rules,
        features=features,
    )
    run_cli(
        "extract-features",
        label=1,
        urls=tmp_path / "sample",
        rules=rules,
        features=features,
    )
    ids_and_labels = collect_sorted_rows(
        read_feature_table(spark, str(features)).select("row_id", "label")
    )
    assert [label for _, label in ids_and_labels] == [0, 0, 1, 1, 1, 1] and len(
        dict(ids_and_labels)
    ) == 6

    for input_name in ("asked.csv", "sample", "asked.csv"):
        run_cli("check-urls", urls=tmp_path / input_name, blacklist=blacklist, log=log)
    assert (
        read_typed_csv(spark, str(log))
        .select("append_no", "source_id")
        .distinct()
        .count()
        == 8
    )
    run_cli("reconcile", features=features, log=log)
    run_cli("evaluate", truth=features, verdicts=log, report=tmp_path / "report")
    confusion_df = spark.read.parquet(str(tmp_path / "report/confusion_matrix"))
    assert [row[2] for row in collect_sorted_rows(confusion_df)] == [1, 1, 0, 4]

    for _ in range(2):
        run_cli("export-urls", features=features, output=tmp_path / "export")
    export_df = read_text_csv(spark, str(tmp_path / "export"))
    assert export_df.columns == ["url"] and export_df.count() == 6

    run_cli(
        "profile", training=features, evaluation=features, report=tmp_path / "profile"
    )
    assert (
        spark.read.parquet(str(tmp_path / "profile/correlations")).count()
        == 2 * 28 * 28
    )
