"""Tests for CSV tables, publishing, keyed tables and the scratch directory."""

import itertools
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lurescan.sources import csv_tables, publishing, scratch
from lurescan.sources.folders import Location
from lurescan.sources.keyed_table import KeyedTable
from lurescan.sources.tables import read_crawl, read_table, create_literal_df
from tests.support import Stopped, get_physical_plan, collect_sorted_rows, fail_on_call

# Synthetic strings covering CSV quoting, escaping and encoding edge cases.
EDGE_CASE_FRAGMENTS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "#",
    "\0",
    "\ufeff",
    "é",
    "null",
]
EDGE_CASE_TEXTS = [
    "".join(fragments)
    for size in range(4)
    for fragments in itertools.product(EDGE_CASE_FRAGMENTS, repeat=size)
]


@pytest.mark.parametrize("columns", [1, 3])
def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path, columns):
    schema = ", ".join(f"c{index} string" for index in range(columns))
    df = create_literal_df(
        spark,
        ([text] * columns for text in [*EDGE_CASE_TEXTS, "c0", "x" * 20_000]),
        schema,
    )
    csv_tables.write_csv(df, str(tmp_path / "table"))
    assert collect_sorted_rows(
        csv_tables.read_text_csv(spark, str(tmp_path / "table"))
    ) == collect_sorted_rows(df)


def test_reads_external_csv_with_bom_and_padded_headers(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(
        '\ufeff URL ,other.column,Label\r\n"a,""b""",x,1\r\nNA,y,\r\n'.encode()
    )
    resolved_df = csv_tables.resolve_columns(
        csv_tables.read_text_csv(spark, str(path)), ["url", "label"], ["row_id"]
    )
    assert resolved_df.columns == ["url", "label"]
    assert collect_sorted_rows(resolved_df) == [("NA", ""), ('a,"b"', "1")]


@pytest.mark.parametrize("headers", ["address string", "`URL` string, ` url` string"])
def test_rejects_missing_or_ambiguous_columns(spark, headers):
    with pytest.raises(ValueError, match="expected one column 'url'"):
        csv_tables.resolve_columns(create_literal_df(spark, [], headers), ["url"])


@pytest.mark.parametrize("columns", [1, 3])
def test_splittable_csv_round_trips_or_rejects_unsupported_text(
    spark, settings, tmp_path, columns
):
    settings(csv_tables.SPLIT_FILES_SETTING, True)
    settings("spark.sql.files.maxPartitionBytes", 1_000)

    def round_trip(path, texts):
        schema = ", ".join(f"c{index} string" for index in range(columns))
        csv_tables.write_csv(
            create_literal_df(
                spark, ([text] * columns for text in texts), schema
            ).coalesce(1),
            path,
        )
        return csv_tables.read_text_csv(spark, path)

    single_line_texts = [
        text for text in [*EDGE_CASE_TEXTS, "c0"] if not {"\n", "\r"} & set(text)
    ]
    texts_without_bom = [
        text for text in single_line_texts if not text.startswith("\ufeff")
    ]
    supported_texts = [
        text
        for text in texts_without_bom
        if columns > 1 or not text or text.strip(" \0")
    ]
    actual_df = round_trip(str(tmp_path / "table"), supported_texts)
    assert (
        collect_sorted_rows(actual_df)
        == sorted((text,) * columns for text in supported_texts)
        and actual_df.rdd.getNumPartitions() > 1
    )
    for index, text in enumerate(
        ["a\nb", "a\rb", "\ufeffa"] + [" \0"] * (columns == 1)
    ):
        with pytest.raises(ValueError, match="must be off"):
            round_trip(str(tmp_path / f"refused-{index}"), [text])


def test_rejects_append_to_single_file(spark, tmp_path):
    (tmp_path / "list.csv").write_text("id\n1\n")
    with pytest.raises(NotADirectoryError, match="move it into a new folder"):
        csv_tables.append_csv(spark.range(1), str(tmp_path / "list.csv"))
    assert (tmp_path / "list.csv").read_text() == "id\n1\n"


def test_missing_file_fails(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_tables.read_text_csv(spark, str(tmp_path / "nothing.csv"))


def test_append_aligns_columns_with_existing_schema(spark, tmp_path):
    path = str(tmp_path / "archive")
    assert (
        csv_tables.append_csv(
            create_literal_df(spark, [("1", "2")], "a string, b string"), path
        )
        == 1
    )
    assert (
        csv_tables.append_csv(
            create_literal_df(spark, [("3", "4")], "c string, a string"), path
        )
        == 1
    )
    assert csv_tables.append_csv(create_literal_df(spark, [], "a string"), path) == 0
    assert collect_sorted_rows(csv_tables.read_text_csv(spark, path)) == [
        ("1", "2"),
        ("4", ""),
    ]


@pytest.mark.parametrize("failing_move", [1, 2, 3])
def test_retrying_interrupted_append_is_idempotent(spark, tmp_path, failing_move):
    path = str(tmp_path / "log")
    df = spark.range(0, 30, numPartitions=3).toDF("row_id")
    with fail_on_call(Location, "move_to", failing_move), pytest.raises(Stopped):
        csv_tables.append_csv_idempotent(df, path, "first")
    for _ in range(2):
        csv_tables.append_csv_idempotent(df, path, "first")
    assert collect_sorted_rows(
        csv_tables.read_typed_csv(spark, path)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("failing_move", [1, 2])
def test_interrupted_replace_recovers_without_data_loss(spark, tmp_path, failing_move):
    path = str(tmp_path / "table")
    csv_tables.replace_csv(spark.range(3), path)
    with fail_on_call(Location, "move_to", failing_move), pytest.raises(Stopped):
        csv_tables.replace_csv(spark.range(1), path)
    publishing.restore_if_interrupted(spark, path)
    assert csv_tables.read_text_csv(spark, path).count() == 3

    csv_tables.replace_csv(
        csv_tables.read_text_csv(spark, path).filter("id = '2'"), path
    )
    assert collect_sorted_rows(csv_tables.read_text_csv(spark, path)) == [("2",)]
    assert csv_tables.read_text_csv(spark, f"{path}.replaced/*").count() == 3


def make_counts_table(spark, table_dir):
    return KeyedTable(
        spark,
        str(table_dir),
        lambda df: df.groupBy("id").agg(F.sum("count").alias("count")),
    )


def upsert_counts(table, df, token=None):
    table.upsert(df.withColumn("count", lit(1)), token)


def test_upsert_is_incremental_and_idempotent(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    upsert_counts(table, spark.range(0), "empty")
    assert table.read().count() == 0
    upsert_counts(table, spark.range(200_000), "all")
    for _ in range(2):
        upsert_counts(table, spark.range(30), "few")
    assert collect_sorted_rows(
        table.read().groupBy(col("count").alias("value")).count()
    ) == [(1, 199_970), (2, 30)]
    assert spark.read.parquet(str(max(tmp_path.glob("version-*")))).count() == 30


def test_compaction_removes_only_versions_from_current_run(spark, tmp_path):
    upsert_counts(make_counts_table(spark, tmp_path), spark.range(1))
    reopened_table = make_counts_table(spark, tmp_path)
    for _ in range(5):
        upsert_counts(reopened_table, spark.range(1))
    assert sorted(int(path.name[-2:]) for path in tmp_path.glob("version-*")) == [
        1,
        5,
        6,
    ]
    assert collect_sorted_rows(reopened_table.read()) == [(0, 6)]


def test_read_crawl_uses_partition_pruning_and_predicate_pushdown(
    spark, small_dir, tmp_path
):
    pages_df = read_table(spark, small_dir, "crawl_pages")
    crawl_date = date(2025, 10, 1)
    pages_df.write.partitionBy("crawl_date").parquet(str(tmp_path / "crawl"))
    crawl_df = read_crawl(spark, str(tmp_path / "crawl"), crawl_date, "desktop")
    assert (
        crawl_df.count()
        == pages_df.filter("crawl_date = '2025-10-01' AND client = 'desktop'").count()
        > 0
    )
    assert "PartitionFilters: [isnotnull(crawl_date" in get_physical_plan(crawl_df)
    assert "EqualTo(client,desktop)" in get_physical_plan(crawl_df)


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "x").startswith("hdfs:///shared/x-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(make_fake_session("yarn", {}), "x")
