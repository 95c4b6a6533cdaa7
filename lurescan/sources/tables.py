"""Schemas and readers for the input tables, each stored as a ``<table>.parquet`` file or directory in a data directory."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurescan.sources.folders import Location

SCHEMAS = {
    "crawl_pages": (
        "page string, crawl_date date, client string, site_rank bigint, is_root_page boolean, root_page string"
    ),
    "evaluation_urls": "row_id bigint, url string, label int",
    "external_predictions": "row_id bigint, url string, label int",
    "feed_snapshots": (
        "snapshot_seq bigint, pulled_at timestamp, url string, discover_time string, brand string, ip string"
    ),
    "host_rules": "entry string, list_name string",
    "ingest_posts": "post_id bigint, received_at timestamp, body string",
    "labelled_urls": "row_id bigint, url string, label string",
    "lookup_batches": "response_id bigint, sent_at timestamp, urls array<string>",
    "lookup_requests": "row_id bigint, url string, discover_time string, pulled_time string",
    "lookup_responses": "response_id bigint, received_at timestamp, body string",
    "model_outputs": (
        "row_id bigint, model string, split string, true_label int, probabilities array<double>, margin double"
    ),
    "net_weights": "net string, layer string, row_no int, token string, weights array<double>",
    "threat_entries": "entry_id bigint, url string, match_json string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from any path using the table's declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_crawl(
    spark: SparkSession, path: str, crawl_date: date, client: str | None
) -> DataFrame:
    """Read the crawl for one date and client, or for all clients if ``client`` is None.

    If the data is partitioned by ``crawl_date``, partition pruning limits the scan to that date.
    """
    pages_df = read_with_schema(spark, path, "crawl_pages").where(
        col("crawl_date") == lit(crawl_date.isoformat()).cast("date")
    )
    return pages_df if client is None else pages_df.where(col("client") == client)


def read_stream_with_schema(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet from a directory or a single file using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = Location(spark, path)
    if source.is_file():
        # The file stream source accepts only directories and globs, so use a glob that matches just this file.
        parent_dir, separator, filename = source.path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{filename}}}")
    return reader.parquet(source.path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local values, such as model parameters, that can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
