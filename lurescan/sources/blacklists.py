"""Readers for blacklists stored as plain Parquet or as a keyed threat table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lurescan.operators.threat_service import latest_threats
from lurescan.sources.keyed_table import KeyedTable
from lurescan.sources.tables import read_with_schema


def open_threat_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a blacklist table that supports upserts from threat service responses."""
    return KeyedTable(spark, path, latest_threats)


def read_blacklist(spark: SparkSession, path: str) -> DataFrame:
    """Read ``entry_id``, ``url`` and ``match_json`` from plain Parquet or a keyed threat table."""
    threat_table = open_threat_table(spark, path)
    if threat_table.exists():
        return threat_table.read().select(
            lit(0).cast("bigint").alias("entry_id"), "url", "match_json"
        )
    return read_with_schema(spark, path, "threat_entries")
