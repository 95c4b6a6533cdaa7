"""Intermediate tables on shared storage, which truncate lineage, survive executor loss and have a known size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lurescan.functions.text import quoted
from lurescan.operators.partitioning import lookup_join
from lurescan.sources.folders import Location
from lurescan.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MOST_BROADCAST_ROWS = 2_000_000

# A scan decodes thousands of rows from a row group at once, so megabyte-sized rows need small row groups.
LARGE_CELL_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 4 << 20,
    "parquet.column.statistics.enabled": False,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table written to scratch storage by the current run."""

    rows: DataFrame
    _folder: str

    def discard(self) -> None:
        """Delete the table's files. Call this only when nothing will read the table again."""
        Location(self.rows.sparkSession, self._folder).remove()


def materialize(
    df: DataFrame,
    name: str,
    *,
    packed: bool = False,
    partition_by: tuple[str, ...] = (),
) -> MaterializedTable:
    """Write a DataFrame to a new scratch directory. Set ``packed`` for rows with large, already compressed values.

    Shuffle files are deleted as soon as the write finishes; by default they remain until the next garbage collection.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**(LARGE_CELL_WRITE_OPTIONS if packed else {})).partitionBy(
            *partition_by
        ).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path).select(*map(quoted, df.columns)),
        path,
    )


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a narrow, numeric materialized table, broadcasting it if it is small and salting hot keys otherwise."""
    if lookup_df.count() <= MOST_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return lookup_join(df, lookup_df, join_keys, how)
