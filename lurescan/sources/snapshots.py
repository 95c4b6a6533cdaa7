"""A feed's landing zone, with each poll stored as CSV files with headers in a ``snapshot_seq=<number>`` partition.

The producer must number polls consecutively and move each partition into place atomically and in order. A partition
with no rows, or a skipped sequence number, is an empty snapshot. The poll time comes from the ``pulled_at`` column if
present, and otherwise from the file modification time. Each snapshot's schema comes from its own header.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import LongType

from lurescan.sources.csv_tables import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    read_header,
    build_string_schema,
)
from lurescan.sources.folders import Location

Header = tuple[str, ...]

_PREFIX = "snapshot_seq="
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FIRST_RECORD = re.compile(rb'[\r\n]*(?:"[^"]*"|[^\r\n])*')
_HEADER_BYTES = 1 << 16


class SnapshotLandingZone:
    """A landing directory for feed snapshots, which may be empty."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._parsed_headers: dict[bytes | None, Header] = {}

    def numbers(self) -> list[int]:
        """Return the sorted sequence numbers of the available snapshots."""
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in self._folder.names_starting_with(_PREFIX)
        )

    def path_of(self, snapshot_seq: int | str) -> str:
        return f"{self._folder.path}/{_PREFIX}{snapshot_seq}"

    def file_count(self, snapshot_seq: int) -> int:
        return len(Location(self._spark, self.path_of(snapshot_seq)).names())

    def header(self, snapshot_seq: int) -> Header:
        """Return a snapshot's column names, or () if it has no files. Parsed headers are cached by raw first record."""
        snapshot_dir = Location(self._spark, self.path_of(snapshot_seq))
        for file in (snapshot_dir / name for name in snapshot_dir.each_name()):
            raw_header = (
                _FIRST_RECORD.match(file.read_start(_HEADER_BYTES))[0]
                if file.path.endswith(".csv")
                else None
            )
            if raw_header is None or raw_header not in self._parsed_headers:
                self._parsed_headers[raw_header] = tuple(
                    read_header(self._spark, file.path)
                )
            if self._parsed_headers[raw_header]:
                return self._parsed_headers[raw_header]
        return ()

    def read(self, paths: Iterable[str], header: Sequence[str]) -> DataFrame:
        """Read files or snapshot directories that share the same header."""
        reader = self._spark.read.schema(
            build_string_schema(header).add("snapshot_seq", LongType())
        )
        df = reader.options(basePath=self._folder.path, **READ_OPTIONS).csv(list(paths))
        timestamp_column = (
            "pulled_at" if "pulled_at" in header else "_metadata.file_modification_time"
        )
        return df.withColumn("pulled_at", col(timestamp_column).cast("timestamp_ltz"))

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame with the ``snapshot_seq`` and ``path`` of each new file."""
        reader = self._spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.load(
            self.path_of("*"),
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
        )
        snapshot_seq = regexp_extract("path", rf"/{_PREFIX}(-?\d+)/[^/]*$", 1).cast(
            "bigint"
        )
        return files_df.select(snapshot_seq.alias("snapshot_seq"), "path")


def write_history_to_landing(history_df: DataFrame, path: str) -> None:
    """Write stored feed history to a landing zone for replay. The consuming stream must not be running yet."""
    writer = (
        history_df.hint("rebalance", "snapshot_seq")
        .write.mode("append")
        .partitionBy("snapshot_seq")
    )
    writer.options(
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        **WRITE_OPTIONS,
    ).csv(path)
