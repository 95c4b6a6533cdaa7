"""An append-only CSV log of verdicts, shared by the bulk check, feed and post ingestion jobs.

Each append gets an increasing sequence number, and each row records its request's ``source``, ``source_id`` and
``pos``, so the global order of verdicts can be reconstructed from the rows regardless of file layout.
"""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lurescan.sources import csv_tables, publishing
from lurescan.sources.folders import Location
from lurescan.sources.tables import create_literal_df

LOG_ORDER = ("append_no", "source_id", "pos")
VERDICT_COLUMNS = (
    "url",
    "match_json_obj",
    "discover_time",
    "pulled_time",
    "request_time",
    "label",
)
_COLUMNS = ["append_no", "source", "source_id", "pos", *VERDICT_COLUMNS]

# Request key columns for each source. The first is logged as ``source_id``.
_KEY_COLUMNS_BY_SOURCE = {
    "bulk": ("row_id",),
    "feed": ("snapshot_seq",),
    "post": ("post_id", "pos"),
    "migrated": ("row_id",),
}

# The counter is an empty directory whose name ends in the last allocated append number. Renaming it claims the next.
_COUNTER_PREFIX = "_last-append-"


class VerdictLog:
    """A verdict log stored in one directory. Any other data at the path is rejected and left unmodified."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)
        if self._folder.is_file() or csv_tables.read_header(spark, path) not in (
            [],
            _COLUMNS,
        ):
            raise ValueError(
                f"{path} is a plain file or lacks the order of its appends; "
                f"copy it with 'lurescan migrate-log --old {path} --log <new folder>' and continue that folder"
            )

    def append(
        self, verdicts_df: DataFrame, source: str, idempotency_key: str | None = None
    ) -> int:
        """Append one source's verdicts, once per ``idempotency_key``. Return the number of rows this call wrote."""
        row_counts = []

        def write_verdicts(staging_path: str) -> None:
            metadata_columns = {
                "append_no": lit(self._claim_number()),
                "source": lit(source),
                "source_id": col(_KEY_COLUMNS_BY_SOURCE[source][0]),
                "pos": (
                    col("pos") if "pos" in _KEY_COLUMNS_BY_SOURCE[source] else lit(0)
                ),
            }
            observation = Observation()
            log_df = (
                verdicts_df.withColumns(metadata_columns)
                .select(_COLUMNS)
                .observe(observation, count("*").alias("rows"))
            )
            csv_tables.write_csv(log_df, staging_path)
            row_counts.append(observation.get["rows"])

        publishing.append_idempotent(
            self._spark,
            self._folder.path,
            idempotency_key or uuid.uuid4().hex,
            write_verdicts,
        )
        return sum(row_counts)

    def read(self) -> DataFrame:
        """Read the full log, or return an empty DataFrame if nothing has been appended yet."""
        if not any(self._folder.each_name()):
            fields = (
                f"{name} {csv_tables.COLUMN_TYPES.get(name, 'string')}"
                for name in _COLUMNS
            )
            return create_literal_df(self._spark, [], ", ".join(fields))
        return csv_tables.read_typed_csv(self._spark, self._folder.path)

    def read_source(self, source: str) -> DataFrame:
        """Read one source's verdicts, restoring the original key column names."""
        source_df = (
            self.read()
            .filter(col("source") == source)
            .withColumnRenamed("source_id", _KEY_COLUMNS_BY_SOURCE[source][0])
        )
        return source_df.select(*_KEY_COLUMNS_BY_SOURCE[source], *VERDICT_COLUMNS)

    def _claim_number(self) -> int:
        """Allocate the next append number. If two writers race for the same number, one fails and can be retried."""
        if not (counters := self._folder.names_starting_with(_COUNTER_PREFIX)):
            max_append_no = self.read().agg(F.max("append_no")).first()[0]
            counters = [f"{_COUNTER_PREFIX}{max_append_no or 0:012d}"]
            (self._folder / counters[0]).make_folder()
        append_no = int(counters[-1].removeprefix(_COUNTER_PREFIX)) + 1
        (self._folder / counters[-1]).move_to(
            self._folder / f"{_COUNTER_PREFIX}{append_no:012d}"
        )
        return append_no
