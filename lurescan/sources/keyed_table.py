"""A merge-on-read Parquet table with one row per key, for upserts on clusters whose table formats lack MERGE.

Each upsert writes a new part, and reads merge the parts. A part is compacted only once the newer parts together have
at least as many rows, which keeps both the part count and write amplification low.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lurescan.sources.folders import Location
from lurescan.sources.publishing import publish_atomically

_VERSION_PREFIX = "version-"
_MANIFEST_FILE = "_manifest.json"


class KeyedTable:
    """A versioned table in one directory. Supports one writer at a time; readers see only committed versions.

    ``merge_fn`` reduces rows to one per key. Its result must not depend on row order or how rows are split into parts.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._combine = merge_fn
        self._own_versions: set[str] = set()

    def exists(self) -> bool:
        return bool(self._latest()[1])

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        if not (parts := list(self._latest()[1])):
            raise FileNotFoundError(f"no table has been written at {self._folder.path}")
        return self._combine(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def upsert(self, updates_df: DataFrame, idempotency_key: str | None = None) -> None:
        """Merge rows into the table. Repeating the most recent ``idempotency_key`` is a no-op, so replays are safe."""
        last_idempotency_key, row_counts_by_part = self._latest()
        if idempotency_key is not None and idempotency_key == last_idempotency_key:
            return
        parts = list(row_counts_by_part)
        row_counts = list(row_counts_by_part.values())
        num_retained = next(
            (
                i
                for i, count in enumerate(row_counts)
                if count <= sum(row_counts[i + 1 :])
            ),
            len(parts),
        )
        merged_df = self._combine(updates_df)
        if parts[num_retained:]:
            merged_df = self._combine(
                merged_df.unionByName(self._read(parts[num_retained:]))
            )
        version = f"{_VERSION_PREFIX}{int(parts[-1].removeprefix(_VERSION_PREFIX)) + 1 if parts else 1:010d}"

        def write_version(staging_path: str) -> None:
            merged_df.write.parquet(staging_path)
            row_count = (
                self._spark.read.schema(merged_df.schema).parquet(staging_path).count()
            )
            manifest = {
                "token": idempotency_key,
                "parts": dict(zip(parts[:num_retained], row_counts))
                | {version: row_count},
            }
            (Location(self._spark, staging_path) / _MANIFEST_FILE).write_text(
                json.dumps(manifest)
            )

        publish_atomically(self._folder / version, write_version)
        self._own_versions.add(version)
        # Retain the previous version's parts, since a concurrent reader may still be using them.
        self._remove_own_versions(but={*parts, version})

    def _remove_own_versions(self, but: set[str]) -> None:
        """Delete versions written by this instance, except those in ``but``. Versions from earlier runs are kept."""
        for version in self._own_versions - but:
            (self._folder / version).remove()
        self._own_versions &= but

    def _latest(self) -> tuple[str | None, dict[str, int]]:
        """Return the last upsert's idempotency key and the row count of each active part, oldest first."""
        if not (versions := self._folder.names_starting_with(_VERSION_PREFIX)):
            return None, {}
        manifest = json.loads(
            (self._folder / f"{versions[-1]}/{_MANIFEST_FILE}").read_text()
        )
        return manifest["token"], manifest["parts"]

    def _read(self, parts: list[str]) -> DataFrame:
        return self._spark.read.parquet(
            *(f"{self._folder.path}/{part}" for part in parts)
        )
