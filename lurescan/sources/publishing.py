"""Crash-safe publishing of output that never deletes existing data.

Output is written to a hidden staging path and then renamed, so the file system must support atomic renames.
"""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from lurescan.session import run_concurrently
from lurescan.sources.folders import Location

Writer = Callable[[str], object]


def publish_atomically(target: Location, write_fn: Writer) -> None:
    """Call ``write_fn`` with a staging path, then atomically rename its output to ``target``."""
    parent_dir, separator, _ = target.path.rpartition("/")
    staging_dir = Location(
        target.spark, f"{parent_dir}{separator}_draft-{uuid.uuid4().hex}"
    )
    write_fn(staging_dir.path)
    staging_dir.move_to(target)


def append_idempotent(
    spark: SparkSession, path: str, idempotency_key: str, write_fn: Writer
) -> None:
    """Append the files produced by ``write_fn`` to a directory, exactly once per ``idempotency_key``.

    The emptied ``_appends/<idempotency_key>`` directory remains as the commit marker for the append.
    """
    table_dir = Location(spark, path)
    staging_dir = table_dir / f"_appends/{idempotency_key}"
    if not staging_dir.exists():
        publish_atomically(staging_dir, write_fn)
    run_concurrently(
        spark,
        lambda name: (staging_dir / name).move_to(table_dir / name),
        staging_dir.names(),
    )


def replace(spark: SparkSession, path: str, write_fn: Writer) -> None:
    """Replace ``path`` with the output of ``write_fn``, which may read from ``path``.

    The previous contents are backed up to ``<path>.replaced/<time>`` and must be cleaned up manually.
    """
    target = Location(spark, path)

    def write_and_back_up(staging_path: str) -> None:
        write_fn(staging_path)
        if target.exists():
            target.move_to(_backup_location(target) / str(time.time_ns()))

    publish_atomically(target, write_and_back_up)


def restore_if_interrupted(spark: SparkSession, path: str) -> None:
    """Restore the latest backup of ``path`` if ``replace`` was interrupted between its two renames."""
    target = Location(spark, path)
    if not target.exists() and (backups := _backup_location(target).names()):
        (_backup_location(target) / backups[-1]).move_to(target)


def _backup_location(target: Location) -> Location:
    return Location(target.spark, f"{target.path}.replaced")
