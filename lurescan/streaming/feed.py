"""Streaming jobs that detect and process new entries in phishing feed snapshots.

Each incoming row is compared with the previous snapshot. The landing zone is therefore the only state, and results
don't depend on how files are split into micro-batches. A snapshot can be deleted once its successor has been
processed. Streaming deduplication is unsuitable here because it would drop entries that disappear and later reappear.

The feed's schema may evolve by adding, reordering or dropping columns. Rows are compared on, and retain, only the
columns shared with the previous snapshot, so a schema change does not make existing entries look new.
"""

import logging
from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from lurescan.models.classifier import Classifier, classify_urls
from lurescan.operators import blacklist, feed
from lurescan.operators.host_rules import HostRules
from lurescan.sources.blacklists import read_blacklist
from lurescan.sources.csv_tables import (
    align_columns,
    append_csv_idempotent,
    read_header,
)
from lurescan.sources.folders import Location
from lurescan.sources.publishing import append_idempotent
from lurescan.sources.scratch import cached
from lurescan.sources.snapshots import Header, SnapshotLandingZone
from lurescan.sources.verdict_log import VerdictLog
from lurescan.streaming import batches
from lurescan.streaming.batches import Pace

log = logging.getLogger(__name__)

POLL_TRIGGER = Pace(interval_seconds=300)
_REQUIRED_COLUMNS = ["url", "discover_time"]


def watch_feed(
    spark: SparkSession,
    landing_path: str,
    blacklist_path: str,
    archive_path: str,
    log_path: str,
    checkpoint: str,
    trigger: Pace = POLL_TRIGGER,
) -> StreamingQuery:
    """Append each new feed entry to a CSV archive and its blacklist verdict to the verdict log.

    Entries missing the ``url`` or ``discover_time`` column are archived without a verdict, with one warning per affected
    snapshot. A new archive uses the first snapshot's columns. The blacklist is reloaded for every micro-batch.
    """
    landing = SnapshotLandingZone(spark, landing_path)
    verdict_log = VerdictLog(spark, log_path)

    def archive_and_check(entries_df: DataFrame, idempotency_key: str) -> None:
        with cached(entries_df):
            archive_columns = read_header(spark, archive_path) or _get_initial_columns(
                landing
            )
            if dropped_columns := [
                name
                for name in feed.entry_columns(entries_df)
                if name not in archive_columns
            ]:
                log.warning(
                    "%s has no columns %s, so these are not archived",
                    archive_path,
                    dropped_columns,
                )
            append_csv_idempotent(
                align_columns(entries_df, archive_columns),
                archive_path,
                idempotency_key,
            )

            requests_df = align_columns(
                entries_df, [*feed.POLL_COLUMNS, *_REQUIRED_COLUMNS]
            )
            is_complete = col("url").isNotNull() & col("discover_time").isNotNull()
            for seq, count in sorted(
                requests_df.filter(~is_complete)
                .groupBy("snapshot_seq")
                .count()
                .collect()
            ):
                log.warning(
                    "snapshot %d: %d new entries were only archived, as they need %s",
                    seq,
                    count,
                    _REQUIRED_COLUMNS,
                )
            if set(_REQUIRED_COLUMNS) <= set(entries_df.columns):
                lookups_df = feed.as_lookup_requests(requests_df.filter(is_complete))
                verdict_log.append(
                    blacklist.build_verdicts(
                        lookups_df, read_blacklist(spark, blacklist_path)
                    ),
                    "feed",
                    idempotency_key,
                )

    return _stream_new_entries(spark, landing, archive_and_check, checkpoint, trigger)


def score_feed(
    spark: SparkSession,
    landing_path: str,
    model: Classifier,
    rules: HostRules,
    blacklist_path: str,
    scores_path: str,
    checkpoint: str,
    trigger: Pace = POLL_TRIGGER,
) -> StreamingQuery:
    """Append each new feed URL to a Parquet table with its model score, predicted label and blacklist label."""

    def score_batch(entries_df: DataFrame, idempotency_key: str) -> None:
        predictions_df = classify_urls(
            align_columns(entries_df, ["snapshot_seq", "url"]), model, rules
        )
        blacklist_df = read_blacklist(spark, blacklist_path)
        scores_df = blacklist.with_blacklist_label(
            predictions_df, blacklist_df, "blacklist_label"
        ).select(
            "snapshot_seq",
            "url",
            "score",
            col("pred_label").alias("model_label"),
            "blacklist_label",
        )
        append_idempotent(spark, scores_path, idempotency_key, scores_df.write.parquet)

    return _stream_new_entries(
        spark,
        SnapshotLandingZone(spark, landing_path),
        score_batch,
        checkpoint,
        trigger,
    )


def _stream_new_entries(
    spark: SparkSession,
    landing: SnapshotLandingZone,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: Pace,
) -> StreamingQuery:
    def process_new_files(files_df: DataFrame, idempotency_key: str) -> None:
        paths_by_seq = defaultdict(list)
        for seq, path in files_df.collect():
            paths_by_seq[seq].append(path)
        headers = {
            seq: landing.header(seq)
            for seq in {*paths_by_seq, *(seq - 1 for seq in paths_by_seq)}
        }
        snapshot_groups = defaultdict(dict)
        for seq in filter(headers.get, sorted(paths_by_seq)):
            has_all_files = len(paths_by_seq[seq]) == landing.file_count(seq)
            snapshot_groups[headers[seq], headers[seq - 1], has_all_files][seq] = (
                paths_by_seq[seq]
            )
        if snapshot_groups:
            entry_dfs = (
                _read_new_entries(landing, paths, *group_key)
                for group_key, paths in snapshot_groups.items()
            )
            entries_df = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs
            )
            baseline_seq = _get_baseline_snapshot(
                landing, Location(spark, checkpoint) / "baseline"
            )
            handler(
                entries_df.filter(col("snapshot_seq") > baseline_seq), idempotency_key
            )

    return batches.start(
        landing.arrivals(trigger.files_per_batch),
        process_new_files,
        checkpoint,
        trigger,
    )


def _read_new_entries(
    landing: SnapshotLandingZone,
    paths_by_seq: dict[int, list[str]],
    header: Header,
    previous_header: Header,
    has_all_files: bool,
) -> DataFrame:
    """Return the new rows from snapshots sharing ``header`` whose predecessors share ``previous_header`` (possibly empty).

    A complete snapshot in the same batch as its successor is read once and used as both current and previous data.
    """
    current_paths = [
        path for snapshot_paths in paths_by_seq.values() for path in snapshot_paths
    ]
    previous_paths = [
        landing.path_of(seq - 1) for seq in paths_by_seq if seq - 1 not in paths_by_seq
    ]
    has_entry_columns = not set(header) <= set(feed.POLL_COLUMNS)
    if (
        has_all_files
        and has_entry_columns
        and header == previous_header
        and len(previous_paths) < len(paths_by_seq)
    ):
        is_in_batch = col("snapshot_seq").isin(list(paths_by_seq))
        # Snapshots read only for comparison don't need pulled_at, so null it out in case it cannot be parsed.
        snapshots_df = landing.read(
            [*current_paths, *previous_paths], header
        ).withColumn("pulled_at", when(is_in_batch, col("pulled_at")))
        return feed.not_in_previous(snapshots_df).filter(is_in_batch)
    snapshots_df = landing.read(current_paths, header)
    if not previous_header:
        return feed.clean_entries(snapshots_df)
    common_columns = [
        name
        for name in snapshots_df.columns
        if name in (*previous_header, *feed.POLL_COLUMNS)
    ]
    previous_df = landing.read(
        (landing.path_of(seq - 1) for seq in paths_by_seq), previous_header
    )
    return feed.not_in_previous(
        align_columns(snapshots_df, common_columns),
        align_columns(previous_df, common_columns),
    )


def _get_initial_columns(landing: SnapshotLandingZone) -> list[str]:
    header = next(filter(None, map(landing.header, landing.numbers())))
    return [name for name in header if name not in feed.POLL_COLUMNS]


def _get_baseline_snapshot(landing: SnapshotLandingZone, marker_dir: Location) -> int:
    """Return the earliest snapshot's sequence number, persisted on first use. This baseline yields no new entries."""
    if not marker_dir.names():
        (marker_dir / str(landing.numbers()[0])).make_folder()
    return int(marker_dir.names()[0])
