"""Intermediate results stored under the cluster's ``spark.checkpoint.dir`` so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lurescan.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lurescan-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint to avoid recomputation when a plan reads it several times."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def carried(
    spark: SparkSession, start: RDD, steps_per_checkpoint: int
) -> Iterator[Callable[[Callable], RDD]]:
    """Yield a step function that maps a state RDD to the next state. Run an action on each state before the next step.

    Periodic checkpoints truncate the lineage. Each is deleted once a newer one is written, and the last one on exit.
    """
    get_shared_dir(spark)
    state_rdds, checkpointed_rdds, step_count = [], [], 0

    def release_states(num_retained: int) -> None:
        while len(state_rdds) > num_retained:
            state_rdds.pop(0).unpersist()
        while len(checkpointed_rdds) > num_retained:
            if checkpoint_path := checkpointed_rdds.pop(0).getCheckpointFile():
                Location(spark, checkpoint_path).remove()

    def advance_state(update_fn: Callable) -> RDD:
        nonlocal step_count
        release_states(num_retained=1)
        state_rdds.append(
            (state_rdds[-1] if state_rdds else start)
            .map(update_fn)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        step_count += 1
        if step_count % steps_per_checkpoint == 0:
            state_rdds[-1].checkpoint()
            checkpointed_rdds.append(state_rdds[-1])
        return state_rdds[-1]

    try:
        yield advance_state
    finally:
        release_states(num_retained=0)
