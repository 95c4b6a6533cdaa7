"""NumPy work inside tasks: viewing array columns as matrices and adding up what the partitions compute."""

import gc
import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# No task, and no caller, receives more partial sums than this.
FAN_IN = 32

_PARTIAL_SUMS_SCHEMA = "piece int, sums array<double>"


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equally long lists as a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """An Arrow column with one list per row of a matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 up in the smallest type that holds them, for keeping or sending but not for arithmetic."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def concat_ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of some ranges, end to end."""
    numbers = (firsts + sizes - sizes.cumsum()).repeat(sizes)
    numbers += np.arange(len(numbers))
    return numbers


def raise_malloc_trim_threshold() -> None:
    """Spare a task that makes and drops many arrays of a few megabytes from getting fresh pages for each of them.

    On Linux a process keeps up to twice as much freed memory as its largest freed block below 32 MiB.
    """
    np.empty(30 << 20, np.uint8)


@cache
def expect_short_tasks() -> None:
    """Spare a worker from searching all its loaded modules for garbage after each of thousands of short tasks."""
    gc.collect()
    gc.freeze()


def sum_over_partitions(
    rows: DataFrame,
    partitions: int,
    measure: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Add up the vectors that ``measure`` makes of each of the rows' ``partitions``.

    The sum is taken as a tree and in partition order, so it is the same to the last bit on every run.
    """

    def measure_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _build_partial_sum_table(
            TaskContext.get().partitionId(), measure(batches)
        ).to_batches()

    def add_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return _build_partial_sum_table(key[0].as_py(), _merge_partial_sums(group))

    partial = rows.mapInArrow(measure_partition, _PARTIAL_SUMS_SCHEMA)
    while partitions > FAN_IN:
        grouped = partial.withColumn(
            "parent", (col("piece") / FAN_IN).cast("int")
        ).groupBy("parent")
        partial = grouped.applyInArrow(add_group, _PARTIAL_SUMS_SCHEMA)
        partitions = math.ceil(partitions / FAN_IN)
    return _merge_partial_sums(partial.toArrow())


def _build_partial_sum_table(piece: int, sums: np.ndarray) -> pa.Table:
    lists = pa.ListArray.from_arrays([0, len(sums)], sums.astype(np.float64))
    return pa.table({"piece": pa.array([piece], pa.int32()), "sums": lists})


def _merge_partial_sums(partial: pa.Table) -> np.ndarray:
    return as_matrix(partial.sort_by("piece")["sums"]).sum(axis=0)
