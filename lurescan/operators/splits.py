"""Stratified splits and folds with exact sizes.

Each class is ordered by a hash of the unique ``row_id``, so assignment depends only on the seed and not on the order
or partitioning of the input; ``randomSplit`` and ``sampleBy`` guarantee neither that nor exact sizes. Only the rows
at split boundaries are collected. Every other row is assigned by comparison with these, without a shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from lurescan.labels import LABELS, LEGITIMATE, PHISHING
from lurescan.operators.ranking import RangedOrder, seeded_hash

SEED = 42
NUM_FOLDS = 3
HOLDOUT_FRACTION = Fraction(1, 5)


def count_by_label(df: DataFrame) -> dict[int, int]:
    """Return the row count for each of the two labels."""
    return dict(
        zip(
            LABELS,
            df.agg(*(count_if(col("label") == label) for label in LABELS)).first(),
        )
    )


def lookup_by_label(values: Mapping[int, float | str]) -> Column:
    """Map each row's label to its entry in ``values``."""
    return when(col("label") == PHISHING, values[PHISHING]).otherwise(
        values[LEGITIMATE]
    )


def compute_holdout_sizes(
    class_sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate a fraction of all rows, rounded up, across the classes using the largest remainder method."""
    total = sum(class_sizes.values())
    target_size = math.ceil(total * fraction)
    quotas = {
        label: Fraction(target_size * size, total or 1)
        for label, size in class_sizes.items()
    }
    holdout_sizes = {label: math.floor(quota) for label, quota in quotas.items()}
    labels_by_remainder = sorted(
        class_sizes, key=lambda label: (holdout_sizes[label] - quotas[label], label)
    )
    for label in labels_by_remainder[: target_size - sum(holdout_sizes.values())]:
        holdout_sizes[label] += 1
    return holdout_sizes


def with_split(
    df: DataFrame,
    holdout_names: Sequence[str] = ("test",),
    fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column. Each holdout in turn takes ``fraction`` of the remaining rows; the rest is 'train'."""
    remaining, split_sizes = count_by_label(df), {}
    for name in holdout_names:
        split_sizes[name] = compute_holdout_sizes(remaining, fraction)
        remaining = {
            label: remaining[label] - split_sizes[name][label] for label in LABELS
        }
    return df.withColumn(
        "split", _assign_stratified_splits(df, split_sizes, "train", seed)
    )


def with_folds(df: DataFrame, k: int = NUM_FOLDS, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold`` column for ``k`` folds. Within a class, fold sizes differ by at most one."""
    class_sizes = count_by_label(df)
    fold_sizes = {
        fold: {label: len(range(fold, class_sizes[label], k)) for label in LABELS}
        for fold in range(k - 1)
    }
    return df.withColumn("fold", _assign_stratified_splits(df, fold_sizes, k - 1, seed))


def _assign_stratified_splits(
    df: DataFrame,
    split_sizes: Mapping[str | int, Mapping[int, int]],
    default: str | int,
    seed: int,
) -> Column:
    """Assign each class's rows, in hash order, to splits of the given sizes. Remaining rows get ``default``."""
    end_ranks = {
        label: list(accumulate(sizes[label] for sizes in split_sizes.values()))
        for label in LABELS
    }
    order = RangedOrder.shuffled(df.select("row_id", "label"), ["row_id"], seed)
    boundaries = order.ranks(
        ["label"], only=[rank for label in LABELS for rank in end_ranks[label]]
    ).collect()
    boundary_ids = {
        (row.label, row.rank): lit(row.row_id).cast(df.schema["row_id"].dataType)
        for row in boundaries
    }

    def sort_key(row_id: Column) -> Column:
        return struct(seeded_hash([row_id], seed).alias("draw"), row_id.alias("row_id"))

    cases = (
        when(
            (col("label") == label)
            & (sort_key(col("row_id")) <= sort_key(boundary_ids[label, rank])),
            split,
        )
        for label in LABELS
        for split, rank in zip(split_sizes, end_ranks[label])
        if rank
    )
    return coalesce(*cases, lit(default))


def compute_class_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Compute per-row weights that give every non-empty class the same total and preserve the overall total."""
    num_classes = sum(size > 0 for size in sizes.values())
    return {
        label: sum(sizes.values()) / (num_classes * size) if size else 0.0
        for label, size in sizes.items()
    }


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both classes the same total weight."""
    return df.withColumn(
        "weight", lookup_by_label(compute_class_weights(count_by_label(df)))
    )
