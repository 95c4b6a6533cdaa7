"""Base class and shared helpers for classifiers on the 27 features.

Training requires ``row_id``, ``label`` and the ``features`` array; scoring requires only ``features``.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lurescan.labels import LEGITIMATE, PHISHING
from lurescan.models.ranges import SearchSpace, Hyperparameters
from lurescan.operators import metrics
from lurescan.operators.cleaning import clean_urls, decode_urls
from lurescan.operators.features import with_feature_vector, with_features
from lurescan.operators.host_rules import HostRules
from lurescan.operators.partitioning import choose_partition_count, sort_hash
from lurescan.session import run_concurrently
from lurescan.sources import publishing
from lurescan.sources.folders import Location
from lurescan.sources.scratch import cached, materialize

MODEL_FILE = "model.json"

_MAX_ROWS_PER_PARTITION = 500_000


class Trial(NamedTuple):
    """A single cross-validation fit: its hyperparameters and the held-out fold, if any."""

    setting: Hyperparameters
    held_out: int | None = None


class Classifier(ABC):
    """A fitted classifier. Each subclass is a model family with default hyperparameters and a search space."""

    family: ClassVar[str]
    defaults: ClassVar[Hyperparameters]
    space: ClassVar[SearchSpace]
    threshold: ClassVar[float] = 0.5

    setting: Hyperparameters

    @classmethod
    def fit(cls, rows: DataFrame, **setting: Any) -> Self:
        """Train with the family's default hyperparameters, overridden by ``setting``."""
        return cls._fit(
            rows.select("row_id", "label", "features"), cls.complete(setting)
        )

    @classmethod
    def refit(cls, rows: DataFrame, setting: Hyperparameters) -> Self:
        """Refit with the best hyperparameters of a search, using the same training procedure as ``held_out_f1``."""
        return cls.fit(rows, **setting)

    @classmethod
    def complete(cls, setting: Hyperparameters) -> Hyperparameters:
        """Fill in missing hyperparameters from the defaults and reject unknown ones."""
        if unknown := sorted(set(setting) - set(cls.defaults)):
            raise ValueError(f"{cls.family} has no parameters {unknown}")
        return {**cls.defaults, **setting}

    @classmethod
    def held_out_f1(
        cls, rows: DataFrame, trials: Sequence[Trial], pos_label: int
    ) -> list[float]:
        """Fit each trial and return its F1 on the held-out ``fold``. Subclasses override this to share computation."""

        def run_trial(trial: Trial) -> float:
            is_held_out = col("fold") == trial.held_out
            predictions = cls.fit(rows.filter(~is_held_out), **trial.setting).predict(
                rows.filter(is_held_out)
            )
            return f1_by_trial(predictions.withColumn("trial", lit(0)), 1, pos_label)[0]

        return run_concurrently(rows.sparkSession, run_trial, trials)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the phishing ``score`` and the thresholded ``pred_label``."""
        return self._with_score(rows).withColumn(
            "pred_label", label_from_score(self.threshold)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save everything needed for scoring to a directory that ``families.load_classifier`` can load."""

        def write_model(staging_dir: str) -> None:
            metadata = {
                "family": self.family,
                "setting": self.setting,
                "state": self._store(spark, staging_dir),
            }
            (Location(spark, staging_dir) / MODEL_FILE).write_text(json.dumps(metadata))

        publishing.replace(spark, path, write_model)

    @classmethod
    @abstractmethod
    def restore(
        cls, spark: SparkSession, path: str, setting: Hyperparameters, state: dict
    ) -> Self:
        """Restore a saved model from its directory and the state returned by ``_store``."""

    @classmethod
    @abstractmethod
    def _fit(cls, rows: DataFrame, setting: Hyperparameters) -> Self:
        """Train with fully specified hyperparameters."""

    @abstractmethod
    def _with_score(self, rows: DataFrame) -> DataFrame:
        """Add the ``score`` column."""

    @abstractmethod
    def _store(self, spark: SparkSession, folder: str) -> dict:
        """Write large model artifacts under ``folder`` and return the remaining state as JSON-serializable values."""


def label_from_score(threshold: float = 0.5) -> Column:
    """Return the phishing label where ``score`` is at least ``threshold``, and the legitimate label otherwise."""
    return when(col("score") >= threshold, PHISHING).otherwise(LEGITIMATE)


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Checkpoint one row per ``features``, ``label`` and ``fold``, with its ``count``; ``fold`` defaults to 0.

    The features are small counts and flags, so most rows are duplicates, increasingly so as the corpus grows.
    Models that support sample weights run all their passes over this table.
    """
    return materialize(
        rows.groupBy("features", "label", column_or_default(rows, "fold", 0)).count()
    )


def column_or_default(rows: DataFrame, name: str, default: int) -> Column:
    """Return the named column, or a literal ``default`` if the column is missing."""
    return col(name) if name in rows.columns else lit(default).alias(name)


def f1_by_trial(predictions: DataFrame, num_trials: int, pos_label: int) -> list[float]:
    """Compute F1 per ``trial`` from ``label`` and ``pred_label``, weighted by ``count`` if present; 0 if undefined."""
    weight = column_or_default(predictions, "count", 1)
    confusion_df = metrics.compute_confusion_matrix(
        predictions.withColumnRenamed("label", "true_label"), ["trial"], weight
    )
    scores = dict(
        confusion_df.select("trial", metrics.class_metrics(pos_label).f1).collect()
    )
    return [scores.get(trial, 0.0) for trial in range(num_trials)]


def classify_urls(rows: DataFrame, model: Classifier, rules: HostRules) -> DataFrame:
    """Add ``score`` and ``pred_label``, leaving the raw ``url`` unchanged. Rows with blank URLs are dropped."""
    decoded_df = decode_urls(clean_urls(rows.withColumn("_raw_url", col("url"))))
    predictions = model.predict(with_feature_vector(with_features(decoded_df, rules)))
    return predictions.withColumn("url", col("_raw_url")).select(
        *rows.columns, "score", "pred_label"
    )


@contextmanager
def laid_out(
    rows: DataFrame, keys: Sequence[str], least_rows: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the cached training rows, deterministically partitioned and sorted by ``keys``, and the partition count.

    Resampling and floating-point sums depend on partitioning and order, so this makes reruns and retries reproducible.
    Partitions hold about ``least_rows`` rows or more, since each partition adds a task to each of many passes.
    """
    if not (num_rows := rows.count()):
        raise ValueError("there are no rows to train on")
    num_partitions = choose_partition_count(
        num_rows, least_rows, _MAX_ROWS_PER_PARTITION
    )
    with cached(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(
            sort_hash(keys), *keys
        )
    ) as partitioned_df:
        yield partitioned_df, num_partitions
