"""Document quality classifier: logistic regression on hashed word n-grams with FTRL-Proximal (McMahan et al., 2013).

Training uses iterative parameter mixing (McDonald et al., 2010): in each epoch, every shard runs one online pass from
the shared state, and the results are averaged. Scoring is a sparse dot product per document and needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from lurescan.llm.corpus import KEY_COLUMNS, select_keyed_texts
from lurescan.llm.kernels import change_mask, extend_hashes
from lurescan.llm.storing import materialize
from lurescan.llm.words import Words, rebatch_by_text_bytes
from lurescan.operators.arrays import sum_over_partitions
from lurescan.sources.scratch import cached
from lurescan.sources.tables import create_literal_df

_BATCH_BYTES = 500_000
_COUNT_BANDS = 6


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of 1 to ``longest`` words into ``2**bits`` features, preserving case and punctuation.

    A few dense features are appended: the fraction of a text's n-grams in each frequency band (1, 2-3, 4-7 and so on),
    which captures repetition even for words unseen in training, followed by a constant for the intercept.
    """

    longest: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        return (1 << self.bits) + _COUNT_BANDS + 1

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR row offsets, feature indices and values. N-gram values are log counts, L2-normalised per text."""
        text_idx, indices, counts = self._count(Words(texts))
        values = 1 + np.log(counts)
        values /= np.sqrt(np.bincount(text_idx, values**2))[text_idx]
        band_idx = text_idx * _COUNT_BANDS + np.minimum(
            np.log2(counts).astype(np.int64), _COUNT_BANDS - 1
        )
        bands = np.bincount(band_idx, counts, len(texts) * _COUNT_BANDS).reshape(
            -1, _COUNT_BANDS
        )
        dense = np.column_stack(
            [
                bands / np.maximum(bands.sum(axis=1, keepdims=True), 1),
                np.ones(len(texts)),
            ]
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        row_ends = np.repeat(offsets[1:], dense.shape[1])
        dense_indices = np.arange(1 << self.bits, self.size)
        return (
            offsets + dense.shape[1] * np.arange(len(offsets)),
            np.insert(indices, row_ends, np.tile(dense_indices, len(texts))),
            np.insert(values, row_ends, dense.ravel()),
        )

    def _count(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, feature indices and counts of hashed n-grams, sorted by text and then feature."""
        tokens = ngrams = words.hashes()
        keys = []
        for width in range(1, self.longest + 1):
            ngrams = (
                extend_hashes(ngrams[:-1], tokens[width - 1 :]) if width > 1 else tokens
            )
            text_idx, starts = words.windows(width)
            keys.append(
                text_idx << self.bits
                | (ngrams[starts] >> (64 - self.bits)).view(np.int64)
            )
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(change_mask(keys))
        return (
            keys[run_starts] >> self.bits,
            keys[run_starts] & (1 << self.bits) - 1,
            np.diff(run_starts, append=len(keys)),
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Training samples up to ``max_examples`` labelled ids by lowest hash and splits them into shards of about
    ``shard_examples``. The model depends only on these settings and the data, not on the cluster.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 6
    max_examples: int = 20_000
    shard_examples: int = 3_500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update ``z`` and ``n`` in place for one training example."""
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model with one weight per feature."""

    features: HashedNgrams
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        vectoriser: HashedNgrams = HashedNgrams(),
        method: FtrlConfig = FtrlConfig(),
    ) -> "QualityClassifier":
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1, using only their text for features.

        Null ids and null or invalid labels are ignored. Multiple labels for an id are averaged, and documents are
        deduplicated. With no training examples, every score is 0.5.
        """
        valid_labels_df = labels_df.filter(
            col("label").isin(0, 1) & col("doc_id").isNotNull()
        )
        mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
            avg("label").alias("label")
        )
        sample_df = mean_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
            method.max_examples
        )
        examples = materialize(
            select_keyed_texts(docs_df)
            .join(broadcast(sample_df), "doc_id")
            .dropDuplicates(list(KEY_COLUMNS)),
            "examples",
        )
        num_shards = math.ceil(examples.rows.count() / method.shard_examples)
        state = np.zeros((2, vectoriser.size))
        if num_shards:
            with cached(
                _build_sharded_vectors(examples.rows, vectoriser, num_shards)
            ) as vectors_df:
                for _ in range(method.epochs):
                    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(state)
                    delta_sum = sum_over_partitions(
                        vectors_df,
                        num_shards,
                        partial(_train_shard_epoch, method, broadcast_state),
                    )
                    state = state + delta_sum.reshape(state.shape) / num_shards
                    broadcast_state.destroy()
        examples.discard()
        return cls(vectoriser, method.weights(*state))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        row = (self.features.longest, self.features.bits, self.weights)
        create_literal_df(
            spark, [row], "longest int, bits int, weights array<double>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        max_ngram_size, bits, weights = spark.read.parquet(path).first()
        return cls(HashedNgrams(max_ngram_size, bits), np.array(weights))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, P(label = 1). Null and empty texts use only the intercept."""
        vectoriser = self.features
        weights = docs_df.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
                offsets, indices, values = vectoriser(batch["text"])
                margins = np.add.reduceat(weights.value[indices] * values, offsets[:-1])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
                )

        return (
            select_keyed_texts(docs_df)
            .select("doc_id", "text")
            .mapInArrow(score_batches, "doc_id long, score double")
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _build_sharded_vectors(
    examples_df: DataFrame, vectoriser: HashedNgrams, num_shards: int
) -> DataFrame:
    """Convert examples to sparse vectors, with one partition per shard, in deterministic pseudorandom order."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            offsets, indices, values = vectoriser(batch["text"])
            flat_columns = (indices.astype(np.int32), values.astype(np.float32))
            list_arrays = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), column)
                for column in flat_columns
            ]
            yield pa.record_batch(
                [batch["label"], *list_arrays], ["label", "features", "values"]
            )

    sharded_df = examples_df.repartitionById(
        num_shards, pmod(xxhash64(*KEY_COLUMNS), lit(num_shards)).cast("int")
    )
    sorted_df = sharded_df.sortWithinPartitions(xxhash64(*KEY_COLUMNS))
    return sorted_df.mapInArrow(
        vectorise, "label double, features array<int>, values array<float>"
    )


def _train_shard_epoch(
    method: FtrlConfig, start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Run one training pass over a shard and return the flattened state delta."""
    state = start.value.copy()
    for batch in batches:
        indices, values = (
            batch[name].values.to_numpy() for name in ("features", "values")
        )
        for label, (row_start, row_end) in zip(
            batch["label"].to_pylist(), pairwise(batch["features"].offsets.to_pylist())
        ):
            method.update(
                *state,
                indices[row_start:row_end].astype(np.intp),
                values[row_start:row_end].astype(float),
                label,
            )
    return (state - start.value).ravel()
