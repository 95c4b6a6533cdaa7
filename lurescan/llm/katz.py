"""A word n-gram language model with Good-Turing discounting and backoff (Katz, 1987), trained on a full corpus.

Counts and backoff weights are stored in tables sharded by the 64-bit n-gram hash, with no pruning or broadcasting.
The corpus is stored in chunks. Each chunk looks up its distinct n-grams once, so frequent n-grams don't become hot
keys, and uses the responses to evaluate the backoff recursion for each token. During training the requests also carry
the chunk's partial counts, so a single exchange both builds a table and serves lookups from it.
"""

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lurescan.llm.corpus import select_keyed_texts
from lurescan.llm.exchange import (
    PACKETS_SCHEMA,
    Columns,
    Exchange,
    Inbox,
    ShardFunction,
    decode_shard_packet,
    encode_shard_packet,
)
from lurescan.llm.kernels import (
    lengths_to_offsets,
    change_mask,
    dense_ranks,
    extend_hashes,
    argsort_hashes,
)
from lurescan.llm.storing import LARGE_CELL_WRITE_OPTIONS, materialize
from lurescan.llm.words import Words, rebatch_by_text_bytes
from lurescan.sources.folders import Location

SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
CHUNK_BYTES = 8 << 20
_LOOKUPS_PER_CHUNK_BYTE = 1 / 8

# Packet kinds. Responses to lookup number q have kind _ANSWERS + q.
_TOKENS, _VOCABULARY, _DOCUMENTS, _QUESTIONS, _TABLE, _SUMMARY, _ANSWERS = range(7)


@dataclass(frozen=True)
class ModelStatistics:
    """Global model statistics: training token count, vocabulary size, and per-order discounts indexed by count."""

    tokens: int = 0
    vocabulary: int = 0
    unknown_count: float = 0.0
    discounts: tuple[tuple[float, ...], ...] = ()

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.array(self.discounts[order - 1]).take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A trained model. ``tables`` maps each table name to its shard count and a DataFrame with one row per shard."""

    statistics: ModelStatistics
    tables: Mapping[str, tuple[int, DataFrame]]

    def score(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
        """Score documents as ``train_and_score`` scores held-out ones, returning ``SCORES_SCHEMA`` rows."""
        chunks = _ChunkStore(docs, lit(False), chunk_bytes)
        for lookup in _plan_lookups(len(self.statistics.discounts)):
            chunks.ask(lookup, self.statistics, *self.tables[lookup.table])
        return chunks.scores(self.statistics)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        for name, (_, table_df) in self.tables.items():
            table_df.write.options(**LARGE_CELL_WRITE_OPTIONS).parquet(f"{path}/{name}")
        shard_counts = {name: count for name, (count, _) in self.tables.items()}
        (Location(table_df.sparkSession, path) / "model.json").write_text(
            json.dumps([asdict(self.statistics), shard_counts])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        statistics, shard_counts = json.loads(
            (Location(spark, path) / "model.json").read_text()
        )
        tables = {
            name: (count, spark.read.schema(PACKETS_SCHEMA).parquet(f"{path}/{name}"))
            for name, count in shard_counts.items()
        }
        return cls(ModelStatistics(**statistics), tables)


def train_and_score(
    docs: DataFrame,
    trains: Column,
    order: int = 2,
    discount_up_to: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows where ``trains`` is true, and return the model and one ``SCORES_SCHEMA`` row per input row.

    A text is tokenised into ASCII-lowercased words plus an end token; null or empty text yields only the end token.
    ``score`` is the log10 probability of the tokens, with all out-of-vocabulary words mapped to one unknown word that
    receives the discounted mass. ``base_score`` is the same under an add-one unigram baseline, and ``n_known`` counts
    the tokens seen in training. Duplicate rows are counted each time. With no training rows, both scores are 0.
    """
    chunks = _ChunkStore(docs, trains, chunk_bytes)
    statistics = ModelStatistics()
    tables = {}
    for lookup in _plan_lookups(order):
        num_shards = (
            math.ceil(
                chunks.most_keys(lookup) / (chunk_bytes * _LOOKUPS_PER_CHUNK_BYTE)
            )
            or 1
        )
        packets_df = chunks.ask(lookup, statistics, num_shards, None, discount_up_to)
        tables[lookup.table] = num_shards, packets_df.filter(col("kind") == _TABLE)
        if not lookup.of_contexts:
            summaries = (
                packets_df.filter(col("kind") == _SUMMARY)
                .toArrow()["payload"]
                .to_pylist()
            )
            totals = sum(
                (decode_shard_packet(summary)[0] for summary in summaries),
                np.zeros(discount_up_to + 3, np.int64),
            )
            statistics = _add_ngram_order(
                statistics, totals[0].item(), totals[1:].tolist()
            )
    return KatzModel(statistics, tables), chunks.scores(statistics)


def good_turing_discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Return discount factors for counts 0 to k and above k, given the number of n-grams seen 1 to k + 1 times.

    A count is not discounted if its estimate falls outside (0, 1], as happens in small or heavily duplicated corpora.
    """
    cutoff, factors = len(count_of_counts) - 1, []
    correction = (
        (cutoff + 1) * count_of_counts[cutoff] / count_of_counts[0]
        if count_of_counts[0]
        else 1.0
    )
    for count, (frequency, next_frequency) in enumerate(
        zip(count_of_counts, count_of_counts[1:]), 1
    ):
        can_estimate = frequency and correction < 1
        factor = (
            ((count + 1) * next_frequency / (count * frequency) - correction)
            / (1 - correction)
            if can_estimate
            else 1.0
        )
        factors.append(factor if 0 < factor <= 1 else 1.0)
    return 0.0, *factors, 1.0


def _add_ngram_order(
    statistics: ModelStatistics, num_tokens: int, count_of_counts: list[int]
) -> ModelStatistics:
    """Add statistics for the next order, given the number of its n-grams seen 1 to k + 1 times and more often."""
    discounts = good_turing_discounts(count_of_counts[:-1])
    if statistics.discounts:
        return replace(statistics, discounts=(*statistics.discounts, discounts))
    unknown_count = sum(
        (1 - discounts[count]) * count * num_ngrams
        for count, num_ngrams in enumerate(count_of_counts[:-1], 1)
    )
    return ModelStatistics(
        num_tokens, sum(count_of_counts), unknown_count, (discounts,)
    )


@dataclass(frozen=True)
class _Lookup:
    """A lookup against one table: either the n-gram counts of an order or the backoff weights of their contexts."""

    order: int
    of_contexts: bool

    @property
    def table(self) -> str:
        return f"{'backoff' if self.of_contexts else 'counts'}-{self.order}"

    @property
    def answers(self) -> int:
        return _ANSWERS + 2 * self.order + self.of_contexts


def _plan_lookups(order: int) -> list[_Lookup]:
    """Return the lookups in dependency order. Unigrams have an empty context, so they need no backoff table."""
    return [
        _Lookup(n, of_contexts)
        for n in range(1, order + 1)
        for of_contexts in (False, True)
        if n > 1 or not of_contexts
    ]


class _ChunkStore:
    """The materialized chunks of a corpus and the lookup responses accumulated for them."""

    def __init__(self, docs: DataFrame, trains: Column, chunk_bytes: int):
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for chunk_index, batch in enumerate(
                rebatch_by_text_bytes(batches, chunk_bytes)
            ):
                for kind, size, columns in _Chunk.encode(batch):
                    yield encode_shard_packet(chunk_index, columns, kind).append_column(
                        "part", [partition_id]
                    ).append_column("size", [size])

        texts_df = select_keyed_texts(
            docs, coalesce(trains, lit(False)).alias("trains")
        )
        self._table = materialize(
            texts_df.mapInArrow(
                encode_partition, f"{PACKETS_SCHEMA}, part long, size long"
            ),
            "chunks",
            packed=True,
        )
        size_sums = (
            F.sum(when(col("kind") == kind, col("size")))
            for kind in (_TOKENS, _VOCABULARY)
        )
        totals = self._table.rows.agg(
            F.max("part") + 1, F.max("route") + 1, *size_sums
        ).first()
        num_partitions, chunks_per_partition, self._tokens, self._words = (
            total or 1 for total in totals
        )
        self._homes = Exchange(num_partitions * chunks_per_partition)
        self._parcels = self._table.rows.select(
            col("route") * num_partitions + col("part"), "kind", "payload"
        )
        self._answers = [self._table.rows.select("route", "kind", "payload").limit(0)]

    def most_keys(self, lookup: _Lookup) -> int:
        """Return an upper bound on the number of keys requested across all chunks."""
        return self._words if lookup.order - lookup.of_contexts == 1 else self._tokens

    def ask(
        self,
        lookup: _Lookup,
        statistics: ModelStatistics,
        num_shards: int,
        table_df: DataFrame | None,
        discount_up_to: int = 0,
    ) -> DataFrame:
        """Run a lookup and return all output packets. If ``table_df`` is None, first build it from the requests."""
        table_exchange = Exchange(num_shards)
        chunk_exchange = self._homes
        is_training = table_df is None

        def build_requests(chunk_id: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
            chunk = _Chunk(inbox, statistics)
            keys = chunk.keys(lookup)[1]
            partial_sums = chunk.evidence(lookup) if is_training else []
            routing_columns = [np.full(len(keys), chunk_id), np.arange(len(keys))]
            yield table_exchange.packets(
                table_exchange.shard_of(keys),
                [keys, *routing_columns, *partial_sums],
                _QUESTIONS,
            )

        def serve_requests(shard_id: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
            if _QUESTIONS not in inbox:
                return
            keys, chunk_ids, key_indices, *partial_sums = inbox[_QUESTIONS]
            sort_indices = argsort_hashes(keys)
            if is_training:
                inbox[_TABLE] = _build_table_shard(
                    keys[sort_indices],
                    [column[sort_indices] for column in partial_sums],
                    lookup,
                )
                yield encode_shard_packet(shard_id, inbox[_TABLE], _TABLE)
            if is_training and not lookup.of_contexts:
                counts = inbox[_TABLE][1]
                count_of_counts = np.bincount(
                    np.minimum(counts, discount_up_to + 2), minlength=discount_up_to + 3
                )
                yield encode_shard_packet(
                    shard_id, [np.append(counts.sum(), count_of_counts[1:])], _SUMMARY
                )
            table_keys, *values = inbox.get(_TABLE, [[]])
            if len(table_keys):
                row_indices = np.empty_like(sort_indices)
                row_indices[sort_indices] = np.searchsorted(
                    table_keys, keys[sort_indices]
                ).clip(max=len(table_keys) - 1)
                found = table_keys[row_indices] == keys
                yield chunk_exchange.packets(
                    chunk_ids,
                    [key_indices, *(column[row_indices] * found for column in values)],
                    lookup.answers,
                )

        output_df = table_exchange.deliver(
            self._for_each_chunk(build_requests, PACKETS_SCHEMA),
            serve_requests,
            PACKETS_SCHEMA,
            table_df,
        )
        packets_df = materialize(
            output_df, lookup.table, packed=True, partition_by=("kind",)
        ).rows
        self._answers.append(packets_df.filter(col("kind") == lookup.answers))
        return packets_df

    def scores(self, statistics: ModelStatistics) -> DataFrame:
        """Evaluate the model on every token and discard the chunks. The store can't be reused afterwards."""
        scores = materialize(
            self._for_each_chunk(
                lambda _, inbox: [_Chunk(inbox, statistics).scores()], SCORES_SCHEMA
            ),
            "scores",
        )
        self._table.discard()
        return scores.rows

    def _for_each_chunk(self, func: ShardFunction, schema: str) -> DataFrame:
        return self._homes.deliver(
            reduce(DataFrame.union, self._answers), func, schema, self._parcels
        )


def _build_table_shard(
    sorted_keys: np.ndarray, partial_sums: Columns, lookup: _Lookup
) -> Columns:
    """Aggregate partial sums into a table shard: keys with their counts, or with denominators and backoff weights."""
    group_starts = np.flatnonzero(change_mask(sorted_keys))
    sums = [np.add.reduceat(column, group_starts) for column in partial_sums]
    keys, counts, *masses = (
        column[sums[0] > 0] for column in (sorted_keys[group_starts], *sums)
    )
    if not lookup.of_contexts:
        return [keys, counts]
    backoff_mass, lower_order_mass = masses
    backoff_mass, denominators = _reserve_backoff_mass(backoff_mass, counts)
    return [
        keys,
        denominators,
        backoff_mass
        / denominators
        / np.maximum(1 - lower_order_mass, np.finfo(float).eps),
    ]


def _reserve_backoff_mass(
    backoff_mass: np.ndarray | float, counts: np.ndarray | int
) -> tuple:
    """Add a pseudocount where discounting leaves no backoff mass, so that no word has zero probability."""
    return backoff_mass + (backoff_mass == 0), counts + (backoff_mass == 0)


class _Chunk:
    """A task-local view of one chunk: its tokens and the lookup responses received so far for their n-grams."""

    def __init__(self, inbox: Inbox, statistics: ModelStatistics):
        self._inbox = inbox
        self._statistics = statistics
        self._keys = {}
        self._ids, self._has_id, self._lengths, self._trained = inbox[_DOCUMENTS]
        self._firsts = lengths_to_offsets(self._lengths)[:-1]

    @staticmethod
    def encode(batch: pa.RecordBatch) -> list[tuple[int, int, Columns]]:
        """Return (kind, size, columns) for each packet of a chunk. The end token is the empty string, with code 0."""
        words = Words(batch["text"], lower_case=True)
        doc_ids = batch["doc_id"]
        codes = np.insert(words.codes + 1, words.bounds[1:], 0)
        flags = [
            flag.to_numpy(zero_copy_only=False)
            for flag in (doc_ids.is_valid(), batch["trains"])
        ]
        return [
            (_TOKENS, len(codes), [codes]),
            (_VOCABULARY, int(codes.max()) + 1, [words.vocabulary()]),
            (
                _DOCUMENTS,
                len(batch),
                [doc_ids.fill_null(0).to_numpy(), flags[0], words.counts + 1, flags[1]],
            ),
        ]

    def keys(self, lookup: _Lookup) -> tuple[np.ndarray, np.ndarray]:
        """Return the key index of each token's n-gram or context, and the key hashes in ascending order."""
        if lookup not in self._keys:
            self._keys[lookup] = (
                self._contexts if lookup.of_contexts else self._grams
            )(lookup.order)
        return self._keys[lookup]

    def evidence(self, lookup: _Lookup) -> Columns:
        """Return partial sums per key: its training count and, for a context, two sums over its observed n-grams.

        These are the count removed by discounting and the lower-order probability of the n-grams' last words. Each of
        an n-gram's r occurrences contributes 1/r of both, so summing over all chunks counts it exactly once.
        """
        (key_indices, keys), train_mask = self.keys(lookup), np.repeat(
            self._trained > 0, self._lengths
        )
        columns = [np.bincount(key_indices[train_mask], minlength=len(keys))]
        if lookup.of_contexts:
            counts = self._counts(lookup.order)[train_mask]
            backoff_mass = 1 - self._statistics.discount(lookup.order, counts)
            lower_order_mass = (
                self._probabilities(lookup.order - 1)[train_mask] / counts
            )
            columns += [
                np.bincount(key_indices[train_mask], weights, len(keys)).astype(float)
                for weights in (backoff_mass, lower_order_mass)
            ]
        return columns

    def scores(self) -> pa.RecordBatch:
        statistics = self._statistics
        counts = self._counts(1)
        add_one_probs = (counts + 1) / (statistics.tokens + statistics.vocabulary + 1)
        return pa.record_batch(
            {
                "doc_id": pa.array(self._ids, mask=self._has_id == 0),
                "trained": self._trained > 0,
                "n_tokens": self._lengths,
                "n_known": np.add.reduceat(counts > 0, self._firsts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(add_one_probs), self._firsts),
                "score": np.add.reduceat(
                    np.log10(self._probabilities(len(statistics.discounts))),
                    self._firsts,
                ),
            }
        )

    def _probabilities(self, order: int) -> np.ndarray:
        """Apply Katz backoff: the discounted estimate if seen, else backoff weight times lower-order probability."""
        if order == 1:
            backoff_mass, denominators = _reserve_backoff_mass(
                self._statistics.unknown_count, self._statistics.tokens
            )
            backoff_probs = backoff_mass / denominators
        else:
            denominators, weights = self._answers(
                _Lookup(order, True), (np.int64, np.float64)
            )
            backoff_probs = np.where(
                denominators > 0, weights, 1.0
            ) * self._probabilities(order - 1)
        counts = self._counts(order)
        discounted_probs = (
            self._statistics.discount(order, counts)
            * counts
            / np.maximum(denominators, 1)
        )
        return np.where(counts > 0, discounted_probs, backoff_probs)

    def _counts(self, order: int) -> np.ndarray:
        return self._answers(_Lookup(order, False), (np.int64,))[0]

    def _answers(self, lookup: _Lookup, dtypes: tuple[type, ...]) -> Columns:
        key_indices, keys = self.keys(lookup)
        columns = [np.zeros(len(keys), dtype) for dtype in dtypes]
        response_indices, *response_columns = self._inbox.get(lookup.answers, [[]])
        for column, values in zip(columns, response_columns):
            column[response_indices] = values
        return [column[key_indices] for column in columns]

    def _contexts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return context indices and hashes. A context is the preceding (n-1)-gram, or the start of text (hash 0)."""
        key_indices, keys = self.keys(_Lookup(order - 1, False))
        context_indices = np.roll(key_indices + 1, 1)
        context_indices[self._firsts] = 0
        return context_indices, np.append(np.uint64(0), keys)

    def _grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        if order == 1:
            words = [
                b"",
                *self._inbox.pop(_VOCABULARY)[0]
                .astype(np.uint8)
                .tobytes()
                .split(b" ")[:-1],
            ]
            codes = self._inbox.pop(_TOKENS)[0]
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        else:
            contexts, context_keys = self.keys(_Lookup(order, True))
            words, word_keys = self.keys(_Lookup(1, False))
            codes, first_indices = dense_ranks(contexts, words)
            keys = extend_hashes(
                context_keys[contexts[first_indices]], word_keys[words[first_indices]]
            )
        sort_indices = argsort_hashes(keys)
        code_to_key_index = np.empty(len(keys), np.int32)
        code_to_key_index[sort_indices] = np.arange(len(keys))
        return code_to_key_index[codes], keys[sort_indices]
