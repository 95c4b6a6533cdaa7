"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from lurescan.llm.components import connected_components
from lurescan.llm.corpus import KEY_COLUMNS, MAX_ID, select_keyed_texts, attach_results
from lurescan.llm.kernels import lengths_to_run_ids, concat_ranges
from lurescan.llm.storing import materialize
from lurescan.llm.vantage_trees import SHARD_SIZE, find_hamming_edges
from lurescan.llm.words import Words, rebatch_by_text_bytes
from lurescan.operators.partitioning import lookup_join

_BATCH_BYTES = 256_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: ``shingle_words`` is the shingle size, ``max_bits`` the maximum Hamming distance of a match."""

    shingle_words: int = 4
    max_bits: int = 4
    seed: int = 42
    shard_size: int = SHARD_SIZE


def fingerprint_documents(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, the corpus key and a 64-bit ``fingerprint`` for each row.

    A bit is set if it is set in the XXH64 of over half the shingles of the ASCII-lowercased text, counting duplicates.
    A text shorter than the shingle size forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            fingerprints = _compute_fingerprints(
                Words(batch["text"], lower_case=True), config
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return select_keyed_texts(docs_df).mapInArrow(
        fingerprint_batches, "doc_id long, id long, digest long, fingerprint long"
    )


def group_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each row of ``fingerprint_documents`` to a connected component of matching fingerprints.

    ``component_id`` is the component's smallest ``doc_id``, or null if all its ids are null. ``is_first`` flags the
    document with that id, breaking ties by text digest. Exact duplicates of that row are all flagged.
    """
    fingerprints_df = materialize(
        fingerprint_documents(docs_df, config), "fingerprints"
    ).rows
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*KEY_COLUMNS)).alias("first")
        ),
        "fingerprints",
    ).rows
    edges_df = find_hamming_edges(
        distinct_df.select("fingerprint"), config.max_bits, config.shard_size
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    members_df = roots_df.unionByName(
        roots_df.select(col("root").alias("fingerprint"), "root").distinct()
    )
    members_df = materialize(
        members_df.join(distinct_df, "fingerprint"), "linked-fingerprints"
    ).rows
    representatives_df = members_df.groupBy("root").agg(F.min("first").alias("leader"))
    assignments_df = lookup_join(
        members_df.drop("first"), representatives_df, ["root"], "inner"
    )
    canonical_df = distinct_df.join(assignments_df, "fingerprint", "left").withColumn(
        "first", coalesce("leader", "first")
    )
    return lookup_join(fingerprints_df, canonical_df, ["fingerprint"], "inner").select(
        *fingerprints_df.columns,
        nullif("first.id", lit(MAX_ID)).alias("component_id"),
        (struct(*KEY_COLUMNS) == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, the first, from each ``group_near_duplicates`` component, preserving all columns."""
    canonical_keys_df = (
        group_near_duplicates(docs_df, config).filter("is_first").select(*KEY_COLUMNS)
    )
    return (
        attach_results(docs_df, canonical_keys_df, "left_semi")
        .dropDuplicates(list(KEY_COLUMNS))
        .select("row.*")
    )


def _compute_fingerprints(words: Words, config: SimHashConfig) -> np.ndarray:
    widths = np.minimum(words.counts, config.shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_idx = lengths_to_run_ids(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    joined_words, offsets = words.spaced
    data = joined_words.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    seed = config.seed
    byte_ranges = zip(
        offsets[starts].tolist(), (offsets[starts + widths[text_idx]] - 1).tolist()
    )
    hashes = np.array(
        [hash_fn(data[start:end], seed) for start, end in byte_ranges], "<u8"
    )
    # Deriving bit counts from per-text byte histograms takes an eighth of the steps of counting bits directly.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    byte_planes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx * 256 + plane, minlength=256 * len(widths)).reshape(
            -1, 256
        )
        for plane in byte_planes
    )
    bit_counts = np.hstack(
        [np.einsum("tv,vb->tb", counts, byte_to_bits) for counts in histograms]
    )
    majority = 2 * bit_counts > shingle_counts[:, None]
    return np.packbits(majority.ravel(), bitorder="little").view("<i8")
