"""The document schema shared by all corpus operators, and helpers for joining results back to documents.

A document table has an integer ``doc_id`` and a string ``text``; other columns may have any name. Ids may be null or
duplicated, so rows are keyed by ``KEY_COLUMNS``: the id plus a digest of the text. Null text is treated as empty, and
null ids sort last.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from lurescan.functions.text import null_to_empty
from lurescan.operators.partitioning import repartition_if_small

KEY_COLUMNS = ("id", "digest")
MAX_ID = 2**63 - 1


def build_key_columns() -> list[Column]:
    """Build the expressions for a document's ``KEY_COLUMNS``."""
    id_ = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return [id_.alias("id"), xxhash64(null_to_empty("text")).alias("digest")]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``KEY_COLUMNS``, ``text`` (empty if null) and ``extra_columns``."""
    return repartition_if_small(docs).select(
        col("doc_id").cast("long"),
        *build_key_columns(),
        null_to_empty("text").alias("text"),
        *extra_columns
    )


def select_sorted_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return ``select_keyed_texts`` sorted by key within partitions, so task retries produce the same batches."""
    texts = select_keyed_texts(docs, *extra_columns)
    return texts.sortWithinPartitions(*KEY_COLUMNS, *texts.columns[4:])


def attach_results(
    docs: DataFrame, results: DataFrame, how: str, also_on: Sequence[Column] = ()
) -> DataFrame:
    """Join documents to results that are unique on ``KEY_COLUMNS``, nesting document columns in the ``row`` struct."""
    keyed_docs = docs.select(struct("*").alias("row"), *build_key_columns(), *also_on)
    return sort_merge_join(keyed_docs, results, how)


def sort_merge_join(df: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the shared columns, forcing sort-merge because both sides scale with the corpus and keys are not skewed."""
    return df.join(
        results.hint("merge"),
        [name for name in df.columns if name in results.columns],
        how,
    )


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Unnest ``row``, replacing its text where ``text`` is not null and updating an integer ``n_chars`` to match."""
    row = col("row")
    updated_row = row.withField("text", text)
    length_type = dict(df.select("row.*").dtypes).get("n_chars")
    if length_type in ("int", "bigint"):
        updated_row = updated_row.withField("n_chars", length(text).cast(length_type))
    return df.select(
        when(text.isNull(), row).otherwise(updated_row).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class Census:
    """Corpus statistics used to plan shuffles of roughly one record per word."""

    text_bytes: int
    ids_are_distinct: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Census":
        stats_by_id = (
            docs.groupBy(build_key_columns()[0])
            .agg(F.sum(octet_length("text")), count("*"))
            .toDF("id", "size", "n")
        )
        total_bytes, max_rows_per_id = stats_by_id.agg(
            F.sum("size"), F.max("n")
        ).first()
        return cls(total_bytes or 0, max_rows_per_id == 1)

    def shards(self, bytes_per_shard: int) -> int:
        """Return the number of shards needed for each to cover about ``bytes_per_shard`` bytes of input text."""
        return max(1, math.ceil(self.text_bytes / bytes_per_shard))

    def with_short_key(
        self, texts: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to keyed texts. If ids are unique, zero the digest first and drop it from the result."""
        if not self.ids_are_distinct:
            return transform(texts)
        return transform(texts.withColumn("digest", lit(0).cast("long"))).drop("digest")
