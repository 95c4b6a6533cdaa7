"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last return documents
with their input columns, updating ``n_chars`` when the text changes. Empty input produces empty output. Null text is
treated as empty, a null source as a separate host, and null ids sort last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lurescan.llm.decontamination import drop_contaminated
from lurescan.llm.packing import pack_documents
from lurescan.llm.quality_rules import apply_quality_rules
from lurescan.llm.queries import (
    END_OF_DOCUMENT_ID,
    default_tokenizer,
    read_corpus_table,
)
from lurescan.llm.simhash import drop_near_duplicates
from lurescan.llm.storing import materialize
from lurescan.llm.substring_dedup import remove_repeated_windows


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or have too little content left.

    Empty texts count as short. Duplicate rows are kept or dropped together.
    """
    return apply_quality_rules(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    All empty texts form one cluster, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that also occur in an earlier document, and drop documents left empty.

    Documents that were already empty are kept. Rows with the same id are not deduplicated against each other.
    """
    return remove_repeated_windows(docs, drop_emptied=True)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all copies of documents that contain an item from the benchmark in ``sf_dir``. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens.

    Every row is packed, including duplicates. An empty text yields only the end-of-document token.
    """
    return pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
