"""Queries that run the corpus operators on a data directory, replacing large texts and token id lists with digests."""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lurescan.functions.text import null_to_empty
from lurescan.llm.chat_layouts import normalize_turns
from lurescan.llm.chat_template import ChatTemplate, format_conversations
from lurescan.llm.corpus import KEY_COLUMNS
from lurescan.llm.decontamination import find_contamination
from lurescan.llm.katz import train_and_score
from lurescan.llm.packing import pack_documents
from lurescan.llm.quality_classifier import QualityClassifier
from lurescan.llm.quality_rules import evaluate_documents
from lurescan.llm.simhash import group_near_duplicates
from lurescan.llm.substring_dedup import find_repeated_windows
from lurescan.llm.suffix_dedup import find_repeated_bytes
from lurescan.llm.words import split_words
from lurescan.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def default_tokenizer() -> str:
    """Return the path of the byte-level tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        read_corpus_table(spark, data_dir),
        tokenizer_file or default_tokenizer(),
        END_OF_DOCUMENT_ID,
    )
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding one of five folds out of training."""
    docs_df = read_corpus_table(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    labels_df = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    classifier = QualityClassifier.train(
        docs_df, labels_df.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return classifier.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def compute_chat_digests(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and re-parse each conversation, then hash its turns and the text in its loss spans.

    SHA-256 must be computed sequentially, so all formatted parts of a split conversation stream through one task.
    """
    schema = dict.fromkeys(
        [
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        ]
    )
    schema = pa.schema(
        {
            name: pa.string() if name.endswith("sha256") else pa.int64()
            for name in schema
        }
    )

    def hash_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in template.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        digests = (
            (conv_id, *hash_conversation(parts))
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, 10_000):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema)

    parts_df = format_conversations(normalize_turns(conversations_df), template)
    colocated_df = (
        parts_df.where("is_divided")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    return (
        parts_df.where("NOT is_divided")
        .union(colocated_df)
        .mapInArrow(hash_batches, from_arrow_schema(schema))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained with one of seven folds held out."""
    model, scores_df = train_and_score(
        read_corpus_table(spark, data_dir), trains=_assign_fold(7) != 2
    )
    return scores_df.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.statistics.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark_df).drop(
        *KEY_COLUMNS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component (Hamming distance <= 4)."""
    return group_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return word counts and a digest of each remaining text."""
    return find_repeated_windows(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        size(split_words(null_to_empty("text"))).cast("long").alias("n_words"),
        _total_span_length("spans").alias("n_removed"),
        sha2(array_join(split_words(null_to_empty("kept_text")), " "), 256).alias(
            "kept_sha256"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, source boilerplate counts and whether it passes the rules."""
    return evaluate_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
        "depleted",
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings; return byte and span counts and a digest of each remaining text."""
    return find_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
