"""Rule-based quality filtering: remove per-host boilerplate lines and drop documents with too little content left.

Boilerplate such as menus, footers and notices is detected by its document frequency within a host. A single pass
computes each text's metrics and line hashes; all frequency counts use those hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    create_map,
    explode,
    inline,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lurescan.functions.text import null_to_empty, quoted
from lurescan.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    attach_results,
    replace_text,
)
from lurescan.llm.kernels import (
    lengths_to_offsets,
    change_mask,
    lengths_to_run_ids,
    stable_lexsort,
)
from lurescan.llm.storing import materialize
from lurescan.llm.words import Words, rebatch_by_text_bytes
from lurescan.operators.partitioning import lookup_join

SYMBOLS = b"#*$%&|<>"
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_REPEAT_WINDOW_WORDS = 3
_BATCH_BYTES = 400_000

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_METRICS_SCHEMA = (
    f"doc_id long, id long, digest long, host string, {', '.join(f'{name} long' for name in _METRIC_COLUMNS)}, "
    "lines array<struct<number: long, hash: long, words: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document fails the base rules if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of them
    are in repeated 3-word windows. A line is boilerplate if it appears in more than ``max_line_documents`` distinct
    documents of a host, regardless of host size; if ``max_line_share`` is set, it must also exceed that fraction.
    Lines with fewer than ``min_line_words`` words can repeat by chance, so they must additionally appear in more than
    ``max_short_line_share`` of the documents or in more than ``max_short_line_documents``. A document is flagged as
    ``depleted`` if less than ``min_share_left`` of its words remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.0
    min_share_left: float = 0.3
    min_line_words: int = 2
    max_short_line_share: float = 0.01
    max_short_line_documents: int = 100


def evaluate_documents(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the quality metrics and rule results for each input row.

    The columns are ``doc_id``, the corpus key, ``host``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line), ``n_repeat_words``, ``base_failed``,
    ``removed_lines`` (zero-based line numbers), ``n_removed_words``, ``depleted`` and ``kept``.

    Lines are compared after ASCII lowercasing, mapping digits to zero and collapsing whitespace; blank lines are never
    removed. Duplicate texts count as one document, so duplication alone does not make a text boilerplate. Null and
    empty hosts are treated as the same host. Null and empty texts have no words and fail the base rules.
    """
    metrics_df = materialize(
        select_keyed_texts(docs_df, _host_column(host_col)).mapInArrow(
            _compute_metrics, _METRICS_SCHEMA
        ),
        "measured-texts",
    ).rows
    joined_df = lookup_join(
        metrics_df, _find_boilerplate(metrics_df, rules), ["host", "digest"]
    )
    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_depleted = n_words - n_removed < rules.min_share_left * n_words
    return joined_df.select(
        "doc_id",
        *KEY_COLUMNS,
        "host",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
        is_depleted.alias("depleted"),
        (~base_failed & ~is_depleted).alias("kept"),
    )


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns preserved and boilerplate lines removed."""
    passed_df = (
        evaluate_documents(docs_df, rules, host_col)
        .filter("kept")
        .select(*KEY_COLUMNS, "host", "removed_lines")
        .distinct()
    )
    removed_lines = col("removed_lines")
    lines = transform(
        split("row.text", "\n"),
        lambda line, line_number: struct(line_number.cast("long"), line),
    )
    masked_lines = map_zip_with(
        map_from_entries(lines),
        map_from_arrays(removed_lines, removed_lines),
        lambda _, line, removed: when(removed.isNull(), line),
    )
    cleaned_text = when(
        size(removed_lines) > 0, array_join(map_values(masked_lines), "\n")
    )
    cleaned_df = attach_results(
        docs_df, passed_df, "inner", also_on=[_host_column(host_col)]
    ).select("row", cleaned_text.alias("shortened"))
    return replace_text(cleaned_df, col("shortened"))


def _host_column(name: str) -> Column:
    return null_to_empty(col(quoted(name)).cast("string")).alias("host")


def _find_boilerplate(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each (host, digest) with boilerplate."""
    texts_df = metrics_df.select("host", "digest", "lines").dropDuplicates(
        ["digest", "host"]
    )
    # array_distinct takes linear time on numeric arrays but quadratic time on arrays of structs.
    hashes = array_distinct("lines.hash")
    short_hashes = array_distinct(
        F.filter("lines", lambda line: line["words"] < rules.min_line_words)["hash"]
    )
    hashes_by_length = create_map(
        lit(True), short_hashes, lit(False), array_except(hashes, short_hashes)
    )
    hashes_df = texts_df.select(
        "host", explode(hashes_by_length).alias("is_short", "hash")
    ).withColumn("hash", explode("hash"))
    doc_freq = col("count")
    host_size = col("documents")
    repeated_df = (
        hashes_df.groupBy("host", "hash", "is_short")
        .count()
        .filter(doc_freq > rules.max_line_documents)
    )
    host_sizes_df = metrics_df.groupBy("host").agg(
        count_distinct("digest").alias("documents")
    )
    candidates_df = lookup_join(
        materialize(repeated_df, "repeated-lines").rows,
        host_sizes_df,
        ["host"],
        "inner",
    )
    short_line_threshold = least(
        rules.max_short_line_share * host_size, lit(rules.max_short_line_documents)
    )
    is_rare_short_line = col("is_short") & (doc_freq <= short_line_threshold)
    frequent_df = candidates_df.filter(
        ~is_rare_short_line & (doc_freq > rules.max_line_share * host_size)
    ).select("host", "hash")
    lines_df = texts_df.select("host", "digest", inline("lines"))
    boilerplate_df = lookup_join(
        lines_df,
        materialize(frequent_df, "frequent-lines").rows,
        ["hash", "host"],
        "left_semi",
    )
    return boilerplate_df.groupBy("host", "digest").agg(
        sort_array(collect_list("number")).alias("removed_lines"),
        F.sum("words").alias("n_removed_words"),
    )


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        words, texts = (
            Words(batch["text"]),
            batch["text"].cast(pa.large_binary()).to_pylist(),
        )
        is_char_start = words.data & 0xC0 != 0x80
        n_dup_lines, lines = _compute_line_stats(texts)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *KEY_COLUMNS, "host")},
                "n_words": words.counts,
                "word_chars": np.add.reduceat(
                    words.in_word & is_char_start, words.text_starts, dtype=np.int64
                ),
                "n_symbols": [
                    len(text) - len(text.translate(None, SYMBOLS)) for text in texts
                ],
                "n_dup_lines": n_dup_lines,
                "n_repeat_words": _count_repeated_words(words),
                "lines": lines,
            }
        )


def _compute_line_stats(texts: list[bytes]) -> tuple[list[int], pa.ListArray]:
    """Return each text's duplicate line count, plus the line number, hash and word count of its non-blank lines."""
    duplicate_counts = []
    line_counts = []
    line_numbers = []
    hashes = []
    word_counts = []
    for text in texts:
        non_blank_lines = []
        for line_number, line in enumerate(text.split(b"\n")):
            if normalised := line.lower().translate(_DIGITS_AS_ZERO).split():
                non_blank_lines.append(line)
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_64_intdigest(b" ".join(normalised)))
                word_counts.append(len(normalised))
        line_counts.append(len(non_blank_lines))
        duplicate_counts.append(len(non_blank_lines) - len(set(non_blank_lines)))
    fields = [
        np.array(values, np.uint64).view(np.int64)
        for values in (line_numbers, hashes, word_counts)
    ]
    lines = pa.StructArray.from_arrays(fields, ["number", "hash", "words"])
    return duplicate_counts, pa.ListArray.from_arrays(
        lengths_to_offsets(np.array(line_counts)).astype(np.int32), lines
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text."""
    text_idx, starts = words.windows(_REPEAT_WINDOW_WORDS)
    columns = [words.codes[starts + offset] for offset in range(_REPEAT_WINDOW_WORDS)]
    order = stable_lexsort(*columns)
    duplicate_idx = np.flatnonzero(
        ~change_mask(text_idx[order], *(column[order] for column in columns))
    )
    covered = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW_WORDS):
        covered[starts[order[duplicate_idx]] + offset] = covered[
            starts[order[duplicate_idx - 1]] + offset
        ] = True
    return np.bincount(
        lengths_to_run_ids(words.counts)[covered], minlength=len(words.counts)
    )
