"""Benchmark decontamination: find test items inside documents by MinHash containment search, in built-in functions.

Jaccard MinHash can't see a short item in a long document, but containment MinHash can: each of an item's k least
shingle hashes is in a document with a probability equal to the containment. As in LSH Ensemble (Zhu et al., 2016),
the items are partitioned by size and each partition gets its own k. Here k exceeds the number of shingles that the
partition's largest item may lack, so no match is lost. Candidates are then verified on the shingles themselves.

That guarantee holds for any k shingles of an item. So the shingles of an instruction that many items share are taken
into a sketch last, and a document that quotes it does not meet all those items.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_first,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    row_number,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from lurescan.functions.text import null_to_empty
from lurescan.llm.corpus import (
    KEY_COLUMNS,
    sort_merge_join,
    build_key_columns,
    select_keyed_texts,
)
from lurescan.llm.storing import join_materialized, materialize
from lurescan.llm.words import split_words
from lurescan.operators.partitioning import lookup_join

# A shingle of more items than this is a stock phrase.
_MAX_ITEMS_PER_SHINGLE = 8


@dataclass(frozen=True)
class ContainmentConfig:
    """A document holds an item if it has ``threshold`` or more of its distinct shingles of ``shingle_words`` words.

    A candidate must share ``least_hits`` of an item's sketch, so that a common phrase alone makes none.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    least_hits: int = 4

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.least_hits) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and shingle_words and least_hits positive"
            )

    def may_lack(self, shingles: Column) -> Column:
        """How many of so many shingles a document may lack and still hold their item."""
        return floor(shingles * (1 - self.threshold) + 1e-9).cast("int")


def find_contamination(
    docs: DataFrame, items: DataFrame, method: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """``doc_id``, the corpus key, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment`` per match.

    ``items`` has ``item_id`` and ``text``. Words are compared in lower case. A text with fewer words than a shingle is
    one shingle, so such an item matches only documents of just those words. Texts without words, and null ones, match
    nothing. Repeated rows on either side give one row, and null ids are reported as they are.
    """
    items = items.select(
        "item_id", xxhash64(null_to_empty("text")).alias("item"), _words("text")
    )
    shingled = items.dropDuplicates(["item"]).select(
        "item", _distinct_shingles(method).alias("shingles")
    )
    wanted = shingled.select(
        "item",
        F.size("shingles").alias("item_shingles"),
        explode("shingles").alias("shingle"),
    )
    wanted = wanted.withColumn(
        "hash", _shingle_hash(split("shingle", " "), lit(0), method)
    )
    wanted = materialize(wanted, "benchmark-shingles")
    texts = select_keyed_texts(docs)
    sketches = materialize(_build_sketches(wanted.rows, method), "benchmark-sketches")
    candidates = materialize(
        _find_candidates(texts, sketches.rows, method), "contamination-candidates"
    )
    compared = materialize(
        _compare(texts, candidates.rows, wanted.rows, method), "contamination"
    ).rows
    for used in (wanted, sketches, candidates):
        used.discard()

    size = col("item_shingles")
    shared = col("shared_shingles")
    verified = compared.filter(size - shared <= method.may_lack(size))
    return lookup_join(
        verified, items.select("item_id", "item").distinct(), ["item"], "inner"
    ).select(
        "doc_id",
        *KEY_COLUMNS,
        "item_id",
        size,
        shared,
        (shared / size).alias("containment")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, method: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """The rows in which ``find_contamination`` finds no item, with all their columns."""
    found = materialize(
        find_contamination(docs, items, method).select(*KEY_COLUMNS).distinct(),
        "contaminated",
    ).rows
    rows = docs.select(struct("*").alias("row"), *build_key_columns())
    return join_materialized(rows, found, KEY_COLUMNS, "left_anti").select("row.*")


def _words(text: str) -> Column:
    return split_words(lower(null_to_empty(text))).alias("words")


def _shingle_count(method: ContainmentConfig) -> Column:
    words = F.size("words")
    return greatest(words - method.shingle_words + 1, least(words, lit(1)))


def _distinct_shingles(method: ContainmentConfig) -> Column:
    """The distinct shingles of ``words``, as text."""
    firsts = F.slice("words", 1, _shingle_count(method))
    return array_distinct(
        transform(firsts, lambda _, start: _shingle_at(start, method))
    )


def _shingle_at(start: Column, method: ContainmentConfig) -> Column:
    return array_join(F.slice("words", start + 1, method.shingle_words), " ")


def _shingle_hash(words: Column, start: Column, method: ContainmentConfig) -> Column:
    return xxhash64(
        *(get(words, start + shift) for shift in range(method.shingle_words))
    )


def _build_sketches(wanted: DataFrame, method: ContainmentConfig) -> DataFrame:
    """A row per least hash of each item, with the hits and the number of shingles that a candidate needs."""
    size = col("item_shingles")
    partition_limit = F.pow(2, ceil(log2(size)))
    sketch_size = least(size, method.may_lack(partition_limit) + method.least_hits)
    stock_phrases = (
        wanted.groupBy("hash").count().filter(col("count") > _MAX_ITEMS_PER_SHINGLE)
    )
    place = row_number().over(
        Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
    )
    ranked = lookup_join(wanted.drop("shingle"), stock_phrases, ["hash"]).withColumn(
        "place", place
    )
    return ranked.filter(col("place") <= sketch_size).select(
        "item",
        (sketch_size - method.may_lack(size)).alias("hits_needed"),
        (size - method.may_lack(size)).alias("shingles_needed"),
        "hash",
    )


def _explode_shingle_hashes(texts: DataFrame, method: ContainmentConfig) -> DataFrame:
    """A row for the ``start`` and ``hash`` of every shingle, with its text's ``words`` and number of ``shingles``."""
    sized = texts.select(*KEY_COLUMNS, "doc_id", _words("text")).withColumn(
        "shingles", _shingle_count(method)
    )
    starts = sized.withColumn(
        "start", explode(sequence(lit(0), greatest(col("shingles") - 1, lit(0))))
    )
    return starts.withColumn("hash", _shingle_hash(col("words"), col("start"), method))


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, method: ContainmentConfig
) -> DataFrame:
    """Probe the sketches with every shingle of every document, and keep the pairs with enough hits."""
    probes = _explode_shingle_hashes(texts, method).select(
        "doc_id", *KEY_COLUMNS, "shingles", "hash"
    )
    hits = join_materialized(probes, sketches, ["hash"], "inner").filter(
        "shingles >= shingles_needed"
    )
    counted = hits.groupBy("doc_id", *KEY_COLUMNS, "item", "hits_needed").agg(
        count_distinct("hash").alias("hits")
    )
    return counted.filter("hits >= hits_needed").select("doc_id", *KEY_COLUMNS, "item")


def _compare(
    texts: DataFrame,
    candidates: DataFrame,
    wanted: DataFrame,
    method: ContainmentConfig,
) -> DataFrame:
    """Count the shingles that each candidate shares with its item, comparing them as text.

    The join is by document and shingle. A document is therefore read once however many items it holds, and of its
    shingles only those whose hash occurs in the benchmark are shuffled.
    """
    probes = _explode_shingle_hashes(
        join_materialized(
            texts, candidates.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi"
        ),
        method,
    )
    found = probes.select(
        *KEY_COLUMNS, "hash", _shingle_at(col("start"), method).alias("shingle")
    )
    found = join_materialized(
        found, wanted.select("hash").distinct(), ["hash"], "left_semi"
    ).distinct()
    shared = sort_merge_join(
        lookup_join(candidates, wanted, ["item"], "inner"), found, "left_semi"
    )
    pairs = shared.groupBy("doc_id", *KEY_COLUMNS, "item", "item_shingles")
    return pairs.agg(count("*").cast("int").alias("shared_shingles"))
