"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from lurescan.llm.corpus import MAX_ID
from lurescan.sources.tables import create_literal_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "id",
    "digest",
    "row",
    "host",
    "spans",
    "words",
    "hash",
    "kept",
    "score",
    "count",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words that contain no digits. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdéfghiß")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def rank_of(doc_id: int | None) -> int:
    return MAX_ID if doc_id is None else doc_id


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty and very long text; unusual whitespace; null, negative and duplicate IDs; a duplicate row."""
    return [
        (-3, generate_text(900, 70)),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "  ÄÖ no-break wide \x1f 😀\x00 It's\n\n\n<|endoftext|>  two  \t"),
        (9006, generate_text(901, 30_000)),
        (9007, "again " * 700),
        (9008, generate_text(902, 80)),
        (9008, generate_text(902, 80)),
        (9008, generate_text(903, 90)),
        (None, generate_text(900, 70)),
        (None, generate_text(904, 60)),
        (None, None),
        (2**62, generate_text(905, 65).replace(" ", "\r\n ")),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` rows, adding ``n_chars`` and ``COLLIDING_COLUMNS``."""
    df = create_literal_df(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    extra_columns = [lit(name).alias(name) for name in COLLIDING_COLUMNS]
    return df.select("*", length("text").cast("long").alias("n_chars"), *extra_columns)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
