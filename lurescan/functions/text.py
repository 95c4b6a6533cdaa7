"""String column expressions."""

import re
from collections.abc import Iterable
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    btrim,
    coalesce,
    col,
    contains,
    expr,
    instr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rlike,
    substr,
    substring_index,
    transform,
    when,
)

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(name: str) -> str:
    """Quote a column name so Spark can resolve it even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces.

    ``btrim`` indexes every character, so it is skipped for strings that start and end with visible ASCII.
    """
    text = col(text) if isinstance(text, str) else text
    is_trimmed = text.between("!", "~") & F.substring(
        text.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return rlike(text, lit(f"[^{WHITESPACE}]"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def substring_before(text: Column | str, delimiter: str) -> Column:
    """Return the text before the first delimiter, or the whole text if there is none."""
    return substring_index(text, delimiter, 1)


def after(text: Column | str, delimiter: str) -> Column:
    """Return the text after the first delimiter, or '' if there is none."""
    remainder = substr(text, instr(text, delimiter) + len(delimiter))
    return when(contains(text, lit(delimiter)), remainder).otherwise("")


def count_occurrences(text: Column | str, substring: str) -> Column:
    """Count non-overlapping occurrences of an ASCII substring by dropping one byte from each and comparing lengths.

    This takes about a quarter of the time of ``regexp_count``, which builds an array of the matches.
    """
    return octet_length(text) - octet_length(
        replace(text, lit(substring), lit(substring[1:]))
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether any substring occurs. Literal searches are several times faster than one regex alternation."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def longest_run_length(
    text: Column | str, character_class: str, min_length_hint: int = 1
) -> Column:
    """Return the length of the longest run matching a regex character class, or 0 if there is none.

    Runs shorter than ``min_length_hint`` are only extracted when no run reaches that length.
    """

    def max_run_length(min_length: int) -> Column:
        runs = regexp_extract_all(text, lit(f"{character_class}{{{min_length},}}"), 0)
        return array_max(transform(runs, length))

    return coalesce(*map(max_run_length, dict.fromkeys([min_length_hint, 1])), lit(0))


@lru_cache(maxsize=64)
def is_among(column_name: str, values: frozenset[str]) -> Column:
    """Like ``Column.isin``, but passes thousands of values to the JVM in a single call instead of one per value."""
    if not values:
        return lit(False)
    escaped = (
        re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
        for value in sorted(values)
    )
    literals = ", ".join(f"'{value}'" for value in escaped)
    return expr(f"{quoted(column_name)} IN ({literals})")
