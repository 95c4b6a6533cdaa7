"""The 27 lexical features of a URL.

Each is an expression over the decoded ``url`` and the columns added by ``operators.url_parts``.
"""

import sys
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    when,
)

from lurescan.functions.text import (
    WHITESPACE,
    substring_before,
    contains_any,
    longest_run_length,
    count_occurrences,
    strip,
)
from lurescan.functions.urls import is_ipv4, is_ipv6

# Names and types of the features, in the column order of a feature table.
FEATURE_TYPES = {
    "url_length": "int",
    "number_of_slashes": "int",
    "is_https": "int",
    "number_of_http_occurrences": "int",
    "number_of_https_occurrences": "int",
    "number_of_dots": "int",
    "is_ip": "int",
    "number_of_digits": "int",
    "number_of_dashes": "int",
    "has_at_symbol": "int",
    "number_of_double_slashes": "int",
    "number_of_subdomains": "int",
    "number_of_dashes_in_domain": "int",
    "contains_query": "int",
    "ratio_of_digits": "double",
    "rare_top_level_domain": "int",
    "number_of_special_chars": "int",
    "ratio_of_special_chars": "double",
    "number_of_subdirectories": "int",
    "number_of_query_params": "int",
    "tld_length": "int",
    "has_fragment_identifier": "int",
    "has_credentials": "int",
    "is_known_shortening_service": "int",
    "domain_length": "int",
    "char_continuation_rate": "double",
    "suspicious_keywords": "int",
}
FEATURE_NAMES = tuple(FEATURE_TYPES)

# Query parameter names that carry credentials.
CREDENTIAL_WORDS = (
    "user",
    "username",
    "uid",
    "password",
    "pwd",
    "secret",
    "key",
    "token",
    "cred",
)

# Keywords that phishing URLs use to appear trustworthy.
SUSPICIOUS_WORDS = (
    "login",
    "signin",
    "log-in",
    "sign-in",
    "account",
    "verify",
    "secure",
    "update",
    "confirm",
    "webscr",
    "safe",
    "ssl",
    "security",
    "admin",
    "protection",
    "bank",
    "credit",
    "payment",
    "invoice",
    "bill",
    "checkout",
    "transfer",
    "support",
)


@dataclass(frozen=True)
class KeywordLists:
    """Keywords matched by the keyword features."""

    credentials: tuple[str, ...] = CREDENTIAL_WORDS
    suspicious: tuple[str, ...] = SUSPICIOUS_WORDS


DEFAULT_KEYWORDS = KeywordLists()


def _count_chars_excluding(text: Column, character_class: str) -> Column:
    return F.length(regexp_replace(text, f"{character_class}+", ""))


def _non_digit_pattern() -> str:
    """Build a regex class that excludes all Unicode digits, including superscript, circled and similar forms."""
    digits = filter(str.isdigit, map(chr, range(sys.maxunicode + 1)))
    return (
        r"[^\p{Nd}" + "".join(digit for digit in digits if not digit.isdecimal()) + "]"
    )


@cache
def character_features() -> dict[str, Column]:
    """Return the features based on character counts and run lengths in ``url``.

    Java's predefined ASCII character classes match several times faster than the equivalent explicit ranges.
    """
    url = col("url")
    length = F.length(url)
    ascii_digit_count = _count_chars_excluding(url, r"\D")
    digit_count = when(octet_length(url) == length, ascii_digit_count).otherwise(
        _count_chars_excluding(url, _non_digit_pattern())
    )
    special_char_count = _count_chars_excluding(url, r"[\p{L}\p{N}]")
    max_run_sum = (
        longest_run_length(url, r"\p{Alpha}", 6)
        + longest_run_length(url, r"\d")
        + longest_run_length(url, r"\P{Alnum}", 3)
    )
    divisor = greatest(length, lit(1))
    return {
        "url_length": length,
        "number_of_slashes": count_occurrences(url, "/"),
        "number_of_http_occurrences": count_occurrences(lower(url), "http://"),
        "number_of_https_occurrences": count_occurrences(lower(url), "https://"),
        "number_of_dots": count_occurrences(url, "."),
        "number_of_digits": ascii_digit_count,
        "number_of_dashes": count_occurrences(url, "-"),
        "has_at_symbol": url.contains("@").cast("int"),
        "number_of_double_slashes": count_occurrences(url, "//"),
        "ratio_of_digits": digit_count / divisor,
        "number_of_special_chars": special_char_count,
        "ratio_of_special_chars": special_char_count / divisor,
        "char_continuation_rate": max_run_sum / divisor,
    }


@cache
def structure_features() -> dict[str, Column]:
    """Return the features derived from ``scheme``, ``netloc``, ``path``, ``query`` and ``fragment``."""
    netloc = col("netloc")
    trimmed_path = btrim("path", lit("/"))
    return {
        "is_https": (col("scheme") == "https").cast("int"),
        "is_ip": (is_ipv4(netloc) | is_ipv6(netloc)).cast("int"),
        "contains_query": (col("query") != "").cast("int"),
        "number_of_subdirectories": when(trimmed_path == "", 0).otherwise(
            count_occurrences(trimmed_path, "/") + 1
        ),
        "number_of_query_params": regexp_count("query", lit(f"[^&{WHITESPACE}][^&]*")),
        "has_fragment_identifier": (col("fragment") != "").cast("int"),
        "domain_length": F.length(strip(netloc)),
    }


@cache
def domain_features() -> dict[str, Column]:
    """Return the features derived from ``host``, ``subdomain`` and ``suffix``."""
    return {
        "number_of_subdomains": when(col("subdomain") == "", 0).otherwise(
            count_occurrences("subdomain", ".") + 1
        ),
        "number_of_dashes_in_domain": count_occurrences("host", "-"),
        "rare_top_level_domain": (col("suffix") == "").cast("int"),
        "tld_length": F.length("suffix"),
    }


@cache
def keyword_features(words: KeywordLists) -> dict[str, Column]:
    """Return flags for credentials, URL shorteners and suspicious keywords."""
    netloc, query = col("netloc"), col("query")
    password_in_netloc = netloc.contains("@") & substring_before(netloc, "@").contains(
        ":"
    )
    secret_in_query = query.contains("=") & contains_any(
        lower(query), (f"{word}=" for word in words.credentials)
    )
    return {
        "has_credentials": (password_in_netloc | secret_in_query).cast("int"),
        "is_known_shortening_service": col("is_shortener").cast("int"),
        "suspicious_keywords": contains_any(col("url"), words.suspicious).cast("int"),
    }


def build_standard_features(
    words: KeywordLists = DEFAULT_KEYWORDS,
) -> dict[str, Column]:
    """Return all 27 feature expressions, keyed by name."""
    return (
        character_features()
        | structure_features()
        | domain_features()
        | keyword_features(words)
    )
