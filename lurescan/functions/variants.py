"""Strict parsing of JSON with an untrusted schema, using Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    md5,
    octet_length,
    raise_error,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# A variant is limited to 128 MiB and may be several times larger than its JSON text. Oversized JSON parses to null.
SURELY_READABLE_BYTES = 16 << 20


def parse_json(df: DataFrame, column: str) -> Column:
    """Parse a string column as a variant, returning null unless it contains exactly one JSON value.

    Spark's parser ignores anything after the first value. Wrapping the input in an array that ends with a sentinel
    makes trailing text a parse error. The sentinel is a hash of the input, so the input cannot contain it. An error is
    raised if parsing may have failed because of size alone. Duplicate keys are enabled in the session config of
    ``df``, and the last occurrence is used.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    size_error = raise_error(
        f"a '{column}' of over {SURELY_READABLE_BYTES} bytes is broken or too large to parse"
    )

    def parse(sentinel: Column) -> Column:
        def unwrap(wrapped: Column) -> Column:
            parsed = when(
                get_string_field(wrapped, "$[1]") == sentinel,
                get_field(wrapped, "$[0]"),
            )
            return parsed.when(octet_length(column) > SURELY_READABLE_BYTES, size_error)

        return _evaluate_once(
            try_parse_json(concat(lit("["), column, lit(', "'), sentinel, lit('"]'))),
            unwrap,
        )

    return _evaluate_once(md5(column), parse)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def get_field(value: Column | str, path: str) -> Column:
    """Return the variant at a JSON path, or SQL null if the path is missing. A JSON null stays a variant."""
    return try_variant_get(value, path, "variant")


def get_string_field(value: Column | str, path: str) -> Column:
    """Return the value at a JSON path as a string, or null if it is missing or null."""
    return try_variant_get(value, path, "string")


def get_array_field(value: Column | str, path: str = "$") -> Column:
    """Return the array of variants at a JSON path, or null if there is no array."""
    return try_variant_get(value, path, "array<variant>")


def is_string(value: Column | str) -> Column:
    """Check whether a variant is a JSON string."""
    return to_json(value).startswith('"')
