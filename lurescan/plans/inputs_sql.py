"""DuckDB SQL for the cleaned inputs, used as building blocks by the other ``_sql`` modules."""

WHITESPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"

# Patterns for a valid percent-encoded UTF-8 sequence and for the maximal subpart of an invalid one.
_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_THREE_BYTE_PREFIX = (
    f"(?:%E0%[AB][0-9A-F]|%ED%[89][0-9A-F]|%E[1-9ABCEF]{_CONTINUATION_BYTE})"
)
_FOUR_BYTE_PREFIX = f"(?:%F0%[9AB][0-9A-F]|%F4%8[0-9A-F]|%F[123]{_CONTINUATION_BYTE})"
_VALID_UTF8 = f"%[0-7][0-9A-F]|%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8 = f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|%[89A-F][0-9A-F]"


def strip_whitespace(expr: str) -> str:
    """Return a SQL expression that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def percent_decode(expr: str) -> str:
    """Return a SQL expression that percent-decodes a string once, one character at a time."""
    return f"""CASE WHEN NOT contains({expr}, '%') THEN {expr} ELSE array_to_string(list_transform(
        regexp_extract_all({expr}, '(?is){_VALID_UTF8}|{_INVALID_UTF8}|.'),
        lambda piece: CASE WHEN length(piece) = 1 THEN piece
                           WHEN regexp_full_match(piece, '(?i){_VALID_UTF8}') THEN url_decode(piece)
                           ELSE chr(65533) END), '') END"""


def format_berlin_time(timestamp: str) -> str:
    """Return a SQL expression that formats a timestamp in Berlin time, as written in the logs."""
    return f"strftime(timezone('Europe/Berlin', {timestamp}), '%d/%m/%y %H:%M:%S')"


def _build_decoded_rows_query(table: str) -> str:
    return rf"""
    SELECT row_id, {percent_decode("url")} AS url, label::DOUBLE::INT AS label
    FROM (SELECT row_id, {strip_whitespace("url")} AS url, {strip_whitespace("label::VARCHAR")} AS label FROM {table})
    WHERE url <> '' AND regexp_full_match(label, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND TRY_CAST(label AS DOUBLE) IN (0, 1)"""


TRAINING_ROWS = _build_decoded_rows_query("labelled_urls")
EVALUATION_ROWS = _build_decoded_rows_query("evaluation_urls")
BOTH_DATASETS = f"""
SELECT 'training' AS dataset, * FROM ({TRAINING_ROWS}) UNION ALL SELECT 'evaluation', * FROM ({EVALUATION_ROWS})"""
