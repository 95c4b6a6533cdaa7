"""DuckDB SQL equivalents of the plans in ``urls``."""

import sys

from lurescan.functions.features import (
    CREDENTIAL_WORDS,
    FEATURE_NAMES,
    FEATURE_TYPES,
    SUSPICIOUS_WORDS,
)
from lurescan.functions.urls import SCHEMES_WITH_PARAMETERS
from lurescan.plans.inputs_sql import TRAINING_ROWS, percent_decode, strip_whitespace

_DIGITS = "".join(filter(str.isdigit, map(chr, range(sys.maxunicode + 1))))
_IPV4 = r"((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_GROUPS = "[[:xdigit:]]{1,4}(:[[:xdigit:]]{1,4})*"


def _with_components(source_sql: str) -> str:
    return rf"""
    SELECT * EXCLUDE (part), lower(part.scheme) AS scheme, part.netloc AS netloc,
        CASE WHEN lower(part.scheme) IN {SCHEMES_WITH_PARAMETERS} THEN regexp_replace(part.path, ';[^/]*$', '')
             ELSE part.path END AS path,
        part.query AS query, part.fragment AS fragment
    FROM (
        SELECT *, regexp_extract(
            regexp_replace(url, '^[\x00-\x20]+|[\t\r\n]', '', 'g'),
            '(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?',
            ['scheme', 'netloc', 'path', 'query', 'fragment']) AS part
        FROM ({source_sql}))"""


def _with_domain_parts(source_sql: str) -> str:
    authority = (
        "regexp_extract(regexp_replace(url, '^([A-Za-z0-9+.-]+:)?//', ''), '^[^/?#]*')"
    )
    host = rf"regexp_extract(string_split({authority}, '@')[-1], '^\[[^\]]*\]|^[^:]*')"
    return rf"""
    WITH hosted AS (SELECT *, rtrim({strip_whitespace(host)}, '.') AS host FROM ({source_sql})),
    hosts AS (SELECT DISTINCT host, string_split(host, '.') AS labels FROM hosted),
    endings AS (
        SELECT host, n, lower(array_to_string(labels[-n:], '.')) AS ending
        FROM (SELECT *, unnest(range(1, len(labels) + 1)) AS n FROM hosts)),
    spellings AS (
        SELECT host, n, unnest([ending, '!' || ending, regexp_replace(ending, '^[^.]*\.', '*.')]) AS entry,
            unnest([false, true, false]) AS is_exception
        FROM endings),
    matched AS (
        SELECT host, coalesce(max(n - 1) FILTER (is_exception), max(n)) AS n
        FROM spellings JOIN host_rules USING (entry)
        WHERE list_name = 'public' AND starts_with(entry, '!') = is_exception GROUP BY host),
    divided AS (
        SELECT host, labels, len(labels) - coalesce(n, 0) AS own,
            regexp_full_match(host, '(?s)\[.*\]|{_IPV4}') AS is_address
        FROM hosts LEFT JOIN matched USING (host))
    SELECT hosted.*,
        CASE WHEN is_address OR own < 2 THEN '' ELSE array_to_string(labels[:own - 1], '.') END AS subdomain,
        CASE WHEN is_address THEN host WHEN own = 0 THEN '' ELSE labels[own] END AS domain,
        CASE WHEN is_address OR own = len(labels) THEN '' ELSE array_to_string(labels[own + 1:], '.') END AS suffix
    FROM hosted JOIN divided USING (host)"""


def _count(pattern: str, expr: str = "url") -> str:
    return f"len(regexp_extract_all({expr}, '{pattern}'))"


def _max_run_length(pattern: str) -> str:
    return f"coalesce(list_max(list_transform(regexp_extract_all(url, '{pattern}+'), lambda run: length(run))), 0)"


_SPECIAL_CHAR_COUNT = _count(r"[^\p{L}\p{N}]")
_NORMALIZED_IPV6 = (
    f"regexp_replace(regexp_replace(netloc, '%[^%]+$', ''), ':{_IPV4}$', ':0:0')"
)
_FEATURE_EXPRESSIONS = {
    "url_length": "length(url)",
    "number_of_slashes": _count("/"),
    "is_https": "scheme = 'https'",
    "number_of_http_occurrences": _count("http://", "lower(url)"),
    "number_of_https_occurrences": _count("https://", "lower(url)"),
    "number_of_dots": _count("[.]"),
    "is_ip": f"""regexp_full_match(netloc, '{_IPV4}')
        OR regexp_full_match({_NORMALIZED_IPV6}, '{_HEX_GROUPS}') AND {_count("[^:]+", _NORMALIZED_IPV6)} = 8
        OR regexp_full_match({_NORMALIZED_IPV6}, '({_HEX_GROUPS})?::({_HEX_GROUPS})?') AND {_count("[^:]+", _NORMALIZED_IPV6)} < 8""",
    "number_of_digits": _count("[0-9]"),
    "number_of_dashes": _count("-"),
    "has_at_symbol": "contains(url, '@')",
    "number_of_double_slashes": _count("//"),
    "number_of_subdomains": "CASE WHEN subdomain = '' THEN 0 ELSE len(string_split(subdomain, '.')) END",
    "number_of_dashes_in_domain": _count("-", "host"),
    "contains_query": "query <> ''",
    "ratio_of_digits": f"{_count(f'[{_DIGITS}]')} / length(url)",
    "rare_top_level_domain": "suffix = ''",
    "number_of_special_chars": _SPECIAL_CHAR_COUNT,
    "ratio_of_special_chars": f"{_SPECIAL_CHAR_COUNT} / length(url)",
    "number_of_subdirectories": "if(trim(path, '/') = '', 0, len(string_split(trim(path, '/'), '/')))",
    "number_of_query_params": f"len(list_filter(string_split(query, '&'), lambda piece: {strip_whitespace('piece')} <> ''))",
    "tld_length": "length(suffix)",
    "has_fragment_identifier": "fragment <> ''",
    "has_credentials": f"""regexp_matches(netloc, '^[^@]*:[^@]*@')
        OR regexp_matches(lower(query), '({"|".join(CREDENTIAL_WORDS)})=')""",
    "is_known_shortening_service": "netloc IN (SELECT entry FROM host_rules WHERE list_name = 'shortener')",
    "domain_length": f"length({strip_whitespace('netloc')})",
    "char_continuation_rate": f"({' + '.join(map(_max_run_length, ['[a-zA-Z]', '[0-9]', '[^a-zA-Z0-9]']))}) / length(url)",
    "suspicious_keywords": f"regexp_matches(url, '{'|'.join(SUSPICIOUS_WORDS)}')",
}


def build_features_query(
    source_sql: str,
    passthrough_columns: str,
    feature_names: tuple[str, ...] = FEATURE_NAMES,
) -> str:
    """Build a query that selects ``passthrough_columns`` and computes the given features from the decoded ``url``."""
    feature_exprs = ", ".join(
        f"({_FEATURE_EXPRESSIONS[name]})::{FEATURE_TYPES[name]} AS {name}"
        for name in feature_names
    )
    return f"SELECT {passthrough_columns}, {feature_exprs} FROM ({_with_components(_with_domain_parts(source_sql))})"


_DECODED_URLS = f"""
SELECT row_id, {percent_decode("url")} AS url FROM (SELECT row_id, {strip_whitespace("url")} AS url FROM labelled_urls) WHERE url <> ''
"""

SPLIT_BY_LABEL = f"""
SELECT row_id, {strip_whitespace("given.url")} AS url, usable.label
FROM labelled_urls AS given JOIN ({TRAINING_ROWS}) AS usable USING (row_id)
"""

EXTRACT_URL_FEATURES = build_features_query(TRAINING_ROWS, "row_id, url, label")

DECODE_URLS = f"SELECT row_id, url AS decoded_url FROM ({_DECODED_URLS})"

URL_COMPONENTS = f"SELECT * EXCLUDE (url) FROM ({_with_components(_DECODED_URLS)})"

DOMAIN_PARTS = f"SELECT * EXCLUDE (url) FROM ({_with_domain_parts(_DECODED_URLS)})"

_ALL_FEATURES = build_features_query(_DECODED_URLS, "row_id, url")

URL_CHARACTER_FEATURES = f"""
SELECT row_id, url_length, number_of_slashes, number_of_http_occurrences, number_of_https_occurrences, number_of_dots,
    number_of_digits, number_of_dashes, has_at_symbol, number_of_double_slashes, ratio_of_digits,
    number_of_special_chars, ratio_of_special_chars, char_continuation_rate
FROM ({_ALL_FEATURES})
"""

URL_STRUCTURE_FEATURES = f"""
SELECT row_id, is_https, is_ip, contains_query, number_of_subdirectories, number_of_query_params,
    has_fragment_identifier, domain_length
FROM ({_ALL_FEATURES})
"""

URL_DOMAIN_FEATURES = f"""
SELECT row_id, number_of_subdomains, number_of_dashes_in_domain, rare_top_level_domain, tld_length
FROM ({_ALL_FEATURES})
"""

URL_KEYWORD_FEATURES = f"""
SELECT row_id, has_credentials, is_known_shortening_service, suspicious_keywords FROM ({_ALL_FEATURES})
"""

SELECTED_URL_FEATURES = f"""
SELECT row_id, url, domain_length, is_https, {_count("_")}::INT AS number_of_underscores, url_length
FROM ({_ALL_FEATURES})
"""

FEATURE_MEANS_BY_LABEL = f"""
SELECT label, feature, count(*) AS row_count, avg(value) AS mean
FROM (UNPIVOT ({build_features_query(TRAINING_ROWS, "label")}) ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE value)
GROUP BY ALL
"""

REGISTERED_DOMAIN_SUMMARY = f"""
SELECT lower(concat_ws('.', domain, nullif(suffix, ''))) AS registered_domain, count(*) AS row_count,
    count(*) FILTER (label = 0) AS phishing_rows, phishing_rows / row_count AS phishing_share,
    count(DISTINCT lower(host)) AS host_count
FROM ({_with_domain_parts(TRAINING_ROWS)}) WHERE domain <> '' GROUP BY 1
"""
