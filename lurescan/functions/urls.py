"""Lenient URL parsing expressions.

Strict parsers often reject phishing URLs, so these expressions avoid ``parse_url`` and never fail on malformed
input. Cheap comparisons provide a fast path that skips the regular expressions for ordinary URLs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    substr,
    substring_index,
    url_decode,
    when,
)

from lurescan.functions.text import substring_before, contains_any

# Schemes whose last path segment may end in ';parameters'.
SCHEMES_WITH_PARAMETERS = (
    "",
    "ftp",
    "hdl",
    "http",
    "https",
    "imap",
    "mms",
    "prospero",
    "rtsp",
    "rtsps",
    "rtspu",
    "sftp",
    "shttp",
    "sip",
    "sips",
    "tel",
)

_SCHEME_PATTERN = "^([A-Za-z][A-Za-z0-9+.-]*+):"
_AUTHORITY_PREFIX_PATTERN = "^(?:[A-Za-z0-9+.-]++:)?//"

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}"


def _ipv6_pattern() -> str:
    """Build a regex for an RFC 3986 IPv6 address followed by an optional zone ID."""
    group = "[0-9A-Fa-f]{1,4}"

    def build_suffix(num_groups: int) -> str:
        return (
            group * num_groups
            if num_groups < 2
            else f"(?:{group}:){{{num_groups - 2}}}(?:{group}:{group}|{_IPV4_PATTERN})"
        )

    def build_prefix(max_groups: int) -> str:
        return f"(?:(?:{group}:){{0,{max_groups - 1}}}{group})?" if max_groups else ""

    alternatives = [
        build_suffix(8),
        *(
            f"{build_prefix(7 - num_groups)}::{build_suffix(num_groups)}"
            for num_groups in range(8)
        ),
    ]
    return f"(?:{'|'.join(alternatives)})(?:%[^%]+)?"


def percent_decode(url: Column) -> Column:
    """Decode percent escapes once. '+' and malformed escapes are preserved, and invalid UTF-8 becomes U+FFFD."""
    escaped = replace(url, lit("+"), lit("%2B"))
    escaped = regexp_replace(escaped, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM emits one U+FFFD for an encoded surrogate, whereas the Unicode standard calls for one per byte.
    escaped = regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return when(url.contains("%"), url_decode(escaped)).otherwise(url)


def strip_ignored_characters(url: Column) -> Column:
    """Remove characters browsers ignore: leading control characters and spaces, and all tabs and line breaks."""
    has_ignored_chars = (url < "!") | contains_any(url, "\t\r\n")
    return when(
        has_ignored_chars, regexp_replace(url, r"^[\x00-\x20]+|[\t\r\n]", "")
    ).otherwise(url)


def extract_scheme(url: Column) -> Column:
    """Return the lowercase scheme, or '' if there is none."""
    return extract_http_scheme(
        url, otherwise=lower(regexp_extract(url, _SCHEME_PATTERN, 1))
    )


def extract_hier_part(url: Column, scheme: Column) -> Column:
    """Return the hier-part: the network location and path between the scheme and the query or fragment."""
    start = when(scheme == "", 1).otherwise(length(scheme) + 2)
    return substr(substring_before(substring_before(url, "#"), "?"), start)


def extract_netloc(hier_part: Column) -> Column:
    """Return the network location, including user info and port, or '' if there is no leading '//'."""
    return when(
        hier_part.startswith("//"), substring_before(substr(hier_part, lit(3)), "/")
    ).otherwise("")


def extract_full_path(hier_part: Column, netloc: Column) -> Column:
    """Return the path after the network location, including any path parameters."""
    after_netloc = substr(hier_part, length(netloc) + 3)
    return when(hier_part.startswith("//"), after_netloc).otherwise(hier_part)


def strip_path_parameters(path: Column, scheme: Column) -> Column:
    """Truncate the last path segment at its first ';' if the scheme supports parameters."""
    last_segment = substring_index(path, "/", -1)
    stripped_length = (
        length(path)
        - length(last_segment)
        + length(substring_before(last_segment, ";"))
    )
    return when(
        path.contains(";") & scheme.isin(*SCHEMES_WITH_PARAMETERS),
        left(path, stripped_length),
    ).otherwise(path)


def extract_host_and_port(url: Column) -> Column:
    """Return the host and port without user info. Unlike ``extract_netloc``, this does not require '//'."""
    without_scheme = (
        when(url.startswith("https://"), substr(url, lit(len("https://") + 1)))
        .when(url.startswith("http://"), substr(url, lit(len("http://") + 1)))
        .otherwise(regexp_replace(url, _AUTHORITY_PREFIX_PATTERN, ""))
    )
    return substring_index(
        substring_before(
            substring_before(substring_before(without_scheme, "/"), "?"), "#"
        ),
        "@",
        -1,
    )


def strip_port(host_and_port: Column) -> Column:
    """Return the leading bracketed address if present, otherwise the text before the first ':'."""
    is_bracketed = host_and_port.startswith("[") & host_and_port.contains("]")
    bracketed_host = concat(substring_before(host_and_port, "]"), lit("]"))
    return when(is_bracketed, bracketed_host).otherwise(
        substring_before(host_and_port, ":")
    )


def strip_trailing_dots(host: Column) -> Column:
    """Remove trailing dots from a fully qualified host name."""
    return when(host.endswith("."), rtrim(host, lit("."))).otherwise(host)


def extract_origin(url: Column | str) -> Column:
    """Return the URL up to the first '/', '?' or '#' after '://', or null if there is no '://'."""
    return regexp_substr(url, lit(r"^(?s:.*?)://[^/?#]*"))


def extract_http_scheme(url: Column, otherwise: Column | str = "other") -> Column:
    """Return 'http' or 'https' if the URL starts with exactly that scheme and '://', else ``otherwise``."""
    return (
        when(url.startswith("https://"), "https")
        .when(url.startswith("http://"), "http")
        .otherwise(otherwise)
    )


def is_ipv4(text: Column) -> Column:
    """Check whether the entire string is a dotted-decimal IPv4 address without leading zeros."""
    return (text < "a") & text.rlike(rf"^{_IPV4_PATTERN}\z")


def is_ipv6(text: Column) -> Column:
    """Check whether the entire string is an IPv6 address without brackets."""
    return text.contains(":") & text.rlike(rf"^{_ipv6_pattern()}\z")
