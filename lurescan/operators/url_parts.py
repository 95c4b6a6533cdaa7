"""Parse the decoded ``url`` column into URL components and split its host into domain parts.

Parsing is staged across several projections so that each intermediate string is computed once. Catalyst prunes the
columns that a query doesn't use.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    lower,
    substring_index,
    when,
)

from lurescan.functions import urls
from lurescan.functions.text import after, substring_before, count_occurrences, strip
from lurescan.labels import PHISHING
from lurescan.operators.host_rules import SHORTENERS, HostRules, RuleGroup

COMPONENTS = ("scheme", "netloc", "path", "query", "fragment")
DOMAIN_PARTS = ("host", "subdomain", "domain", "suffix")


def with_components(df: DataFrame) -> DataFrame:
    """Add ``scheme``, ``netloc``, ``path``, ``query`` and ``fragment``; missing components are empty strings."""
    return _apply_stages(df, _component_stages()).select(*df.columns, *COMPONENTS)


def with_shortener_flag(components_df: DataFrame, rules: HostRules) -> DataFrame:
    """Add ``is_shortener``, which is true when ``netloc`` exactly matches a known URL shortener."""
    matched_df, is_match = rules.match(components_df, "netloc", SHORTENERS)
    return matched_df.select(*components_df.columns, is_match.alias("is_shortener"))


def with_domain_parts(df: DataFrame, rules: HostRules) -> DataFrame:
    """Add ``host`` and its ``subdomain``, ``domain`` and public ``suffix``; missing parts are empty strings.

    If no known suffix matches, the host's last label is the domain. For an IP address, the whole host is the domain.
    """
    matched_df = _with_suffix_label_count(_apply_stages(df, _host_stages()), rules)
    return matched_df.withColumns(_domain_part_columns()).select(
        *df.columns, *DOMAIN_PARTS
    )


def _apply_stages(df: DataFrame, stages: Sequence[dict[str, Column]]) -> DataFrame:
    for columns in stages:
        df = df.withColumns(columns)
    return df


@cache
def _component_stages() -> list[dict[str, Column]]:
    cleaned_url = col("_text")
    hier_part = col("_hierarchy")
    scheme = col("scheme")
    return [
        {"_text": urls.strip_ignored_characters(col("url"))},
        {
            "scheme": urls.extract_scheme(cleaned_url),
            "query": after(substring_before(cleaned_url, "#"), "?"),
            "fragment": after(cleaned_url, "#"),
        },
        {"_hierarchy": urls.extract_hier_part(cleaned_url, scheme)},
        {"netloc": urls.extract_netloc(hier_part)},
        {"path": urls.extract_full_path(hier_part, col("netloc"))},
        {"path": urls.strip_path_parameters(col("path"), scheme)},
    ]


@cache
def _host_stages() -> list[dict[str, Column]]:
    host = col("host")
    is_ip_address = (host.startswith("[") & host.endswith("]")) | urls.is_ipv4(host)
    return [
        {"host": urls.extract_host_and_port(col("url"))},
        {"host": urls.strip_port(host)},
        {"host": strip(host)},
        {"host": urls.strip_trailing_dots(host)},
        {
            "_lower": lower(host),
            "_labels": count_occurrences(host, ".") + 1,
            "_is_address": is_ip_address,
        },
    ]


def _with_suffix_label_count(hosts_df: DataFrame, rules: HostRules) -> DataFrame:
    """Add the label count of each host's public suffix. Exception rules take precedence over the longest match."""
    groups = rules.suffix_groups()
    hosts_df = hosts_df.withColumns(
        {f"_as_{group.name}": _suffix_join_key(group) for group in groups}
    )
    exception_lengths, match_lengths = [], []
    for group in groups:
        hosts_df, is_match = rules.match(hosts_df, f"_as_{group.name}", group)
        if group.kind == "exception":
            exception_lengths.append(when(is_match, group.labels - 1))
        else:
            match_lengths.append(when(is_match, group.labels))
    return hosts_df.withColumn(
        "_suffix_labels", coalesce(*exception_lengths, *match_lengths, lit(0))
    )


def _suffix_join_key(group: RuleGroup) -> Column:
    """Build the join key for a rule group from the host's trailing labels, with '*' at the wildcard positions."""
    trailing_labels = substring_index("_lower", ".", -group.labels)
    if not group.wildcards:
        return trailing_labels
    labels = (
        (
            lit("*")
            if position in group.wildcards
            else substring_before(
                substring_index("_lower", ".", position - group.labels), "."
            )
        )
        for position in range(group.labels)
    )
    return when(col("_labels") >= group.labels, concat_ws(".", *labels))


@cache
def _domain_part_columns() -> dict[str, Column]:
    host = col("host")
    is_ip_address = col("_is_address")
    domain_position = col("_labels") - col("_suffix_labels")

    def take_labels(count: Column) -> Column:
        """Return the first ``count`` labels of the host, or the last ones if ``count`` is negative."""
        return call_function("substring_index", host, lit("."), count)

    return {
        "subdomain": when(is_ip_address | (domain_position == 0), "").otherwise(
            take_labels(domain_position - 1)
        ),
        "domain": when(is_ip_address, host).otherwise(
            substring_index(take_labels(domain_position), ".", -1)
        ),
        "suffix": when(is_ip_address, "").otherwise(
            take_labels(-col("_suffix_labels"))
        ),
    }


def summarize_registered_domains(domain_parts_df: DataFrame) -> DataFrame:
    """Count rows, phishing rows and distinct hosts per lowercased registered domain.

    Pre-aggregating by host mitigates skew: a hosting platform with a large share of the rows is spread over many tasks.
    """
    registered_domain = when(col("suffix") == "", col("domain")).otherwise(
        concat_ws(".", "domain", "suffix")
    )
    host_counts_df = domain_parts_df.groupBy(
        lower(registered_domain).alias("registered_domain"), lower("host").alias("host")
    ).agg(
        count_if(col("domain") != "").alias("row_count"),
        count_if(col("label") == PHISHING).alias("phishing_rows"),
    )
    # Filter on the count rather than the domain so that predicate pushdown doesn't duplicate the host parsing.
    return (
        host_counts_df.filter(col("row_count") > 0)
        .groupBy("registered_domain")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("phishing_rows").alias("phishing_rows"),
            (F.sum("phishing_rows") / F.sum("row_count")).alias("phishing_share"),
            F.count("*").alias("host_count"),
        )
    )
