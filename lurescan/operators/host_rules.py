"""Host matching rules: public suffixes, including wildcards and exceptions, and link shorteners."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from lurescan.functions.text import is_among
from lurescan.operators.partitioning import lookup_join

# Five times the size of the Public Suffix List. Rules are inlined in the query plan up to this limit, else joined.
MAX_INLINE_RULES = 50_000


class RuleGroup(NamedTuple):
    """Grouping key for rules with the same kind, label count and '*' positions, ignoring any leading '!'."""

    kind: str
    labels: int
    wildcards: tuple[int, ...] = ()

    @property
    def name(self) -> str:
        return "_".join(map(str, [self.kind, self.labels, *self.wildcards]))


SHORTENERS = RuleGroup("shortener", 0)


@dataclass(frozen=True)
class HostRules:
    """Rule names by group, stored as a set, or as a DataFrame with a ``name`` column if too many to inline."""

    groups: Mapping[RuleGroup, frozenset[str] | DataFrame]

    @classmethod
    def from_table(
        cls, df: DataFrame, most_inline: int = MAX_INLINE_RULES
    ) -> "HostRules":
        """Build rules from the 'public' and 'shortener' lists in a table with ``entry`` and ``list_name`` columns."""
        entry = col("entry")
        is_shortener = col("list_name") == "shortener"
        suffix = lower(regexp_replace(entry, "^!", ""))
        suffix_kind = when(entry.startswith("!"), "exception").otherwise("suffix")
        labels = when(is_shortener, array()).otherwise(split(suffix, r"\."))
        rules_df = df.filter(col("list_name").isin("public", "shortener")).select(
            when(is_shortener, SHORTENERS.kind).otherwise(suffix_kind).alias("kind"),
            size(labels).alias("labels"),
            array_compact(
                transform(labels, lambda label, index: when(label == "*", index))
            ).alias("wildcards"),
            when(is_shortener, entry).otherwise(suffix).alias("name"),
        )
        collected_rules = rules_df.take(most_inline + 1)
        if len(collected_rules) > most_inline:
            groups = map(_get_rule_group, rules_df.drop("name").distinct().collect())
            return cls(
                {group: _select_group_names(rules_df, group) for group in groups}
            )
        names_by_group = defaultdict(set)
        for rule in collected_rules:
            names_by_group[_get_rule_group(rule)].add(rule.name)
        return cls({group: frozenset(names) for group, names in names_by_group.items()})

    def with_shorteners(self, hosts: Collection[str]) -> "HostRules":
        """Return a copy with the link shorteners replaced by ``hosts``."""
        return HostRules({**self.groups, SHORTENERS: frozenset(hosts)})

    def suffix_groups(self) -> list[RuleGroup]:
        """Return the suffix rule groups in descending order of label count."""
        return sorted(
            set(self.groups) - {SHORTENERS}, key=lambda group: (-group.labels, group)
        )

    def match(
        self, df: DataFrame, column: str, group: RuleGroup
    ) -> tuple[DataFrame, Column]:
        """Return a DataFrame and a predicate on it that tests whether ``column`` matches a name in the group."""
        names = self.groups.get(group, frozenset())
        if not isinstance(names, DataFrame):
            return df, is_among(column, names)
        flag_col = f"_is_{group.name}"
        lookup_df = names.select(col("name").alias(column), lit(True).alias(flag_col))
        return lookup_join(df, lookup_df, [column]), col(flag_col).isNotNull()


def _get_rule_group(rule: Row) -> RuleGroup:
    return RuleGroup(rule.kind, rule.labels, tuple(rule.wildcards))


def _select_group_names(rules_df: DataFrame, group: RuleGroup) -> DataFrame:
    has_same_pattern = (col("labels") == group.labels) & (
        col("wildcards") == lit(list(group.wildcards))
    )
    return (
        rules_df.filter((col("kind") == group.kind) & has_same_pattern)
        .select("name")
        .distinct()
    )
