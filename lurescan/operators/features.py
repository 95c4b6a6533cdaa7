"""Feature extraction as a per-URL projection, with no shuffle and no Python UDFs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from lurescan.functions.features import (
    FEATURE_NAMES,
    DEFAULT_KEYWORDS,
    KeywordLists,
    domain_features,
    build_standard_features,
)
from lurescan.operators.host_rules import HostRules
from lurescan.operators.url_parts import (
    with_components,
    with_domain_parts,
    with_shortener_flag,
)


def with_features(
    decoded_df: DataFrame,
    rules: HostRules | None = None,
    names: Sequence[str] = FEATURE_NAMES,
    *,
    custom: Mapping[str, Column] | None = None,
    words: KeywordLists = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Add the named features of the decoded ``url``, in the order given.

    ``custom`` defines additional features as expressions over ``url``, its components and, given ``rules``, its domain
    parts. ``rules`` may be omitted if no selected feature depends on suffixes or shorteners.
    """
    standard = build_standard_features(words)
    custom = dict(custom or {})
    if redefined := sorted(custom.keys() & standard.keys()):
        raise ValueError(f"standard features cannot be redefined: {redefined}")
    feature_exprs = standard | custom
    if unknown := [name for name in names if name not in feature_exprs]:
        raise ValueError(f"unknown features: {unknown}")

    parsed_df = with_components(decoded_df)
    if rules is not None:
        parsed_df = with_domain_parts(with_shortener_flag(parsed_df, rules), rules)
    elif rule_features := [
        name
        for name in names
        if name in (*domain_features(), "is_known_shortening_service")
    ]:
        raise ValueError(f"these features need host rules: {rule_features}")
    return parsed_df.select(
        *decoded_df.columns, *(feature_exprs[name].alias(name) for name in names)
    )


def with_feature_vector(features_df: DataFrame) -> DataFrame:
    """Replace the 27 feature columns with the single ``features`` array that the models expect."""
    return features_df.withColumn(
        "features", array(*FEATURE_NAMES).cast("array<double>")
    ).drop(*FEATURE_NAMES)
