"""Build host rules from a copy of the Public Suffix List, as an alternative to a custom rule table."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    length,
    lit,
    octet_length,
    pandas_udf,
    regexp_extract_all,
)

from lurescan.functions.text import substring_before
from lurescan.sources.tables import SCHEMAS, create_literal_df

# Hosts of well-known link shorteners.
SHORTENER_HOSTS = (
    "bit.ly",
    "tinyurl.com",
    "goo.gl",
    "t.co",
    "t.ly",
    "ow.ly",
    "cutt.ly",
    "is.gd",
    "v.gd",
    "buff.ly",
    "rebrand.ly",
    "shorturl.at",
    "shrtco.de",
    "rb.g",
    "tiny.cc",
    "youtu.be",
    "lnkd.in",
    "wp.me",
    "amzn.to",
    "g.co",
)

_PRIVATE_SECTION = "===BEGIN PRIVATE DOMAINS==="


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Return a ``host_rules`` table of the list's ICANN suffixes, in Unicode and Punycode, plus known shorteners."""
    rules = regexp_extract_all(
        substring_before("value", _PRIVATE_SECTION), lit(r"(?m)^(?!//)\S+"), 0
    )
    suffixes_df = spark.read.text(path, wholetext=True).select(
        explode(rules).alias("entry")
    )
    non_ascii_df = suffixes_df.where(length("entry") < octet_length("entry"))
    punycode_df = non_ascii_df.select(
        pandas_udf(_encode_ascii_rules, "string")("entry")
    )
    shorteners_df = create_literal_df(
        spark, ((host, "shortener") for host in SHORTENER_HOSTS), SCHEMAS["host_rules"]
    )
    return (
        suffixes_df.union(punycode_df)
        .withColumn("list_name", lit("public"))
        .unionByName(shorteners_df)
    )


def _encode_ascii_rules(rules: pd.Series) -> pd.Series:
    return rules.map(_encode_ascii_rule)


def _encode_ascii_rule(rule: str) -> str:
    prefix, domain = ("!", rule[1:]) if rule.startswith("!") else ("", rule)
    labels = (
        label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
        for label in domain.split(".")
    )
    return prefix + ".".join(labels)
