"""Test scoring a crawl with a saved model. All pages are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, when

from lurescan.functions.features import FEATURE_NAMES
from lurescan.operators import partitioning
from tests.support import collect_sorted_rows

DAY = date(2025, 10, 1)
SHORT = "http://a.example"
LONG = "http://a.example/a/long/path"


def test_only_hot_keys_are_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SKEW_MATTERS_FROM_BYTES", 0)
    key = when(col("id") < 2, "rare").when(col("id") % 2 == 0, "hot")
    counts_df = partitioning.collapse_hot_key_duplicates(
        spark.range(60_002).select(key.alias("key")), ["key"]
    )
    assert collect_sorted_rows(counts_df) == [
        (None, 30_000),
        ("hot", 30_000),
        ("rare", 1),
        ("rare", 1),
    ]
