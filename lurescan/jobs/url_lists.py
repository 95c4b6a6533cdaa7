"""Jobs for CSV lists of URLs: splitting by label, feature extraction and export."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from lurescan.functions.features import DEFAULT_KEYWORDS, KeywordLists
from lurescan.labels import LABELS, LEGITIMATE, PHISHING
from lurescan.operators.cleaning import clean_urls, decode_urls, filter_valid_rows
from lurescan.operators.features import with_features
from lurescan.operators.host_rules import HostRules
from lurescan.operators.partitioning import repartition_if_small
from lurescan.session import run_concurrently
from lurescan.sources import csv_tables
from lurescan.sources.scratch import cached

log = logging.getLogger(__name__)


def read_url_list(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    appended_to: Sequence[str] = (),
) -> DataFrame:
    """Read the given columns as strings, plus a ``row_id``, from a CSV with a header.

    If the file has no row ids, they are generated in file order, above the maximum id of the ``appended_to`` tables.
    """
    df = csv_tables.resolve_columns(
        csv_tables.read_text_csv(spark, path), columns, optional=["row_id"]
    )
    if "row_id" in df.columns:
        return df.withColumn("row_id", col("row_id").cast("bigint"))
    return with_row_ids(df, appended_to)


def with_row_ids(df: DataFrame, appended_to: Sequence[str]) -> DataFrame:
    """Prepend a ``row_id`` column that increases in row order, above the maximum id of the ``appended_to`` tables."""
    max_row_id = max(
        (_get_max_row_id(df.sparkSession, target) for target in appended_to), default=0
    )
    return df.select(
        (monotonically_increasing_id() + max_row_id + 1).alias("row_id"), "*"
    )


def _get_max_row_id(spark: SparkSession, path: str) -> int:
    if "row_id" not in csv_tables.read_header(spark, path):
        return 0
    return csv_tables.read_typed_csv(spark, path).agg(F.max("row_id")).first()[0] or 0


def split_by_label(
    spark: SparkSession, input_path: str, phishing_path: str, legitimate_path: str
) -> dict[int, int]:
    """Append the valid rows of a labelled URL list to one CSV per class. Return the row count written per label."""
    output_paths = {PHISHING: phishing_path, LEGITIMATE: legitimate_path}
    valid_df = filter_valid_rows(
        read_url_list(
            spark, input_path, ["url", "label"], appended_to=list(output_paths.values())
        )
    )

    def append_label_rows(label: int) -> int:
        rows_written = csv_tables.append_csv(
            valid_df.filter(col("label") == label), output_paths[label]
        )
        log.info(
            "appended %d rows with label %d to %s",
            rows_written,
            label,
            output_paths[label],
        )
        return rows_written

    with cached(valid_df):
        return dict(
            zip(output_paths, run_concurrently(spark, append_label_rows, output_paths))
        )


def extract_features(
    spark: SparkSession,
    label: int,
    input_path: str,
    output_path: str,
    rules: HostRules,
    keywords: KeywordLists = DEFAULT_KEYWORDS,
) -> int:
    """Decode a list of URLs and append them to a table with ``label`` and their features. Return the row count."""
    if label not in LABELS:
        raise ValueError(f"the label must be one of {LABELS}, not {label!r}")
    urls = clean_urls(
        repartition_if_small(
            read_url_list(spark, input_path, ["url"], appended_to=[output_path])
        )
    )
    features = with_features(
        decode_urls(urls).withColumn("label", lit(label)), rules, words=keywords
    )
    rows_written = csv_tables.append_csv(features, output_path)
    log.info("appended the features of %d URLs to %s", rows_written, output_path)
    return rows_written


def export_urls(features: DataFrame, output_path: str) -> None:
    """Overwrite ``output_path`` with only the trimmed URLs of a feature table, for use by an external classifier."""
    csv_tables.replace_csv(clean_urls(features.select("url")), output_path)
