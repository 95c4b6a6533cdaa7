"""Loaders for the cleaned inputs shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from lurescan.operators.cleaning import decode_urls, filter_valid_rows
from lurescan.operators.features import with_features
from lurescan.operators.host_rules import HostRules
from lurescan.operators.partitioning import repartition_if_small
from lurescan.operators.reconciling import union_tables
from lurescan.sources.csv_tables import write_csv
from lurescan.sources.scratch import new_scratch_path
from lurescan.sources.tables import read_table

TRAINING = "training"
EVALUATION = "evaluation"
DATASET_TABLES = {TRAINING: "labelled_urls", EVALUATION: "evaluation_urls"}


def host_rules(spark: SparkSession, data_dir: str) -> HostRules:
    """Load the public suffix and URL shortener rules from the data directory."""
    return HostRules.from_table(read_table(spark, data_dir, "host_rules"))


def load_valid_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load the rows of a dataset that have a URL and a valid label."""
    return filter_valid_rows(read_table(spark, data_dir, DATASET_TABLES[dataset]))


def load_decoded_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load a dataset's valid rows with ``url`` decoded, repartitioning small inputs for expensive per-row work."""
    return decode_urls(repartition_if_small(load_valid_rows(spark, data_dir, dataset)))


def features(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Build the feature table for a dataset."""
    return with_features(
        load_decoded_rows(spark, data_dir, dataset), host_rules(spark, data_dir)
    )


def load_all_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of both datasets, with a ``dataset`` column identifying the source."""
    return union_tables(
        {
            dataset: load_valid_rows(spark, data_dir, dataset)
            for dataset in DATASET_TABLES
        }
    )


def load_all_decoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the decoded rows of both datasets, with a ``dataset`` column identifying the source."""
    return decode_urls(repartition_if_small(load_all_valid_rows(spark, data_dir)))


def load_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for both datasets, with a ``dataset`` column identifying the source."""
    return with_features(
        load_all_decoded_rows(spark, data_dir), host_rules(spark, data_dir)
    )


def as_csv(rows: DataFrame) -> str:
    """Write ``rows`` unchanged to a scratch CSV with a header, for jobs that read CSV, and return its path."""
    path = new_scratch_path(rows.sparkSession, "csv")
    write_csv(rows, path)
    return path
