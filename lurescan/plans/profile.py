"""Data profiling for the training and evaluation sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurescan.functions.features import FEATURE_NAMES
from lurescan.jobs.profile import ALL_COLUMNS, NUMERIC_COLUMNS
from lurescan.operators import profiling, sketches, tokens
from lurescan.operators.cleaning import clean_urls, decode_urls
from lurescan.operators.features import with_features
from lurescan.operators.partitioning import repartition_if_small
from lurescan.plans import inputs
from lurescan.plans.inputs import DATASET_TABLES, EVALUATION, TRAINING
from lurescan.sources.reports import write_report
from lurescan.sources.scratch import new_scratch_path
from lurescan.sources.tables import read_table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phishing and legitimate rows in each dataset."""
    return profiling.class_balance(inputs.load_all_valid_rows(spark, data_dir))


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each dataset's feature table, computing features for those rows only."""
    preview_df = profiling.preview_datasets(inputs.load_all_valid_rows(spark, data_dir))
    return with_features(decode_urls(preview_df), inputs.host_rules(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a preview of each dataset and return each column's type, non-null count and exact distinct count."""
    write_report(
        spark,
        {"preview": preview_features(spark, data_dir)},
        new_scratch_path(spark, "profile"),
    )
    return profiling.profile_columns(
        inputs.load_all_features(spark, data_dir), list(DATASET_TABLES), ALL_COLUMNS
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the label and each feature."""
    return profiling.describe(
        inputs.load_all_features(spark, data_dir), NUMERIC_COLUMNS
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the label and each feature."""
    return profiling.compute_histograms(
        inputs.load_all_features(spark, data_dir), NUMERIC_COLUMNS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the label and the features."""
    return profiling.compute_correlations(
        inputs.load_all_features(spark, data_dir), NUMERIC_COLUMNS
    )


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's per-class distribution shift from training to evaluation to explain drops in accuracy."""
    return profiling.compute_distribution_shift(
        inputs.load_all_features(spark, data_dir), TRAINING, EVALUATION, FEATURE_NAMES
    )


def url_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent URL tokens in each dataset."""
    return tokens.top_tokens(inputs.load_all_decoded_rows(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column, per dataset and across both."""
    features_df = inputs.load_all_features(spark, data_dir)
    return sketches.approximate_distinct_counts(
        features_df, list(DATASET_TABLES), ALL_COLUMNS
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each feature."""
    return sketches.approximate_quantiles(
        inputs.load_all_features(spark, data_dir), FEATURE_NAMES
    )


def approx_frequent_crawl_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens with a frequency of at least 0.2% in the crawled URLs, with estimated counts."""
    pages_df = read_table(spark, data_dir, "crawl_pages").select(
        col("page").alias("url")
    )
    return tokens.frequent_tokens(
        decode_urls(repartition_if_small(clean_urls(pages_df)))
    )
