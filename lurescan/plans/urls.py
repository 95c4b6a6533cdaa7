"""Parsing and feature extraction for the labelled URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurescan.functions import features as definitions
from lurescan.functions.text import count_occurrences
from lurescan.jobs import url_lists
from lurescan.labels import LABELS
from lurescan.operators import cleaning, url_parts
from lurescan.operators.features import with_features
from lurescan.operators.partitioning import repartition_if_small
from lurescan.operators.profiling import means_by_label
from lurescan.plans import inputs
from lurescan.plans.inputs import TRAINING
from lurescan.session import run_concurrently
from lurescan.sources.csv_tables import read_feature_table, read_typed_csv
from lurescan.sources.scratch import new_scratch_path
from lurescan.sources.tables import read_table


def split_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labelled URLs, split them into phishing and legitimate lists and return both lists."""
    input_path = inputs.as_csv(read_table(spark, data_dir, "labelled_urls"))
    output_dir = new_scratch_path(spark, "lists")
    url_lists.split_by_label(
        spark, input_path, f"{output_dir}/phishing", f"{output_dir}/legitimate"
    )
    return read_typed_csv(spark, f"{output_dir}/{{phishing,legitimate}}")


def extract_url_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 27 features from each class's URL list and return one table of decoded URLs, labels and features."""
    training_df = inputs.load_valid_rows(spark, data_dir, TRAINING)
    host_rules = inputs.host_rules(spark, data_dir)
    csv_paths = run_concurrently(
        spark,
        inputs.as_csv,
        [training_df.filter(col("label") == label) for label in LABELS],
    )
    output_path = new_scratch_path(spark, "features")
    for label, csv_path in zip(LABELS, csv_paths):
        url_lists.extract_features(spark, label, csv_path, output_path, host_rules)
    return read_feature_table(spark, output_path)


def decode_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-blank URL, stripped and percent-decoded once."""
    return _load_decoded_urls(spark, data_dir).withColumnRenamed("url", "decoded_url")


def url_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each URL, even if malformed, into scheme, network location, path, query and fragment."""
    return url_parts.with_components(_load_decoded_urls(spark, data_dir)).select(
        "row_id", *url_parts.COMPONENTS
    )


def domain_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each URL's host into subdomain, domain and public suffix."""
    parts_df = url_parts.with_domain_parts(
        _load_decoded_urls(spark, data_dir), inputs.host_rules(spark, data_dir)
    )
    return parts_df.select("row_id", *url_parts.DOMAIN_PARTS)


def url_character_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thirteen features based on character counts and run lengths."""
    return with_features(
        _load_decoded_urls(spark, data_dir),
        names=list(definitions.character_features()),
    ).drop("url")


def url_structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven features derived from URL components."""
    return with_features(
        _load_decoded_urls(spark, data_dir),
        names=list(definitions.structure_features()),
    ).drop("url")


def url_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four features that depend on the host's public suffix."""
    feature_names = list(definitions.domain_features())
    return with_features(
        _load_decoded_urls(spark, data_dir),
        inputs.host_rules(spark, data_dir),
        feature_names,
    ).drop("url")


def url_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three flags for credentials, URL shorteners and suspicious keywords."""
    feature_names = list(definitions.keyword_features(definitions.DEFAULT_KEYWORDS))
    return with_features(
        _load_decoded_urls(spark, data_dir),
        inputs.host_rules(spark, data_dir),
        feature_names,
    ).drop("url")


def selected_url_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three built-in features and a custom underscore count."""
    return with_features(
        _load_decoded_urls(spark, data_dir),
        names=["domain_length", "is_https", "number_of_underscores", "url_length"],
        custom={"number_of_underscores": count_occurrences("url", "_")},
    )


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature per class to compare phishing and legitimate URLs."""
    return means_by_label(
        inputs.features(spark, data_dir, TRAINING), definitions.FEATURE_NAMES
    )


def registered_domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phishing rate per registered domain to distinguish phishing hosts from platforms with both classes."""
    parts_df = url_parts.with_domain_parts(
        inputs.load_decoded_rows(spark, data_dir, TRAINING),
        inputs.host_rules(spark, data_dir),
    )
    return url_parts.summarize_registered_domains(parts_df)


def _load_decoded_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and decode the labelled URLs without filtering on the label."""
    urls_df = read_table(spark, data_dir, "labelled_urls").select("row_id", "url")
    return cleaning.decode_urls(repartition_if_small(cleaning.clean_urls(urls_df)))
