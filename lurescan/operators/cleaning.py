"""Cleaning and validation of raw URL lists for downstream steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lurescan.functions.text import is_not_blank, strip
from lurescan.functions.urls import percent_decode
from lurescan.labels import LABELS

# A cast alone would also accept '1d', '0x1p0' and other JVM numeric literals.
_DECIMAL_NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_label(label: Column) -> Column:
    """Parse any decimal representation of 0 or 1, such as '1.0' or '+1', to an integer; return null otherwise."""
    text = label.cast("string")
    number = strip(text).try_cast("double")
    is_valid = strip(text).rlike(_DECIMAL_NUMBER_PATTERN) & number.isin(*LABELS)
    return when(text == "0", 0).when(text == "1", 1).when(is_valid, number.cast("int"))


def clean_urls(df: DataFrame) -> DataFrame:
    """Strip ``url`` and drop rows where it is blank. Duplicates are kept."""
    return df.filter(is_not_blank("url")).withColumn("url", strip("url"))


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-blank URL and a label of 0 or 1, stripping ``url`` and casting ``label`` to an integer."""
    label = (
        col("label") if dict(df.dtypes)["label"] == "int" else parse_label(col("label"))
    )
    return clean_urls(df).withColumn("label", label).filter(col("label").isin(*LABELS))


def decode_urls(cleaned_df: DataFrame) -> DataFrame:
    """Percent-decode a cleaned ``url`` for use by feature extraction and the neural networks."""
    return cleaned_df.withColumn("url", percent_decode(col("url")))
