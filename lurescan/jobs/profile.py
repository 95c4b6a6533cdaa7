"""Profile feature tables before model training."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lurescan.functions.features import FEATURE_NAMES
from lurescan.operators import profiling
from lurescan.operators.reconciling import union_tables
from lurescan.operators.tokens import top_tokens
from lurescan.sources.csv_tables import read_features_with_row_id
from lurescan.sources.reports import write_report
from lurescan.sources.scratch import materialize

NUMERIC_COLUMNS = ("label", *FEATURE_NAMES)
ALL_COLUMNS = ("url", *NUMERIC_COLUMNS)


def profile_feature_tables(
    spark: SparkSession, paths: Mapping[str, str], report_path: str
) -> None:
    """Write an exploratory data profiling report. ``paths`` maps dataset names to feature table paths."""
    datasets = materialize(
        union_tables(
            {
                name: read_features_with_row_id(spark, path)
                for name, path in paths.items()
            }
        )
    )
    tables = {
        "preview": profiling.preview_datasets(datasets),
        "class_balance": profiling.class_balance(datasets),
        "columns": profiling.profile_columns(datasets, list(paths), ALL_COLUMNS),
        "statistics": profiling.describe(datasets, NUMERIC_COLUMNS),
        "histograms": profiling.compute_histograms(datasets, NUMERIC_COLUMNS),
        "correlations": profiling.compute_correlations(datasets, NUMERIC_COLUMNS),
        "tokens": top_tokens(datasets),
    }
    write_report(spark, tables, report_path)
