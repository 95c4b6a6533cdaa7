"""Plans that measure detector performance on the evaluation set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurescan.functions.features import FEATURE_TYPES
from lurescan.jobs import evaluation as jobs
from lurescan.jobs.url_lists import export_urls
from lurescan.operators import comparison, reconciling
from lurescan.operators.cleaning import clean_urls, decode_urls, filter_valid_rows
from lurescan.plans import inputs
from lurescan.plans.blacklist import build_request_verdicts
from lurescan.plans.inputs import DATASET_TABLES, EVALUATION
from lurescan.plans.model_outputs import load_predictions
from lurescan.session import run_concurrently
from lurescan.sources.csv_tables import read_text_csv, read_typed_csv
from lurescan.sources.scratch import new_scratch_path
from lurescan.sources.tables import read_table


def load_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid evaluation rows, with URLs decoded to match the feature table."""
    return decode_urls(inputs.load_valid_rows(spark, data_dir, EVALUATION))


def reconcile_evaluation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the evaluation features and verdict log, filter both to their common URLs and return them joined on URL."""
    tables = [
        inputs.features(spark, data_dir, EVALUATION),
        build_request_verdicts(spark, data_dir),
    ]
    features_path, log_path = run_concurrently(spark, inputs.as_csv, tables)
    jobs.reconcile_tables(spark, features_path, log_path)
    ground_truth_df = read_typed_csv(spark, features_path).selectExpr(
        "url", "row_id AS evaluation_row_id", "label AS true_label"
    )
    verdicts_df = read_typed_csv(spark, log_path).selectExpr(
        "url", "row_id AS verdict_row_id", "label AS pred_label"
    )
    return ground_truth_df.join(verdicts_df, "url")


def export_evaluation_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the evaluation URLs without labels for an external classifier and return the exported rows."""
    export_path = new_scratch_path(spark, "export")
    export_urls(load_ground_truth(spark, data_dir), export_path)
    return read_text_csv(spark, export_path)


def evaluate_blacklist(
    spark: SparkSession, data_dir: str, decode_verdicts: bool = False
) -> DataFrame:
    """Evaluate the blacklist on the reconciled evaluation set, write the full report and return its summary."""
    tables = load_ground_truth(spark, data_dir), build_request_verdicts(spark, data_dir)
    return jobs.reconcile_and_evaluate(
        *tables, new_scratch_path(spark, "report"), decode_verdicts
    ).summary


def evaluate_blacklist_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``evaluate_blacklist`` with the verdict URLs also decoded, so the join keeps percent-encoded URLs."""
    return evaluate_blacklist(spark, data_dir, decode_verdicts=True)


def evaluate_external_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the external classifier's verdict file, write the full report and return its summary."""
    verdicts_df = jobs.read_labels(
        spark, inputs.as_csv(_read_external_predictions(spark, data_dir))
    )
    return jobs.evaluate_detector(
        load_ground_truth(spark, data_dir),
        verdicts_df,
        new_scratch_path(spark, "report"),
    ).summary


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the external classifier's predictions to the ground truth on URL for error analysis."""
    tables = (
        load_ground_truth(spark, data_dir),
        _read_external_predictions(spark, data_dir),
    )
    return reconciling.count_label_pairs(*map(reconciling.label_counts, tables))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with conflicting labels within the training set, the evaluation set or the external predictions."""
    datasets = {
        name: decode_urls(inputs.load_valid_rows(spark, data_dir, name))
        for name in DATASET_TABLES
    }
    return reconciling.find_label_conflicts(
        reconciling.union_tables(
            {**datasets, "external": _read_external_predictions(spark, data_dir)}
        )
    )


def evaluation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each verdict set's coverage of the evaluation set, showing the loss from joining decoded to raw URLs."""
    requests_df = clean_urls(read_table(spark, data_dir, "lookup_requests"))
    verdict_sets = {
        "blacklist": requests_df,
        "blacklist_decoded": clean_urls(decode_urls(requests_df)),
        "external": filter_valid_rows(_read_external_predictions(spark, data_dir)),
    }
    return reconciling.compute_coverage(
        clean_urls(load_ground_truth(spark, data_dir)), verdict_sets
    )


def detector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the blacklist, the external classifier and all stored models on the same set of URLs."""
    return comparison.leaderboard(_load_common_verdicts(spark, data_dir))


def blacklist_miss_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blacklist false negatives that each other detector catches and the false positives it adds."""
    return comparison.miss_recovery(_load_common_verdicts(spark, data_dir))


def detector_errors_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each detector's false negatives and false positives by the value of each integer feature."""
    integer_features = [name for name, dtype in FEATURE_TYPES.items() if dtype == "int"]
    return comparison.errors_by_feature(
        _load_common_verdicts(spark, data_dir, integer_features), integer_features
    )


def _read_external_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "external_predictions")


def _load_common_verdicts(
    spark: SparkSession, data_dir: str, feature_cols: Sequence[str] = ()
) -> DataFrame:
    reconciled = reconciling.reconcile(
        load_ground_truth(spark, data_dir), build_request_verdicts(spark, data_dir)
    )
    labels_df = reconciling.select_reconciled_labels(reconciled)
    if feature_cols:
        features_df = inputs.features(spark, data_dir, EVALUATION).withColumnRenamed(
            "row_id", "evaluation_row_id"
        )
        labels_df = labels_df.join(
            features_df.select("evaluation_row_id", *feature_cols), "evaluation_row_id"
        )
    model_predictions_df = load_predictions(spark, data_dir).filter(
        col("split") == EVALUATION
    )
    return comparison.common_verdicts(
        labels_df,
        _read_external_predictions(spark, data_dir),
        model_predictions_df,
        feature_cols,
    )
