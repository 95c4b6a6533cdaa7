"""Evaluation metrics for externally trained models, computed per model and split from their stored raw outputs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurescan.operators import metrics, roc
from lurescan.sources.tables import read_table

log = logging.getLogger(__name__)

_GROUP_COLUMNS = ("model", "split")


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predicted label and phishing score for each valid model output."""
    valid_df = metrics.filter_valid_predictions(_load_decoded_outputs(spark, data_dir))
    return valid_df.select(
        *_GROUP_COLUMNS, "row_id", "true_label", "pred_label", "score"
    )


def decode_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the number of outputs that cannot be decoded, if any, and return the result of ``load_predictions``."""
    if (
        invalid_count := _load_decoded_outputs(spark, data_dir)
        .filter(col("score").isNull())
        .count()
    ):
        log.warning(
            "%d model outputs have neither finite probabilities nor a finite margin",
            invalid_count,
        )
    return load_predictions(spark, data_dir)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy."""
    return metrics.confusion_matrix(_count_predictions(spark, data_dir))


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, with macro and weighted averages."""
    report_df = metrics.classification_report(_count_predictions(spark, data_dir))
    return report_df.select(
        *_GROUP_COLUMNS, "line", "precision", "recall", "f1", "support"
    )


def hard_label_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-point ROC curve and AUC of the 0/1 predictions."""
    return metrics.hard_label_roc(_count_predictions(spark, data_dir))


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve."""
    return roc.roc_curves(load_predictions(spark, data_dir), _GROUP_COLUMNS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return roc.roc_auc(load_predictions(spark, data_dir), _GROUP_COLUMNS)


def approx_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate 101-point ROC curve, small enough to plot, and its AUC."""
    return roc.approximate_roc_curves(load_predictions(spark, data_dir), _GROUP_COLUMNS)


def _load_decoded_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.decode_outputs(read_table(spark, data_dir, "model_outputs"))


def _count_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_matrix(
        load_predictions(spark, data_dir), _GROUP_COLUMNS
    )
