"""Hard-label metrics, derived from the four counts per group that ``compute_confusion_matrix`` takes in one pass."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lurescan.labels import LABELS, LEGITIMATE, PHISHING

# Confusion matrix column names, keyed by (true label, predicted label).
CONFUSION_CELLS = {
    (PHISHING, PHISHING): "caught",
    (PHISHING, LEGITIMATE): "missed",
    (LEGITIMATE, PHISHING): "false_alarms",
    (LEGITIMATE, LEGITIMATE): "cleared",
}


def decode_outputs(outputs: DataFrame) -> DataFrame:
    """Add ``pred_label`` and the phishing ``score`` from raw ``probabilities``, falling back to ``margin``.

    Two probabilities correspond to labels 0 and 1, a single one to label 1, and a positive margin means legitimate.
    Both new columns are null for a row without a finite output.
    """

    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    first_prob = get("probabilities", 0)
    second_prob = get("probabilities", 1)
    margin = col("margin")
    has_two_probs = (
        (size("probabilities") == 2) & is_finite(first_prob) & is_finite(second_prob)
    )
    has_one_prob = (size("probabilities") == 1) & is_finite(first_prob)

    def select_by_output_type(
        if_two_probs: Column, if_one_prob: Column, if_margin: Column
    ) -> Column:
        return (
            when(has_two_probs, if_two_probs)
            .when(has_one_prob, if_one_prob)
            .when(is_finite(margin), if_margin)
        )

    return outputs.withColumns(
        {
            "pred_label": select_by_output_type(
                first_prob < second_prob, first_prob > 0.5, margin > 0
            ).cast("int"),
            "score": select_by_output_type(first_prob, 1 - first_prob, 0 - margin),
        }
    ).drop("probabilities", "margin")


def filter_valid_predictions(decoded_df: DataFrame) -> DataFrame:
    """Keep the rows from ``decode_outputs`` that have a valid ``true_label`` and a non-null ``score``."""
    return decoded_df.filter(col("true_label").isin(*LABELS) & col("score").isNotNull())


def compute_confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Count the rows per group in each of the ``CONFUSION_CELLS``, based on ``true_label`` and ``pred_label``."""

    def count_cell(true_label: int, pred_label: int) -> Column:
        in_cell = (col("true_label") == true_label) & (col("pred_label") == pred_label)
        return zeroifnull(F.sum(when(in_cell, weight)))

    return predictions.groupBy(*group_cols).agg(
        *(count_cell(*cell).alias(name) for cell, name in CONFUSION_CELLS.items())
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def support(label: int) -> Column:
    """Return the number of samples in a confusion matrix whose true label is ``label``."""
    return col(CONFUSION_CELLS[label, PHISHING]) + col(
        CONFUSION_CELLS[label, LEGITIMATE]
    )


def row_count() -> Column:
    """Return the total number of samples in a confusion matrix."""
    return support(PHISHING) + support(LEGITIMATE)


def accuracy() -> Column:
    """Return the fraction of correct predictions in a confusion matrix."""
    return safe_divide(col("caught") + col("cleared"), row_count())


class ClassMetrics(NamedTuple):
    precision: Column
    recall: Column
    f1: Column

    def named(self) -> list[Column]:
        return [metric.alias(name) for name, metric in self._asdict().items()]


def class_metrics(label: int) -> ClassMetrics:
    """Compute precision, recall and F1 from a confusion matrix with ``label`` as the positive class; 0 if undefined."""
    correct = col(CONFUSION_CELLS[label, label])
    predicted = col(CONFUSION_CELLS[PHISHING, label]) + col(
        CONFUSION_CELLS[LEGITIMATE, label]
    )
    return ClassMetrics(
        safe_divide(correct, predicted),
        safe_divide(correct, support(label)),
        safe_divide(2 * correct, predicted + support(label)),
    )


def confusion_matrix(confusion_df: DataFrame) -> DataFrame:
    """Unpivot each confusion matrix into four rows, one per label pair, each with the matrix's accuracy."""
    cells = (
        struct(
            lit(true_label).alias("true_label"),
            lit(pred_label).alias("pred_label"),
            col(name).alias("row_count"),
        )
        for (true_label, pred_label), name in CONFUSION_CELLS.items()
    )
    return confusion_df.select(
        *_grouping_columns(confusion_df),
        inline(array(*cells)),
        accuracy().alias("accuracy"),
    )


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Return four rows per confusion matrix: one per class, the macro average and the support-weighted average.

    The two average rows hold ``support`` and ``predicted_phishing`` summed over both classes.
    """
    classes = {"phishing": PHISHING, "legitimate": LEGITIMATE}
    metrics_df = confusion_df.withColumns(
        {name: struct(*class_metrics(label).named()) for name, label in classes.items()}
    )

    def build_row(
        name: str,
        phishing_weight: Column | float,
        num_rows: Column,
        predicted_phishing: Column,
    ) -> Column:
        weight = lit(phishing_weight).alias("phishing_share")
        return struct(
            lit(name).alias("line"),
            weight,
            num_rows.alias("support"),
            predicted_phishing.alias("predicted_phishing"),
        )

    total_predicted_phishing = col("caught") + col("false_alarms")
    report_rows = array(
        build_row("phishing", 1.0, support(PHISHING), col("caught")),
        build_row("legitimate", 0.0, support(LEGITIMATE), col("false_alarms")),
        build_row("macro", 0.5, row_count(), total_predicted_phishing),
        build_row(
            "weighted",
            safe_divide(support(PHISHING), row_count()),
            row_count(),
            total_predicted_phishing,
        ),
    )
    weighted_metrics = (
        expr(
            f"phishing_share * phishing.{name} + (1 - phishing_share) * legitimate.{name}"
        ).alias(name)
        for name in ClassMetrics._fields
    )
    return metrics_df.select("*", inline(report_rows)).select(
        *_grouping_columns(confusion_df),
        "line",
        "support",
        "predicted_phishing",
        *weighted_metrics,
    )


def hard_label_rates(pos_label: int = LEGITIMATE) -> dict[str, Column]:
    """Return the FPR, TPR and AUC of a confusion matrix's single-threshold ROC curve; null where a class is absent."""
    neg_label = 1 - pos_label
    fpr = try_divide(CONFUSION_CELLS[neg_label, pos_label], support(neg_label))
    tpr = try_divide(CONFUSION_CELLS[pos_label, pos_label], support(pos_label))
    return {"fpr": fpr, "tpr": tpr, "auc": (tpr + 1 - fpr) / 2}


def hard_label_roc(confusion_df: DataFrame, pos_label: int = LEGITIMATE) -> DataFrame:
    """Compute ``hard_label_rates`` per confusion matrix, so that detectors with and without scores can be compared."""
    return confusion_df.withColumns(hard_label_rates(pos_label)).drop(
        *CONFUSION_CELLS.values()
    )


def _grouping_columns(confusion_df: DataFrame) -> list[str]:
    return [
        name for name in confusion_df.columns if name not in CONFUSION_CELLS.values()
    ]
