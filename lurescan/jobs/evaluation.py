"""Evaluate a detector that outputs only ``url`` and ``label``, such as the blacklist or a language model."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from lurescan.labels import CLASS_NAMES, LABELS
from lurescan.operators import metrics
from lurescan.operators.cleaning import parse_label
from lurescan.operators.reconciling import reconcile, union_tables
from lurescan.session import run_concurrently
from lurescan.sources import csv_tables, publishing
from lurescan.sources.reports import write_report
from lurescan.sources.scratch import materialize
from lurescan.sources.verdict_log import LOG_ORDER

log = logging.getLogger(__name__)

_SIDES = ("truth", "verdict")
_RECONCILE_COLUMNS = ("url", "label", "row_id", *LOG_ORDER)


class DetectorReport(NamedTuple):
    """Evaluation results for one detector. ``audit`` is a single row of counts for both inputs and their matches."""

    summary: DataFrame
    audit: DataFrame
    class_balance: DataFrame
    confusion_matrix: DataFrame
    roc_points: DataFrame


def reconcile_tables(
    spark: SparkSession,
    features_path: str,
    log_path: str,
    decode_verdicts: bool = False,
) -> int:
    """Filter a feature table and a verdict log to their common URLs, deduplicate by URL and overwrite both.

    Returns the row count of each output, which equals its distinct URL count. The previous tables are kept as
    backups next to the new ones. Rerunning after an interruption at any point gives the same result.
    """
    paths = dict(zip(_SIDES, (features_path, log_path)))
    for path in paths.values():
        publishing.restore_if_interrupted(spark, path)
    features = csv_tables.read_feature_table(spark, features_path)
    verdicts = csv_tables.read_typed_csv(spark, log_path, required=("url", "label"))
    reconciled_df = materialize(reconcile(features, verdicts, decode_verdicts))
    run_concurrently(
        spark,
        lambda side: csv_tables.replace_csv(
            reconciled_df.select(f"{side}.*"), paths[side]
        ),
        paths,
    )
    row_count = reconciled_df.count()
    for path in paths.values():
        log.info("%s now has %d rows and %d distinct URLs", path, row_count, row_count)
    return row_count


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw ``url`` and an integer ``label`` from a CSV with a header. Labels other than 0 or 1 become null."""
    df = csv_tables.resolve_columns(
        csv_tables.read_text_csv(spark, path), ["url", "label"]
    )
    return df.withColumn("label", parse_label(col("label")))


def evaluate_detector(
    ground_truth: DataFrame, verdicts: DataFrame, report_path: str
) -> DetectorReport:
    """Evaluate all ground truth and verdict pairs with an exact URL match, then write and return the report.

    A per-URL aggregation followed by a global one yields a single row of counts, from which all tables are derived.
    """
    spark = ground_truth.sparkSession
    arrow_counts = _aggregate_counts(ground_truth, verdicts).toArrow()
    audit = spark.createDataFrame(arrow_counts)
    log.info("inputs and matches: %s", arrow_counts.to_pylist()[0])

    confusion_counts = audit.select(*metrics.CONFUSION_CELLS.values())
    report = DetectorReport(
        summary=_build_summary(confusion_counts),
        audit=audit,
        class_balance=audit.select(
            inline(array(*map(_class_distribution_entry, LABELS)))
        ),
        confusion_matrix=metrics.confusion_matrix(confusion_counts),
        roc_points=_roc_points(confusion_counts),
    )
    write_report(spark, report._asdict(), report_path)
    return report


def reconcile_and_evaluate(
    ground_truth: DataFrame,
    verdicts: DataFrame,
    report_path: str,
    decode_verdicts: bool = False,
) -> DetectorReport:
    """Run ``evaluate_detector`` on each input's first row per common URL. Also audits the unreconciled inputs."""

    def project_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(
            df.select([name for name in df.columns if name in _RECONCILE_COLUMNS])
        )

    input_dfs = run_concurrently(
        ground_truth.sparkSession, project_and_materialize, [ground_truth, verdicts]
    )
    reconciled_df = materialize(reconcile(*input_dfs, decode_verdicts))
    write_report(
        ground_truth.sparkSession,
        {"audit_before_reconciling": _aggregate_counts(*input_dfs)},
        report_path,
    )
    return evaluate_detector(
        *(reconciled_df.select("url", f"{side}.label") for side in _SIDES), report_path
    )


def _build_summary(confusion_counts: DataFrame) -> DataFrame:
    overall_metrics = {
        "accuracy": metrics.accuracy(),
        "auc": metrics.hard_label_rates()["auc"],
    }
    report_df = metrics.classification_report(
        confusion_counts.withColumns(overall_metrics)
    )
    return report_df.select(
        "line",
        "support",
        "predicted_phishing",
        "precision",
        "recall",
        "f1",
        *overall_metrics,
    )


def _roc_points(confusion_counts: DataFrame) -> DataFrame:
    return metrics.hard_label_roc(confusion_counts).selectExpr(
        "stack(3, 0D, 0D, fpr, tpr, 1D, 1D) AS (fpr, tpr)"
    )


def _aggregate_counts(ground_truth: DataFrame, verdicts: DataFrame) -> DataFrame:
    combined_df = union_tables(
        {
            side: df.select("url", "label")
            for side, df in zip(_SIDES, (ground_truth, verdicts))
        },
        "side",
    )
    per_url_aggs, total_exprs = [], {}
    for side in _SIDES:
        per_url_aggs.append(f"count_if(side = '{side}') AS {side}_rows")
        per_url_aggs += [
            f"count_if(side = '{side}' AND label = {label}) AS {side}_{label}"
            for label in LABELS
        ]
        total_exprs[f"{side}_rows"] = f"{side}_rows"
        total_exprs[f"{side}_invalid_labels"] = f"{side}_rows - {side}_0 - {side}_1"
        total_exprs[f"{side}_conflicting_urls"] = (
            f"int(url != '' AND {side}_0 > 0 AND {side}_1 > 0)"
        )
    total_exprs |= {f"truth_label_{label}_rows": f"truth_{label}" for label in LABELS}
    total_exprs["matched_rows"] = "(truth_0 + truth_1) * (verdict_0 + verdict_1)"
    total_exprs |= {
        name: f"truth_{actual} * verdict_{predicted}"
        for (actual, predicted), name in metrics.CONFUSION_CELLS.items()
    }
    return (
        combined_df.groupBy("url")
        .agg(*map(F.expr, per_url_aggs))
        .selectExpr(
            *(
                f"zeroifnull(sum({expr})) AS {name}"
                for name, expr in total_exprs.items()
            )
        )
    )


def _class_distribution_entry(label: int) -> Column:
    row_count = col(f"truth_label_{label}_rows")
    percentage = 100 * metrics.safe_divide(
        row_count, col("truth_rows") - col("truth_invalid_labels")
    )
    return struct(
        lit(label).alias("label"),
        lit(CLASS_NAMES[label]).alias("class_name"),
        row_count.alias("row_count"),
        percentage.alias("percentage"),
    )
