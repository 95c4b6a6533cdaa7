"""DuckDB reference queries for the ``evaluation`` plans."""

from lurescan.functions.features import FEATURE_TYPES
from lurescan.plans.blacklist_sql import BULK_VERDICTS
from lurescan.plans.inputs_sql import (
    BOTH_DATASETS,
    EVALUATION_ROWS,
    percent_decode,
    strip_whitespace,
)
from lurescan.plans.model_outputs_sql import (
    DECODE_MODEL_OUTPUTS,
    build_auc_query,
    build_report_query,
)
from lurescan.plans.urls_sql import build_features_query

_STRIPPED_TRUTH = f"FROM (SELECT row_id, {strip_whitespace('url')} AS url, label FROM ({EVALUATION_ROWS})) WHERE url <> ''"


def _build_summary_query(label_pairs_sql: str) -> str:
    non_empty_pairs_sql = f"SELECT true_label, pred_label, weight FROM ({label_pairs_sql}) UNION ALL VALUES (NULL, NULL, NULL)"
    return f"""
    SELECT * EXCLUDE (model, split), max(recall) FILTER (line = 'weighted') OVER () AS accuracy,
        CASE WHEN min(support) OVER () > 0 THEN max(recall) FILTER (line = 'macro') OVER () END AS auc
    FROM ({build_report_query(f"SELECT *, '' AS model, '' AS split FROM ({non_empty_pairs_sql})")})"""


def _build_reconcile_query(verdicts_sql: str) -> str:
    return f"""
    FROM (
        SELECT url, min(row_id) AS evaluation_row_id, arg_min(label, row_id) AS true_label
        FROM ({_STRIPPED_TRUTH}) GROUP BY url)
    JOIN (
        SELECT url, min(row_id) AS verdict_row_id, arg_min(label, row_id) AS pred_label
        FROM ({verdicts_sql}) GROUP BY url) USING (url)"""


_DECODED_VERDICTS = f"SELECT row_id, {strip_whitespace(percent_decode('url'))} AS url, label FROM ({BULK_VERDICTS})"

EXPORT_EVALUATION_URLS = f"SELECT url FROM ({_STRIPPED_TRUTH})"

RECONCILE_EVALUATION_SETS = _build_reconcile_query(BULK_VERDICTS)

JOIN_PREDICTIONS = f"""
SELECT url, truth.label AS true_label, verdict.label AS pred_label, count(*) AS pair_count
FROM ({EVALUATION_ROWS}) AS truth JOIN external_predictions AS verdict USING (url)
WHERE verdict.label IN (0, 1) GROUP BY ALL
"""

EVALUATE_BLACKLIST = _build_summary_query(
    f"SELECT *, 1 AS weight FROM ({RECONCILE_EVALUATION_SETS})"
)

EVALUATE_BLACKLIST_DECODED = _build_summary_query(
    f"SELECT *, 1 AS weight FROM ({_build_reconcile_query(_DECODED_VERDICTS)})"
)

EVALUATE_EXTERNAL_DETECTOR = _build_summary_query(
    f"SELECT *, pair_count AS weight FROM ({JOIN_PREDICTIONS})"
)

LABEL_CONFLICTS = f"""
SELECT dataset, url, count(*) FILTER (label = 0) AS phishing_rows, count(*) FILTER (label = 1) AS legitimate_rows
FROM ({BOTH_DATASETS} UNION ALL SELECT 'external', * FROM external_predictions WHERE url IS NOT NULL)
GROUP BY dataset, url HAVING phishing_rows > 0 AND legitimate_rows > 0
"""

EVALUATION_COVERAGE = f"""
WITH truth AS ({EXPORT_EVALUATION_URLS}),
requests AS (SELECT {strip_whitespace("url")} AS url FROM lookup_requests),
verdicts AS (
    SELECT verdict_set, url, (SELECT count(*) FROM truth WHERE truth.url = given.url) AS partners
    FROM (
        SELECT 'blacklist' AS verdict_set, url FROM requests
        UNION ALL SELECT 'blacklist_decoded', {strip_whitespace(percent_decode("url"))} FROM requests
        UNION ALL SELECT 'external', {strip_whitespace("url")} FROM external_predictions WHERE label IN (0, 1)) AS given
    WHERE url <> '')
SELECT verdict_set, (SELECT count(*) FROM truth) AS truth_rows, (SELECT count(DISTINCT url) FROM truth) AS truth_urls,
    count(url) AS verdict_rows, count(DISTINCT url) AS verdict_urls,
    count(DISTINCT url) FILTER (partners > 0) AS shared_urls, coalesce(sum(partners), 0)::BIGINT AS matched_pairs
FROM (SELECT unnest(['blacklist', 'blacklist_decoded', 'external']) AS verdict_set)
LEFT JOIN verdicts USING (verdict_set) GROUP BY verdict_set
"""

_COMMON_VERDICTS = f"""
WITH shared AS ({RECONCILE_EVALUATION_SETS}),
outputs AS (
    FROM ({DECODE_MODEL_OUTPUTS}) WHERE split = 'evaluation'
    QUALIFY row_number() OVER (PARTITION BY model, row_id ORDER BY score DESC, pred_label) = 1),
verdicts AS (
    SELECT url, 'blacklist' AS detector, pred_label, (1 - pred_label)::DOUBLE AS score FROM shared
    UNION ALL
    SELECT url, 'external', arg_min(label, row_id), 1 - arg_min(label, row_id)
    FROM external_predictions WHERE label IN (0, 1) GROUP BY url
    UNION ALL
    SELECT url, 'model:' || model, outputs.pred_label, score FROM shared JOIN outputs ON row_id = evaluation_row_id)
SELECT verdicts.*, true_label, shared.pred_label AS blacklist_label FROM verdicts JOIN shared USING (url)
QUALIFY count(*) OVER (PARTITION BY url) = 2 + (SELECT count(DISTINCT model) FROM outputs)
"""

DETECTOR_LEADERBOARD = f"""
WITH common AS ({_COMMON_VERDICTS}),
report AS ({build_report_query("SELECT *, detector AS model, '' AS split, 1 AS weight FROM common")}),
overall AS (
    SELECT detector, count(*) AS url_count, avg((true_label = pred_label)::INT) AS accuracy FROM common GROUP BY 1)
SELECT detector, url_count, accuracy, "precision", recall, f1, auc, rank() OVER (ORDER BY accuracy DESC)::INT AS place
FROM overall JOIN ({build_auc_query("FROM common", "detector")}) USING (detector)
JOIN report ON model = detector AND line = 'phishing'
"""

BLACKLIST_MISS_RECOVERY = f"""
SELECT detector, count(*) FILTER (true_label = 0 AND blacklist_label = 1) AS missed,
    count(*) FILTER (true_label = 0 AND blacklist_label = 1 AND pred_label = 0) AS recovered,
    count(*) FILTER (true_label = 1 AND blacklist_label = 1 AND pred_label = 0) AS added_false_alarms,
    avg((true_label = least(blacklist_label, pred_label))::INT) AS combined_accuracy
FROM ({_COMMON_VERDICTS}) WHERE detector <> 'blacklist' GROUP BY detector
"""

_INTEGER_FEATURES = build_features_query(
    EVALUATION_ROWS,
    "row_id",
    tuple(name for name, dtype in FEATURE_TYPES.items() if dtype == "int"),
)

DETECTOR_ERRORS_BY_FEATURE = f"""
SELECT detector, feature, feature_value::INT AS feature_value,
    count(*) FILTER (true_label = 0) AS phishing_urls, count(*) FILTER (true_label = 1) AS legitimate_urls,
    count(*) FILTER (true_label < pred_label) AS missed, count(*) FILTER (true_label > pred_label) AS false_alarms,
    missed / nullif(phishing_urls, 0) AS miss_rate, false_alarms / nullif(legitimate_urls, 0) AS false_alarm_rate
FROM ({_COMMON_VERDICTS})
JOIN (SELECT url, evaluation_row_id AS row_id FROM ({RECONCILE_EVALUATION_SETS})) USING (url)
JOIN (UNPIVOT ({_INTEGER_FEATURES}) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE feature_value) USING (row_id)
GROUP BY 1, 2, 3
"""
