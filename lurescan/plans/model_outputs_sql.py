"""DuckDB SQL equivalents of the exact plans in ``model_outputs``."""

DECODE_MODEL_OUTPUTS = """
SELECT model, split, row_id, true_label, decoded.is_legitimate::INT AS pred_label, decoded.score AS score
FROM (
    SELECT *, probabilities AS p,
        CASE WHEN len(p) = 2 AND isfinite(p[1]) AND isfinite(p[2]) THEN {'score': p[1], 'is_legitimate': p[1] < p[2]}
             WHEN len(p) = 1 AND isfinite(p[1]) THEN {'score': 1 - p[1], 'is_legitimate': p[1] > 0.5}
             WHEN isfinite(margin) THEN {'score': 0 - margin, 'is_legitimate': margin > 0} END AS decoded
    FROM model_outputs WHERE true_label IN (0, 1))
WHERE decoded.score IS NOT NULL
"""


def build_report_query(label_pairs_sql: str) -> str:
    """Build a classification report query over ``model``, ``split``, ``true_label``, ``pred_label`` and ``weight``."""
    return f"""
    WITH classes AS (
        SELECT model, split, class,
            coalesce(sum(weight) FILTER (true_label = class), 0) AS support,
            coalesce(sum(weight) FILTER (true_label = class AND pred_label = 0), 0) AS predicted_phishing,
            sum(weight) FILTER (true_label = class AND pred_label = class) AS correct,
            coalesce(correct / sum(weight) FILTER (pred_label = class), 0) AS "precision",
            coalesce(correct / support, 0) AS recall,
            coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
        FROM (SELECT *, unnest([0, 1]) AS class FROM ({label_pairs_sql})) GROUP BY model, split, class)
    SELECT model, split, if(class = 0, 'phishing', 'legitimate') AS line, support::BIGINT AS support,
        predicted_phishing::BIGINT AS predicted_phishing, "precision", recall, f1
    FROM classes
    UNION ALL
    SELECT model, split, 'macro', sum(support)::BIGINT, sum(predicted_phishing)::BIGINT, avg("precision"), avg(recall),
        avg(f1)
    FROM classes GROUP BY model, split
    UNION ALL
    SELECT model, split, 'weighted', sum(support)::BIGINT, sum(predicted_phishing)::BIGINT,
        sum("precision" * support) / greatest(1, sum(support)), sum(recall * support) / greatest(1, sum(support)),
        sum(f1 * support) / greatest(1, sum(support))
    FROM classes GROUP BY model, split"""


def build_auc_query(predictions_sql: str, group_columns: str) -> str:
    """Build a query that computes ROC AUC per group using the rank-sum formula."""
    return f"""
    SELECT {group_columns}, count(*) FILTER (true_label = 0) AS phishing_rows,
        count(*) FILTER (true_label = 1) AS legitimate_rows,
        (sum(middle_rank) FILTER (true_label = 0) - phishing_rows * (phishing_rows + 1) / 2)
            / nullif(phishing_rows * legitimate_rows, 0) AS auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank FROM ({predictions_sql})
        WINDOW rising AS (PARTITION BY {group_columns} ORDER BY score))
    GROUP BY {group_columns}"""


CONFUSION_MATRICES = f"""
SELECT model, split, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS pred_label,
    unnest(counts) AS row_count, accuracy
FROM (
    SELECT model, split, avg((true_label = pred_label)::INT) AS accuracy,
        [{", ".join(f"count(*) FILTER (2 * true_label + pred_label = {cell})" for cell in range(4))}] AS counts
    FROM ({DECODE_MODEL_OUTPUTS}) GROUP BY model, split)
"""

CLASSIFICATION_REPORTS = f"""
SELECT model, split, line, "precision", recall, f1, support
FROM ({build_report_query(f"SELECT *, 1 AS weight FROM ({DECODE_MODEL_OUTPUTS})")})
"""

HARD_LABEL_ROC = f"""
SELECT model, split, avg(pred_label) FILTER (true_label = 0) AS fpr, avg(pred_label) FILTER (true_label = 1) AS tpr,
    (tpr + 1 - fpr) / 2 AS auc
FROM ({DECODE_MODEL_OUTPUTS}) GROUP BY model, split
"""

ROC_CURVES = f"""
WITH points AS (
    SELECT DISTINCT model, split, count(*) FILTER (true_label = 1) OVER falling AS x,
        count(*) FILTER (true_label = 0) OVER falling AS y, score
    FROM ({DECODE_MODEL_OUTPUTS}) WINDOW falling AS (PARTITION BY model, split ORDER BY score DESC)),
corners AS (
    FROM points WINDOW falling AS (PARTITION BY model, split ORDER BY score DESC)
    QUALIFY lag(x) OVER falling + lead(x) OVER falling IS DISTINCT FROM 2 * x
        OR lag(y) OVER falling + lead(y) OVER falling IS DISTINCT FROM 2 * y
    UNION ALL SELECT DISTINCT model, split, 0, 0, NULL FROM points)
SELECT model, split, x AS false_positives, y AS true_positives, score AS threshold,
    x / nullif(max(x) OVER whole, 0) AS fpr, y / nullif(max(y) OVER whole, 0) AS tpr
FROM corners WINDOW whole AS (PARTITION BY model, split)
"""

ROC_AUC = build_auc_query(DECODE_MODEL_OUTPUTS, "model, split")
