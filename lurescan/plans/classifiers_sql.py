"""DuckDB reference queries for the naive Bayes plans in ``classifiers``."""

from lurescan.functions.features import FEATURE_NAMES
from lurescan.plans.inputs_sql import (
    EVALUATION_ROWS,
    TRAINING_ROWS,
    percent_decode,
    strip_whitespace,
)
from lurescan.plans.urls_sql import build_features_query


def _unpivot_features(source_sql: str, id_cols: str) -> str:
    return f"""
    SELECT {id_cols}, unnest({list(FEATURE_NAMES)}) AS feature, unnest([{", ".join(FEATURE_NAMES)}]::DOUBLE[]) AS value
    FROM ({build_features_query(source_sql, id_cols)})"""


def with_naive_bayes_score(source_sql: str) -> str:
    """Build a query that adds ``score`` and ``pred_label`` to rows with a decoded ``url``."""
    return f"""
    WITH to_score AS ({source_sql}), training AS ({_unpivot_features(TRAINING_ROWS, "label")}),
    smoothing AS (SELECT 1e-9 * max(spread) FROM (SELECT var_pop(value) AS spread FROM training GROUP BY feature)),
    classes AS (
        SELECT label, feature, count(*) AS size, avg(value) AS mean, var_pop(value) + (FROM smoothing) AS variance
        FROM training GROUP BY label, feature),
    joint AS (
        SELECT url, label, ln(max(size)) - sum(ln(variance) + pow(value - mean, 2) / variance) / 2 AS log_density
        FROM ({_unpivot_features("SELECT DISTINCT url FROM to_score", "url")}) JOIN classes USING (feature) GROUP BY url, label),
    posterior AS (
        SELECT url, 1 / (1 + exp(least(700, sum(if(label = 1, log_density, -log_density))))) AS probability
        FROM joint GROUP BY url)
    SELECT to_score.*, if(probability < 1e-300, 0, probability) AS score, (probability < 0.5)::INT AS pred_label
    FROM to_score JOIN posterior USING (url)"""


GAUSSIAN_NB_CLASSIFIER = f"""
SELECT row_id, label AS true_label, pred_label, score FROM ({with_naive_bayes_score(EVALUATION_ROWS)})
"""

_DECODED_PAGES = f"""
SELECT crawl_date, client, page, {percent_decode("bare")} AS url
FROM (SELECT *, {strip_whitespace("page")} AS bare FROM crawl_pages) WHERE bare <> ''
"""

SAVED_MODEL_CRAWL_SCORING = f"""
SELECT crawl_date, client, count(*) AS row_count, count(*) FILTER (pred_label = 0) AS flagged_rows,
    flagged_rows / row_count AS flagged_share, count(DISTINCT page) FILTER (pred_label = 0) AS flagged_pages
FROM ({with_naive_bayes_score(_DECODED_PAGES)}) GROUP BY crawl_date, client
"""
