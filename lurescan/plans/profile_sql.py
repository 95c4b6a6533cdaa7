"""DuckDB SQL equivalents of the exact plans in ``profile``."""

from lurescan.functions.features import FEATURE_TYPES
from lurescan.plans.inputs_sql import BOTH_DATASETS, percent_decode, strip_whitespace
from lurescan.plans.urls_sql import build_features_query

_COLUMN_TYPES = {"url": "string", "label": "int", **FEATURE_TYPES}
_NUMERIC_COLUMNS = list(_COLUMN_TYPES)[1:]
_FEATURE_TABLES = build_features_query(BOTH_DATASETS, "dataset, row_id, url, label")

UNPIVOTED_NUMERIC_VALUES = f"""
SELECT dataset, row_id, label, unnest({_NUMERIC_COLUMNS}) AS column_name, unnest([{", ".join(_NUMERIC_COLUMNS)}]::DOUBLE[]) AS value
FROM ({_FEATURE_TABLES})
"""


def _build_token_counts_query(source_sql: str) -> str:
    return rf"""
    SELECT dataset, lower(run) AS token, count(*) AS occurrences
    FROM (SELECT dataset, unnest(regexp_extract_all(url, '[\p{{L}}\p{{N}}_]+')) AS run FROM ({source_sql}))
    WHERE NOT regexp_full_match(run, '\p{{N}}+') AND lower(run) NOT IN ('com', 'http', 'www') GROUP BY ALL"""


CLASS_BALANCE = f"""
SELECT dataset, label, if(label = 0, 'Phishing (0)', 'Legit (1)') AS class_name, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS percentage
FROM ({BOTH_DATASETS}) GROUP BY dataset, label
"""

COLUMN_PROFILE = f"""
SELECT dataset, unnest({list(_COLUMN_TYPES)}) AS column_name, unnest(range(1, {len(_COLUMN_TYPES) + 1}))::INT AS column_no,
    unnest({list(_COLUMN_TYPES.values())}) AS data_type,
    unnest([{", ".join(f"count({name})" for name in _COLUMN_TYPES)}]) AS non_null_count,
    unnest([{", ".join(f"count(DISTINCT {name})" for name in _COLUMN_TYPES)}]) AS distinct_count
FROM (SELECT unnest(['training', 'evaluation']) AS dataset) LEFT JOIN ({_FEATURE_TABLES}) USING (dataset)
GROUP BY dataset
"""

DESCRIBE_FEATURES = f"""
SELECT dataset, column_name, count(*) AS row_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM ({UNPIVOTED_NUMERIC_VALUES}) GROUP BY ALL
"""

FEATURE_HISTOGRAMS = f"""
WITH cells AS ({UNPIVOTED_NUMERIC_VALUES}),
spans AS (
    SELECT dataset, column_name, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
        max(value) + margin AS high
    FROM cells GROUP BY dataset, column_name),
binned AS (
    SELECT dataset, column_name, value, least(49, floor((value - low) * 50 / (high - low)))::INT AS bin
    FROM cells JOIN spans USING (dataset, column_name))
SELECT dataset, column_name, bin, low + bin * (high - low) / 50 AS lower_edge,
    low + (bin + 1) * (high - low) / 50 AS upper_edge, count(value) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin FROM spans) LEFT JOIN binned USING (dataset, column_name, bin)
GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS ({UNPIVOTED_NUMERIC_VALUES})
SELECT dataset, a.column_name AS column_a, b.column_name AS column_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b USING (dataset, row_id) GROUP BY 1, 2, 3
"""

FEATURE_SHIFT = f"""
WITH shares AS (
    SELECT *,
        count(*) FILTER (dataset = 'training') OVER up_to / count(*) FILTER (dataset = 'training') OVER whole
        - count(*) FILTER (dataset = 'evaluation') OVER up_to / count(*) FILTER (dataset = 'evaluation') OVER whole
        AS gap
    FROM ({UNPIVOTED_NUMERIC_VALUES}) WHERE column_name <> 'label'
    WINDOW whole AS (PARTITION BY label, column_name), up_to AS (PARTITION BY label, column_name ORDER BY value))
SELECT label, column_name AS feature, avg(value) FILTER (dataset = 'training') AS training_mean,
    avg(value) FILTER (dataset = 'evaluation') AS evaluation_mean, max(abs(gap)) AS max_gap
FROM shares GROUP BY label, column_name HAVING count(DISTINCT dataset) = 2
"""

URL_TOKEN_COUNTS = f"""
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY occurrences DESC, token)::INT AS place
FROM ({_build_token_counts_query(BOTH_DATASETS)}) QUALIFY place <= 200
"""

CRAWL_TOKEN_COUNTS = _build_token_counts_query(
    f"SELECT 'crawl' AS dataset, {percent_decode(strip_whitespace('page'))} AS url FROM crawl_pages"
)
