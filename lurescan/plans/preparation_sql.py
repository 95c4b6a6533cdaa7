"""DuckDB SQL equivalents of the plans in ``preparation`` that involve no randomness."""

from lurescan.functions.features import FEATURE_NAMES
from lurescan.plans.inputs_sql import EVALUATION_ROWS, TRAINING_ROWS
from lurescan.plans.profile_sql import UNPIVOTED_NUMERIC_VALUES

BALANCED_CLASS_WEIGHTS = f"""
SELECT row_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM ({TRAINING_ROWS})
"""

SCALED_VECTORS = f"""
WITH cells AS (FROM ({UNPIVOTED_NUMERIC_VALUES}) WHERE column_name <> 'label'),
scaling AS (
    SELECT column_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM cells WHERE dataset = 'training' GROUP BY column_name)
SELECT dataset, row_id, label,
    list((value - mean) / deviation ORDER BY list_position({list(FEATURE_NAMES)}, column_name)) AS scaled
FROM cells JOIN scaling USING (column_name) GROUP BY dataset, row_id, label
"""

STANDARDIZE_FEATURES = (
    f"SELECT row_id, label, scaled FROM ({SCALED_VECTORS}) WHERE dataset = 'evaluation'"
)

CHAR_SEQUENCE_LENGTH = f"""
SELECT count(*) AS url_count, quantile_cont(length(url), 0.95) AS p95_length,
    greatest(8, floor(round(p95_length, 6)))::INT AS max_len
FROM ({TRAINING_ROWS})
"""

CHAR_VOCABULARY = f"""
SELECT (1 + row_number() OVER (ORDER BY count(*) DESC, token))::INT AS char_id, token, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(url, '(?s).')) AS token FROM ({TRAINING_ROWS})) GROUP BY token
UNION ALL VALUES (0, '', 0), (1, '[UNK]', 0)
"""

ENCODE_URL_CHARACTERS = f"""
SELECT row_id, label, list(coalesce(char_id, 1) ORDER BY place) AS ids, list((token <> '')::INT ORDER BY place) AS mask
FROM (
    SELECT row_id, label, place, substring(url, place, 1) AS token
    FROM (SELECT *, unnest(range(1, 1 + (SELECT max_len FROM ({CHAR_SEQUENCE_LENGTH})))) AS place
          FROM ({EVALUATION_ROWS})))
LEFT JOIN ({CHAR_VOCABULARY}) USING (token) GROUP BY row_id, label
"""
