"""Brute-force DuckDB SQL reference implementations for some of the queries in ``lurescan.llm.queries``."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, {_WORDS_SQL.format("lower(text)")} AS words FROM benchmark
    UNION ALL SELECT false, doc_id, {_WORDS_SQL.format("lower(text)")} FROM documents
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, size::INT AS item_shingles, count(*)::INT AS shared_shingles,
    count(*) / size AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
"""

REPEATED_WORD_WINDOWS = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS content
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
), kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
