"""DuckDB reference queries for the ``blacklist`` plans, excluding the processing-time columns."""

from lurescan.plans.inputs_sql import strip_whitespace

FIRST_THREAT_MATCH = """
SELECT url, entry_id, match_json,
    CASE WHEN json_valid(match_json) THEN json_extract_string(match_json, '$.threatType') END AS threat_type,
    count(*) OVER (PARTITION BY url) AS match_count
FROM threat_entries WHERE url IS NOT NULL QUALIFY entry_id = min(entry_id) OVER (PARTITION BY url)
"""


def build_verdicts_query(requests_sql: str, key_cols: str) -> str:
    """Build a query that returns the verdict for each request, with ``key_cols`` as the leading columns."""
    return f"""
    SELECT {key_cols}, url, coalesce(match_json, '{{}}') AS match_json_obj,
        coalesce(discover_time, '') AS discover_time, coalesce(pulled_time, '') AS pulled_time,
        (entry_id IS NULL)::INT AS label
    FROM ({requests_sql}) LEFT JOIN ({FIRST_THREAT_MATCH}) USING (url)"""


ACCEPTED_REQUESTS = f"SELECT * REPLACE ({strip_whitespace('url')} AS url) FROM (FROM lookup_requests WHERE url <> '')"

BULK_VERDICTS = build_verdicts_query(ACCEPTED_REQUESTS, "row_id")

SUBMITTED_REQUESTS = f"""
WITH posts AS (
    SELECT DISTINCT post_id, received_at, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
    FROM ingest_posts)
SELECT post_id, received_at, pos, {strip_whitespace("json_extract_string(record, '$.url')")} AS url,
    json_extract_string(record, '$.discover_time') AS discover_time,
    json_extract_string(record, '$.pulled_time') AS pulled_time
FROM (SELECT *, unnest(records) AS record, unnest(range(len(records)))::INT AS pos FROM posts)
WHERE json_type(record, '$.url') = 'VARCHAR' AND json_extract_string(record, '$.url') <> ''
"""

VERDICT_METADATA_JOIN = f"""
WITH verdicts AS ({build_verdicts_query(SUBMITTED_REQUESTS, "post_id, pos")})
SELECT post_id, verdict.pos AS verdict_pos, request.pos AS request_pos, url, verdict.label, request.discover_time,
    request.pulled_time
FROM verdicts AS verdict JOIN verdicts AS request USING (post_id, url)
"""

LOOKUP_BATCHES = f"""
SELECT batch_no, count(*)::INT AS url_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    list(url ORDER BY row_id) AS urls
FROM (SELECT *, (row_number() OVER (ORDER BY row_id) + 499) // 500 AS batch_no FROM ({ACCEPTED_REQUESTS}))
GROUP BY batch_no
"""

RESPONSE_MATCHES = """
WITH replies AS (
    SELECT response_id, CASE WHEN NOT json_valid(body) THEN NULL
                             WHEN NOT json_exists(body, '$.error') THEN json_extract(body, '$.matches[*]') END AS found
    FROM lookup_responses)
SELECT response_id, pos, json_extract_string(one, '$.threat.url') AS url,
    json_extract_string(one, '$.threatType') AS threat_type
FROM (SELECT response_id, unnest(found) AS one, unnest(range(len(found)))::INT AS pos FROM replies)
WHERE json_type(one) = 'OBJECT'
"""

FAILED_LOOKUP_REPLIES = """
FROM lookup_responses
WHERE CASE WHEN json_valid(body) THEN json_type(body) <> 'OBJECT' OR json_exists(body, '$.error') ELSE true END
"""

MALFORMED_POSTS = """
SELECT DISTINCT * FROM ingest_posts WHERE CASE WHEN json_valid(body) THEN json_type(body) <> 'ARRAY' ELSE true END
"""

THREAT_LIST_MERGE = f"""
WITH latest AS (
    SELECT url, threat_type, response_id FROM ({RESPONSE_MATCHES}) JOIN lookup_responses USING (response_id)
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY received_at DESC, response_id DESC, pos) = 1)
SELECT url, if(response_id IS NULL, seed.threat_type, latest.threat_type) AS threat_type, response_id,
    CASE WHEN response_id IS NULL THEN 'kept' WHEN entry_id IS NULL THEN 'inserted' ELSE 'updated' END AS status
FROM ({FIRST_THREAT_MATCH}) AS seed FULL JOIN latest USING (url)
"""

UNANSWERED_LOOKUP_CALLS = f"""
SELECT *, 'failed' AS reason FROM lookup_batches SEMI JOIN ({FAILED_LOOKUP_REPLIES}) USING (response_id)
UNION ALL SELECT *, 'missing' FROM lookup_batches ANTI JOIN lookup_responses USING (response_id)
"""
