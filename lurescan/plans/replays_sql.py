"""DuckDB SQL for the final results of the streams in ``replays``, excluding processing-time columns."""

from lurescan.plans.blacklist_sql import (
    FIRST_THREAT_MATCH,
    BULK_VERDICTS,
    RESPONSE_MATCHES,
    SUBMITTED_REQUESTS,
    THREAT_LIST_MERGE,
    UNANSWERED_LOOKUP_CALLS,
    build_verdicts_query,
)
from lurescan.plans.classifiers_sql import with_naive_bayes_score
from lurescan.plans.evaluation_sql import JOIN_PREDICTIONS
from lurescan.plans.feed_sql import FEED_LOOKUP_REQUESTS, NEW_ENTRIES
from lurescan.plans.inputs_sql import (
    EVALUATION_ROWS,
    format_berlin_time,
    percent_decode,
    strip_whitespace,
)

FEED_VERDICTS = build_verdicts_query(FEED_LOOKUP_REQUESTS, "snapshot_seq")

POST_VERDICTS = build_verdicts_query(SUBMITTED_REQUESTS, "post_id, pos")

_NEW_URLS = f"""
SELECT *, {percent_decode("given")} AS url FROM (SELECT snapshot_seq, url AS given FROM ({NEW_ENTRIES})) WHERE given <> ''
"""

FEED_SCORING_STREAM = f"""
SELECT snapshot_seq, given AS url, score, pred_label AS model_label, (entry_id IS NULL)::INT AS blacklist_label
FROM ({with_naive_bayes_score(_NEW_URLS)}) LEFT JOIN ({FIRST_THREAT_MATCH}) AS listed ON listed.url = given
"""

VERDICT_HOURLY_STREAM = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(DISTINCT post_id) AS post_count,
    count(*) AS verdict_count, count(*) FILTER (label = 0) AS hits, hits / verdict_count AS hit_rate
FROM ({build_verdicts_query(SUBMITTED_REQUESTS, "post_id, received_at")}) GROUP BY 1
"""

VERDICT_UPSERT_STREAM = f"""
SELECT url, row_id AS first_row_id, discover_time, pulled_time, count(*) OVER (PARTITION BY url) AS request_count, label
FROM ({BULK_VERDICTS}) WHERE url <> '' QUALIFY row_id = min(row_id) OVER (PARTITION BY url)
"""

DETECTOR_CONFUSION_STREAM = f"""
SELECT true_label, pred_label, coalesce(sum(pair_count), 0)::BIGINT AS pair_count
FROM (SELECT unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS pred_label)
LEFT JOIN ({JOIN_PREDICTIONS}) USING (true_label, pred_label) GROUP BY true_label, pred_label
"""

SHARED_VERDICT_LOG = f"""
WITH later AS (
    SELECT 2 AS turn, 'feed' AS source, snapshot_seq AS id, url FROM ({FEED_LOOKUP_REQUESTS})
    UNION ALL SELECT 3, 'post', post_id, url FROM ({SUBMITTED_REQUESTS})),
log AS (
    SELECT later.*, (status IS NULL)::INT AS label FROM later LEFT JOIN ({THREAT_LIST_MERGE}) USING (url)
    UNION ALL SELECT 1, 'bulk', row_id, url, label FROM ({BULK_VERDICTS})),
truth AS (SELECT {strip_whitespace("url")} AS url, arg_min(label, row_id) AS true_label FROM ({EVALUATION_ROWS}) GROUP BY 1)
SELECT url, first(source ORDER BY turn) AS first_source, first(id ORDER BY turn, id) AS first_source_id,
    first(label ORDER BY turn) AS first_label, last(label ORDER BY turn) AS last_label, count(*) AS verdict_count,
    true_label
FROM log LEFT JOIN truth USING (url) WHERE url <> '' GROUP BY url, true_label
"""

RESPONSE_VERDICTS = f"""
WITH asked AS (
    SELECT response_id, sent_at, unnest(range(len(urls)))::INT AS pos, unnest(urls) AS url
    FROM lookup_batches ANTI JOIN ({UNANSWERED_LOOKUP_CALLS}) USING (response_id)),
matches AS (FROM ({RESPONSE_MATCHES}) QUALIFY pos = min(pos) OVER (PARTITION BY response_id, url))
SELECT response_id, asked.pos, url, (matches.pos IS NULL)::INT AS label, threat_type,
    {format_berlin_time("sent_at")} AS request_time
FROM asked LEFT JOIN matches USING (response_id, url) WHERE url IS NOT NULL
"""
