"""DuckDB reference queries for the ``feed`` plans."""

from lurescan.plans.inputs_sql import format_berlin_time, strip_whitespace

_ENTRY_COLUMNS = ("url", "discover_time", "brand", "ip")

_ENTRIES = f"""
SELECT snapshot_seq, pulled_at, {", ".join(f"coalesce({strip_whitespace(name)}, '') AS {name}" for name in _ENTRY_COLUMNS)}
FROM feed_snapshots
"""


def _exists_in_snapshot(snapshot_predicate: str) -> str:
    join_condition = " AND ".join(
        f"other.{name} = own.{name}" for name in _ENTRY_COLUMNS
    )
    return f"EXISTS (SELECT 1 FROM entries AS other WHERE {join_condition} AND other.snapshot_seq {snapshot_predicate})"


_IS_NEW = f"snapshot_seq > (SELECT min(snapshot_seq) FROM entries) AND NOT {_exists_in_snapshot('= own.snapshot_seq - 1')}"

NEW_ENTRIES = (
    f"WITH entries AS ({_ENTRIES}) SELECT * FROM entries AS own WHERE {_IS_NEW}"
)

_TIMESTAMPED_ENTRIES = rf"""
SELECT *, CASE WHEN regexp_full_match(bare, '\d\d?-\d\d?-\d{{4}} \d\d?:\d\d?:\d\d?')
               THEN timezone('UTC', try_strptime(bare, '%d-%m-%Y %H:%M:%S')) END AS discovered_at
FROM (SELECT *, {strip_whitespace("regexp_replace(discover_time, 'UTC$', '')")} AS bare FROM ({NEW_ENTRIES}) WHERE url <> '')
"""

_IS_BLACKLISTED = "url IN (SELECT url FROM threat_entries WHERE url IS NOT NULL)"

FEED_SNAPSHOT_DIFF = f"SELECT * EXCLUDE (pulled_at) FROM ({NEW_ENTRIES})"

FEED_LOOKUP_REQUESTS = f"""
SELECT snapshot_seq, url, {format_berlin_time("discovered_at")} AS discover_time, {format_berlin_time("pulled_at")} AS pulled_time
FROM ({_TIMESTAMPED_ENTRIES})
"""

FEED_CHURN = f"""
WITH entries AS ({_ENTRIES})
SELECT snapshot_seq, count(*) AS row_count, count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (is_new AND was_seen) AS returned_rows, count(*) FILTER (leaves) AS leaving_rows
FROM (
    SELECT snapshot_seq, {_IS_NEW} AS is_new, {_exists_in_snapshot("< own.snapshot_seq")} AS was_seen,
        snapshot_seq < (SELECT max(snapshot_seq) FROM entries) AND NOT {_exists_in_snapshot("= own.snapshot_seq + 1")} AS leaves
    FROM entries AS own)
GROUP BY ALL
"""

FEED_URL_SPELLS = f"""
SELECT url, min(snapshot_seq) AS first_seq, max(snapshot_seq) AS last_seq, min(pulled_at) AS first_seen,
    max(pulled_at) AS last_seen, max(snapshot_seq) = (SELECT max(snapshot_seq) FROM feed_snapshots) AS still_listed
FROM (
    SELECT *, snapshot_seq - dense_rank() OVER (PARTITION BY url ORDER BY snapshot_seq) AS spell
    FROM ({_ENTRIES}) WHERE url <> '')
GROUP BY url, spell
"""

BLACKLIST_HIT_RATE_BY_AGE = f"""
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'negative' WHEN age < 600 THEN 'under_10m'
            WHEN age < 3600 THEN 'under_1h' WHEN age < 86400 THEN 'under_1d' ELSE 'older' END AS age_band,
    count(*) AS row_count, count(*) FILTER (is_listed) AS hits, hits / row_count AS hit_rate
FROM (SELECT epoch(pulled_at) - epoch(discovered_at) AS age, {_IS_BLACKLISTED} AS is_listed FROM ({_TIMESTAMPED_ENTRIES}))
GROUP BY 1
"""

BLACKLIST_COVERAGE_BY_BRAND = f"""
SELECT brand, count(*) AS url_count, count(*) FILTER (is_listed) AS listed_count, listed_count / url_count AS coverage
FROM (SELECT DISTINCT lower(brand) AS brand, url, {_IS_BLACKLISTED} AS is_listed FROM ({_ENTRIES}) WHERE url <> '')
GROUP BY brand
"""
