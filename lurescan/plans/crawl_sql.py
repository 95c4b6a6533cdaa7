"""DuckDB reference queries for the ``crawl`` plans."""

from lurescan.plans.feed_sql import NEW_ENTRIES
from lurescan.plans.inputs_sql import percent_decode, strip_whitespace
from lurescan.plans.urls_sql import build_features_query

_RANKED_PAGES = """
SELECT crawl_date, client, page AS url, site_rank, is_root_page,
    CASE WHEN starts_with(page, 'http://') THEN 'http' WHEN starts_with(page, 'https://') THEN 'https'
         ELSE 'other' END AS scheme,
    nullif(regexp_extract(page, '(?s)^.*?://[^/?#]*'), '') AS origin
FROM crawl_pages WHERE site_rank <= 1000000
"""

_CAPPED_PAGES = f"""
SELECT *, row_number() OVER (
    PARTITION BY crawl_date, client, origin, is_root_page ORDER BY site_rank, md5(url))::INT AS place
FROM ({_RANKED_PAGES}) WHERE scheme <> 'other' AND is_root_page IS NOT NULL
QUALIFY place <= if(scheme = 'http', 2, 5)
"""

_IS_SAMPLED_CRAWL = "crawl_date = DATE '2025-10-01' AND client = 'desktop'"


def build_sample_pool_query(target_size_sql: str) -> str:
    """Build the sample pool query, with the target row count given by the SQL expression ``target_size_sql``."""
    return f"""
    WITH sizes AS (SELECT n, (3 * n + 5) // 10 AS http FROM (SELECT {target_size_sql} AS n)),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY scheme, is_root_page ORDER BY site_rank, md5(url)) AS turn
        FROM ({_CAPPED_PAGES}) WHERE {_IS_SAMPLED_CRAWL}),
    by_quota AS (
        SELECT url, min(site_rank) AS site_rank FROM placed
        WHERE turn <= (
            SELECT CASE WHEN scheme = 'http' AND is_root_page THEN http // 2
                        WHEN scheme = 'http' THEN http - http // 2
                        WHEN is_root_page THEN n // 2 - http // 2
                        ELSE n - http - (n // 2 - http // 2) END FROM sizes)
        GROUP BY url)
    SELECT *, 'quota' AS source FROM by_quota
    UNION ALL
    SELECT url, site_rank, 'backfill' FROM ({_RANKED_PAGES}) ANTI JOIN by_quota USING (url) WHERE {_IS_SAMPLED_CRAWL}
    QUALIFY row_number() OVER (ORDER BY site_rank, md5(url)) <= (SELECT n FROM sizes) - (SELECT count(*) FROM by_quota)
    """


CRAWL_STRATA_CENSUS = f"""
SELECT crawl_date, client, scheme,
    CASE is_root_page WHEN true THEN 'root' WHEN false THEN 'non_root' ELSE 'unknown' END AS page_kind,
    count(*) AS row_count, count(DISTINCT url) AS page_count, count(DISTINCT origin) AS origin_count
FROM ({_RANKED_PAGES}) GROUP BY ALL
"""

CRAWL_ORIGIN_CAP = f"""
SELECT origin, is_root_page, place, scheme, url, site_rank FROM ({_CAPPED_PAGES}) WHERE {_IS_SAMPLED_CRAWL}
"""

CRAWL_BEST_RANK_PER_URL = """
SELECT page AS url, site_rank, crawl_date, client FROM crawl_pages WHERE site_rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page ORDER BY site_rank, crawl_date, client) = 1
"""

CRAWL_QUOTA_SHORTFALL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY crawl_date, client, scheme, is_root_page ORDER BY site_rank, md5(url))
        <= if(scheme = 'http', 13500, 31500) AS is_taken
    FROM ({_CAPPED_PAGES})),
strata AS (
    SELECT *, unnest(['http', 'http', 'https', 'https']) AS scheme, unnest([true, false, true, false]) AS is_root_page
    FROM (SELECT DISTINCT crawl_date, client FROM crawl_pages)),
pages AS (SELECT crawl_date, client, count(DISTINCT url) AS sampled FROM placed WHERE is_taken GROUP BY ALL)
SELECT crawl_date, client, scheme, is_root_page, if(scheme = 'http', 13500, 31500)::BIGINT AS quota,
    count(url) AS available, count(url) FILTER (is_taken) AS taken, 90000 - coalesce(sampled, 0) AS shortfall
FROM strata LEFT JOIN placed USING (crawl_date, client, scheme, is_root_page) LEFT JOIN pages USING (crawl_date, client)
GROUP BY ALL
"""

CRAWL_SAMPLE_MATCHED = build_sample_pool_query(
    f"(SELECT count(DISTINCT nullif({strip_whitespace('url')}, '')) FROM feed_snapshots)"
)

_NEW_EVALUATION_URLS = f"""
SELECT {percent_decode("url")} AS url, label
FROM (
    SELECT url, 0 AS label FROM ({NEW_ENTRIES})
    UNION ALL SELECT {strip_whitespace("url")}, 1 FROM ({CRAWL_SAMPLE_MATCHED}))
WHERE url <> ''
"""

BUILD_EVALUATION_SET = build_features_query(_NEW_EVALUATION_URLS, "url, label")
