"""DuckDB reference statements for the crawl bookkeeping and capture jobs."""

from motorframe.functions.sql_text import blank_sql, trim_sql

RETRY_STATUS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM attempts),
k AS (SELECT *, lower({trim_sql('outcome')}) AS o FROM a),
c AS (
    SELECT request_key, count(*) AS attempts, count(*) FILTER (WHERE o = 'error') AS errors,
           count(*) FILTER (WHERE o = 'empty') AS empties, max(attempted_at) AS last_attempt_at,
           bool_or(o = 'ok') AS any_ok
    FROM k WHERE o IN ('ok', 'error', 'empty') GROUP BY request_key
)
SELECT request_key, attempts, errors, empties, last_attempt_at,
       CASE WHEN any_ok THEN 'done' WHEN errors > 5 OR empties > 10 THEN 'exhausted' ELSE 'retry' END AS status
FROM c
"""

UNSEEN_REQUESTS_SQL = """
WITH cap AS (SELECT DISTINCT request_key FROM captures WHERE status = 200),
r AS (SELECT q.*, c.request_key IS NOT NULL AS captured FROM requests q LEFT JOIN cap c ON c.request_key = q.request_key)
SELECT min(request_key) AS request_key, arg_min(site, request_key) AS site, method, url, body,
       bool_or(coalesce(forced, false)) AS forced
FROM r GROUP BY method, url, body
HAVING NOT bool_or(captured) OR bool_or(coalesce(forced, false))
"""

EXPAND_PAGE_RANGES_SQL = """
WITH l AS (
    SELECT * FROM searches
    QUALIFY row_number() OVER (PARTITION BY search_key
                               ORDER BY captured_at DESC, total DESC NULLS LAST, last_page DESC NULLS LAST) = 1
),
n AS (
    SELECT search_key, site, url_template, first_page,
           CAST(CASE WHEN total IS NOT NULL THEN CASE WHEN page_size > 0 THEN ceil(total / page_size) END
                     ELSE last_page END AS INTEGER) AS pages
    FROM l
),
e AS (SELECT search_key, site, url_template, unnest(generate_series(first_page, first_page + pages - 1)) AS page
      FROM n WHERE pages > 0)
SELECT search_key, site, CAST(page AS INTEGER) AS page, replace(url_template, '{page}', CAST(page AS VARCHAR)) AS url FROM e
"""

REQUEST_DEPTHS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent_key AS src, request_key AS dst FROM requests WHERE parent_key IS NOT NULL
),
bfs(key, depth) USING KEY (key) AS (
    SELECT DISTINCT request_key, 0 FROM requests WHERE parent_key IS NULL
    UNION
    SELECT e.dst, min(b.depth) + 1 FROM bfs b JOIN edges e ON e.src = b.key
    LEFT JOIN recurring.bfs old ON old.key = e.dst
    WHERE old.key IS NULL
    GROUP BY e.dst
),
sites AS (SELECT request_key, min(site) AS site FROM requests GROUP BY request_key)
SELECT b.key AS request_key, s.site, CAST(b.depth AS INTEGER) AS depth FROM bfs b JOIN sites s ON s.request_key = b.key
"""

CAPTURE_HEALTH_BY_SITE_SQL = f"""
WITH c AS (SELECT DISTINCT capture_id, site, status, body, fetched_at, received_at FROM captures)
SELECT site, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS captures,
       count(*) FILTER (WHERE status = 200 AND NOT {blank_sql('body')}) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       count(*) FILTER (WHERE status = 200 AND {blank_sql('body')}) AS empty,
       count(*) FILTER (WHERE received_at > fetched_at + INTERVAL 24 HOURS) AS late
FROM c GROUP BY site, CAST(timezone('UTC', fetched_at) AS DATE)
"""

INGEST_CAPTURES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM captures),
r AS (
    SELECT *, CASE WHEN status IS NULL THEN 'no_response'
                   WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
                   WHEN {blank_sql('body')} THEN 'empty_body'
                   WHEN contains(lower(coalesce(content_type, '')), 'json') AND NOT coalesce(json_valid(body), false) THEN 'bad_json'
              END AS reason
    FROM c
)
SELECT capture_id, request_key, site, kind, fetched_at, reason IS NULL AS usable, reason FROM r
"""

STAMP_PROVENANCE_SQL = """
WITH c AS (SELECT DISTINCT capture_id, site, url, fetched_at FROM captures WHERE kind = 'detail' AND status = 200)
SELECT c.capture_id, s.source_name AS scraped_from, c.url AS vehicle_url, c.fetched_at AS scraped_date,
       s.market AS country, 0 AS ac_installed, 0 AS tpms_installed
FROM c LEFT JOIN sites s ON s.site = c.site
"""

JOIN_INDEX_CONTEXT_SQL = """
WITH c AS (SELECT DISTINCT capture_id, request_key, context FROM captures WHERE kind = 'detail' AND status = 200),
e AS (
    SELECT request_key,
           first(parent_key ORDER BY discovered_at, parent_key IS NULL, parent_key) AS parent_key,
           first(context ORDER BY discovered_at, parent_key IS NULL, parent_key) AS context
    FROM requests GROUP BY request_key
)
SELECT c.capture_id, c.request_key, e.parent_key,
       coalesce(list_filter(c.context, lambda x: x.name = 'city')[1].value,
                list_filter(e.context, lambda x: x.name = 'city')[1].value) AS city
FROM c LEFT JOIN e ON e.request_key = c.request_key
"""

STREAM_INGEST_CAPTURES_SQL = INGEST_CAPTURES_SQL
STREAM_RETRY_STATUS_SQL = RETRY_STATUS_SQL

_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DERIVE_LISTING_IDS_SQL = r"""
WITH c AS (
    SELECT DISTINCT c.capture_id, c.site, c.url, c.body, s.id_rule, s.layout,
           regexp_extract(c.url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(c.url, '^[^?#]*\?([^#]*)', 1) AS query
    FROM captures c LEFT JOIN sites s ON s.site = c.site
    WHERE c.kind = 'detail' AND c.status = 200
),
p AS (
    SELECT *, list_filter(string_split(path, '/'), lambda x: x <> '')[-1] AS seg,
           CASE WHEN layout = 'script' THEN
                coalesce(nullif(regexp_extract(body, '(?is)<script\b[^>]*\bid\s*=\s*["'']?page-data["'']?[^>]*>(.*?)</script', 1), ''),
                         nullif(regexp_extract(body, '(?s)window\.__STATE__\s*=\s*(.*?);\s*</script', 1), ''))
           ELSE body END AS doc
    FROM c
)
SELECT capture_id, site,
       CASE id_rule
         WHEN 'dash_token' THEN CASE WHEN contains(seg, '-') THEN nullif(regexp_extract(split_part(seg, '-', -1), '^[0-9]+'), '') END
         WHEN 'last_segment' THEN seg
         WHEN 'query:id' THEN CASE WHEN regexp_matches(query, '(^|&)id=') THEN regexp_extract(query, '(?:^|&)id=([^&]*)', 1) END
         WHEN 'json' THEN CASE WHEN json_valid(doc) THEN
              json_extract_string(doc, CASE WHEN layout = 'script' THEN '$.listing.id' ELSE '$.item.id' END) END
       END AS listing_id
FROM p
"""

UPSERT_LISTINGS_SQL = "WITH ids AS (" + DERIVE_LISTING_IDS_SQL + """),
rows AS (
    SELECT s.source_name AS scraped_from, s.market AS country, i.listing_id AS scraped_listing_id,
           c.capture_id, c.url AS vehicle_url, c.fetched_at AS scraped_date
    FROM ids i
    JOIN (SELECT DISTINCT capture_id, url, fetched_at FROM captures WHERE kind = 'detail' AND status = 200) c
      ON c.capture_id = i.capture_id
    JOIN sites s ON s.site = i.site
    WHERE i.listing_id IS NOT NULL
)
SELECT scraped_from, country, scraped_listing_id,
       arg_max(capture_id, (epoch_us(scraped_date), capture_id)) AS capture_id,
       arg_max(vehicle_url, (epoch_us(scraped_date), capture_id)) AS vehicle_url,
       max(scraped_date) AS scraped_date
FROM rows GROUP BY scraped_from, country, scraped_listing_id
"""
