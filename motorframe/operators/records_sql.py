"""DuckDB statements stating what the JSON-record jobs return, for tests.

They read the raw tables (views named like the tables) and share no code with
the Spark jobs: payloads are cut with regular expressions and read with DuckDB's
JSON functions.
"""

# JSON listing records: elements of 'results' of api captures (record_pos = 0-based
# index), the 'item' object of JSON detail captures and the 'listing' object of the
# script payload of script-layout sites (record_pos 0).  Status 200, each capture once.
JSON_RECORDS = r"""
WITH caps AS (
    SELECT DISTINCT ON (c.capture_id) c.capture_id, c.site, c.market, c.kind, c.body, s.layout
    FROM captures c LEFT JOIN sites s ON s.site = c.site
    WHERE c.status = 200
),
texts AS (
    SELECT capture_id, site, market, kind, layout,
        CASE
            WHEN layout = 'script' AND kind = 'detail' THEN
                CASE
                    WHEN regexp_matches(body, '(?is)<script\b[^>]*\bid\s*=\s*["'']?page-data["'']?[^>]*>(.*?)</script')
                        THEN regexp_extract(body, '(?is)<script\b[^>]*\bid\s*=\s*["'']?page-data["'']?[^>]*>(.*?)</script', 1)
                    WHEN regexp_matches(body, '(?s)window\.__STATE__\s*=\s*(.*?);\s*</script')
                        THEN regexp_extract(body, '(?s)window\.__STATE__\s*=\s*(.*?);\s*</script', 1)
                END
            ELSE body
        END AS txt
    FROM caps
),
docs AS (
    SELECT capture_id, site, market, kind, layout, txt::JSON AS doc
    FROM texts WHERE json_valid(txt)
),
records AS (
    SELECT capture_id, site, market, kind, CAST(i AS INTEGER) AS record_pos,
        json_extract(doc, '$.results[' || i || ']') AS rec,
        TRY_CAST(json_extract_string(doc, '$.page') AS INTEGER) AS page
    FROM (
        SELECT *, unnest(range(CAST(json_array_length(doc, '$.results') AS BIGINT))) AS i
        FROM docs WHERE kind = 'api' AND json_type(doc, '$.results') = 'ARRAY'
    )
    UNION ALL
    SELECT capture_id, site, market, kind, 0, json_extract(doc, '$.item'), NULL
    FROM docs WHERE kind = 'detail' AND NOT (layout IS NOT DISTINCT FROM 'script')
        AND json_type(doc, '$.item') = 'OBJECT'
    UNION ALL
    SELECT capture_id, site, market, kind, 0, json_extract(doc, '$.listing'), NULL
    FROM docs WHERE kind = 'detail' AND layout = 'script' AND json_type(doc, '$.listing') = 'OBJECT'
)
"""

EXPLODE_API_RECORDS_SQL = JSON_RECORDS + r"""
SELECT capture_id, site, market, record_pos, page,
    json_extract_string(rec, '$.id') AS record_id,
    json_extract_string(rec, '$.title') AS title
FROM records WHERE kind = 'api'
"""

PROJECT_JSON_FIELDS_SQL = JSON_RECORDS + r"""
SELECT capture_id, record_pos, site,
    json_extract_string(rec, '$.id') AS listing_id,
    json_extract_string(rec, '$.title') AS title,
    json_extract_string(rec, '$.price') AS price_text,
    json_extract_string(rec, '$.currency') AS currency,
    json_extract_string(rec, '$.dealer.id') AS dealer_id,
    json_extract_string(rec, '$.dealer.name') AS dealer_name,
    json_extract_string(rec, '$.media.main') AS main_picture,
    CAST(coalesce(json_array_length(rec, '$.media.photos'), 0) AS INTEGER) AS n_photos,
    TRY_CAST(json_extract_string(rec, '$.inspection.score') AS DOUBLE) AS inspection_score
FROM records
"""

EXPLODE_JSON_ATTRIBUTES_SQL = JSON_RECORDS + r"""
SELECT capture_id, record_pos, CAST(i + 1 AS INTEGER) AS pos,
    json_extract_string(rec, '$.attributes[' || i || '].name') AS label,
    json_extract_string(rec, '$.attributes[' || i || '].value') AS value,
    json_extract_string(rec, '$.attributes[' || i || '].unit') AS unit
FROM (
    SELECT *, unnest(range(CAST(json_array_length(rec, '$.attributes') AS BIGINT))) AS i
    FROM records WHERE json_type(rec, '$.attributes') = 'ARRAY'
)
"""

MERGE_GALLERIES_SQL = JSON_RECORDS + r"""
SELECT capture_id, record_pos,
    CASE
        WHEN len(pics) > 0 THEN pics
        WHEN main IS NOT NULL THEN [main]
        ELSE []::VARCHAR[]
    END AS pictures
FROM (
    SELECT capture_id, record_pos, json_extract_string(rec, '$.media.main') AS main,
        list_filter(
            coalesce(TRY_CAST(json_extract(rec, '$.media.photos') AS VARCHAR[]), []::VARCHAR[])
            || coalesce(TRY_CAST(json_extract(rec, '$.media.thumbs') AS VARCHAR[]), []::VARCHAR[]),
            lambda x: x IS NOT NULL
        ) AS pics
    FROM records
)
"""

NORMALIZE_INSPECTIONS_SQL = JSON_RECORDS + r"""
SELECT capture_id, record_pos,
    CASE WHEN has_report THEN report END AS inspection_description,
    CASE
        WHEN NOT has_report THEN NULL
        WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$')
            THEN TRY_CAST(replace(replace(d, 'T', ' '), 'Z', '') AS TIMESTAMP)
        WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(d AS TIMESTAMP)
    END AS inspection_date,
    CASE WHEN has_report THEN CAST(round_even(score, 0) AS INTEGER) END AS inspection_value
FROM (
    SELECT capture_id, record_pos,
        json_extract_string(rec, '$.inspection.report') AS report,
        coalesce(json_extract_string(rec, '$.inspection.report') <> '', false) AS has_report,
        json_extract_string(rec, '$.inspection.date') AS d,
        TRY_CAST(json_extract_string(rec, '$.inspection.score') AS DECIMAL(38, 10)) AS score
    FROM records WHERE json_type(rec, '$.inspection') = 'OBJECT'
)
"""

DECODE_CATEGORIES_SQL = JSON_RECORDS + r"""
SELECT r.capture_id, r.record_pos,
    (SELECT min(l.value) FROM lexicon l WHERE l.kind = 'code' AND l.site = 'autoruta-cl'
        AND l.field = 'transmission' AND l.pattern = json_extract_string(r.rec, '$.transmissionCode')) AS transmission,
    (SELECT min(l.value) FROM lexicon l WHERE l.kind = 'code' AND l.site = 'autoruta-cl'
        AND l.field = 'state_or_province' AND l.pattern = json_extract_string(r.rec, '$.regionCode')) AS state_or_province
FROM records r WHERE r.site = 'autoruta-cl'
"""

FLATTEN_FEATURE_TREE_SQL = JSON_RECORDS + r"""
, items AS (
    SELECT capture_id, record_pos, g, c, i,
        json_extract_string(rec, '$.features.groups[' || g || '].name') AS group_name,
        json_extract_string(rec, '$.features.groups[' || g || '].categories[' || c || '].name') AS category_name,
        json_extract_string(rec, '$.features.groups[' || g || '].categories[' || c || '].items[' || i || '].code') AS code,
        json_extract_string(rec, '$.features.groups[' || g || '].categories[' || c || '].items[' || i || '].name') AS name
    FROM (
        SELECT *, unnest(range(CAST(coalesce(json_array_length(rec, '$.features.groups[' || g || '].categories[' || c || '].items'), 0) AS BIGINT))) AS i
        FROM (
            SELECT *, unnest(range(CAST(coalesce(json_array_length(rec, '$.features.groups[' || g || '].categories'), 0) AS BIGINT))) AS c
            FROM (
                SELECT *, unnest(range(CAST(coalesce(json_array_length(rec, '$.features.groups'), 0) AS BIGINT))) AS g
                FROM records
            )
        )
    )
)
SELECT capture_id, record_pos,
    CAST(row_number() OVER (PARTITION BY capture_id, record_pos ORDER BY g, c, i) AS INTEGER) AS pos,
    group_name || ' / ' || category_name AS path, code, name, i = 0 AS first_in_category
FROM items
"""

EXTRACT_EMBEDDED_JSON_SQL = JSON_RECORDS.replace("AND kind = 'detail' THEN", "THEN") + r"""
SELECT capture_id, site,
    json_extract_string(doc, '$.listing.id') AS listing_id,
    json_extract_string(doc, '$.listing.title') AS title,
    CAST(coalesce(json_array_length(doc, '$.listing.attributes'), 0) AS INTEGER) AS n_attributes
FROM docs WHERE layout = 'script'
"""

# Titles of one Chinese site: '<make> <model> <year>款 ... <n>L|T|cc ... 手动|自动'.
SPLIT_CJK_TITLES_SQL = JSON_RECORDS + r"""
, titled AS (
    SELECT capture_id, record_pos, json_extract_string(rec, '$.title') AS title
    FROM records WHERE site = 'cheche-cn'
),
parts AS (
    SELECT *,
        nullif(regexp_extract(title, '(\d{4})款', 1), '') AS y,
        trim(regexp_replace(split_part(title, regexp_extract(title, '\d{4}款', 0), 1), '^\s+|\s+$', '', 'g')) AS prefix,
        regexp_extract_all(title, '(\d+(?:\.\d+)?)\s*(cc|L|T)', 0) AS engines
    FROM titled
),
named AS (
    SELECT *,
        CASE WHEN contains(prefix, ' ') THEN split_part(prefix, ' ', 1)
             ELSE regexp_extract(prefix, '^([^A-Za-z0-9]*)', 1) END AS make,
        CASE WHEN contains(prefix, ' ') THEN trim(substr(prefix, strpos(prefix, ' ') + 1))
             ELSE substr(prefix, length(regexp_extract(prefix, '^([^A-Za-z0-9]*)', 1)) + 1) END AS model,
        engines[-1] AS engine
    FROM parts
)
SELECT capture_id, record_pos, make, model, CAST(y AS INTEGER) AS year,
    CAST(regexp_extract(engine, '(\d+(?:\.\d+)?)', 1) AS DECIMAL(10, 3)) AS displacement,
    CASE WHEN engine LIKE '%cc' THEN 'cc' WHEN engine IS NOT NULL THEN 'L' END AS unit,
    CASE WHEN contains(title, '手动') THEN '手动' WHEN contains(title, '自动') THEN '自动' END AS gearbox
FROM named WHERE y IS NOT NULL AND make <> ''
"""

SUBSTITUTE_TOKENS_SQL = JSON_RECORDS.replace("WITH caps", "WITH RECURSIVE caps", 1) + r"""
, tokens AS (
    SELECT row_number() OVER (ORDER BY priority, pattern) AS n, pattern, value
    FROM lexicon WHERE kind = 'token' AND site = 'cheche-cn' AND value IS NOT NULL
),
mileages AS (
    SELECT capture_id, record_pos, json_extract_string(rec, '$.mileage') AS raw
    FROM records WHERE site = 'cheche-cn' AND json_type(rec, '$.mileage') = 'VARCHAR'
),
steps(capture_id, record_pos, raw, decoded, n) AS (
    SELECT capture_id, record_pos, raw, raw, 0 FROM mileages
    UNION ALL
    SELECT s.capture_id, s.record_pos, s.raw, replace(s.decoded, t.pattern, t.value), s.n + 1
    FROM steps s JOIN tokens t ON t.n = s.n + 1
)
SELECT capture_id, record_pos, raw, decoded FROM steps
WHERE n = (SELECT count(*) FROM tokens)
"""

MATCH_MAKE_DICTIONARY_SQL = JSON_RECORDS + r"""
, titled AS (
    SELECT r.capture_id, r.record_pos, json_extract_string(r.rec, '$.title') AS title
    FROM records r JOIN sites s ON s.site = r.site
    WHERE s.lang <> 'zh' AND json_extract_string(r.rec, '$.title') IS NOT NULL
),
tokened AS (
    SELECT *, list_filter(
        string_split_regex(split_part(title, '(', 1), '\s+'),
        lambda t: t <> '' AND NOT regexp_full_match(t, '\d{4}')
    ) AS toks
    FROM titled
),
makes AS (
    SELECT lower(pattern) AS p, value, priority FROM lexicon WHERE kind = 'make' AND site IS NULL
),
matched AS (
    SELECT t.*,
        (SELECT arg_min(m.value, m.priority) FROM makes m WHERE m.p = lower(t.toks[1])) AS one,
        (SELECT arg_min(m.value, m.priority) FROM makes m
            WHERE len(t.toks) >= 2 AND m.p = lower(t.toks[1] || ' ' || t.toks[2])) AS two
    FROM tokened t
)
SELECT capture_id, record_pos, title,
    coalesce(one, two) AS make,
    CASE
        WHEN one IS NOT NULL THEN nullif(array_to_string(toks[2:], ' '), '')
        WHEN two IS NOT NULL THEN nullif(array_to_string(toks[3:], ' '), '')
    END AS model
FROM matched
"""

UNION_SOURCES_SQL = JSON_RECORDS + r"""
, pages AS (
    SELECT DISTINCT ON (c.capture_id) c.capture_id, c.body
    FROM captures c JOIN sites s ON s.site = c.site
    WHERE c.kind = 'detail' AND c.status = 200 AND contains(c.body, '</html>') AND s.layout IN ('rows', 'lists')
),
html AS (
    SELECT capture_id, 0 AS record_pos, 'html' AS source,
        CASE WHEN regexp_matches(body, '(?s)<h1\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>.*?</h1')
            THEN trim(regexp_replace(regexp_extract(body,
                '(?s)<h1\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>(.*?)</h1', 1), '<[^>]*>', '', 'g'),
                chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) END AS title,
        CASE WHEN regexp_matches(body, '<[^>]*\bitemprop\s*=\s*"price"[^>]*>')
            THEN trim(regexp_extract(regexp_extract(body, '<[^>]*\bitemprop\s*=\s*"price"[^>]*>', 0),
                '\bcontent\s*=\s*"([^"]*)"', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) END AS price_text,
        CASE WHEN regexp_matches(body, '<a\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?dealer(?:\s[^"]*)?"[^>]*>')
            THEN trim(regexp_extract(regexp_extract(body, '<a\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?dealer(?:\s[^"]*)?"[^>]*>', 0),
                '\bdata-id\s*=\s*"([^"]*)"', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) END AS dealer_id,
        CAST(NULL AS INTEGER) AS n_photos
    FROM pages
)
SELECT * FROM html
UNION ALL
SELECT capture_id, record_pos, 'json',
    json_extract_string(rec, '$.title'), json_extract_string(rec, '$.price'), json_extract_string(rec, '$.dealer.id'),
    CAST(coalesce(json_array_length(rec, '$.media.photos'), 0) AS INTEGER)
FROM records
"""
