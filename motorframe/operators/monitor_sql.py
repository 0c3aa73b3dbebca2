"""DuckDB statements for jobs that combine pages, records and their discovery, for tests."""

from motorframe.functions.sql_text import blank_sql, norm_sql, number_sql, trim_sql
from motorframe.operators.pages_sql import EXTRACT_PAGE_FIELDS_SQL, EXTRACT_SPEC_PAIRS_SQL, ZIP_SPEC_LISTS_SQL
from motorframe.operators.records_sql import EXPLODE_JSON_ATTRIBUTES_SQL, JSON_RECORDS, PROJECT_JSON_FIELDS_SQL

SITE_FIELD_COVERAGE_SQL = f"""
WITH found AS (
    SELECT p.capture_id, 0 AS record_pos FROM ({EXTRACT_PAGE_FIELDS_SQL}) p JOIN sites s ON s.site = p.site
    WHERE s.layout IN ('rows', 'lists')
    UNION SELECT capture_id, record_pos FROM ({PROJECT_JSON_FIELDS_SQL})
),
dated AS (
    SELECT f.*, c.site, CAST(date_trunc('week', c.fetched_at AT TIME ZONE 'UTC') AS DATE) AS week
    FROM found f JOIN (SELECT DISTINCT capture_id, site, fetched_at FROM captures) c USING (capture_id)
),
pairs AS (
    SELECT capture_id, 0 AS record_pos, label, value FROM ({EXTRACT_SPEC_PAIRS_SQL})
    UNION ALL SELECT capture_id, 0, label, value FROM ({ZIP_SPEC_LISTS_SQL}) WHERE reason IS NULL
    UNION ALL SELECT capture_id, record_pos, label, value FROM ({EXPLODE_JSON_ATTRIBUTES_SQL})
),
exact_rules AS (
    SELECT site, pattern, arg_min(field, priority) AS field FROM label_rules WHERE match_kind = 'exact' GROUP BY ALL
),
filled AS (
    SELECT DISTINCT d.capture_id, d.record_pos, r.field
    FROM dated d JOIN pairs p USING (capture_id, record_pos)
    JOIN exact_rules r ON r.site = d.site AND r.pattern = {norm_sql('p.label')}
    WHERE NOT {blank_sql('p.value')} AND NOT EXISTS (
        SELECT 1 FROM lexicon x
        WHERE x.kind = 'sentinel' AND (x.site IS NULL OR x.site = d.site) AND (x.field IS NULL OR x.field = r.field)
          AND ((x.match_kind = 'exact' AND {trim_sql('p.value')} = x.pattern)
            OR (x.match_kind = 'contains' AND contains({trim_sql('p.value')}, x.pattern)))
    )
)
SELECT d.site, d.week, l.field, count(*) AS records, count(f.field) AS filled, count(f.field) / count(*) AS share
FROM dated d JOIN (SELECT DISTINCT site, field FROM label_rules) l USING (site)
LEFT JOIN filled f ON f.capture_id = d.capture_id AND f.record_pos = d.record_pos AND f.field = l.field
GROUP BY d.site, d.week, l.field
"""

FILL_FROM_INDEX_SQL = JSON_RECORDS + f"""
, edges AS (
    SELECT request_key, first(context ORDER BY discovered_at, parent_key IS NULL, parent_key) AS context
    FROM requests GROUP BY request_key
),
asked AS (
    SELECT DISTINCT ON (c.capture_id) c.capture_id, c.request_key, c.context, s.*
    FROM captures c LEFT JOIN sites s ON s.site = c.site WHERE c.kind = 'detail' AND c.status = 200
),
shown AS (
    SELECT a.*, {", ".join(f'''coalesce(list_filter(a.context, lambda x: x.name = '{name}')[1].value,
        list_filter(e.context, lambda x: x.name = '{name}')[1].value) AS {name}''' for name in ("title", "price", "city"))}
    FROM asked a LEFT JOIN edges e ON e.request_key = a.request_key
),
own AS (
    SELECT s.*,
        CASE WHEN s.layout IN ('rows', 'lists') THEN p.title ELSE json_extract_string(r.rec, '$.title') END AS own_title,
        CASE WHEN s.layout IN ('rows', 'lists') THEN TRY_CAST(p.price_content AS DECIMAL(18, 2))
             WHEN json_type(r.rec, '$.price') <> 'VARCHAR' THEN TRY_CAST(json_extract_string(r.rec, '$.price') AS DECIMAL(18, 2))
             ELSE TRY_CAST({number_sql("json_extract_string(r.rec, '$.price')")} AS DECIMAL(18, 2)) END AS own_price,
        TRY_CAST({number_sql('s.price')} AS DECIMAL(18, 2)) AS index_price
    FROM shown s LEFT JOIN ({EXTRACT_PAGE_FIELDS_SQL}) p ON p.capture_id = s.capture_id
    LEFT JOIN records r ON r.capture_id = s.capture_id AND r.kind = 'detail'
),
chosen AS (SELECT * EXCLUDE (title), CASE WHEN {blank_sql('own_title')} THEN title ELSE own_title END AS title FROM own),
tokened AS (
    SELECT *, list_filter(string_split_regex(split_part(title, '(', 1), '\\s+'),
        lambda t: t <> '' AND NOT regexp_full_match(t, '[0-9]{{4}}')) AS toks
    FROM chosen
),
makes AS (SELECT lower(pattern) AS p, arg_min(value, priority) AS value FROM lexicon WHERE kind = 'make' AND site IS NULL GROUP BY ALL)
SELECT t.capture_id, t.title, CASE WHEN t.lang <> 'zh' THEN coalesce(one.value, two.value) END AS make,
    coalesce(t.own_price, t.index_price) AS price,
    CASE WHEN t.own_price IS NOT NULL THEN 'page' WHEN t.index_price IS NOT NULL THEN 'index' END AS price_source, t.city
FROM tokened t LEFT JOIN makes one ON one.p = lower(t.toks[1])
LEFT JOIN makes two ON len(t.toks) >= 2 AND two.p = lower(t.toks[1] || ' ' || t.toks[2])
"""
