"""DuckDB reference statements for the paint catalogue and facet jobs."""

DEDUP_FIRST_SEEN_SQL = """
WITH p AS (SELECT DISTINCT * FROM paints),
f AS (SELECT make, model, year, first(fetch_id ORDER BY fetched_at, fetch_id) AS fid FROM p GROUP BY make, model, year)
SELECT p.make, p.model, p.year, p.fetch_id, p.pos, p.paint_id, p.hex, p.name, p.fetched_at
FROM p JOIN f ON f.make = p.make AND f.model = p.model AND f.year = p.year AND f.fid = p.fetch_id
"""

BUILD_COLOR_CATALOG_SQL = """
WITH p AS (SELECT DISTINCT * FROM paints),
mk AS (SELECT make, bool_or(model <> 'All Models') AS has_other FROM p GROUP BY make),
q AS (SELECT p.* FROM p JOIN mk ON mk.make = p.make WHERE p.model <> 'All Models' OR NOT mk.has_other),
f AS (SELECT make, model, year, first(fetch_id ORDER BY fetched_at, fetch_id) AS fid FROM q GROUP BY make, model, year),
r AS (SELECT q.* FROM q JOIN f ON f.make = q.make AND f.model = q.model AND f.year = q.year AND f.fid = q.fetch_id)
SELECT make, model, year, arg_max_null(paint_id, pos) AS catalog_id,
       replace('https://paint.example.com/pages/registration-lookup/' || make || '?type=mmy&Manufacturer=' || make
               || '&Model=' || model || '&Year=' || CAST(year AS VARCHAR), ' ', '%20') AS catalog_url,
       min(fetched_at) AS scraped_date,
       list({'hex': hex, 'color_name': name} ORDER BY pos) AS color_data
FROM r GROUP BY make, model, year
"""

DROP_WILDCARD_MEMBERS_SQL = """
WITH r AS (SELECT * FROM facets WHERE facet IN ('make', 'model')),
o AS (SELECT site, parent, bool_or(value <> 'All Models') AS has_other FROM r WHERE facet = 'model' GROUP BY site, parent)
SELECT r.site, r.facet, r.parent, r.pos, r.value
FROM r LEFT JOIN o ON o.site = r.site AND o.parent = r.parent
WHERE NOT ((r.facet = 'model' AND r.value = 'All Models' AND coalesce(o.has_other, false))
        OR (r.facet = 'make' AND r.value = 'All makes'))
"""

FIRST_N_PER_PARENT_SQL = """
WITH f AS (SELECT * FROM facets WHERE site = 'paintref'),
o AS (SELECT parent, bool_or(value <> 'All Models') AS has_other FROM f WHERE facet = 'model' GROUP BY parent),
rows AS (
    SELECT f.facet, f.parent, f.value, f.pos FROM f LEFT JOIN o ON o.parent = f.parent
    WHERE f.facet = 'model' AND NOT (f.value = 'All Models' AND coalesce(o.has_other, false))
    UNION ALL
    SELECT facet, parent, value, pos FROM f WHERE facet = 'year'
)
SELECT facet, parent, value, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY facet, parent ORDER BY pos, value) AS rank FROM rows
) WHERE rank <= 4
"""

CROSS_FACETS_SQL = """
SELECT c.site, c.market, c.value AS color, b.value AS body, c.pos AS color_pos, b.pos AS body_pos
FROM facets c JOIN facets b
  ON b.site IS NOT DISTINCT FROM c.site AND b.market IS NOT DISTINCT FROM c.market
WHERE c.facet = 'color' AND b.facet = 'body'
"""

BUILD_URLS_SQL = """
SELECT c.site, c.value AS color, b.value AS body,
       'https://' || c.site || '.example.com/autos/'
       || regexp_replace(strip_accents(lower(c.value)), '[ /]+', '-', 'g') || '/'
       || regexp_replace(strip_accents(lower(b.value)), '[ /]+', '-', 'g') || '?page=1' AS url
FROM facets c JOIN facets b
  ON b.site IS NOT DISTINCT FROM c.site AND b.market IS NOT DISTINCT FROM c.market
WHERE c.facet = 'color' AND b.facet = 'body'
"""

EXPAND_HIERARCHY_SQL = """
WITH makes AS (SELECT site, value AS make FROM facets WHERE facet = 'make' AND parent IS NULL),
models AS (SELECT site, parent AS make, value AS model FROM facets WHERE facet = 'model'),
mm AS (SELECT m.site, m.make, d.model, m.make || '|' || d.model AS path FROM makes m JOIN models d ON d.site = m.site AND d.make = m.make)
SELECT mm.site, mm.make, mm.model, y.value AS leaf
FROM mm JOIN facets y ON y.site = mm.site AND y.facet = 'year' AND y.parent = mm.path
WHERE mm.site = 'paintref'
UNION ALL
SELECT mm.site, mm.make, mm.model, t.value AS leaf
FROM mm LEFT JOIN facets t ON t.site = mm.site AND t.facet = 'trim' AND t.parent = mm.path
WHERE mm.site = 'ridefinder-us'
"""
