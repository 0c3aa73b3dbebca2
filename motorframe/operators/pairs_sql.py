"""DuckDB reference statements for the spec-pair jobs (mapping, quality, normalisation).

Each constant states in SQL what the Spark job of the same name returns, over
the raw tables registered as views; tests compare the two.
"""

from motorframe.functions.sql_text import MAPPED_PAIRS, blank_sql, number_sql, trim_sql
from motorframe.operators.mapping import FIELDS

_PIVOT_COLS = ",\n    ".join(
    f"arg_max(m.value, m.pos) FILTER (WHERE m.field = '{f}' AND m.value IS NOT NULL) AS {f}" for f in FIELDS
)

PIVOT_SPECS_SQL = MAPPED_PAIRS + f"""
, recs AS (SELECT record_key, any_value(site) AS site FROM pairs GROUP BY record_key)
SELECT k.record_key, k.site,
    {_PIVOT_COLS}
FROM recs k LEFT JOIN mapped m ON m.record_key = k.record_key
GROUP BY k.record_key, k.site
"""

MAP_LABELS_EXACT_SQL = MAPPED_PAIRS + """
SELECT record_key, pos, site, field, value FROM mapped
"""

MAP_LABELS_CONTAINS_SQL = MAPPED_PAIRS.replace("mapped AS (", "unused AS (") + """
, hits AS (
    SELECT l.record_key, l.pos, l.site, l.value, r.field, r.priority
    FROM labelled l JOIN label_rules r ON r.site = l.site
     AND ((r.match_kind = 'exact' AND r.pattern = l.norm)
       OR (r.match_kind = 'contains' AND contains(l.norm, r.pattern)))
)
SELECT record_key, pos, site, arg_min(field, priority) AS field, value
FROM hits GROUP BY record_key, pos, site, value
"""

_RANK = "(CASE section WHEN 'main' THEN 1 WHEN 'extra' THEN 2 ELSE 3 END)"

COALESCE_FIELD_SOURCES_SQL = MAPPED_PAIRS + f"""
SELECT record_key, field,
       arg_max(value, (4 - {_RANK}) * 1000000 + pos) AS value,
       arg_max_null(section, (4 - {_RANK}) * 1000000 + pos) AS section
FROM mapped WHERE NOT {blank_sql('value')}
GROUP BY record_key, field
"""

ROUTE_LAYOUTS_SQL = MAPPED_PAIRS + f"""
, makes AS (
    SELECT record_key, tv, section, pos, CASE section WHEN 'main' THEN 1 ELSE 2 END AS rk
    FROM mapped WHERE field = 'make' AND section IN ('main', 'extra') AND NOT {blank_sql('value')}
),
best AS (
    SELECT record_key, arg_max(tv, (3 - rk) * 1000000 + pos) AS make,
           arg_max(section, (3 - rk) * 1000000 + pos) AS source
    FROM makes GROUP BY record_key
)
SELECT k.record_key, b.make, b.source
FROM (SELECT DISTINCT record_key FROM pairs) k LEFT JOIN best b ON b.record_key = k.record_key
"""

CONCAT_FIELD_PARTS_SQL = MAPPED_PAIRS + f"""
SELECT record_key,
       nullif(concat_ws(' ',
           arg_max(tv, pos) FILTER (WHERE field = 'model' AND NOT {blank_sql('value')}),
           arg_max(tv, pos) FILTER (WHERE field = 'trim' AND NOT {blank_sql('value')})), '') AS full_model
FROM mapped WHERE field IN ('model', 'trim') GROUP BY record_key
"""

NULL_SENTINELS_SQL = MAPPED_PAIRS + """
SELECT m.record_key, m.pos, m.field, m.value FROM mapped m
WHERE NOT EXISTS (
    SELECT 1 FROM lexicon x
    WHERE x.kind = 'sentinel' AND (x.site IS NULL OR x.site = m.site)
      AND (x.field IS NULL OR x.field = m.field)
      AND ((x.match_kind = 'exact' AND m.tv = x.pattern)
        OR (x.match_kind = 'contains' AND contains(m.tv, x.pattern)))
)
"""

PRUNE_EMPTY_FIELDS_SQL = MAPPED_PAIRS + f"""
SELECT 'standard' AS mode, record_key, pos, field, value FROM mapped WHERE NOT {blank_sql('value')}
UNION ALL
SELECT 'null_only', record_key, pos, field, value FROM mapped WHERE value IS NOT NULL
UNION ALL
SELECT 'dash', record_key, pos, field, value FROM mapped WHERE NOT {blank_sql('value')} AND tv <> '-'
"""

CONFORM_SCHEMA_SQL = MAPPED_PAIRS + """
SELECT record_key, pos, field, value AS raw,
       CASE WHEN regexp_full_match(tv, '[0-9]{1,4}') THEN CAST(tv AS INTEGER) END AS typed,
       CASE WHEN NOT regexp_full_match(tv, '[0-9]{1,4}') THEN 'not_an_integer' END AS reason
FROM mapped WHERE field IN ('year', 'doors', 'seats') AND value IS NOT NULL
"""

FILTER_LISTINGS_SQL = MAPPED_PAIRS + f"""
SELECT record_key, any_value(site) AS site FROM mapped
WHERE field IN ('make', 'price') AND NOT {blank_sql('value')}
GROUP BY record_key
"""

VALIDATE_FIELDS_SQL = MAPPED_PAIRS + """
SELECT record_key, pos, field, value,
       CASE WHEN (field = 'vin' AND length(tv) <= 5)
              OR (field = 'location' AND regexp_full_match(tv, '[0-9]+'))
              OR (field = 'odometer' AND tv = '0')
              OR (field = 'engine' AND regexp_full_match(tv, '(?i)[0-9]+\\s*cc')
                  AND length(regexp_extract(tv, '^([0-9]+)', 1)) <> 4)
            THEN NULL ELSE value END AS checked
FROM mapped WHERE field IN ('vin', 'location', 'odometer', 'engine')
"""

NORMALIZE_PRICES_SQL = MAPPED_PAIRS + f"""
SELECT m.record_key, m.pos, m.site, m.value AS raw,
       TRY_CAST({number_sql('m.tv')} AS DECIMAL(18,2)) AS amount
FROM mapped m LEFT JOIN sites s ON s.site = m.site
WHERE m.field = 'price'
"""

RESOLVE_CURRENCY_SQL = MAPPED_PAIRS + """
SELECT m.record_key, m.pos, m.value AS raw,
       coalesce((SELECT x.value FROM lexicon x
                 WHERE x.kind = 'currency_marker' AND (x.site IS NULL OR x.site = m.site)
                   AND contains(m.value, x.pattern)
                 ORDER BY x.priority, x.pattern LIMIT 1), s.default_currency) AS currency
FROM mapped m LEFT JOIN sites s ON s.site = m.site
WHERE m.field = 'price' AND regexp_matches(m.value, '[0-9]')
"""

RESOLVE_COUNTRY_SQL = MAPPED_PAIRS + f"""
, recs AS (SELECT record_key, any_value(site) AS site FROM pairs GROUP BY record_key),
locs AS (
    SELECT record_key, arg_max_null(value, pos) AS location FROM mapped
    WHERE field = 'location' GROUP BY record_key
)
SELECT r.record_key, r.site,
       coalesce(CASE WHEN l.location IS NOT NULL THEN
           (SELECT x.value FROM lexicon x
             WHERE x.kind = 'country_alias' AND (x.site IS NULL OR x.site = r.site)
               AND lower(x.pattern) = lower({trim_sql("list_extract(string_split(l.location, ','), -1)")})
             ORDER BY x.priority, x.pattern LIMIT 1) END, s.market) AS country
FROM recs r LEFT JOIN locs l ON l.record_key = r.record_key LEFT JOIN sites s ON s.site = r.site
"""

NORMALIZE_COUNTS_SQL = MAPPED_PAIRS + """
SELECT record_key, pos, field, value AS raw,
       TRY_CAST(regexp_extract(value, '[0-9]+') AS INTEGER) AS count
FROM mapped WHERE field IN ('doors', 'seats')
"""

NORMALIZE_YEARS_SQL = MAPPED_PAIRS + """
SELECT record_key, pos, field, value AS raw,
       CAST(list_filter(regexp_extract_all(value, '[0-9]+'),
                        lambda x: length(x) = 4 AND CAST(x AS INTEGER) > 1950)[1] AS INTEGER) AS year
FROM mapped WHERE field IN ('year', 'registration_year')
"""

DERIVE_CONDITION_FLAGS_SQL = MAPPED_PAIRS + """
SELECT record_key, pos, value AS raw,
       CASE WHEN list_bool_or(list_transform(
                ['used', 'tokunbo', 'polovno', 'usado', 'seminuevo', 'seminovo', 'gebraucht',
                 'jahreswagen', 'kinci el', '二手', '准新车'], lambda w: contains(lower(tv), w))) THEN 1
            WHEN list_bool_or(list_transform(['new', 'nuevo', 'novo', 'neu', 'sıfır'],
                 lambda w: contains(lower(tv), w))) THEN 0 END AS is_used
FROM mapped WHERE field = 'condition'
"""

NORMALIZE_COLOR_LISTS_SQL = MAPPED_PAIRS + f"""
SELECT record_key, string_agg({trim_sql("split_part(tv, ' - ', 1)")}, ', ' ORDER BY pos) AS colors
FROM mapped WHERE field = 'exterior_color' AND NOT {blank_sql('value')}
GROUP BY record_key
"""

_GLOSSARY = f"""
, glossary AS (
    SELECT site, field, pattern, arg_min(value, priority) AS english
    FROM lexicon WHERE kind = 'glossary' GROUP BY site, field, pattern
),
terms AS (
    SELECT m.*, g.english, g.pattern AS g_pattern FROM mapped m
    LEFT JOIN glossary g ON g.site = m.site AND g.field = m.field AND g.pattern = m.tv
    WHERE m.field IN ('fuel', 'transmission', 'body_type', 'exterior_color') AND NOT {blank_sql('m.value')}
)
"""

TRANSLATE_TERMS_SQL = MAPPED_PAIRS + _GLOSSARY + """
SELECT record_key, pos, field, tv AS original, coalesce(english, tv) AS english,
       g_pattern IS NOT NULL AS translated
FROM terms
"""

UNTRANSLATED_TERMS_SQL = MAPPED_PAIRS + _GLOSSARY + """
SELECT t.site, t.field, t.tv AS term, count(*) AS occurrences
FROM terms t JOIN sites s ON s.site = t.site
WHERE t.g_pattern IS NULL AND s.lang <> 'en'
GROUP BY t.site, t.field, t.tv
"""

SPLIT_LOCATIONS_SQL = MAPPED_PAIRS + f"""
, parts AS (
    SELECT record_key, pos, value,
           list_filter(list_transform(string_split(value, ','), lambda x: {trim_sql('x')}), lambda x: x <> '') AS p,
           (SELECT list(lower(pattern)) FROM lexicon WHERE kind = 'country_alias') AS aliases
    FROM mapped WHERE field = 'location' AND NOT {blank_sql('value')}
),
kept AS (
    SELECT record_key, pos, value,
           list_filter(p, lambda x: NOT regexp_full_match(x, '[0-9]+') AND NOT list_contains(aliases, lower(x))) AS k,
           list_bool_or(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+'))) AS dd
    FROM parts
)
SELECT record_key, pos, value AS raw,
       CASE WHEN len(k) >= 2 THEN k[1] WHEN len(k) = 1 AND NOT coalesce(dd, false) THEN k[1] END AS city,
       CASE WHEN len(k) >= 2 THEN k[2] WHEN len(k) = 1 AND coalesce(dd, false) THEN k[1] END AS state_or_province
FROM kept
"""

NORMALIZE_ENGINES_SQL = MAPPED_PAIRS + f"""
, e AS (
    SELECT record_key, pos, value,
           regexp_extract(value, '([0-9]+(?:[.,][0-9]+)?)', 1) AS num,
           regexp_extract(value, '[0-9]+(?:[.,][0-9]+)?\\s*(cc|[lLT])?', 1) AS after,
           upper(list_filter(string_split_regex({trim_sql('value')}, '\\s+'),
                             lambda x: regexp_full_match(x, '(?i)[VIH][0-9]+'))[1]) AS block,
           regexp_extract(value, '(?i)([0-9]+)\\s*cylinder', 1) AS cyl
    FROM mapped WHERE field = 'engine' AND NOT {blank_sql('value')} AND tv <> '0'
)
SELECT record_key, pos, value AS raw,
       TRY_CAST(nullif(replace(num, ',', '.'), '') AS DECIMAL(10,3)) AS displacement,
       CASE WHEN after = 'cc' THEN 'cc' WHEN after IN ('l', 'L', 'T') THEN 'L' END AS units,
       block,
       coalesce(TRY_CAST(nullif(cyl, '') AS INTEGER), TRY_CAST(nullif(regexp_extract(block, '([0-9]+)', 1), '') AS INTEGER)) AS cylinders
FROM e
"""

_ODOMETER = f"""
, o AS (
    SELECT m.record_key, m.pos, m.value, m.unit, s.default_odometer_unit, s.group_char, s.decimal_char,
           regexp_replace(m.tv, '(?i)^up to\\s*', '') AS t
    FROM mapped m LEFT JOIN sites s ON s.site = m.site
    WHERE m.field = 'odometer'
),
n AS (
    SELECT *, {number_sql('t', 'group_char', 'decimal_char', apostrophe=True)} AS num,
           regexp_extract(t, '^.*?[0-9][0-9.,'']*(.*)$', 1, 's') AS rest
    FROM o
),
g AS (
    SELECT *, regexp_replace(rest, '^\\s+', '') AS lead,
           (SELECT x.value FROM lexicon x
             WHERE x.kind = 'magnitude' AND starts_with(regexp_replace(rest, '^\\s+', ''), x.pattern)
               AND NOT regexp_matches(substr(regexp_replace(rest, '^\\s+', ''), length(x.pattern) + 1, 1), '^[A-Za-z]$')
             ORDER BY x.priority, x.pattern LIMIT 1) AS factor
    FROM n
)
"""

NORMALIZE_ODOMETERS_SQL = MAPPED_PAIRS + _ODOMETER + """
SELECT record_key, pos, value AS raw,
       CAST(floor(TRY_CAST(num AS DECIMAL(38,10)) * CAST(coalesce(factor, '1') AS DECIMAL(20,0))) AS BIGINT) AS odometer_value,
       CASE WHEN starts_with(lower(lead), 'mi') THEN 'mi'
            WHEN starts_with(lower(lead), 'km') THEN 'km'
            WHEN contains(t, '公里') THEN 'km'
            WHEN lower(trim(unit)) IN ('km', 'mi') THEN lower(trim(unit))
            ELSE default_odometer_unit END AS odometer_unit
FROM g WHERE regexp_matches(value, '[0-9]')
"""

EXPAND_MAGNITUDES_SQL = MAPPED_PAIRS + _ODOMETER.replace(
    f"{number_sql('t', 'group_char', 'decimal_char', apostrophe=True)}", f"{number_sql('t', 'group_char', 'decimal_char')}"
).replace("[0-9][0-9.,'']*(.*)$", "[0-9][0-9.,]*(.*)$") + """
SELECT record_key, pos, value AS raw,
       CAST(floor(CAST(num AS DECIMAL(38,10)) * CAST(factor AS DECIMAL(20,0))) AS BIGINT) AS value
FROM g WHERE factor IS NOT NULL AND num IS NOT NULL
"""

CLASSIFY_UNLABELLED_CELLS_SQL = f"""
WITH pairs AS (SELECT DISTINCT * FROM spec_pairs),
cells AS (SELECT record_key, pos, site, value, {trim_sql('value')} AS v FROM pairs WHERE NOT {blank_sql('value')})
SELECT record_key, pos, value,
       CASE WHEN regexp_full_match(v, '[0-9]{{4}}') AND CAST(v AS INTEGER) BETWEEN 1950 AND 2026 THEN 'year'
            WHEN contains(v, '$') OR EXISTS (SELECT 1 FROM lexicon x WHERE x.kind = 'currency_marker'
                                              AND (x.site IS NULL OR x.site = cells.site) AND contains(v, x.pattern)) THEN 'price'
            WHEN regexp_matches(v, '(?i)[0-9]\\s*(km|mi|公里)') AND NOT contains(v, '/100') THEN 'odometer'
            WHEN regexp_matches(v, '[0-9]\\s*(cc|L|l)(\\P{{L}}|$)') THEN 'engine' END AS field
FROM cells
"""

VALUE_AFTER_MARKER_SQL = f"""
WITH pairs AS (SELECT DISTINCT * FROM spec_pairs),
c AS (SELECT record_key, site, pos, {trim_sql('value')} AS v FROM pairs),
marks AS (
    SELECT c.record_key, min(c.pos) AS pos FROM c
    WHERE EXISTS (SELECT 1 FROM lexicon x WHERE x.kind = 'make' AND (x.site IS NULL OR x.site = c.site)
                  AND lower(x.pattern) = lower(c.v))
    GROUP BY c.record_key
)
SELECT mk.record_key, c1.v AS make,
       (SELECT c2.v FROM c c2 WHERE c2.record_key = mk.record_key AND c2.pos > mk.pos ORDER BY c2.pos LIMIT 1) AS model
FROM marks mk JOIN c c1 ON c1.record_key = mk.record_key AND c1.pos = mk.pos
"""

LISTING_PRICE_SUMMARY_SQL = MAPPED_PAIRS + f"""
, per_record AS (
    SELECT record_key, any_value(site) AS site,
           arg_max(tv, pos) FILTER (WHERE field = 'make' AND tv <> '') AS make,
           arg_max(value, pos) FILTER (WHERE field = 'price' AND regexp_matches(value, '[0-9]')) AS price_text,
           arg_max_null(value, pos) FILTER (WHERE field = 'location') AS location
    FROM mapped GROUP BY record_key
),
typed AS (
    SELECT r.record_key, r.make, s.market, s.default_currency,
           TRY_CAST({number_sql(trim_sql('r.price_text'))} AS DECIMAL(18,2)) AS amount,
           (SELECT x.value FROM lexicon x
             WHERE x.kind = 'currency_marker' AND (x.site IS NULL OR x.site = r.site)
               AND contains(r.price_text, x.pattern)
             ORDER BY x.priority, x.pattern LIMIT 1) AS marker,
           CASE WHEN r.location IS NOT NULL THEN
           (SELECT x.value FROM lexicon x
             WHERE x.kind = 'country_alias' AND (x.site IS NULL OR x.site = r.site)
               AND lower(x.pattern) = lower({trim_sql("list_extract(string_split(r.location, ','), -1)")})
             ORDER BY x.priority, x.pattern LIMIT 1) END AS alias
    FROM per_record r LEFT JOIN sites s ON s.site = r.site
)
SELECT coalesce(alias, market) AS country, coalesce(marker, default_currency) AS currency, make,
       count(*) AS listings, min(amount) AS min_price, max(amount) AS max_price
FROM typed WHERE make IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2, 3
"""
