"""DuckDB statements stating what page jobs return, for tests.

They cut values out of the raw bodies with regular expressions instead of
parsing the pages, so they share no code with the Spark jobs.
"""

LISTING_PRICE_CHANGES_SQL = r"""
WITH caps AS (
    SELECT DISTINCT ON (capture_id) * FROM captures
    WHERE kind = 'detail' AND status = 200 AND contains(body, '</html>') AND content_type LIKE '%html%'
),
priced AS (
    SELECT capture_id, request_key, fetched_at,
        trim(regexp_extract(
            regexp_extract(body, '<[^>]*\bitemprop\s*=\s*["'']?price["'']?[^>]*>', 0),
            '\bcontent\s*=\s*"([^"]*)"', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS pc
    FROM caps
),
typed AS (
    SELECT *, CAST(pc AS DECIMAL(18, 2)) AS price FROM priced WHERE regexp_full_match(pc, '[0-9]+')
),
paired AS (
    SELECT request_key,
        lag(capture_id) OVER w AS from_capture_id, capture_id AS to_capture_id,
        lag(price) OVER w AS old_price, price AS new_price, fetched_at AS changed_at
    FROM typed
    WINDOW w AS (PARTITION BY request_key ORDER BY fetched_at, capture_id)
)
SELECT * FROM paired WHERE from_capture_id IS NOT NULL AND old_price <> new_price
"""

# Items of the first <ul> whose class list has 'equipment' on complete HTML detail
# pages; an item's text runs to the next tag, and it is present when its class is 'on'.
_EQUIPMENT = r"""
WITH caps AS (
    SELECT DISTINCT ON (capture_id) capture_id, body FROM captures
    WHERE kind = 'detail' AND status = 200 AND contains(body, '</html>') AND content_type LIKE '%html%'
),
lists AS (
    SELECT capture_id,
        regexp_extract(body, '(?s)<ul\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?equipment(?:\s[^"]*)?"[^>]*>(.*?)</ul', 1) AS list_html
    FROM caps
    WHERE regexp_matches(body, '<ul\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?equipment(?:\s[^"]*)?"')
),
items AS (
    SELECT capture_id,
        list_transform(
            list_filter(regexp_extract_all(list_html, '<li\b[^>]*>[^<]*', 0),
                        lambda e: trim(regexp_extract(e, '^<li\b[^>]*\bclass\s*=\s*"([^"]*)"', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) = 'on'),
            lambda e: trim(regexp_replace(e, '^<li\b[^>]*>', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))
        ) AS present
    FROM lists
)
"""

EXTRACT_FEATURES_SQL = _EQUIPMENT + r"""
SELECT capture_id, CAST(generate_subscripts(present, 1) AS INTEGER) AS pos, unnest(present) AS feature
FROM items
"""

COLLECT_OPTIONS_SQL = _EQUIPMENT + r"""
, synonyms AS (
    SELECT coalesce(list(pattern), []) AS patterns FROM lexicon WHERE kind = 'synonym'
)
SELECT capture_id, present AS options_all,
    list_filter(present, lambda f: NOT list_contains(patterns, lower(f))) AS options
FROM items, synonyms
"""

FLAG_FEATURES_SQL = _EQUIPMENT + r"""
, flags AS (
    SELECT i.capture_id,
        bool_or(s.field = 'ac_installed') AS ac,
        bool_or(s.field = 'upholstery') AS leather,
        bool_or(s.field = 'drive_train') AS fourwd
    FROM items i
    LEFT JOIN (SELECT capture_id, lower(trim(unnest(present), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160))) AS f FROM items) p ON p.capture_id = i.capture_id
    LEFT JOIN lexicon s ON s.kind = 'synonym' AND s.pattern = p.f
    GROUP BY i.capture_id
)
SELECT capture_id,
    CASE WHEN coalesce(ac, false) THEN 1 ELSE 0 END AS ac_installed,
    CASE WHEN leather THEN 'Leather' END AS upholstery,
    CASE WHEN fourwd THEN '4WD' END AS drive_train
FROM flags
"""

# The first element matching a start-tag pattern, then one of its attributes.
EXTRACT_PAGE_FIELDS_SQL = r"""
WITH caps AS (
    SELECT DISTINCT ON (capture_id) capture_id, site, body FROM captures
    WHERE kind = 'detail' AND status = 200 AND contains(body, '</html>') AND content_type LIKE '%html%'
),
tags AS (
    SELECT capture_id, site, body,
        nullif(regexp_extract(body, '<[^>]*\bitemprop\s*=\s*"price"[^>]*>', 0), '') AS price_tag,
        nullif(regexp_extract(body, '<meta\b[^>]*\bproperty\s*=\s*"og:image"[^>]*>', 0), '') AS og_tag,
        nullif(regexp_extract(body, '<a\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?dealer(?:\s[^"]*)?"[^>]*>', 0), '') AS dealer_tag,
        regexp_matches(body, '(?s)<h1\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>.*?</h1') AS has_title,
        regexp_extract(body, '(?s)<h1\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>(.*?)</h1', 1) AS title_html,
        list_transform(
            regexp_extract_all(body, '<\w+\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?banner(?:\s[^"]*)?"[^>]*>[^<]*', 0),
            lambda e: lower(trim(regexp_replace(e, '^<[^>]*>', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)))
        ) AS banners
    FROM caps
)
SELECT capture_id, site,
    CASE WHEN has_title THEN trim(regexp_replace(title_html, '<[^>]*>', '', 'g'), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) END AS title,
    CASE WHEN price_tag IS NOT NULL THEN trim(regexp_extract(price_tag, '\bcontent\s*=\s*"([^"]*)"', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) END AS price_content,
    CASE WHEN og_tag IS NOT NULL THEN trim(regexp_extract(og_tag, '\bcontent\s*=\s*"([^"]*)"', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) END AS og_image,
    CASE WHEN dealer_tag IS NOT NULL THEN trim(regexp_extract(dealer_tag, '\bdata-id\s*=\s*"([^"]*)"', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) END AS dealer_id,
    list_contains(banners, 'sold') AS sold
FROM tags
"""

# Images of the first <div> whose class list has 'gallery': src, and the full-size
# URL (last srcset entry without its width descriptor, else src).
_GALLERY = r"""
WITH caps AS (
    SELECT DISTINCT ON (capture_id) capture_id, body FROM captures
    WHERE kind = 'detail' AND status = 200 AND contains(body, '</html>')
),
galleries AS (
    SELECT capture_id,
        regexp_extract(body, '(?s)<div\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?gallery(?:\s[^"]*)?"[^>]*>(.*?)</div', 1) AS gallery_html
    FROM caps
    WHERE regexp_matches(body, '<div\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?gallery(?:\s[^"]*)?"')
),
images AS (
    SELECT capture_id, CAST(generate_subscripts(tags, 1) AS INTEGER) AS pos, unnest(tags) AS tag
    FROM (SELECT capture_id, regexp_extract_all(gallery_html, '<img\b[^>]*>', 0) AS tags FROM galleries)
),
urls AS (
    SELECT capture_id, pos,
        CASE WHEN regexp_matches(tag, '\ssrc\s*=') THEN regexp_extract(tag, '\ssrc\s*=\s*"([^"]*)"', 1) END AS src,
        nullif(trim(regexp_extract(tag, '\ssrcset\s*=\s*"([^"]*)"', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '') AS srcset
    FROM images
),
resolved AS (
    SELECT capture_id, pos, src,
        CASE WHEN srcset IS NOT NULL
            THEN string_split_regex(trim(string_split(srcset, ',')[-1], chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '\s+')[1]
            ELSE src END AS full_url
    FROM urls
)
"""

REWRITE_IMAGE_URLS_SQL = _GALLERY + r"""
SELECT capture_id, pos, src, full_url AS full FROM resolved
"""

FILTER_GALLERIES_SQL = _GALLERY + r"""
, kept AS (
    SELECT r.capture_id, r.pos, r.full_url FROM resolved r
    WHERE r.full_url IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM lexicon l WHERE l.kind = 'picture_drop' AND contains(r.full_url, l.pattern))
),
firsts AS (
    SELECT capture_id, full_url, min(pos) AS pos FROM kept GROUP BY capture_id, full_url
)
SELECT g.capture_id, coalesce(list(f.full_url ORDER BY f.pos) FILTER (WHERE f.full_url IS NOT NULL), []) AS pictures
FROM galleries g LEFT JOIN firsts f ON f.capture_id = g.capture_id
GROUP BY g.capture_id
"""

# Pages of sites with a given layout: complete status-200 HTML detail captures, each once.
_LAYOUT_PAGES = r"""
WITH caps AS (
    SELECT DISTINCT ON (c.capture_id) c.capture_id, c.site, c.body
    FROM captures c JOIN sites s ON s.site = c.site
    WHERE c.kind = 'detail' AND c.status = 200 AND contains(c.body, '</html>') AND s.layout = '{layout}'
)
"""

EXTRACT_SPEC_PAIRS_SQL = _LAYOUT_PAGES.replace("{layout}", "rows") + r"""
, tables AS (
    SELECT capture_id, site,
        regexp_extract(body, '(?s)<table\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?specs(?:\s[^"]*)?"[^>]*>(.*?)</table', 1) AS table_html
    FROM caps
),
rows_html AS (
    SELECT capture_id, site, unnest(string_split_regex(table_html, '<tr\b[^>]*>')[2:]) AS row_html FROM tables
),
cells AS (
    SELECT capture_id, site, row_html,
        trim(regexp_extract(row_html, '<th\b[^>]*>([^<]*)', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS label,
        trim(regexp_extract(row_html, '<td\b[^>]*>([^<]*)', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS value,
        row_number() OVER () AS seq
    FROM rows_html
    WHERE regexp_matches(row_html, '<th\b') AND regexp_matches(row_html, '<td\b')
)
SELECT capture_id, site, CAST(row_number() OVER (PARTITION BY capture_id ORDER BY seq) AS INTEGER) AS pos, label, value
FROM cells
"""

ZIP_SPEC_LISTS_SQL = _LAYOUT_PAGES.replace("{layout}", "lists") + r"""
, lists AS (
    SELECT capture_id, site,
        CASE WHEN regexp_matches(body, '<ul\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?spec-labels(?:\s[^"]*)?"') THEN
            list_transform(regexp_extract_all(
                regexp_extract(body, '(?s)<ul\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?spec-labels(?:\s[^"]*)?"[^>]*>(.*?)</ul', 1),
                '<li\b[^>]*>[^<]*', 0), lambda e: trim(regexp_replace(e, '^<li\b[^>]*>', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)))
        END AS labels,
        CASE WHEN regexp_matches(body, '<ul\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?spec-values(?:\s[^"]*)?"') THEN
            list_transform(regexp_extract_all(
                regexp_extract(body, '(?s)<ul\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?spec-values(?:\s[^"]*)?"[^>]*>(.*?)</ul', 1),
                '<li\b[^>]*>[^<]*', 0), lambda e: trim(regexp_replace(e, '^<li\b[^>]*>', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)))
        END AS vals
    FROM caps
),
sized AS (
    SELECT *, coalesce(len(labels), 0) AS nl, coalesce(len(vals), 0) AS nv
    FROM lists WHERE labels IS NOT NULL OR vals IS NOT NULL
)
SELECT capture_id, site, CAST(i AS INTEGER) AS pos, labels[i] AS label, vals[i] AS value, NULL AS reason
FROM (SELECT *, unnest(range(1, nl + 1)) AS i FROM sized WHERE nl = nv AND nl > 0)
UNION ALL
SELECT capture_id, site, NULL, NULL, NULL, 'length_mismatch' FROM sized WHERE nl <> nv
"""

SPLIT_TITLES_SQL = r"""
WITH caps AS (
    SELECT DISTINCT ON (c.capture_id) c.capture_id, c.site, c.body
    FROM captures c JOIN sites s ON s.site = c.site
    WHERE c.kind = 'detail' AND c.status = 200 AND contains(c.body, '</html>') AND s.layout IN ('rows', 'lists')
)
, titled AS (
    SELECT capture_id,
        trim(regexp_replace(
            regexp_extract(body, '(?s)<h1\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>(.*?)</h1', 1),
            '<[^>]*>', '', 'g'), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS title
    FROM caps
    WHERE regexp_matches(body, '(?s)<h1\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>.*?</h1')
),
tokened AS (
    SELECT *, list_filter(string_split_regex(title, '[\s\x{00A0}]+'), lambda t: t <> '') AS toks FROM titled
),
parts AS (
    SELECT *, coalesce(regexp_full_match(toks[1], '[0-9]{4}'), false) AS has_year FROM tokened
),
rest AS (
    SELECT *, CASE WHEN has_year THEN toks[2:] ELSE toks END AS r FROM parts
)
SELECT capture_id, title, CASE WHEN has_year THEN CAST(toks[1] AS INTEGER) END AS year,
    r[1] AS make, CASE WHEN len(r) > 1 THEN array_to_string(r[2:], ' ') END AS model
FROM rest
"""

LAST_PAGE_PER_SEARCH_SQL = r"""
WITH caps AS (
    SELECT DISTINCT ON (capture_id) capture_id, site, url, body FROM captures
    WHERE kind = 'index' AND status = 200
),
pagers AS (
    SELECT capture_id, site, url,
        list_max(list_transform(
            list_filter(
                list_transform(
                    regexp_extract_all(
                        regexp_extract(body, '(?s)<nav\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?pager(?:\s[^"]*)?"[^>]*>(.*?)</nav', 1),
                        '<a\b[^>]*>[^<]*', 0),
                    lambda e: trim(regexp_replace(e, '^<a\b[^>]*>', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(160))),
                lambda t: regexp_full_match(t, '[0-9]+')),
            lambda t: TRY_CAST(t AS INTEGER))) AS biggest,
        TRY_CAST(nullif(regexp_extract(body,
            '<span\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?pages(?:\s[^"]*)?"[^>]*>\s*[0-9]+\s*/\s*([0-9]+)\s*<', 1), '') AS INTEGER) AS of_last
    FROM caps
)
SELECT capture_id, site, url, CAST(coalesce(biggest, of_last, 1) AS INTEGER) AS last_page FROM pagers
"""

# Retail, promotional and MSRP prices.  A site-formatted number is the first run that
# starts with a digit and continues with digits and the site's two separators.
ASSIGN_PRICE_ROLES_SQL = r"""
WITH caps AS (
    SELECT DISTINCT ON (c.capture_id) c.capture_id, c.body, s.group_char AS g, s.decimal_char AS d
    FROM captures c JOIN sites s ON s.site = c.site
    WHERE c.kind = 'detail' AND c.status = 200 AND contains(c.body, '</html>') AND s.layout IN ('rows', 'lists')
),
texts AS (
    SELECT capture_id, g, d, body,
        CASE WHEN regexp_matches(body, '<[^>]*\bitemprop\s*=\s*"price"[^>]*>') THEN
            trim(regexp_extract(regexp_extract(body, '<[^>]*\bitemprop\s*=\s*"price"[^>]*>', 0), '\bcontent\s*=\s*"([^"]*)"', 1),
                 chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) END AS shown_text,
        CASE WHEN regexp_matches(body, '<span\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?old-price(?:\s[^"]*)?"') THEN
            regexp_extract(body, '<span\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?old-price(?:\s[^"]*)?"[^>]*>([^<]*)', 1) END AS old_text,
        CASE
            WHEN regexp_matches(body, '<table\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?specs(?:\s[^"]*)?"') THEN
                list_transform(
                    list_filter(string_split_regex(regexp_extract(body,
                        '(?s)<table\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?specs(?:\s[^"]*)?"[^>]*>(.*?)</table', 1), '<tr\b[^>]*>')[2:],
                        lambda r: regexp_matches(r, '<th\b') AND regexp_matches(r, '<td\b')),
                    lambda r: {'label': regexp_extract(r, '<th\b[^>]*>([^<]*)', 1), 'value': regexp_extract(r, '<td\b[^>]*>([^<]*)', 1)})
        END AS row_pairs,
        list_transform(regexp_extract_all(
            regexp_extract(body, '(?s)<ul\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?spec-labels(?:\s[^"]*)?"[^>]*>(.*?)</ul', 1),
            '<li\b[^>]*>[^<]*', 0), lambda e: regexp_replace(e, '^<li\b[^>]*>', '')) AS labels,
        list_transform(regexp_extract_all(
            regexp_extract(body, '(?s)<ul\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?spec-values(?:\s[^"]*)?"[^>]*>(.*?)</ul', 1),
            '<li\b[^>]*>[^<]*', 0), lambda e: regexp_replace(e, '^<li\b[^>]*>', '')) AS vals
    FROM caps
),
pairs AS (
    SELECT *, coalesce(row_pairs,
        CASE WHEN len(labels) = len(vals) THEN
            list_transform(range(1, len(labels) + 1), lambda i: {'label': labels[i], 'value': vals[i]}) END) AS spec
    FROM texts
),
msrp AS (
    SELECT *, list_filter(spec, lambda p: lower(trim(regexp_replace(trim(p.label,
        chr(32) || chr(9) || chr(10) || chr(13) || chr(160)), ':$', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(160))) = 'msrp')[1].value AS msrp_text
    FROM pairs
),
parsed AS (
    SELECT capture_id,
        TRY_CAST(shown_text AS DECIMAL(18, 2)) AS shown,
        TRY_CAST(replace(replace(nullif(regexp_extract(old_text, '[0-9][0-9' || g || d || ']*', 0), ''), g, ''), d, '.') AS DECIMAL(18, 2)) AS old,
        TRY_CAST(replace(replace(nullif(regexp_extract(msrp_text, '[0-9][0-9' || g || d || ']*', 0), ''), g, ''), d, '.') AS DECIMAL(18, 2)) AS msrp
    FROM msrp
)
SELECT capture_id,
    CASE WHEN old IS NOT NULL THEN old ELSE shown END AS retail,
    CASE WHEN old IS NOT NULL AND shown <> old THEN shown END AS promotional,
    msrp
FROM parsed
"""

# 'Key: value' lines of the first description div; a key's first line wins.
MINE_DESCRIPTION_FIELDS_SQL = r"""
WITH caps AS (
    SELECT DISTINCT ON (capture_id) capture_id,
        regexp_extract(body, '(?s)<div\b[^>]*\bclass\s*=\s*["''](?:[^"'']*\s)?description(?:\s[^"'']*)?["''][^>]*>(.*?)</div', 1) AS description
    FROM captures
    WHERE kind = 'detail' AND status = 200
        AND regexp_matches(body, '(?s)<div\b[^>]*\bclass\s*=\s*["''](?:[^"'']*\s)?description(?:\s[^"'']*)?["''][^>]*>.*?</div')
),
lines AS (
    SELECT capture_id, string_split_regex(description, '\r\n|\r|\n') AS ls FROM caps
),
found AS (
    SELECT capture_id,
        trim(regexp_extract(list_filter(ls, lambda l: regexp_matches(l, '(?i)^\s*mileage:'))[1], '(?is)^\s*mileage:(.*)$', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) AS mileage_text,
        trim(regexp_extract(list_filter(ls, lambda l: regexp_matches(l, '(?i)^\s*colour:'))[1], '(?is)^\s*colour:(.*)$', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) AS colour_line,
        trim(regexp_extract(list_filter(ls, lambda l: regexp_matches(l, '(?i)^\s*body:'))[1], '(?is)^\s*body:(.*)$', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) AS body,
        trim(regexp_extract(list_filter(ls, lambda l: regexp_matches(l, '(?i)^\s*fuel:'))[1], '(?is)^\s*fuel:(.*)$', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) AS fuel,
        trim(regexp_extract(list_filter(ls, lambda l: regexp_matches(l, '(?i)^\s*engine:'))[1], '(?is)^\s*engine:(.*)$', 1), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)) AS engine
    FROM lines
)
SELECT capture_id, mileage_text,
    CASE WHEN colour_line IS NOT NULL THEN array_to_string(string_split_regex(colour_line, '\s+')[1:2], ' ') END AS colour,
    body, fuel, engine
FROM found
WHERE mileage_text IS NOT NULL OR colour_line IS NOT NULL OR body IS NOT NULL OR fuel IS NOT NULL OR engine IS NOT NULL
"""
