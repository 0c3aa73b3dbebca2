"""Building blocks of the DuckDB reference statements that test the Spark jobs.

They restate, in SQL over the raw tables, the rules the jobs implement: the same
white-space set Java's Unicode ``\\s`` uses, label normalisation and exact rule
mapping of spec pairs.
"""

# Unicode white space: what ``(?U)\s`` matches in Java regular expressions.
WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def lower_sql(expr: str) -> str:
    """Lower case as Java and Python do it: capital dotted I becomes i plus a combining dot."""
    return f"lower(replace({expr}, 'İ', 'i̇'))"


def norm_sql(expr: str) -> str:
    inner = trim_sql(f"regexp_replace({trim_sql(expr)}, ':$', '')")
    return lower_sql(inner)


def blank_sql(expr: str) -> str:
    return f"({expr} IS NULL OR {trim_sql(expr)} = '')"


# Distinct spec pairs with the field of their exact label rule (lowest priority wins).
MAPPED_PAIRS = f"""
WITH pairs AS (SELECT DISTINCT * FROM spec_pairs),
exact_rules AS (
    SELECT site, pattern, arg_min(field, priority) AS field
    FROM label_rules WHERE match_kind = 'exact' GROUP BY site, pattern
),
labelled AS (
    SELECT p.*, {norm_sql('p.label')} AS norm, {trim_sql('p.value')} AS tv FROM pairs p
),
mapped AS (
    SELECT l.*, r.field FROM labelled l JOIN exact_rules r ON r.site = l.site AND r.pattern = l.norm
)
"""


def number_sql(expr: str, group: str = "s.group_char", point: str = "s.decimal_char", apostrophe: bool = False) -> str:
    """Site-formatted number text as plain decimal text (DuckDB), null when absent."""
    extra = "'" if apostrophe else ""
    cls = f"[0-9][0-9.,{extra}{extra}]*" if apostrophe else "[0-9][0-9.,]*"
    run = f"regexp_extract({expr}, '{cls}')"
    if apostrophe:
        run = f"replace({run}, '''', '')"
    return f"nullif(replace(replace({run}, {group}, ''), {point}, '.'), '')"
