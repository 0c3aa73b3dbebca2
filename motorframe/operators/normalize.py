"""Normalisation jobs over mapped pairs: prices, currencies, countries, odometers, ...

Each job joins the fixed per-site profile (formats, defaults and the lexicon rows
that apply to the site) by broadcast and computes typed columns with built-in
expressions.  Nothing here runs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.functions.numbers import amount, number_text, text_after_number, to_decimal
from motorframe.functions.rules import bounded_broadcast, computed_once, first_rule
from motorframe.functions.text import has_digit, is_blank, trim_ws
from motorframe.operators.mapping import map_labels_exact


def with_general_rules(sites: DataFrame, rules: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every site with its own ``rules`` (by ``rule_site``) and those for all sites (no ``rule_site``)."""
    keyed = rules.withColumn("rule_site", F.coalesce("rule_site", F.lit("*")))
    asked = sites.select("site", F.explode(F.array(F.lit("*"), F.col("site"))).alias("rule_site"))
    return asked.join(bounded_broadcast(keyed, lexicon), "rule_site")


def site_profile(sites: DataFrame, lexicon: DataFrame, kinds: list[str]) -> DataFrame:
    """The sites table plus one sorted rule array per lexicon kind (``rules_<kind>``).

    A lexicon row applies to a site when its site is null or the same.  The result
    has one row per site and is broadcast to the data.
    """
    lex = lexicon.where(F.col("kind").isin(kinds)).select(
        F.col("site").alias("rule_site"), "kind", "priority", "field", "match_kind", "pattern", "value"
    )
    applied = with_general_rules(sites, lex, lexicon)
    arrays = applied.groupBy("site").agg(
        *[
            F.array_sort(
                F.collect_list(
                    F.when(
                        F.col("kind") == k,
                        F.struct("priority", "pattern", "value", "field", "match_kind"),
                    )
                )
            ).alias(f"rules_{k}")
            for k in kinds
        ]
    )
    prof = sites.join(arrays, "site", "left")
    prof = prof.select(
        *sites.columns,
        *[F.coalesce(F.col(f"rules_{k}"), F.array()).alias(f"rules_{k}") for k in kinds],
    )
    prof._motorframe_sources = (sites, lexicon)
    return prof


def with_profile(df: DataFrame, sites: DataFrame, lexicon: DataFrame, kinds: list[str]) -> DataFrame:
    """``df`` joined (left, broadcast) to the profile of its ``site``."""
    prof = site_profile(sites, lexicon, kinds)
    return df.join(bounded_broadcast(prof, sites, lexicon), "site", "left")


# -- prices and currencies ------------------------------------------------------------

def price_amount(value: Column) -> Column:
    """decimal(18,2) amount of a price text under the joined site's format."""
    return amount(trim_ws(value), F.col("group_char"), F.col("decimal_char"))


def currency_of(value: Column) -> Column:
    """Currency from the first marker the text contains (case as written), else the default."""
    marker = first_rule(F.col("rules_currency_marker"), lambda r: value.contains(r["pattern"]))
    return F.coalesce(marker["value"], F.col("default_currency"))


def normalize_prices(pairs: DataFrame, label_rules: DataFrame, sites: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(F.col("field") == "price")
    fmt = mapped.join(bounded_broadcast(sites.select("site", "group_char", "decimal_char"), sites), "site", "left")
    return fmt.select(
        "record_key", "pos", "site", F.col("value").alias("raw"),
        price_amount(F.col("value")).alias("amount"),
    )


def resolve_currency(pairs: DataFrame, label_rules: DataFrame, lexicon: DataFrame, sites: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(
        (F.col("field") == "price") & has_digit(F.col("value"))
    )
    prof = with_profile(mapped, sites, lexicon, ["currency_marker"])
    return prof.select(
        "record_key", "pos", F.col("value").alias("raw"), currency_of(F.col("value")).alias("currency")
    )


# -- countries --------------------------------------------------------------------------

def country_of(location: Column) -> Column:
    """Country from the last comma part of a location via the alias list, else the market."""
    last = F.lower(trim_ws(F.element_at(F.split(location, ","), -1)))
    alias = computed_once(last, lambda name: first_rule(F.col("rules_country_alias"), lambda r: F.lower(r["pattern"]) == name))
    return F.coalesce(F.when(location.isNotNull(), alias["value"]), F.col("market"))


def last_location(mapped_all: DataFrame) -> DataFrame:
    """Per record: its site and the value of its mapped location pair with the largest pos."""
    is_loc = F.col("field") == "location"
    return mapped_all.groupBy("record_key").agg(
        F.first("site").alias("site"),
        F.max_by(F.when(is_loc, F.col("value")), F.when(is_loc, F.col("pos"))).alias("location"),
    )


def resolve_country(pairs: DataFrame, label_rules: DataFrame, lexicon: DataFrame, sites: DataFrame) -> DataFrame:
    from motorframe.operators.mapping import label_fields

    locs = last_location(label_fields(pairs, label_rules, dedupe=False))
    prof = with_profile(locs, sites, lexicon, ["country_alias"])
    return prof.select("record_key", "site", country_of(F.col("location")).alias("country"))


# -- the price summary -------------------------------------------------------------------

def listing_price_summary(pairs: DataFrame, label_rules: DataFrame, lexicon: DataFrame, sites: DataFrame) -> DataFrame:
    """Per country, currency and make: listings, lowest and highest asking price.

    Per record (one ``groupBy(record_key)``): the last non-blank make, the last price
    pair holding a digit and the last location.  Amount, currency and country are
    then typed with the site's profile, and a second, partially aggregated
    ``groupBy`` gives the summary.  Currencies are never combined.
    """
    from motorframe.operators.mapping import label_fields

    mapped = label_fields(pairs, label_rules, dedupe=False)
    f, v, pos = F.col("field"), F.col("value"), F.col("pos")
    is_make = (f == "make") & ~is_blank(v)
    is_price = (f == "price") & has_digit(v)
    is_loc = f == "location"
    per_record = mapped.groupBy("record_key").agg(
        F.first("site").alias("site"),
        F.max_by(F.when(is_make, trim_ws(v)), F.when(is_make, pos)).alias("make"),
        F.max_by(F.when(is_price, v), F.when(is_price, pos)).alias("price_text"),
        F.max_by(F.when(is_loc, v), F.when(is_loc, pos)).alias("location"),
    )
    typed = with_profile(per_record, sites, lexicon, ["currency_marker", "country_alias"]).select(
        "record_key",
        "make",
        price_amount(F.col("price_text")).alias("amount"),
        currency_of(F.col("price_text")).alias("currency"),
        country_of(F.col("location")).alias("country"),
    )
    return (
        typed.where(F.col("make").isNotNull() & F.col("amount").isNotNull())
        .groupBy("country", "currency", "make")
        .agg(
            F.count("*").alias("listings"),
            F.min("amount").alias("min_price"),
            F.max("amount").alias("max_price"),
        )
    )


# -- odometers and magnitudes --------------------------------------------------------------

def _magnitude(rest: Column) -> Column:
    """The joined site's magnitude rule that ``rest`` starts with (after spaces), if any.

    The suffix must not be followed by an ASCII letter, so '85 km' has no magnitude.
    """
    return computed_once(F.regexp_replace(rest, r"^\s+", ""), lambda lead: first_rule(
        F.col("rules_magnitude"),
        lambda r: lead.startswith(r["pattern"])
        & ~F.coalesce(
            F.substring(lead, F.length(r["pattern"]) + 1, 1).rlike("^[A-Za-z]$"), F.lit(False)
        ),
    ))


def _scaled(number: Column, rule: Column) -> Column:
    """Number (decimal text) times the rule's multiplier in exact decimals, truncated."""
    base = to_decimal(number, 38, 10)
    factor = F.coalesce(rule["value"].try_cast("decimal(20,0)"), F.lit(1).cast("decimal(20,0)"))
    return F.when(base.isNotNull(), F.floor(base * factor).try_cast("bigint"))


def expand_magnitudes(pairs: DataFrame, label_rules: DataFrame, sites: DataFrame, lexicon: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(F.col("field") == "odometer")
    prof = with_profile(mapped, sites, lexicon, ["magnitude"])
    tv = trim_ws(F.col("value"))
    num = number_text(tv, F.col("group_char"), F.col("decimal_char"))
    rule = _magnitude(text_after_number(tv, F.col("group_char"), F.col("decimal_char")))
    return (
        prof.withColumn("rule", rule)
        .where(num.isNotNull() & F.col("rule").isNotNull())
        .select("record_key", "pos", F.col("value").alias("raw"), _scaled(num, F.col("rule")).alias("value"))
    )


def normalize_odometers(pairs: DataFrame, label_rules: DataFrame, sites: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Odometer value and unit; the unit comes from the text, a CJK word, the row, or the site."""
    mapped = map_labels_exact(pairs, label_rules).where(
        (F.col("field") == "odometer") & has_digit(F.col("value"))
    )
    prof = with_profile(mapped, sites, lexicon, ["magnitude"])
    value, unit = odometer_parts(F.col("value"), F.col("unit"))
    return prof.select(
        "record_key", "pos", F.col("value").alias("raw"), value.alias("odometer_value"), unit.alias("odometer_unit"),
    )


def odometer_parts(text: Column, row_unit: Column) -> tuple[Column, Column]:
    """(value, unit) of a mileage text; needs the site profile with ``rules_magnitude``."""
    t = F.regexp_replace(trim_ws(text), r"(?i)^up to\s*", "")
    g, d = F.col("group_char"), F.col("decimal_char")
    num = number_text(t, g, d, extra_group="'")
    rest = text_after_number(t, g, d, extra_group="'")
    lead = F.lower(F.regexp_replace(rest, r"^\s+", ""))
    ru = F.lower(trim_ws(row_unit))
    unit = (
        F.when(lead.startswith("mi"), F.lit("mi"))
        .when(lead.startswith("km"), F.lit("km"))
        .when(t.contains("公里"), F.lit("km"))
        .when(ru.isin("km", "mi"), ru)
        .otherwise(F.col("default_odometer_unit"))
    )
    return _scaled(num, _magnitude(rest)), unit


# -- engines, counts, years -----------------------------------------------------------------

def engine_parts(value: Column) -> dict[str, Column]:
    """Displacement, unit, block and cylinders of one compound engine text."""
    num = F.regexp_extract(value, r"([0-9]+(?:[.,][0-9]+)?)", 1)
    after = F.regexp_extract(value, r"[0-9]+(?:[.,][0-9]+)?\s*(cc|[lLT])?", 1)
    units = F.when(after == "cc", F.lit("cc")).when(after.isin("l", "L", "T"), F.lit("L"))
    tokens = F.split(trim_ws(value), r"(?U)\s+")
    block = F.upper(F.try_element_at(F.filter(tokens, lambda x: x.rlike("(?i)^[VIH][0-9]+$")), F.lit(1)))
    cyl_text = F.regexp_extract(value, r"(?i)([0-9]+)\s*cylinder", 1)
    cylinders = F.coalesce(
        F.nullif(cyl_text, F.lit("")).try_cast("int"),
        F.regexp_extract(block, "([0-9]+)", 1).try_cast("int"),
    )
    return {
        "displacement": F.nullif(F.replace(num, F.lit(","), F.lit(".")), F.lit("")).try_cast("decimal(10,3)"),
        "units": units,
        "block": block,
        "cylinders": cylinders,
    }


def normalize_engines(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(
        (F.col("field") == "engine") & ~is_blank(F.col("value")) & (trim_ws(F.col("value")) != "0")
    )
    parts = engine_parts(F.col("value"))
    return mapped.select(
        "record_key", "pos", F.col("value").alias("raw"),
        *[c.alias(k) for k, c in parts.items()],
    )


def first_integer(value: Column) -> Column:
    return F.nullif(F.regexp_extract(value, "([0-9]+)", 1), F.lit("")).try_cast("int")


def normalize_counts(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(F.col("field").isin("doors", "seats"))
    return mapped.select(
        "record_key", "pos", "field", F.col("value").alias("raw"), first_integer(F.col("value")).alias("count")
    )


def first_year(value: Column) -> Column:
    """The first maximal run of exactly four digits above 1950."""
    runs = F.regexp_extract_all(value, F.lit("([0-9]+)"), 1)
    years = F.filter(runs, lambda r: (F.length(r) == 4) & (r.cast("int") > 1950))
    return F.try_element_at(years, F.lit(1)).cast("int")


def normalize_years(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(F.col("field").isin("year", "registration_year"))
    return mapped.select(
        "record_key", "pos", "field", F.col("value").alias("raw"), first_year(F.col("value")).alias("year")
    )


# -- locations and conditions ----------------------------------------------------------------

def split_locations(pairs: DataFrame, label_rules: DataFrame, lexicon: DataFrame, sites: DataFrame) -> DataFrame:
    """City and state or province; postal codes and country names are not cities."""
    mapped = map_labels_exact(pairs, label_rules).where(
        (F.col("field") == "location") & ~is_blank(F.col("value"))
    )
    prof = with_profile(mapped, sites, lexicon, ["country_alias"])
    city, state = location_parts(F.col("value"))
    return prof.select("record_key", "pos", F.col("value").alias("raw"), city.alias("city"), state.alias("state_or_province"))


def location_parts(value: Column) -> tuple[Column, Column]:
    """(city, state_or_province); needs the site profile with ``rules_country_alias``."""
    parts = F.filter(F.transform(F.split(value, ","), lambda p: trim_ws(p)), lambda p: p != "")
    is_country = lambda p: F.exists(F.col("rules_country_alias"), lambda r: F.lower(r["pattern"]) == F.lower(p))
    kept = F.filter(parts, lambda p: ~p.rlike("^[0-9]+$") & ~is_country(p))
    dropped_digits = F.exists(parts, lambda p: p.rlike("^[0-9]+$"))
    n = F.size(kept)
    first, second = F.try_element_at(kept, F.lit(1)), F.try_element_at(kept, F.lit(2))
    city = F.when(n >= 2, first).when((n == 1) & ~dropped_digits, first)
    state = F.when(n >= 2, second).when((n == 1) & dropped_digits, first)
    return city, state


# Condition words, in the languages of the sites: used first, then new.
USED_WORDS = ["used", "tokunbo", "polovno", "usado", "seminuevo", "seminovo", "gebraucht", "jahreswagen", "kinci el", "二手", "准新车"]
NEW_WORDS = ["new", "nuevo", "novo", "neu", "sıfır"]


def used_flag(value: Column) -> Column:
    v = F.lower(trim_ws(value))
    used = F.lit(False)
    for w in USED_WORDS:
        used = used | v.contains(w)
    new = F.lit(False)
    for w in NEW_WORDS:
        new = new | v.contains(w)
    return F.when(used, F.lit(1)).when(new, F.lit(0))


def derive_condition_flags(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(F.col("field") == "condition")
    return mapped.select("record_key", "pos", F.col("value").alias("raw"), used_flag(F.col("value")).alias("is_used"))


# -- text clean-up, colours and parts --------------------------------------------------------

CLEAN_FIELDS = ["make", "model", "trim", "exterior_color", "body_type", "location"]


def clean_text(value: Column) -> Column:
    """Entities decoded, every white space a space, runs collapsed, trimmed."""
    from motorframe.functions.text import collapse_spaces, html_unescape

    return collapse_spaces(html_unescape(value))


def clean_text_columns(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(F.col("field").isin(CLEAN_FIELDS))
    cleaned = mapped.select("record_key", "pos", "field", clean_text(F.col("value")).alias("clean"))
    return cleaned.withColumn("first_word", F.substring_index(F.col("clean"), " ", 1))


def normalize_color_lists(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Base colour names of a record's colour labels, joined by ', ' in pos order.

    ``collect_set`` of (pos, value) drops exact repeated rows inside the same
    aggregation, so no separate deduplication shuffle runs; groups are per record.
    """
    mapped = map_labels_exact(pairs, label_rules, dedupe=False).where(
        (F.col("field") == "exterior_color") & ~is_blank(F.col("value"))
    )
    base = trim_ws(F.substring_index(trim_ws(F.col("value")), " - ", 1))
    grouped = mapped.groupBy("record_key").agg(
        F.array_sort(F.collect_set(F.struct("pos", base.alias("c")))).alias("parts")
    )
    return grouped.select("record_key", F.array_join(F.transform("parts", lambda p: p["c"]), ", ").alias("colors"))


def concat_field_parts(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Full model name: last non-blank model, then last non-blank trim, joined by a space."""
    from motorframe.operators.mapping import last_nonblank

    mapped = map_labels_exact(pairs, label_rules, dedupe=False).where(F.col("field").isin("model", "trim"))
    last = last_nonblank(mapped, ["model", "trim"])
    full = F.nullif(F.concat_ws(" ", F.col("model"), F.col("trim")), F.lit(""))
    return last.select("record_key", full.alias("full_model"))


# -- glossary -------------------------------------------------------------------------------

TERM_FIELDS = ["fuel", "transmission", "body_type", "exterior_color"]


def glossary(lexicon: DataFrame) -> DataFrame:
    return (
        lexicon.where(F.col("kind") == "glossary")
        .groupBy(F.col("site").alias("g_site"), F.col("field").alias("g_field"), F.col("pattern").alias("g_pattern"))
        .agg(F.min_by("value", "priority").alias("english"))
    )


def _terms(pairs: DataFrame, label_rules: DataFrame, lexicon: DataFrame) -> DataFrame:
    mapped = map_labels_exact(pairs, label_rules).where(
        F.col("field").isin(TERM_FIELDS) & ~is_blank(F.col("value"))
    ).withColumn("original", trim_ws(F.col("value")))
    g = bounded_broadcast(glossary(lexicon), lexicon)
    cond = (
        (F.col("site") == F.col("g_site")) & (F.col("field") == F.col("g_field")) & (F.col("original") == F.col("g_pattern"))
    )
    return mapped.join(g, cond, "left")


def translate_terms(pairs: DataFrame, label_rules: DataFrame, lexicon: DataFrame) -> DataFrame:
    joined = _terms(pairs, label_rules, lexicon)
    return joined.select(
        "record_key", "pos", "field", "original",
        F.coalesce(F.col("english"), F.col("original")).alias("english"),
        F.col("g_pattern").isNotNull().alias("translated"),
    )


def untranslated_terms(pairs: DataFrame, label_rules: DataFrame, lexicon: DataFrame, sites: DataFrame) -> DataFrame:
    """Category terms of non-English sites that the glossary misses, with their counts."""
    langs = bounded_broadcast(sites.select(F.col("site").alias("l_site"), "lang"), sites)
    joined = _terms(pairs, label_rules, lexicon).join(langs, F.col("site") == F.col("l_site"), "left")
    misses = joined.where(F.col("g_pattern").isNull() & (F.col("lang") != "en"))
    return misses.groupBy("site", "field", F.col("original").alias("term")).agg(F.count("*").alias("occurrences"))
