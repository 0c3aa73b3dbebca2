"""The whole batch job: stored captures of all sites to one typed listing table.

Plan, with its shuffles:
  1. usable captures (repeated rows are exact copies and are not shuffled away;
     the newest-per-key step below makes them harmless)
  2. HTML detail pages parsed once; JSON records found in one projection; each
     record is one row carrying its label/value pairs as an array
  3. the pivot inside each row: pairs mapped by the site's rule arrays (first
     rule wins), blanks and placeholders removed, last pair per field kept
                                                       (no shuffle)
  4. typing with built-in expressions against the broadcast site profile
  5. one row per listing key, the newest capture winning (shuffle on the key)
  6. the discovering page's city for listings without one, joined after step 5
     so only one row per listing moves                 (shuffle on request_key)
Rule tables are fixed-size and broadcast after a size check; no step collects
to the driver or groups more than one key's captures.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.functions.numbers import amount
from motorframe.functions.rules import bounded_broadcast, first_rule
from motorframe.functions.text import collapse_spaces, is_blank, norm_label, trim_ws
from motorframe.operators.enrich import split_make_model
from motorframe.operators.html import limit_arrow_batches, parse_pages
from motorframe.operators.mapping import FIELDS, chosen_field, rule_hits, site_label_rules
from motorframe.operators.normalize import (
    country_of, currency_of, engine_parts, first_integer, first_year, location_parts,
    odometer_parts, site_profile, used_flag,
)
from motorframe.operators.pages import full_size, labelled_lines, line_value, page_spec_pairs, split_title
from motorframe.operators.payloads import json_records, vget, vtext
from motorframe.operators.provenance import context_value, discovery_edges, listing_id
from motorframe.operators.quality import is_placeholder, sentinel_rules
from motorframe.operators.records import gallery_of, own_tokens, split_cjk_title, utc_timestamp
from motorframe.sources.captures import usable_captures

# The shared listing schema, in the order records are written.
LISTING_COLUMNS = [
    ("scraped_from", "string"), ("vehicle_url", "string"), ("scraped_listing_id", "string"),
    ("scraped_date", "timestamp"), ("make", "string"), ("model", "string"), ("trim", "string"),
    ("year", "int"), ("registration_year", "int"), ("vin", "string"), ("chassis_number", "string"),
    ("body_type", "string"), ("transmission", "string"), ("drive_train", "string"), ("fuel", "string"),
    ("steering_position", "string"), ("vehicle_specification", "string"), ("exterior_color", "string"),
    ("interior_color", "string"), ("upholstery", "string"), ("doors", "int"), ("seats", "int"),
    ("engine_cylinders", "int"), ("engine_displacement_value", "decimal(10,3)"),
    ("engine_displacement_units", "string"), ("engine_block_type", "string"), ("odometer_value", "bigint"),
    ("odometer_unit", "string"), ("price_retail", "decimal(18,2)"), ("price_wholesale", "decimal(18,2)"),
    ("promotional_price", "decimal(18,2)"), ("msrp", "decimal(18,2)"), ("currency", "string"),
    ("country", "string"), ("city", "string"), ("state_or_province", "string"),
    ("country_of_manufacture", "string"), ("ac_installed", "int"), ("tpms_installed", "int"),
    ("is_used", "int"), ("status", "string"), ("picture_list", "array<string>"),
    ("vehicle_options", "array<string>"), ("vehicle_disclosure", "string"), ("dealer_name", "string"),
    ("dealer_id", "string"), ("inspection_description", "string"), ("inspection_date", "timestamp"),
    ("inspection_value", "int"),
]
LISTING_KEY = ["scraped_from", "country", "scraped_listing_id"]
KINDS = ["currency_marker", "country_alias", "magnitude", "synonym", "picture_drop", "sentinel", "code", "glossary", "make", "token"]

META = ["capture_id", "request_key", "site", "market", "url", "fetched_at", "context"]

RECORD_TYPE = (
    "struct<source:string, title:string, price_text:string, price:decimal(18,2), old_price:string, currency:string, "
    "listing_id:string, dealer_id:string, dealer_name:string, sold:boolean, equipment:array<string>, "
    "pictures:array<string>, description:string, transmission_code:string, region_code:string, "
    "mileage:string, inspection_description:string, inspection_date:timestamp, inspection_value:int, inspection_score:string>"
)


def _sources(profile: DataFrame) -> tuple[DataFrame, ...]:
    """The rule tables a site profile was built from (for the broadcast size check)."""
    return getattr(profile, "_motorframe_sources", (profile,))


def _record(**cols: Column) -> Column:
    """A record row with every RECORD_TYPE field (missing ones null)."""
    names = [f.split(":")[0].strip() for f in RECORD_TYPE[len("struct<"):-1].split(", ")]
    parts = [cols.get(n, F.lit(None)).alias(n) for n in names]
    return F.struct(*parts).cast(RECORD_TYPE)


PAIRS_TYPE = "array<struct<label:string, value:string, unit:string>>"


def html_rows(caps: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per HTML detail page of sites with row or list layouts: the record and its pairs."""
    limit_arrow_batches(caps.sparkSession)
    lay = bounded_broadcast(sites.where(F.col("layout").isin("rows", "lists")).select("site"), sites)
    html = caps.where(F.col("kind") == "detail").join(lay, "site", "left_semi").select(*META, "body")
    parsed = parse_pages(html)
    p = F.col("page")
    rec = _record(
        source=F.lit("html"), title=p["title"], price_text=trim_ws(p["price_content"]),
        price=trim_ws(p["price_content"]).try_cast("decimal(18,2)"), old_price=p["old_price"],
        dealer_id=trim_ws(p["dealer_id"]), dealer_name=p["dealer_name"], sold=p["sold"], equipment=p["equipment"],
        pictures=F.transform(p["gallery"], full_size), description=p["description"],
    )
    pairs = F.transform(page_spec_pairs(p), lambda x: F.struct(
        x["label"].alias("label"), x["value"].alias("value"), F.lit(None).cast("string").alias("unit")))
    return parsed.select(
        F.concat_ws("/", F.col("capture_id").cast("string"), F.lit("0")).alias("record_key"),
        *META, F.lit(0).alias("record_pos"), rec.alias("rec"), pairs.cast(PAIRS_TYPE).alias("pairs"),
    )


def json_rows(caps: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per JSON record (API pages, JSON details, script payloads) with its pairs."""
    recs = json_records(caps.select(*META, "kind", "status", "body"), sites)
    r = F.col("rec")
    report = vtext(r, "$.inspection.report")
    has_report = report.isNotNull() & (report != "")
    features = F.flatten(F.transform(
        F.coalesce(vget(r, "$.features.groups", "array<variant>"), F.array()),
        lambda g: F.flatten(F.transform(
            F.coalesce(vget(g, "$.categories", "array<variant>"), F.array()),
            lambda c: F.transform(F.coalesce(vget(c, "$.items", "array<variant>"), F.array()),
                                  lambda it: vtext(it, "$.name")),
        )),
    ))
    rec = _record(
        source=F.lit("json"), title=vget(r, "$.title", "string"), price_text=vtext(r, "$.price"),
        # A number is a plain decimal; a text is in the site's format.
        price=F.when(F.schema_of_variant(vget(r, "$.price")) != "STRING", vtext(r, "$.price").try_cast("decimal(18,2)")),
        currency=vget(r, "$.currency", "string"), listing_id=vtext(r, "$.id"),
        dealer_id=vtext(r, "$.dealer.id"), dealer_name=vtext(r, "$.dealer.name"), equipment=features,
        pictures=gallery_of(r), transmission_code=vtext(r, "$.transmissionCode"),
        region_code=vtext(r, "$.regionCode"), mileage=vget(r, "$.mileage", "string"),
        inspection_description=F.when(has_report, report),
        inspection_date=F.when(has_report, utc_timestamp(vtext(r, "$.inspection.date"))),
        inspection_value=F.when(has_report, F.bround(vget(r, "$.inspection.score", "decimal(38,10)"), 0).try_cast("int")),
        inspection_score=F.when(has_report, vtext(r, "$.inspection.score")),
    )
    pairs = F.transform(
        F.coalesce(vget(r, "$.attributes", "array<variant>"), F.array()),
        lambda a: F.struct(vtext(a, "$.name").alias("label"), vtext(a, "$.value").alias("value"),
                           vtext(a, "$.unit").alias("unit")),
    )
    # A record of a result page has a page of its own, which the API serves beside its search.
    own_url = F.concat(F.regexp_extract("url", "^([^?#]*/)", 1), F.lit("items/"), vtext(r, "$.id"))
    recs = recs.withColumn("url", F.when(F.col("kind") == "api", F.coalesce(own_url, "url")).otherwise(F.col("url")))
    return recs.select(
        F.concat_ws("/", F.col("capture_id").cast("string"), F.col("record_pos").cast("string")).alias("record_key"),
        *META, "record_pos", rec.alias("rec"), pairs.cast(PAIRS_TYPE).alias("pairs"),
    )


def pivot_records(rows: DataFrame, label_rules: DataFrame, sentinels: DataFrame) -> DataFrame:
    """One row per record: the last kept value of every field, next to the record itself.

    A record's pairs sit in an array on its own row, so the pivot needs no
    shuffle: each pair gets its field from the site's rule arrays (the
    lowest-priority matching exact or substring rule, broadcast by site), blank
    and placeholder values are dropped, and a field's value is the last kept pair
    of that field (pairs are in page order, so the last is the largest position).
    """
    rules = site_label_rules(label_rules).join(sentinels, "site", "full_outer")
    prof = bounded_broadcast(rules, label_rules, *_sources(sentinels))
    tagged = rows.join(prof, "site", "left")
    # Spark evaluates a lambda's expression wherever it stands in the lambda. Each step therefore stores what
    # the next one uses more than once, so that texts are not cleaned again for every rule.
    cleaned = F.transform(
        F.coalesce(F.col("pairs"), F.array().cast(PAIRS_TYPE)),
        lambda p: F.struct(
            norm_label(p["label"]).alias("norm"), trim_ws(p["value"]).alias("trimmed"), p["value"].alias("value"), p["unit"].alias("unit")
        ),
    )

    def with_hits(p: Column) -> Column:
        exact, sub = rule_hits(p["norm"])
        return F.struct(exact.alias("exact"), sub.alias("sub"), p["trimmed"].alias("trimmed"), p["value"].alias("value"), p["unit"].alias("unit"))

    mapped = F.transform(F.transform(cleaned, with_hits), lambda p: F.struct(
        chosen_field(p["exact"], p["sub"]).alias("field"), p["trimmed"].alias("trimmed"), p["value"].alias("value"), p["unit"].alias("unit")
    ))
    kept = F.filter(
        mapped, lambda m: m["field"].isNotNull() & ~is_blank(m["value"]) & ~is_placeholder(m["trimmed"], m["field"])
    )
    # Last pair first, so that a field's first position is its last pair.
    tagged = tagged.withColumn("kept", F.reverse(kept)).withColumn("kept_fields", F.transform("kept", lambda m: m["field"]))

    def last(field: str, col: str = "value") -> Column:
        return F.get("kept", F.array_position("kept_fields", field) - 1)[col]

    return tagged.select(
        "record_key", "rec", *META, "record_pos",
        *[last(f).alias(f"f_{f}") for f in FIELDS],
        last("odometer", "unit").alias("odometer_unit_raw"),
    )


def description_value(key: str) -> Column:
    """Value of the first 'Key: value' line of ``key`` in the description's ``t_lines``."""
    return F.nullif(line_value(F.col("t_lines"), key), F.lit(""))


def _glossary_term(field: str, value: Column) -> Column:
    hit = F.try_element_at(
        F.filter(F.col("rules_glossary"), lambda r: (r["field"] == field) & (r["pattern"] == value)), F.lit(1)
    )
    return F.coalesce(hit["value"], value)


def _code(field: str, code: Column) -> Column:
    hit = F.try_element_at(
        F.filter(F.col("rules_code"), lambda r: (r["field"] == field) & (r["pattern"] == code)), F.lit(1)
    )
    return hit["value"]


def _synonym(items: Column, field: str) -> Column:
    """Whether ``items``, which are trimmed and in lower case, hold a synonym of ``field``."""
    named = F.transform(F.filter(F.col("rules_synonym"), lambda r: r["field"] == field), lambda r: r["pattern"])
    return F.coalesce(F.arrays_overlap(items, named), F.lit(False))


def type_listings(pivoted: DataFrame, sites: DataFrame, profile: DataFrame) -> DataFrame:
    """Typed listing columns (and an ``errors`` array) from pivoted records.

    Three projections: raw texts per field, then parsed parts, then the typed
    listing columns; each step refers to the previous step's columns, which keeps
    expressions small and evaluated once.
    """
    df = pivoted.drop("market").join(bounded_broadcast(profile, *_sources(profile)), "site", "left")
    rec = F.col("rec")
    desc = rec["description"]
    df = df.withColumn("t_lines", labelled_lines(desc))
    text = lambda f: collapse_spaces(F.col(f"f_{f}"))
    colour_line = description_value("colour")
    # The result page that led here showed a title and a price, which fill in for missing ones.
    title = F.coalesce(F.nullif(rec["title"], F.lit("")), context_value(F.col("context"), "title"))
    dict_parts = split_make_model(title, F.col("rules_make"))
    # A Chinese title names the year with 款 and puts make and model before it.
    is_cjk = F.coalesce(title.rlike("[0-9]{4}款"), F.lit(False))
    latin, cjk = split_title(title), split_cjk_title(title)
    title_parts = {
        name: F.when(is_cjk, F.nullif(cjk[name], F.lit(""))).otherwise(F.coalesce(dict_parts[name], latin[name]))
        for name in ("make", "model")
    }
    title_year = F.when(is_cjk, cjk["year"]).otherwise(latin["year"])
    mileage = F.aggregate(F.col("rules_token"), rec["mileage"], lambda text, r: F.replace(text, r["pattern"], r["value"]))
    # 1. texts: description lines fill mileage, body and fuel gaps; a colour line overrides
    df = df.withColumns({
        "t_odometer": F.coalesce(F.col("f_odometer"), mileage, description_value("mileage")),
        "t_body": F.coalesce(text("body_type"), description_value("body")),
        "t_fuel": F.coalesce(text("fuel"), description_value("fuel")),
        "t_colour": F.coalesce(
            F.when(colour_line.isNotNull(), F.array_join(F.slice(F.split(colour_line, r"(?U)\s+"), 1, 2), " ")),
            trim_ws(F.substring_index(text("exterior_color"), " - ", 1)),
        ),
        "t_make": F.coalesce(text("make"), title_parts["make"]),
        "t_model": F.coalesce(text("model"), title_parts["model"]),
        "t_year": F.coalesce(first_year(F.col("f_year")), title_year),
        "t_price": F.coalesce(
            F.col("f_price"), F.nullif(rec["price_text"], F.lit("")), context_value(F.col("context"), "price")
        ),
        "t_equipment": F.coalesce(rec["equipment"], F.array().cast("array<string>")),
        "t_items": F.transform(F.coalesce(rec["equipment"], F.array().cast("array<string>")), lambda e: F.lower(trim_ws(e))),
        "t_desc": collapse_spaces(desc),
        "t_vin": trim_ws(F.col("f_vin")),
    })
    g, d = F.col("group_char"), F.col("decimal_char")
    odo_value, odo_unit = odometer_parts(F.col("t_odometer"), F.col("odometer_unit_raw"))
    eng = engine_parts(F.col("f_engine"))
    city, state = location_parts(F.col("f_location"))
    json_currency = F.upper(trim_ws(rec["currency"]))
    equipment = F.col("t_equipment")
    # 2. parsed parts
    df = df.withColumns({
        "p_odo_value": odo_value, "p_odo_unit": odo_unit,
        "p_disp": eng["displacement"], "p_units": eng["units"], "p_block": eng["block"], "p_cyl": eng["cylinders"],
        "p_city": city, "p_state": state,
        "p_shown": F.when(F.col("f_price").isNull() & rec["price"].isNotNull(), rec["price"]).otherwise(
            amount(trim_ws(F.col("t_price")), g, d)
        ),
        "p_old": amount(rec["old_price"], g, d),
        "p_marker": first_rule(F.col("rules_currency_marker"), lambda r: F.col("t_price").contains(r["pattern"]))["value"],
        "p_json_currency": F.coalesce(
            first_rule(F.col("rules_currency_marker"), lambda r: r["pattern"] == rec["currency"])["value"],
            F.when(json_currency.rlike("^[A-Z]{3}$"), json_currency),
        ),
        "p_ac": _synonym(F.col("t_items"), "ac_installed"),
        "p_leather": _synonym(F.col("t_items"), "upholstery"),
        "p_4wd": _synonym(F.col("t_items"), "drive_train"),
        "p_doors": first_integer(F.col("f_doors")),
        "p_seats": first_integer(F.col("f_seats")),
        "p_year": first_year(F.col("f_year")),
        "p_reg_year": first_year(F.col("f_registration_year")),
        "p_listing_id": F.coalesce(
            F.when(F.col("id_rule") == "json", rec["listing_id"]),
            listing_id(F.col("id_rule"), F.col("url"), F.lit(None), F.lit(None)),
            rec["listing_id"],
            F.col("record_key"),
        ),
    })
    listed = F.arrays_zip(equipment.alias("item"), F.col("t_items").alias("key"))
    left = F.filter(listed, lambda e: ~F.exists(F.col("rules_synonym"), lambda r: r["pattern"] == e["key"]))
    pictures = F.array_distinct(F.filter(
        F.coalesce(rec["pictures"], F.array().cast("array<string>")),
        lambda u: u.isNotNull() & ~F.exists(F.col("rules_picture_drop"), lambda r: u.contains(r["pattern"])),
    ))
    shown, old = F.col("p_shown"), F.col("p_old")
    cols = {
        "scraped_from": F.col("source_name"),
        "vehicle_url": F.col("url"),
        "scraped_listing_id": F.col("p_listing_id"),
        "scraped_date": F.col("fetched_at"),
        "make": F.col("t_make"),
        "model": F.col("t_model"),
        "trim": text("trim"),
        "year": F.col("t_year"),
        "registration_year": F.col("p_reg_year"),
        "vin": F.when(F.length(F.col("t_vin")) > 5, F.col("t_vin")),
        "chassis_number": F.lit(None),
        "body_type": _glossary_term("body_type", F.col("t_body")),
        "transmission": F.coalesce(
            _glossary_term("transmission", text("transmission")), _code("transmission", rec["transmission_code"])
        ),
        "drive_train": F.coalesce(text("drive_train"), F.when(F.col("p_4wd"), F.lit("4WD"))),
        "fuel": _glossary_term("fuel", F.col("t_fuel")),
        "steering_position": text("steering_position"),
        "vehicle_specification": F.lit(None),
        "exterior_color": _glossary_term("exterior_color", F.col("t_colour")),
        "interior_color": text("interior_color"),
        "upholstery": F.when(F.col("p_leather"), F.lit("Leather")),
        "doors": F.col("p_doors"),
        "seats": F.col("p_seats"),
        "engine_cylinders": F.col("p_cyl"),
        "engine_displacement_value": F.col("p_disp"),
        "engine_displacement_units": F.col("p_units"),
        "engine_block_type": F.col("p_block"),
        "odometer_value": F.when(F.col("p_odo_value") != 0, F.col("p_odo_value")),
        "odometer_unit": F.when(F.col("t_odometer").isNotNull(), F.col("p_odo_unit")),
        "price_retail": F.coalesce(old, shown),
        "price_wholesale": F.lit(None),
        "promotional_price": F.when(old.isNotNull() & (shown != old), shown),
        "msrp": amount(F.col("f_msrp"), g, d),
        "currency": F.coalesce(F.col("p_marker"), F.col("p_json_currency"), F.col("default_currency")),
        "country": country_of(F.col("f_location")),
        "city": F.coalesce(F.col("p_city"), context_value(F.col("context"), "city")),
        "state_or_province": F.coalesce(F.col("p_state"), _code("state_or_province", rec["region_code"])),
        "country_of_manufacture": F.lit(None),
        "ac_installed": F.when(F.col("p_ac"), 1).otherwise(0),
        "tpms_installed": F.lit(0),
        "is_used": used_flag(F.col("f_condition")),
        "status": F.when(F.coalesce(rec["sold"], F.lit(False)), F.lit("sold")),
        "picture_list": pictures,
        "vehicle_options": F.transform(left, lambda e: e["item"]),
        "vehicle_disclosure": F.when(F.length(F.col("t_desc")) > 5, F.col("t_desc")),
        "dealer_name": trim_ws(rec["dealer_name"]),
        "dealer_id": rec["dealer_id"],
        "inspection_description": rec["inspection_description"],
        "inspection_date": rec["inspection_date"],
        "inspection_value": rec["inspection_value"],
    }

    def failed(field: str, raw: str, value: str) -> Column:
        bad = F.col(raw).isNotNull() & F.col(value).isNull()
        return F.when(bad, F.struct(F.lit(field).alias("field"), F.col(raw).cast("string").alias("raw"), F.lit("unparsed").alias("reason")))

    errors = F.array_compact(F.array(
        failed("year", "f_year", "p_year"),
        failed("registration_year", "f_registration_year", "p_reg_year"),
        failed("doors", "f_doors", "p_doors"),
        failed("seats", "f_seats", "p_seats"),
        failed("odometer", "f_odometer", "p_odo_value"),
        failed("price", "f_price", "p_shown"),
        failed("engine", "f_engine", "p_disp"),
        failed("inspection_value", "rec.inspection_score", "rec.inspection_value"),
    ))
    # 3. typed listing columns
    return df.select(
        "record_key", "capture_id", "request_key", "site",
        *[cols[n].cast(t).alias(n) for n, t in LISTING_COLUMNS], errors.alias("errors"),
    )


def build_listings(
    captures: DataFrame,
    sites: DataFrame,
    label_rules: DataFrame,
    lexicon: DataFrame,
    requests: DataFrame | None = None,
    hooks: Sequence[Callable[[DataFrame], DataFrame]] = (),
    latest_only: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Typed listings of all sites, with an ``errors`` array (see ``rejects_of``).

    ``hooks`` are DataFrame-to-DataFrame steps applied to the typed listings, the
    place for an unusual site's own rule.  ``latest_only`` keeps one row per
    listing key, the newest capture; without it every record read is a row,
    repeated captures included.  ``requests`` supplies the discovering page's city;
    without them, ``with_discovery_city`` can add it later.  ``columns`` names the
    listing columns to return beside the listing key, date and city (all by default);
    Spark then computes no others.
    """
    usable, lexicon = usable_captures(captures), own_tokens(lexicon)
    profile = site_profile(sites, lexicon, KINDS)
    # The kind comes first, so that this branch does not parse JSON result pages to see whether they are usable.
    pages = usable_captures(captures.where(F.col("kind") == "detail"))
    rows = html_rows(pages, sites).unionByName(json_rows(usable, sites))
    pivoted = pivot_records(rows, label_rules, sentinel_rules(sites, lexicon))
    typed = type_listings(pivoted, sites, profile)
    for hook in hooks:
        typed = typed.transform(hook)
    names = [n for n, _ in LISTING_COLUMNS if columns is None or n in (*LISTING_KEY, "scraped_date", "city", *columns)]
    typed = typed.select(*names, "capture_id", "record_key", "request_key", "site", "errors")
    if latest_only:
        order = F.struct("scraped_date", "capture_id", "record_key")
        typed = typed.groupBy(*LISTING_KEY).agg(F.max_by(F.struct(*typed.columns), order).alias("l")).select("l.*")
    if requests is not None:
        typed = with_discovery_city(typed, requests)
    return typed.select(*names, "capture_id", "record_key", "request_key", "site", "errors")


def with_discovery_city(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Give listings without a city that of the index page which led to them."""
    edges = discovery_edges(requests.select("request_key", "parent_key", "discovered_at", "context"))
    city = F.coalesce(F.col("city"), context_value(F.col("edge.context"), "city"))
    return listings.join(edges, "request_key", "left").withColumn("city", city).drop("edge")


def rejects_of(listings: DataFrame) -> DataFrame:
    """Reject rows (record, site, field, raw value, reason) of typed listings."""
    return listings.select("record_key", "site", F.explode("errors").alias("e")).select(
        "record_key", "site", "e.field", "e.raw", "e.reason"
    )


def listing_table(listings: DataFrame) -> DataFrame:
    """The listing columns only."""
    return listings.select(*[n for n, _ in LISTING_COLUMNS])
