"""Jobs over JSON listing records (API pages, JSON details and script payloads)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.functions.rules import bounded_broadcast
from motorframe.functions.text import trim_ws
from motorframe.operators.enrich import split_make_model
from motorframe.operators.normalize import with_profile
from motorframe.operators.payloads import (
    array_size, is_object, json_records, parse_json, script_payload, vget, vtext, with_layout,
)
from motorframe.operators.pages import once



def records(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """JSON records of status-200 captures.

    Repeated captures are not removed here, so bodies are never shuffled; each
    job drops repeats from its own small output rows with ``once``.
    """
    return json_records(captures.where(F.col("status") == 200), sites)


def explode_api_records(captures: DataFrame, sites: DataFrame) -> DataFrame:
    recs = records(captures.where(F.col("kind") == "api"), sites)
    result = recs.select(
        "capture_id", "site", "market", "record_pos", "page",
        vtext(F.col("rec"), "$.id").alias("record_id"), vget(F.col("rec"), "$.title", "string").alias("title"),
    )
    return once(result, "capture_id", "record_pos")


def extract_embedded_json(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Listing id, title and attribute count of the JSON document embedded in script-layout pages."""
    caps = with_layout(captures.where(F.col("status") == 200), sites).where(
        F.col("layout") == "script"
    )
    doc = parse_json(script_payload(F.col("body")))
    parsed = caps.select("capture_id", "site", doc.alias("doc")).where(F.col("doc").isNotNull())
    result = parsed.select(
        "capture_id", "site",
        vtext(F.col("doc"), "$.listing.id").alias("listing_id"),
        vget(F.col("doc"), "$.listing.title", "string").alias("title"),
        array_size(F.col("doc"), "$.listing.attributes").alias("n_attributes"),
    )
    return once(result, "capture_id")


def extract_page_payloads(captures: DataFrame) -> DataFrame:
    """Listing documents in script variables, element attributes, or as text inside another document.

    ``form`` is 'variable', 'attribute', 'nested', or 'script' for a document that stands by itself.
    Documents without a listing are left out.
    """
    from motorframe.operators.pages import html_pages

    found = html_pages(captures, complete=False).select("capture_id", F.explode("page.payloads").alias("payload"))
    found = found.select("capture_id", "payload.form", parse_json(F.col("payload.text")).alias("outer"))
    found = found.withColumn("inner", F.when(F.col("form") == "script", vget(F.col("outer"), "$.data", "string")))
    is_nested, doc = F.col("inner").isNotNull(), F.col("doc")
    docs = found.withColumn("doc", F.when(is_nested, parse_json(F.col("inner"))).otherwise(F.col("outer")))
    result = docs.where(is_object(vget(doc, "$.listing"))).select(
        "capture_id", F.when(is_nested, F.lit("nested")).otherwise(F.col("form")).alias("form"),
        vtext(doc, "$.listing.id").alias("listing_id"), vget(doc, "$.listing.title", "string").alias("title"),
        array_size(doc, "$.listing.attributes").alias("n_attributes"),
    )
    return once(result, "capture_id", "form")


def project_fields(rec: Column) -> dict[str, Column]:
    return {
        "listing_id": vtext(rec, "$.id"),
        "title": vget(rec, "$.title", "string"),
        "price_text": vtext(rec, "$.price"),
        "currency": vget(rec, "$.currency", "string"),
        "dealer_id": vtext(rec, "$.dealer.id"),
        "dealer_name": vtext(rec, "$.dealer.name"),
        "main_picture": vget(rec, "$.media.main", "string"),
        "n_photos": array_size(rec, "$.media.photos"),
        "inspection_score": vget(rec, "$.inspection.score", "double"),
    }


def project_json_fields(captures: DataFrame, sites: DataFrame) -> DataFrame:
    recs = records(captures, sites)
    result = recs.select("capture_id", "record_pos", "site", *[c.alias(k) for k, c in project_fields(F.col("rec")).items()])
    return once(result, "capture_id", "record_pos")


def explode_json_attributes(captures: DataFrame, sites: DataFrame) -> DataFrame:
    recs = records(captures, sites)
    attrs = recs.select(
        "capture_id", "record_pos", F.posexplode(vget(F.col("rec"), "$.attributes", "array<variant>")).alias("i", "a")
    )
    a = F.col("a")
    result = attrs.select(
        "capture_id", "record_pos", (F.col("i") + 1).alias("pos"),
        vtext(a, "$.name").alias("label"), vtext(a, "$.value").alias("value"), vtext(a, "$.unit").alias("unit"),
    )
    return once(result, "capture_id", "record_pos", "pos")


def flatten_feature_tree(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Group / category / item trees as path-labelled rows, numbered over the record."""
    recs = records(captures, sites)
    groups = F.coalesce(vget(F.col("rec"), "$.features.groups", "array<variant>"), F.array())
    items = F.flatten(
        F.transform(
            groups,
            lambda g: F.flatten(
                F.transform(
                    F.coalesce(vget(g, "$.categories", "array<variant>"), F.array()),
                    lambda c: F.transform(
                        F.coalesce(vget(c, "$.items", "array<variant>"), F.array()),
                        lambda it, i: F.struct(
                            F.concat_ws(" / ", vtext(g, "$.name"), vtext(c, "$.name")).alias("path"),
                            vtext(it, "$.code").alias("code"),
                            vtext(it, "$.name").alias("name"),
                            (i == 0).alias("first_in_category"),
                        ),
                    ),
                )
            ),
        )
    )
    out = recs.select("capture_id", "record_pos", F.posexplode(items).alias("i", "it"))
    result = out.select(
        "capture_id", "record_pos", (F.col("i") + 1).alias("pos"), "it.path", "it.code", "it.name", "it.first_in_category"
    )
    return once(result, "capture_id", "record_pos", "pos")


def gallery_of(rec: Column) -> Column:
    """media.photos then media.thumbs (nulls removed), else [media.main], else []."""
    photos = F.coalesce(vget(rec, "$.media.photos", "array<string>"), F.array())
    thumbs = F.coalesce(vget(rec, "$.media.thumbs", "array<string>"), F.array())
    both = F.array_compact(F.concat(photos, thumbs))
    main = vget(rec, "$.media.main", "string")
    fallback = F.when(main.isNotNull(), F.array(main)).otherwise(F.array().cast("array<string>"))
    return F.when(F.size(both) > 0, both).otherwise(fallback)


def merge_galleries(captures: DataFrame, sites: DataFrame) -> DataFrame:
    recs = records(captures, sites)
    result = recs.select("capture_id", "record_pos", gallery_of(F.col("rec")).alias("pictures"))
    return once(result, "capture_id", "record_pos")


def utc_timestamp(text: Column) -> Column:
    """ISO date-time or date text as a UTC instant; text without a zone is read as UTC."""
    t = trim_ws(text)
    as_date = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    zoned = t.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    iso = F.when(as_date, F.concat(t, F.lit("T00:00:00Z"))).when(zoned, t).otherwise(F.concat(t, F.lit("Z")))
    return iso.try_cast("timestamp")


def normalize_inspections(captures: DataFrame, sites: DataFrame) -> DataFrame:
    recs = records(captures, sites)
    insp = vget(F.col("rec"), "$.inspection")
    with_insp = recs.where(insp.isNotNull() & is_object(insp))
    report = vtext(F.col("rec"), "$.inspection.report")
    has = report.isNotNull() & (report != "")
    score = vget(F.col("rec"), "$.inspection.score", "decimal(38,10)")
    result = with_insp.select(
        "capture_id", "record_pos",
        F.when(has, report).alias("inspection_description"),
        F.when(has, utc_timestamp(vtext(F.col("rec"), "$.inspection.date"))).alias("inspection_date"),
        F.when(has, F.bround(score, 0).try_cast("int")).alias("inspection_value"),
    )
    return once(result, "capture_id", "record_pos")


# JSON keys holding a site's category codes, by the listing field they decode to.
CODE_KEYS = {"transmission": "transmissionCode", "state_or_province": "regionCode"}


def decode_categories(captures: DataFrame, sites: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Codes to labels through the site's 'code' lexicon rows; unknown codes give null.

    Only sites that have code rows are considered.
    """
    coded = lexicon.where((F.col("kind") == "code") & F.col("site").isNotNull()).select("site").distinct()
    recs = records(captures, sites).join(bounded_broadcast(coded, lexicon), "site", "left_semi")
    prof = with_profile(recs, sites, lexicon, ["code"])

    def decode(field: str) -> Column:
        code = vtext(F.col("rec"), f"$.{CODE_KEYS[field]}")
        hit = F.try_element_at(
            F.filter(F.col("rules_code"), lambda r: (r["field"] == field) & (r["pattern"] == code)), F.lit(1)
        )
        return hit["value"]

    result = prof.select("capture_id", "record_pos", *[decode(f).alias(f) for f in CODE_KEYS])
    return once(result, "capture_id", "record_pos")


def match_make_dictionary(captures: DataFrame, sites: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Make and model of non-CJK record titles with the global make dictionary."""
    recs = records(captures, sites)
    langs = bounded_broadcast(sites.select("site", "lang"), sites)
    recs = recs.join(langs, "site", "left").where(F.col("lang") != "zh")
    titled = recs.select("capture_id", "record_pos", "site", vget(F.col("rec"), "$.title", "string").alias("title")).where(
        F.col("title").isNotNull()
    )
    global_makes = lexicon.where(F.col("site").isNull())
    joined = with_profile(titled, sites, global_makes, ["make"])
    parts = split_make_model(F.col("title"), F.col("rules_make"))
    result = joined.select("capture_id", "record_pos", "title", parts["make"].alias("make"), parts["model"].alias("model"))
    return once(result, "capture_id", "record_pos")


def split_cjk_title(title: Column) -> dict[str, Column]:
    """Make, model, year, engine and gearbox of a Chinese listing title."""
    year = F.regexp_extract(title, "([0-9]{4})款", 1)
    prefix = trim_ws(F.regexp_extract(title, "^(.*?)[0-9]{4}款", 1))
    spaced = prefix.rlike(r"(?U)\s")
    make = F.when(spaced, F.regexp_extract(prefix, r"(?U)^(\S*)\s", 1)).otherwise(
        F.regexp_extract(prefix, "^([^A-Za-z0-9]*)", 1)
    )
    model = F.when(spaced, trim_ws(F.regexp_extract(prefix, r"(?U)^\S*\s(.*)$", 1))).otherwise(
        F.regexp_extract(prefix, "^[^A-Za-z0-9]*(.*)$", 1)
    )
    nums = F.regexp_extract_all(title, F.lit(r"([0-9]+(?:\.[0-9]+)?)\s*(?:cc|L|T)"), 1)
    units = F.regexp_extract_all(title, F.lit(r"[0-9]+(?:\.[0-9]+)?\s*(cc|L|T)"), 1)
    unit = F.try_element_at(units, F.lit(-1))
    return {
        "make": make,
        "model": model,
        "year": F.nullif(year, F.lit("")).cast("int"),
        "displacement": F.try_element_at(nums, F.lit(-1)).try_cast("decimal(10,3)"),
        "unit": F.when(unit == "cc", F.lit("cc")).when(unit.isin("L", "T"), F.lit("L")),
        "gearbox": F.when(title.contains("手动"), F.lit("手动")).when(title.contains("自动"), F.lit("自动")),
    }


def cjk_records(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """JSON records of sites whose language is Chinese."""
    zh = bounded_broadcast(sites.where(F.col("lang") == "zh").select("site"), sites)
    return records(captures, sites).join(zh, "site", "left_semi")


def split_cjk_titles(captures: DataFrame, sites: DataFrame) -> DataFrame:
    recs = cjk_records(captures, sites).select("capture_id", "record_pos", vget(F.col("rec"), "$.title", "string").alias("title"))
    parts = split_cjk_title(F.col("title"))
    out = recs.select("capture_id", "record_pos", *[c.alias(k) for k, c in parts.items()])
    result = out.where(F.col("year").isNotNull() & F.col("make").isNotNull() & (F.col("make") != ""))
    return once(result, "capture_id", "record_pos")


def own_tokens(lexicon: DataFrame) -> DataFrame:
    """The lexicon without token rules that name no site or no digits: codes are a site's own."""
    return lexicon.where((F.col("kind") != "token") | F.col("site").isNotNull() & F.col("value").isNotNull())


def substitute_tokens(captures: DataFrame, sites: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Obfuscation codes in mileage texts replaced by their digits (the site's 'token' rows)."""
    tokens = own_tokens(lexicon).where(F.col("kind") == "token")
    recs = records(captures, sites).join(bounded_broadcast(tokens.select("site").distinct(), lexicon), "site", "left_semi")
    mileage = vget(F.col("rec"), "$.mileage")
    is_text = F.schema_of_variant(mileage) == "STRING"
    texts = recs.where(mileage.isNotNull() & is_text).withColumn("raw", vget(F.col("rec"), "$.mileage", "string"))
    prof = with_profile(texts, sites, tokens, ["token"])
    decoded = F.aggregate(
        F.col("rules_token"), F.col("raw"), lambda acc, r: F.replace(acc, r["pattern"], r["value"])
    )
    result = prof.select("capture_id", "record_pos", "raw", decoded.alias("decoded"))
    return once(result, "capture_id", "record_pos")


def union_sources(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Listing basics from HTML pages and JSON records in one table; missing fields are null."""
    from motorframe.operators.pages import html_pages

    html = html_pages(captures, sites=sites, layouts=("rows", "lists")).select(
        "capture_id", F.lit(0).alias("record_pos"), F.lit("html").alias("source"),
        F.col("page.title").alias("title"), trim_ws(F.col("page.price_content")).alias("price_text"),
        trim_ws(F.col("page.dealer_id")).alias("dealer_id"),
    )
    fields = project_fields(F.col("rec"))
    js = records(captures, sites).select(
        "capture_id", "record_pos", F.lit("json").alias("source"),
        fields["title"].alias("title"), fields["price_text"].alias("price_text"),
        fields["dealer_id"].alias("dealer_id"), fields["n_photos"].alias("n_photos"),
    )
    result = html.unionByName(js, allowMissingColumns=True).select(
        "capture_id", "record_pos", "source", "title", "price_text", "dealer_id", F.col("n_photos").cast("int")
    )
    return once(result, "capture_id", "record_pos")
