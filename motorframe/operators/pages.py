"""Jobs over parsed HTML pages: fields, spec rows, links, equipment, galleries, prices.

Every job filters and projects the captures first (Catalyst cannot push filters
through the Python pass), then runs the shared parse, then does its own work
with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorframe.functions.numbers import amount
from motorframe.functions.rules import bounded_broadcast
from motorframe.functions.text import norm_label, trim_ws
from motorframe.operators.html import limit_arrow_batches, parse_pages
from motorframe.operators.normalize import with_profile

META = ["capture_id", "request_key", "site", "market", "kind", "url", "fetched_at"]


def html_pages(
    captures: DataFrame,
    kinds: tuple[str, ...] = ("detail",),
    complete: bool = True,
    html_type: bool = False,
    sites: DataFrame | None = None,
    layouts: tuple[str, ...] | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Parsed status-200 pages of the given kinds.

    ``complete`` keeps bodies holding '</html>'; ``html_type`` requires an HTML
    content type; ``layouts`` keeps sites of those layouts (needs ``sites``).
    Repeated captures are not removed here: bodies are never shuffled.  Each job
    drops repeats from its own small output rows with ``once``.
    """
    limit_arrow_batches(captures.sparkSession)
    # a missing body parses to a null page, which a job may still report (a page count of 1)
    cond = (F.col("status") == 200) & F.col("kind").isin(list(kinds))
    if complete:
        cond = cond & F.col("body").contains("</html>")
    if html_type:
        cond = cond & F.coalesce(F.col("content_type").contains("html"), F.lit(False))
    caps = captures.where(cond)
    if layouts is not None:
        lay = bounded_broadcast(sites.where(F.col("layout").isin(list(layouts))).select("site"))
        caps = caps.join(lay, "site", "left_semi")
    return parse_pages(caps.select(*META, *extra, "body"))


def once(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of repeated captures once: the loader's copies are exact, so any row per key is right."""
    return df.dropDuplicates(list(keys))


# -- single values -------------------------------------------------------------------------

def _attr(c: Column) -> Column:
    return trim_ws(c)


def extract_page_fields(captures: DataFrame) -> DataFrame:
    pages = html_pages(captures, html_type=True)
    p = F.col("page")
    result = pages.select(
        "capture_id", "site", p["title"].alias("title"), _attr(p["price_content"]).alias("price_content"),
        _attr(p["og_image"]).alias("og_image"), _attr(p["dealer_id"]).alias("dealer_id"), p["sold"].alias("sold"),
    )
    return once(result, "capture_id")


# -- spec rows and lists ---------------------------------------------------------------------

def extract_spec_pairs(captures: DataFrame, sites: DataFrame) -> DataFrame:
    pages = html_pages(captures, sites=sites, layouts=("rows",))
    rows = pages.select("capture_id", "site", F.posexplode(F.col("page.spec_rows")).alias("i", "row"))
    result = rows.select(
        "capture_id", "site", (F.col("i") + 1).alias("pos"), F.col("row.label").alias("label"),
        F.col("row.value").alias("value"),
    )
    return once(result, "capture_id", "pos")


def zip_spec_lists(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Labels and values paired by position; unequal lists give one 'length_mismatch' reject."""
    pages = html_pages(captures, sites=sites, layouts=("lists",))
    labels = F.coalesce(F.col("page.spec_labels"), F.array())
    values = F.coalesce(F.col("page.spec_values"), F.array())
    some = F.col("page.spec_labels").isNotNull() | F.col("page.spec_values").isNotNull()
    n_l, n_v = F.size(labels), F.size(values)
    pairs = F.when(
        (n_l == n_v) & (n_l > 0),
        F.transform(
            F.arrays_zip(labels.alias("label"), values.alias("value")),
            lambda z, i: F.struct(
                (i + 1).alias("pos"), z["label"].alias("label"), z["value"].alias("value"),
                F.lit(None).cast("string").alias("reason"),
            ),
        ),
    ).when(
        n_l != n_v,
        F.array(
            F.struct(
                F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("label"),
                F.lit(None).cast("string").alias("value"), F.lit("length_mismatch").alias("reason"),
            )
        ),
    )
    out = pages.where(some).select("capture_id", "site", F.explode(pairs).alias("p"))
    result = out.select("capture_id", "site", "p.pos", "p.label", "p.value", "p.reason")
    return once(result, "capture_id", "pos")


def page_spec_pairs(page: Column) -> Column:
    """A page's label/value pairs from its spec table or its two aligned lists."""
    labels, values = page["spec_labels"], page["spec_values"]
    zipped = F.when(
        F.size(labels) == F.size(values),
        F.transform(F.arrays_zip(labels.alias("label"), values.alias("value")), lambda z: F.struct(
            z["label"].alias("label"), z["value"].alias("value"))),
    )
    return F.coalesce(page["spec_rows"], zipped, F.array())


def extract_marked_fields(captures: DataFrame) -> DataFrame:
    """Specifications held in title attributes, and equipment marked by ticked boxes, in page order.

    Specifications have ``part`` 'spec' with label and value, equipment has 'equipment' and a label only.
    """
    def part(name: str, items: Column, label, value) -> Column:
        return F.transform(F.coalesce(items, F.array()), lambda item, i: F.struct(
            F.lit(name).alias("part"), (i + 1).alias("pos"), label(item).alias("label"), value(item).alias("value")
        ))

    page = html_pages(captures, html_type=True).select("capture_id", "page")
    specs = part("spec", F.col("page.marked_rows"), lambda row: row["label"], lambda row: row["value"])
    boxes = part("equipment", F.col("page.ticked"), lambda text: text, lambda text: F.lit(None).cast("string"))
    rows = page.select("capture_id", F.explode(F.concat(specs, boxes)).alias("row")).select("capture_id", "row.*")
    return once(rows, "capture_id", "part", "pos")


# -- links -------------------------------------------------------------------------------------

def _links(captures: DataFrame) -> DataFrame:
    pages = html_pages(captures, kinds=("index",), complete=False)
    return pages.select(
        "capture_id", "request_key", "site", "url",
        F.posexplode(F.col("page.links")).alias("i", "link"),
    ).where(F.col("link.url").isNotNull())  # links that are no URL keep their place in the numbering


def extract_detail_links(captures: DataFrame) -> DataFrame:
    links = _links(captures)
    result = links.select(
        "capture_id", "request_key", "site", (F.col("i") + 1).alias("pos"), F.col("link.url").alias("url")
    )
    return once(result, "capture_id", "pos")


def resolve_urls(captures: DataFrame) -> DataFrame:
    links = _links(captures)
    result = links.select(
        "capture_id", (F.col("i") + 1).alias("pos"), F.col("link.href").alias("href"),
        F.col("link.url").alias("url"), F.substring_index(F.col("link.url"), "&", 1).alias("url_cut"),
    )
    return once(result, "capture_id", "pos")


# -- equipment ---------------------------------------------------------------------------------

def _equipment(captures: DataFrame) -> DataFrame:
    pages = html_pages(captures, html_type=True)
    return pages.where(F.col("page.equipment").isNotNull()).select(
        "capture_id", "site", F.col("page.equipment").alias("items")
    )


def extract_features(captures: DataFrame) -> DataFrame:
    eq = _equipment(captures)
    result = eq.select("capture_id", F.posexplode("items").alias("i", "feature")).select(
        "capture_id", (F.col("i") + 1).alias("pos"), "feature"
    )
    return once(result, "capture_id", "pos")


def _synonym_hit(items: Column, field: str) -> Column:
    return F.exists(
        items,
        lambda e: F.exists(
            F.col("rules_synonym"), lambda r: (r["field"] == field) & (r["pattern"] == F.lower(trim_ws(e)))
        ),
    )


def flag_features(captures: DataFrame, lexicon: DataFrame, sites: DataFrame) -> DataFrame:
    """Air conditioning, leather upholstery and 4WD from present equipment and synonyms."""
    eq = with_profile(_equipment(captures), sites, lexicon, ["synonym"])
    result = eq.select(
        "capture_id",
        F.when(_synonym_hit(F.col("items"), "ac_installed"), 1).otherwise(0).alias("ac_installed"),
        F.when(_synonym_hit(F.col("items"), "upholstery"), F.lit("Leather")).alias("upholstery"),
        F.when(_synonym_hit(F.col("items"), "drive_train"), F.lit("4WD")).alias("drive_train"),
    )
    return once(result, "capture_id")


def collect_options(captures: DataFrame, lexicon: DataFrame, sites: DataFrame) -> DataFrame:
    """Equipment in page order, and the same without items a synonym consumes."""
    eq = with_profile(_equipment(captures), sites, lexicon, ["synonym"])
    consumed = lambda e: F.exists(F.col("rules_synonym"), lambda r: r["pattern"] == F.lower(e))
    result = eq.select(
        "capture_id", F.col("items").alias("options_all"),
        F.filter("items", lambda e: ~consumed(e)).alias("options"),
    )
    return once(result, "capture_id")


# -- galleries -----------------------------------------------------------------------------------

def full_size(img: Column) -> Column:
    """URL of the last srcset entry (text before its width descriptor), else src."""
    entries = F.filter(F.transform(F.split(img["srcset"], ","), lambda e: trim_ws(e)), lambda e: e != "")
    last = F.try_element_at(entries, F.lit(-1))
    url = F.try_element_at(F.split(last, r"(?U)\s+"), F.lit(1))
    return F.coalesce(url, img["src"])


def rewrite_image_urls(captures: DataFrame) -> DataFrame:
    pages = html_pages(captures)
    imgs = pages.select("capture_id", F.posexplode(F.col("page.gallery")).alias("i", "img"))
    result = imgs.select(
        "capture_id", (F.col("i") + 1).alias("pos"), F.col("img.src").alias("src"), full_size(F.col("img")).alias("full")
    )
    return once(result, "capture_id", "pos")


def filter_galleries(captures: DataFrame, lexicon: DataFrame, sites: DataFrame) -> DataFrame:
    """Full-size pictures without placeholders or non-photos, repeats removed, order kept."""
    pages = html_pages(captures).where(F.col("page.gallery").isNotNull())
    prof = with_profile(pages.select("capture_id", "site", "page"), sites, lexicon, ["picture_drop"])
    urls = F.transform(F.col("page.gallery"), full_size)
    dropped = lambda u: F.exists(F.col("rules_picture_drop"), lambda r: u.contains(r["pattern"]))
    kept = F.filter(urls, lambda u: u.isNotNull() & ~dropped(u))
    result = prof.select("capture_id", F.array_distinct(kept).alias("pictures"))
    return once(result, "capture_id")


# -- description lines ------------------------------------------------------------------------------

def labelled_lines(description: Column) -> Column:
    """The lines of a description that hold a colon, as every 'Key: value' line does.

    Splitting at one plain character needs no regular expression over the prose. The empty
    line that this makes of a ``\\r\\n`` holds no colon.
    """
    return F.filter(F.split(F.replace(description, F.lit("\r"), F.lit("\n")), "\n"), lambda l: l.contains(":"))


def description_line_value(description: Column, key: str) -> Column:
    """Text after the first ':' of the first line that, trimmed, starts with ``key:`` (any case)."""
    return line_value(labelled_lines(description), key)


def line_value(lines: Column, key: str) -> Column:
    """``description_line_value`` for lines that are split already.

    The anchored pattern fails at a line's first characters, so long prose lines
    cost little.
    """
    starts = rf"(?iU)^\s*{key}:"
    hit = F.try_element_at(F.filter(lines, lambda l: l.rlike(starts)), F.lit(1))
    return trim_ws(F.regexp_extract(hit, rf"(?isU)^\s*{key}:(.*)$", 1))


DESCRIPTION_KEYS = {"mileage_text": "mileage", "colour": "colour", "body": "body", "fuel": "fuel", "engine": "engine"}


def mine_description_fields(captures: DataFrame) -> DataFrame:
    """First 'Key: value' line per key of a page's description text.

    A description is mostly prose, so its few lines that start with a key are picked first,
    and only these are searched for each key.
    """
    pages = html_pages(captures, complete=False)
    starts = rf"(?iU)^\s*(?:{'|'.join(DESCRIPTION_KEYS.values())}):"
    named = F.filter(labelled_lines(F.col("page.description")), lambda l: l.rlike(starts))
    found = pages.select("capture_id", F.array_join(named, "\n").alias("named_lines")).where(F.col("named_lines") != "")
    cols = {name: description_line_value(F.col("named_lines"), key) for name, key in DESCRIPTION_KEYS.items()}
    colour_words = F.split(cols["colour"], r"(?U)\s+")
    cols["colour"] = F.when(cols["colour"].isNotNull(), F.array_join(F.slice(colour_words, 1, 2), " "))
    return once(found.select("capture_id", *[c.alias(n) for n, c in cols.items()]), "capture_id")


# -- titles and prices ---------------------------------------------------------------------------------

def split_title(title: Column) -> dict[str, Column]:
    tokens = F.filter(F.split(trim_ws(title), r"(?U)\s+"), lambda t: t != "")
    first = F.try_element_at(tokens, F.lit(1))
    has_year = F.coalesce(first.rlike("^[0-9]{4}$"), F.lit(False))
    rest = F.when(has_year, F.slice(tokens, F.lit(2), F.size(tokens))).otherwise(tokens)
    return {
        "year": F.when(has_year, first.cast("int")),
        "make": F.try_element_at(rest, F.lit(1)),
        "model": F.when(F.size(rest) > 1, F.array_join(F.slice(rest, F.lit(2), F.size(rest)), " ")),
    }


def split_titles(captures: DataFrame, sites: DataFrame) -> DataFrame:
    pages = html_pages(captures, sites=sites, layouts=("rows", "lists")).where(F.col("page.title").isNotNull())
    parts = split_title(F.col("page.title"))
    result = pages.select("capture_id", F.col("page.title").alias("title"), *[c.alias(k) for k, c in parts.items()])
    return once(result, "capture_id")


def assign_price_roles(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Retail, promotional and MSRP prices of HTML detail pages."""
    pages = html_pages(captures, sites=sites, layouts=("rows", "lists"))
    fmt = pages.join(bounded_broadcast(sites.select("site", "group_char", "decimal_char")), "site", "left")
    g, d = F.col("group_char"), F.col("decimal_char")
    shown = trim_ws(F.col("page.price_content")).try_cast("decimal(18,2)")
    old = amount(F.col("page.old_price"), g, d)
    msrp_text = F.try_element_at(
        F.filter(page_spec_pairs(F.col("page")), lambda p: norm_label(p["label"]) == "msrp"), F.lit(1)
    )["value"]
    retail = F.when(old.isNotNull(), old).otherwise(shown)
    promo = F.when(old.isNotNull() & (shown != old), shown)
    result = fmt.select(
        "capture_id", retail.alias("retail"), promo.alias("promotional"), amount(msrp_text, g, d).alias("msrp")
    )
    return once(result, "capture_id")


def listing_price_changes(captures: DataFrame) -> DataFrame:
    """Consecutive captures of one request whose shown prices differ.

    A window over ``request_key`` ordered by (fetched_at, capture_id) pairs each
    capture with its predecessor; frames are offset frames, so a task streams
    through a request's captures without holding them.
    """
    pages = html_pages(captures)
    priced = pages.select(
        "capture_id", "request_key", "fetched_at", trim_ws(F.col("page.price_content")).alias("pc")
    ).where(F.col("pc").rlike("^[0-9]+$"))
    priced = priced.withColumn("price", F.col("pc").try_cast("decimal(18,2)")).where(F.col("price").isNotNull())
    # copies of a capture share its request, so one shuffle serves the copies and the window
    priced = priced.repartition("request_key").dropDuplicates(["request_key", "capture_id"])
    w = Window.partitionBy("request_key").orderBy("fetched_at", "capture_id")
    pairs = priced.select(
        "request_key",
        F.lag("capture_id").over(w).alias("from_capture_id"),
        F.col("capture_id").alias("to_capture_id"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
        F.col("fetched_at").alias("changed_at"),
    )
    return pairs.where(F.col("from_capture_id").isNotNull() & (F.col("old_price") != F.col("new_price")))


# -- pagers ------------------------------------------------------------------------------------------

def pager_last_page(page: Column) -> Column:
    numbers = F.filter(
        F.transform(page["pager_labels"], lambda t: trim_ws(t)), lambda t: t.rlike("^[0-9]+$")
    )
    biggest = F.array_max(F.transform(numbers, lambda t: t.try_cast("int")))
    pages_last = F.regexp_extract(page["pages_text"], r"^\s*[0-9]+\s*/\s*([0-9]+)\s*$", 1)
    return F.coalesce(biggest, F.nullif(pages_last, F.lit("")).try_cast("int"), F.lit(1))


def last_page_per_search(captures: DataFrame) -> DataFrame:
    pages = html_pages(captures, kinds=("index",), complete=False)
    result = pages.select("capture_id", "site", "url", pager_last_page(F.col("page")).alias("last_page"))
    return once(result, "capture_id")
