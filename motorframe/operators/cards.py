"""What result pages say about a listing: its card, and what the card adds to the listing's own page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.functions.rules import bounded_broadcast
from motorframe.functions.text import is_blank, trim_ws
from motorframe.functions.urls import site_root
from motorframe.operators.enrich import split_make_model
from motorframe.operators.html import limit_arrow_batches, parse_pages
from motorframe.operators.normalize import price_amount, with_profile
from motorframe.operators.pages import html_pages, once
from motorframe.operators.payloads import json_price, listing_object, parse_json, script_payload, vget, vtext
from motorframe.operators.provenance import context_value, discovery_edges
from motorframe.operators.records import project_fields, records

#: Where a site's API serves one record of its result pages.
ITEM_PATH = "/api/v2/items/"


def list_result_cards(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Every listing on captured result pages, HTML and JSON, with its own URL, title and price.

    On HTML pages, a card's price belongs to the link in the same card. A card whose link is unusable
    gives no row, and its price goes to no other card. A listing on several pages has a row for each.
    """
    index = html_pages(captures, kinds=("index",), complete=False).select(
        "capture_id", "request_key", "site", F.posexplode("page.links").alias("i", "link")
    )
    html = index.where(F.col("link.url").isNotNull()).select(
        "capture_id", (F.col("i") + 1).alias("pos"), "request_key", "site", "link.url", "link.title", "link.price_text",
        F.lit(None).cast("decimal(18,2)").alias("price"),
    )
    rec = F.col("rec")
    fields = project_fields(rec)
    json = records(captures.where(F.col("kind") == "api"), sites).select(
        "capture_id", (F.col("record_pos") + 1).alias("pos"), "request_key", "site",
        F.concat(site_root(F.col("url")), F.lit(ITEM_PATH), fields["listing_id"]).alias("url"),
        fields["title"].alias("title"), fields["price_text"].alias("price_text"), json_price(rec).alias("price"),
    )
    cards = once(html.unionByName(json), "capture_id", "pos")
    formats = bounded_broadcast(sites.select("site", "group_char", "decimal_char"), sites)
    price = F.coalesce("price", price_amount(F.col("price_text")))
    return cards.join(formats, "site", "left").withColumn("price", price).select(
        "capture_id", "pos", "request_key", "site", "url", "title", "price_text", "price"
    )


def own_values(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Title and price that each detail response itself holds; both are null where its body has none.

    Bodies are parsed where they lie: as HTML or as JSON, by the site's layout. Only the two values
    are shuffled, to drop copies of a capture.
    """
    limit_arrow_batches(captures.sparkSession)
    found = captures.where((F.col("status") == 200) & (F.col("kind") == "detail"))
    found = found.join(bounded_broadcast(sites.select("site", "layout"), sites), "site", "left")
    is_html = F.coalesce(F.col("layout").isin("rows", "lists"), F.lit(False))
    whole = F.col("content_type").contains("html") & F.col("body").contains("</html>")
    is_script = F.coalesce(F.col("layout") == "script", F.lit(False))
    text = F.when(is_script, script_payload(F.col("body"))).otherwise(F.col("body"))
    found = found.withColumn("rec", F.when(~is_html, listing_object(parse_json(text), is_script)))
    rec = F.col("rec")
    read = parse_pages(found.select(
        "capture_id", "request_key", "site", "url", "context",
        vget(rec, "$.title", "string").alias("json_title"), json_price(rec).alias("json_price"),
        vtext(rec, "$.price").alias("price_text"), F.when(is_html & whole, F.col("body")).alias("body"),
    ))
    plain = trim_ws(F.col("page.price_content")).try_cast("decimal(18,2)")
    return once(read.select(
        "capture_id", "request_key", "site", "context", F.coalesce("page.title", "json_title").alias("own_title"),
        F.coalesce(plain, "json_price").alias("own_price"), "price_text",
    ), "capture_id")


def fill_from_index(captures: DataFrame, requests: DataFrame, sites: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Title, make, price and city of each detail response, completed with what its result page showed.

    A value of the page itself always wins, and ``price_source`` says where the price came from. An
    empty or broken body still gives a row.
    """
    joined = own_values(captures, sites).join(discovery_edges(requests), "request_key", "left")

    def shown(name: str) -> Column:
        return F.coalesce(context_value(F.col("context"), name), context_value(F.col("edge.context"), name))

    general = lexicon.where(F.col("site").isNull())
    rows = with_profile(joined, sites, general, ["make"])
    own = F.coalesce("own_price", price_amount(F.col("price_text")))
    rows = rows.withColumns({
        "title": F.when(is_blank(F.col("own_title")), shown("title")).otherwise(F.col("own_title")),
        "own": own, "shown": price_amount(shown("price")), "city": shown("city"),
    })
    source = F.when(F.col("own").isNotNull(), F.lit("page")).when(F.col("shown").isNotNull(), F.lit("index"))
    make = split_make_model(F.col("title"), F.col("rules_make"))["make"]
    return rows.select(
        "capture_id", "title", F.when(F.col("lang") != "zh", make).alias("make"),
        F.coalesce("own", "shown").alias("price"), source.alias("price_source"), "city",
    )
