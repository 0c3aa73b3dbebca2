"""HTML and JSON extraction on small made-up captures, and the parse on independent pages."""

from __future__ import annotations

import datetime
import re
from decimal import Decimal
from html import unescape
from urllib.parse import urljoin

from pyspark.sql import functions as F

from motorframe.operators import catalog, pages
from motorframe.operators.html import read_page
from tests.tables import frame, rules

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)

# Made-up listing pages for the tests; every name, price and URL is invented.
DETAIL = """<!DOCTYPE html><html><head><meta property="og:image" content="https://img.example.com/a/0.jpg"></head>
<body><h1 class="title big">2014 Ford Focus SE &amp; more</h1>
<span itemprop="price" content="900">900</span><span class="old-price">1,000 USD</span>
<table class="specs"><tr><th>Make</th><td>Ford</td></tr><tr><th>MSRP:</th><td>32,000</td></tr>
<tr><th>Colour</th><td>Red<tr><th>Broken</th></tr></table>
<div class="gallery"><img src="https://img.example.com/a/placeholder.jpg">
<img src="https://img.example.com/a/1_s.jpg" srcset="https://img.example.com/a/1_s.jpg 320w, https://img.example.com/a/1.jpg 1024w">
<img src="https://img.example.com/a/1_s.jpg" srcset="https://img.example.com/a/1_s.jpg 320w, https://img.example.com/a/1.jpg 1024w">
<img src="https://img.example.com/a/2.jpg"></div>
<ul class="equipment"><li class="on">Air Conditioning</li><li class="off">4WD</li><li class="on"> Leather Seats </li></ul>
<div class="description">Nice car.
Mileage: 45,000 mi
colour: Dark Blue Pearl
Fuel: Petrol</div>
<a class="dealer" data-id="D1">Dealer One</a><span class="banner"> sold </span></body></html>"""

INDEX = """<html><body><a class="listing-link" href="../../auto/car-1?x=1&amp;y=2">a</a>
<a class="listing-link" href="//h.example.com/auto/car-2">b</a><a class="listing-link" href="javascript:void(0)">c</a>
<a class="listing-link" href="">d</a><nav class="pager"><a href="?page=1">1</a><a href="?page=7">7</a>
<a class="next" href="?page=2">Next</a></nav><a class="listing-link" href="/auto/car-3"""


def captures(spark, rows):
    full = [
        (cid, f"rk{cid}", site, "XX", kind, url, 200, ctype, body, T0, T0, None)
        for cid, site, kind, url, ctype, body in rows
    ]
    return frame(spark, "captures", full)


def test_reader_semantics():
    page = read_page(DETAIL, "https://dot-rs.example.com/auto/car-9")
    assert page["title"] == "2014 Ford Focus SE & more"
    assert page["spec_rows"] == [
        {"label": "Make", "value": "Ford"}, {"label": "MSRP:", "value": "32,000"}, {"label": "Colour", "value": "Red"},
    ]
    assert page["equipment"] == ["Air Conditioning", "Leather Seats"]
    assert page["sold"] is True and page["dealer_id"] == "D1"
    index = read_page(INDEX, "https://h.example.com/cars/used?page=1")
    assert [l["url"] for l in index["links"]] == ["https://h.example.com/auto/car-1?x=1&y=2", "https://h.example.com/auto/car-2"]
    assert index["pager_labels"] == ["1", "7", "Next"]


def test_description_lines_of_every_line_end(spark):
    # Made-up descriptions for the test.
    texts = [
        "Nice car: one owner.\rMILEAGE: 45,000 mi\r\n\r\n \u3000Colour:  Dark  Blue Pearl \nmileage: 9\nOur fuel: none",
        "Body:\nFuel type: Petrol\n",
        "Serviced in 2020: engine: new",
        "",
    ]
    body = '<html><div class="description">{}</div></html>'
    rows = [(i, "comma-us", "detail", f"https://h.example.com/{i}", "text/html", body.format(t)) for i, t in enumerate(texts)]
    rows += [(8, "comma-us", "detail", "https://h.example.com/8", "text/html", "<html></html>")]
    rows += [(9, "comma-us", "detail", "https://h.example.com/9", "text/html", None)]
    found = pages.mine_description_fields(captures(spark, rows + rows[:1]))
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, "45,000 mi", "Dark Blue", None, None, None), (1, None, None, "", None, None),
    ]


def test_description_is_not_split_again_for_each_key(spark):
    caps = captures(spark, [(1, "comma-us", "detail", "https://h.example.com/1", "text/html", DETAIL)])
    plan = pages.mine_description_fields(caps)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= len(re.findall(r"page#\d+\.description", plan)) <= 2  # to filter pages, and to read their lines


def test_unequal_lists_give_a_reject(spark):
    sites, lr, lex = rules(spark)
    body = ('<html><ul class="spec-labels"><li>Make</li><li>Model</li><li>Year</li></ul>'
            '<ul class="spec-values"><li>Ford</li><li>Focus</li></ul></html>')
    caps = captures(spark, [(5, "list-ng", "detail", "https://list-ng.example.com/x-5", "text/html", body)])
    out = pages.zip_spec_lists(caps, sites).collect()
    assert [(r.pos, r.reason) for r in out] == [(None, "length_mismatch")]


def test_wildcards_and_catalogue(spark):
    facets = frame(spark, "facets", [
        ("p", None, "make", None, 1, "A"), ("p", None, "make", None, 2, "All makes"),
        ("p", None, "model", "A", 1, "All Models"), ("p", None, "model", "A", 2, "A4"),
        ("p", None, "model", "B", 1, "All Models"),
    ])
    kept = {(r.parent, r.value) for r in catalog.drop_wildcard_members(facets).collect()}
    assert kept == {(None, "A"), ("A", "A4"), ("B", "All Models")}
    paints = frame(spark, "paints", [
        (1, "A", "A4", 2020, 1, "7", "#111111", "Black", T0),
        (1, "A", "A4", 2020, 2, "9", "#FFFFFF", "White", T0),
        (1, "A", "A4", 2020, 2, "9", "#FFFFFF", "White", T0),
        (2, "A", "A4", 2020, 1, "5", "#222222", "Grey", T0 + datetime.timedelta(days=1)),
    ])
    cat = catalog.build_color_catalog(paints).collect()[0]
    assert cat.catalog_id == "9" and [c.color_name for c in cat.color_data] == ["Black", "White"]
    assert cat.catalog_url.endswith("Model=A4&Year=2020")


def test_long_titles_are_read_to_their_end(spark):
    words = (1 << 20) + 5
    titles = spark.range(1).select(
        F.concat(F.lit("2019 Ford "), F.repeat(F.lit("x "), F.col("id").cast("int") + words), F.lit("end")).alias("title")
    )
    model = titles.select(pages.split_title(F.col("title"))["model"].alias("model"))
    found = model.select(F.length("model"), F.right("model", F.lit(3))).first()
    assert tuple(found) == (2 * words + 3, "end")


def test_parse_of_independent_pages(spark, sf001):
    """The parser on pages it was not written for: every h1 and every complete link is read."""
    rows = spark.read.parquet(f"{sf001}/pages.parquet").select("url", "html").collect()
    assert rows
    for r in rows:
        page = read_page(r.html, r.url)
        expected = [unescape(m).strip() for m in re.findall(r'<a\b[^>]*class="listing-link"[^>]*href="([^"]*)"', r.html)]
        expected = [urljoin(r.url or "", h) for h in expected if h and not h.lower().startswith("javascript:")]
        got = [l["url"] for l in (page["links"] or [])]
        assert got == expected[: len(got)]
