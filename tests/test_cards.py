"""Result cards and what they add to listings, on made-up pages."""

import datetime
import json
import re
from decimal import Decimal
from html import unescape
from urllib.parse import urljoin

from pyspark.sql import functions as F

from motorframe.operators import cards
from motorframe.plans import jobs
from motorframe.sources.tables import Tables
from tests.tables import frame, rules
from tests.test_pages import T0, captures


def test_cards_of_result_pages(spark):
    page = (
        '<div class="card"><a class="listing-link" href="javascript:x">A</a><span class="card-price">1</span></div>'
        '<div class="card"><a class="listing-link" href="/b">B</a></div>'
        '<div class="card"><a class="listing-link" href="/c">C</a><b class="card-price">1.500,5 &euro;</b></div>'
    )
    results = [{"id": 7, "title": "Seven", "price": 7.5}, {"title": "", "price": "1,000 USD"}]
    rows = [
        (1, "dot-rs", "index", "https://dot.example.com/cars?page=1", "text/html", page),
        (2, "comma-us", "api", "https://comma.example.com/api/v2/search?page=1", "application/json", json.dumps({"results": results})),
    ]
    found = cards.list_result_cards(captures(spark, rows + rows), rules(spark)[0]).collect()
    assert sorted((r.capture_id, r.pos, r.url, r.title, r.price_text, r.price and float(r.price)) for r in found) == [
        (1, 1, "https://dot.example.com/b", "B", None, None),
        (1, 2, "https://dot.example.com/c", "C", "1.500,5 €", 1500.5),
        (2, 1, "https://comma.example.com/api/v2/items/7", "Seven", "7.5", 7.5),
        (2, 2, None, "", "1,000 USD", 1000.0),
    ]


def test_html_cards_match_a_search_in_the_page_text(spark, sf001):
    """Stored cards are flat, so a pattern can cut them out."""
    pages = Tables(spark, sf001).captures.where("kind = 'index' and status = 200").dropDuplicates(["capture_id"]).collect()
    expected = set()
    for page in pages:
        pos = 0
        for card in (page.body or "").split('<div class="card">')[1:]:
            link = re.match(r'<a class="listing-link" href="([^"]*)">(?:([^<]*)</a>)?', card)
            href = unescape(link[1]).strip() if link else ""
            if not href or href.lower().startswith("javascript:"):
                continue
            pos += 1
            price = re.search(r'<span class="card-price">([^<]*)</span>', card)
            expected.add((page.capture_id, pos, urljoin(page.url, href), link[2] and unescape(link[2]), price and unescape(price[1])))
    found = jobs.list_result_cards(spark, sf001).where(~F.col("url").contains("/api/")).collect()
    assert {(r.capture_id, r.pos, r.url, r.title, r.price_text) for r in found} == expected and len(expected) > 100


def test_an_index_value_never_replaces_an_own_one(spark):
    sites, _, lexicon = rules(spark)
    own = '<h1 class="title">Ford Focus</h1><i itemprop="price" content="900"></i></html>'
    url = "https://x.example.com/1"
    found = captures(spark, [
        (1, "dot-rs", "detail", url, "text/html", own),
        (2, "dot-rs", "detail", url, "text/html", ""),
        (3, "dot-rs", "detail", url, "text/html", own[:60]),
        (4, "api-cn", "detail", url, "application/json", json.dumps({"item": {"title": " ", "price": "ask"}})),
    ])
    shown = [{"name": "title", "value": "Land Rover 90"}, {"name": "price", "value": "1.200 EUR"}, {"name": "city", "value": "Nis"}]
    requests = frame(spark, "requests", [(f"rk{n}", None, "x", "XX", "detail", "GET", url, None, False, T0, shown) for n in (1, 2, 4)])
    rows = {r.capture_id: tuple(r)[1:] for r in cards.fill_from_index(found, requests, sites, lexicon).collect()}
    assert rows == {
        1: ("Ford Focus", "Ford", Decimal("900.00"), "page", "Nis"),
        2: ("Land Rover 90", "Land Rover", Decimal("1200.00"), "index", "Nis"),
        3: (None, None, None, None, None),
        4: ("Land Rover 90", None, Decimal("1.20"), "index", "Nis"),
    }
