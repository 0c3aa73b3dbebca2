"""The listings job keeps a listing whose values fail to parse, and reports each lost value."""

from __future__ import annotations

import datetime

from motorframe.plans import listings
from tests.tables import frame, rules

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)

# A made-up listing page with two values that cannot be read as numbers.
PAGE = """<html><body><h1 class="title">Ford Focus</h1><span itemprop="price" content="900">900</span>
<table class="specs"><tr><th>Make</th><td>Ford</td></tr><tr><th>Doors</th><td>many</td></tr>
<tr><th>Year</th><td>unknown</td></tr><tr><th>Seats</th><td>5</td></tr></table></body></html>"""


def test_unparsed_values_become_rejects(spark):
    sites, label_rules, lexicon = rules(spark)
    caps = frame(spark, "captures", [
        (1, "k1", "dot-rs", "RS", "detail", "https://dot.example.com/auto/ford-1", 200, "text/html", PAGE, T0, T0, None),
    ])
    requests = frame(spark, "requests", [])
    typed = listings.build_listings(caps, sites, label_rules, lexicon, requests)
    row = typed.collect()
    assert len(row) == 1 and row[0].make == "Ford" and row[0].doors is None and row[0].seats == 5
    rejects = {(r.field, r.raw, r.reason) for r in listings.rejects_of(typed).collect()}
    assert rejects == {("doors", "many", "unparsed"), ("year", "unknown", "unparsed")}


def test_values_are_read_as_their_own_operators_read_them(spark):
    """Plain decimal prices, coded mileages and Chinese titles; the captures are made up."""
    sites, label_rules, lexicon = rules(spark)
    page = PAGE.replace('content="900"', 'content="900.50"')
    china = '{"item": {"id": 7, "title": "本田XR-V 2017款 1.5L 自动", "price": 1234.5, "mileage": "&#xe4b7;8.33万公里"}}'
    caps = frame(spark, "captures", [
        (1, "k1", "dot-rs", "RS", "detail", "https://dot.example.com/auto/ford-1", 200, "text/html", page, T0, T0, None),
        (2, "k2", "api-cn", "CN", "detail", "https://cn.example.com/7", 200, "application/json", china, T0, T0, None),
    ])
    typed = listings.build_listings(caps, sites, label_rules, lexicon, frame(spark, "requests", []))
    found = {r.capture_id: r for r in typed.collect()}
    assert str(found[1].price_retail) == "900.50"
    honda = found[2]
    assert (honda.make, honda.model, honda.year) == ("本田", "XR-V", 2017)
    assert (honda.odometer_value, honda.odometer_unit, str(honda.price_retail)) == (283_300, "km", "1234.50")
