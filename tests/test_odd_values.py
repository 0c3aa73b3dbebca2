"""Single odd values leave all others alone. All records are made up for the tests."""

import datetime
import json

from pyspark.sql import functions as F

from motorframe.functions.text import utc_iso
from motorframe.operators import pages, records
from motorframe.plans.listings import build_listings, rejects_of
from tests.tables import LEXICON, frame, rules
from tests.test_pages import captures


def record(number, **more):
    return {"id": number, "title": f"Ford Focus {number}", "price": 5, "attributes": [], **more}


def items(spark, site, found):
    return captures(spark, [(n, site, "detail", f"https://x.example.com/{n}", "application/json", json.dumps({"item": r})) for n, r in found.items()])


def test_a_huge_inspection_score_is_a_reject(spark):
    sites, label_rules, lexicon = rules(spark)
    found = items(spark, "api-cn", {
        1: record(1, inspection={"report": "fine", "date": None, "score": 5_000_000_000}),
        2: record(2, inspection={"report": "good", "date": None, "score": 86.5}),
    })
    scores = {r.capture_id: r.inspection_value for r in records.normalize_inspections(found, sites).collect()}
    assert scores == {1: None, 2: 86}
    listings = build_listings(found, sites, label_rules, lexicon)
    assert {r.scraped_listing_id: r.inspection_value for r in listings.collect()} == {"1": None, "2": 86}
    assert [tuple(r) for r in rejects_of(listings).collect()] == [("1/0", "api-cn", "inspection_value", "5000000000", "unparsed")]


def test_a_price_of_twenty_digits_is_no_price(spark):
    def page(number, price):
        return number, "comma-us", "detail", "https://x.example.com/1", "text/html", f'<i itemprop="price" content="{price}"></i></html>'

    found = captures(spark, [page(1, 10), page(2, 10**19), page(3, 12)]).withColumn("request_key", F.lit("same"))
    changes = pages.listing_price_changes(found).collect()
    assert [(r.from_capture_id, r.to_capture_id, int(r.old_price), int(r.new_price)) for r in changes] == [(1, 3, 10, 12)]


def test_token_rules_without_digits_or_site_change_nothing(spark):
    sites, label_rules, _ = rules(spark)
    odd = [("token", "api-cn", "odometer", "exact", 2, "x", None), ("token", None, "odometer", "exact", 3, "km", "9")]
    lexicon = frame(spark, "lexicon", LEXICON + odd)
    found = items(spark, "api-cn", {1: record(1, mileage="&#xe52a;0 km x"), 2: record(2, mileage="70 km")})
    decoded = {r.capture_id: r.decoded for r in records.substitute_tokens(found, sites, lexicon).collect()}
    assert decoded == {1: "10 km x", 2: "70 km"}
    assert {r.odometer_value for r in build_listings(found, sites, label_rules, lexicon).collect()} == {10, 70}


def test_dates_are_written_in_utc(spark):
    times = [datetime.datetime(2026, 5, 1, 5, 31, 59, 120), datetime.datetime(1969, 12, 31, 23, 0, 0)]
    rows = spark.createDataFrame([(t.replace(tzinfo=datetime.timezone.utc),) for t in times] + [(None,)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [r[0] for r in rows.select(utc_iso(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2026-05-01T05:31:59.000120", "1969-12-31T23:00:00.000000", None]


def test_listings_are_not_shuffled_by_site(spark):
    sites, label_rules, lexicon = rules(spark)
    many = frame(spark, "label_rules", [("dot-rs", n, "exact", f"label {n}", "make") for n in range(9_000)])
    found = captures(spark, [(1, "comma-us", "detail", "https://x.example.com/1", "text/html", "<h1>x</h1></html>")])
    plan = build_listings(found, sites, many, lexicon)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rightHint=(strategy=broadcast)") >= 3
