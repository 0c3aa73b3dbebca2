"""Listing tables that are written again: reruns, moved listings and merges in any order."""

from __future__ import annotations

import datetime
import json
import tempfile

from motorframe.plans import listings, sinks
from tests.helpers import rows_of
from tests.tables import frame, rules

DAY = datetime.timedelta(days=1)
T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)
VERSIONS = (
    "scraped_from string, country string, scraped_listing_id string, capture_id long, vehicle_url string, "
    "scraped_date timestamp"
)


def test_a_rerun_replaces_the_whole_batch(spark):
    path = tempfile.mkdtemp(prefix="listings-")
    for country in ("RS", "DO"):
        found = spark.createDataFrame([("a", country)], "scraped_listing_id string, country string")
        sinks.write_listings(found, path, batch_id="monday")
    sinks.write_listings(found, path, batch_id="tuesday")
    assert rows_of(spark.read.parquet(path)) == [("a", "DO", "monday"), ("a", "DO", "tuesday")]


def test_merges_in_any_order_give_the_newest_capture(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    days = [
        [("s", "RS", "1", 1, "u1", T0), ("s", None, "1", 2, "u2", T0), ("s", "DO", "9", 3, "u3", T0)],
        [("s", "RS", "1", 4, "u4", T0 + DAY), ("s", "RS", "2", 5, "u5", T0 + DAY), ("s", None, "3", 6, "u6", T0 + DAY)],
        [("s", "RS", "1", 7, "u7", T0 + DAY), ("s", "DO", "9", 8, "u8", None)],
    ]
    want = [("s", "DO", "9", 3), ("s", "RS", "1", 7), ("s", "RS", "2", 5), ("s", None, "1", 2), ("s", None, "3", 6)]
    for name, order in {"forward": (0, 1, 2), "backward": (2, 1, 0), "repeated": (1, 0, 2, 1)}.items():
        for day in order:
            sinks.merge_listings(f"{folder}/{name}", spark.createDataFrame(days[day], VERSIONS))
        table = spark.read.parquet(f"{folder}/{name}")
        assert rows_of(table.select("scraped_from", "country", "scraped_listing_id", "capture_id")) == sorted(want, key=repr)
    every = spark.createDataFrame(sum(days, []), VERSIONS)
    by_day = sinks.merge_by_day(f"{folder}/days", every, days=1)
    assert rows_of(by_day.select("scraped_from", "country", "scraped_listing_id", "capture_id")) == sorted(want, key=repr)
    assert sinks.merge_by_day(f"{folder}/none", every.limit(0)).count() == 0


def test_listings_take_what_the_result_page_knew(spark):
    """Made-up captures: an API record gets its own URL, a page without title and price those of its index page."""
    sites, label_rules, lexicon = rules(spark)
    results = json.dumps({"page": 1, "results": [{"id": 7, "title": "Ford Focus", "price": 900}]})
    context = [("city", "Belgrade"), ("price", "1.900"), ("title", "2015 Ford Fiesta")]
    captures = frame(spark, "captures", [
        (1, "k1", "api-cn", "CN", "api", "https://cn.example.com/v2/search?page=1", 200, "application/json", results, T0, T0, None),
        (2, "k2", "dot-rs", "RS", "detail", "https://dot.example.com/auto/1", 200, "text/html", "<html><p>x</p></html>", T0, T0, context),
    ])
    found = {r.capture_id: r for r in listings.build_listings(captures, sites, label_rules, lexicon).collect()}
    assert found[1].vehicle_url == "https://cn.example.com/v2/items/7"
    ford = found[2]
    assert (ford.make, ford.model, ford.year, ford.price_retail, ford.city) == ("Ford", "Fiesta", 2015, 1900, "Belgrade")


def test_export_shape(spark):
    made = spark.createDataFrame(
        [(["a", "b"], ["ABS", "4WD"], T0, None)],
        "picture_list array<string>, vehicle_options array<string>, scraped_date timestamp, vin string",
    )
    folder = tempfile.mkdtemp(prefix="export-")
    sinks.export_json(made, f"{folder}/lines")
    line = json.loads(spark.read.text(f"{folder}/lines").first()[0])
    assert line == {
        "picture_list": '["a","b"]', "vehicle_options": "ABS,4WD", "scraped_date": "2026-03-01T12:00:00.000000"
    }
