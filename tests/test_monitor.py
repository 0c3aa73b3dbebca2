"""Listing history, labels without a rule, and the catalogue export, on made-up rows and whole tables."""

import datetime
import json

from pyspark.sql import functions as F

from motorframe.operators import catalog
from motorframe.plans import jobs
from motorframe.sources.tables import Tables

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)
PAGE = """<html><span itemprop="price" content="{price}"></span><span class="banner">{banner}</span>
<table class="specs"><tr><th>Mileage</th><td>{mileage}</td></tr><tr><th>Mileage</th><td>unknown</td></tr></table></html>"""


def test_history_agrees_with_listing_ids(spark, sf001):
    history = jobs.listing_history(spark, sf001)
    assert history.count() == history.select("capture_id", "record_pos").distinct().count() > 0
    ids = jobs.derive_listing_ids(spark, sf001).where("listing_id is not null")
    details = Tables(spark, sf001).captures.where("kind = 'detail'").select("capture_id").distinct()
    wrong = history.join(details, "capture_id").join(ids, "capture_id", "left").where(
        ~F.col("scraped_listing_id").eqNullSafe(F.col("listing_id"))
    )
    assert wrong.count() == 0


def test_catalogue_lines_survive_a_rerun(spark, tmp_path):
    colours = [{"hex": "#AABBCC", "color_name": "Bleu/été\nclair"}, {"hex": None, "color_name": None}]
    kind = "make string, model string, year int, catalog_id string, catalog_url string, scraped_date timestamp, color_data array<struct<hex:string,color_name:string>>"
    table = spark.createDataFrame([("Ford", "Focus", 2014, "7", None, T0, colours)], kind)
    for _ in range(2):
        (row,) = catalog.export_catalog(table, str(tmp_path / "lines")).collect()
    assert row.line == (
        '{"make":"Ford","model":"Focus","year":2014,"catalog_id":"7","scraped_date":"2026-03-01T12:00:00.000000",'
        '"color_data":[{"hex":"#AABBCC","color_name":"Bleu/été\\nclair"},{}]}'
    )
    assert json.loads(row.line)["color_data"][0]["color_name"] == "Bleu/été\nclair"
    assert (row.make, row.model, row.year) == ("Ford", "Focus", 2014)
