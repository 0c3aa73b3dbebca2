"""Payloads inside pages, requests for the next page, and makes anywhere in a title. All inputs are made up."""

import html
import json

import pytest
from motorframe.operators.html import read_page
from motorframe.operators.records import extract_page_payloads
from tests.test_pages import captures

LISTING = {"listing": {"id": 7, "title": 'A "}]; </b> \\ &amp; é', "attributes": [1, {"x": "]"}]}}


@pytest.mark.parametrize("form", ["variable", "attribute", "nested", "script"])
def test_payloads_come_through_whole(spark, form):
    text = json.dumps(LISTING, ensure_ascii=False)
    body = {
        "variable": f"<script>let n = 1, x = [1, 2; var broken = {{'a': 1}};\nvar listing_data = {text}; f(listing_data)</script>",
        "attribute": f'<div data-props="{html.escape(text)}"></div>',
        "nested": f'<script id="page-data">{json.dumps({"data": text})}</script>',
        "script": f'<script id="page-data">{text}</script>',
    }[form]
    found = captures(spark, [(1, "script-ke", "detail", "https://x.example.com", "text/html", body), (2, "script-ke", "detail", "x", "text/html", body[:90])])
    assert [tuple(r) for r in extract_page_payloads(found).collect()] == [(1, form, "7", LISTING["listing"]["title"], 2)]


def test_a_payload_cut_off_by_the_page_is_none():
    assert read_page('<script>var a = {"b": [1]}; var c = {"d": [', None)["payloads"] is None
    assert read_page('<script>var a = {"b": [1]}; var c = {"d": [</script>', None)["payloads"] == [{"form": "variable", "text": '{"b": [1]}'}]
