"""Where the listings plan cleans texts. The plan alone is looked at, so there are no rows."""

import re

from motorframe.operators.payloads import json_records
from motorframe.plans.listings import build_listings
from tests.tables import frame, rules


def test_labels_are_not_cleaned_again_for_every_rule(spark):
    plan = build_listings(frame(spark, "captures", []), *rules(spark))._jdf.queryExecution().optimizedPlan().toString()
    compared = re.findall(r"Contains\((lambda|lower\(regexp_replace|regexp_replace)", plan)
    assert set(compared) == {"lambda"}  # texts that an earlier step stored


def test_a_caller_can_leave_out_columns_it_does_not_need(spark):
    some = build_listings(frame(spark, "captures", []), *rules(spark), frame(spark, "requests", []), columns=["make"])
    assert some.columns == [
        "scraped_from", "scraped_listing_id", "scraped_date", "make", "country", "city",
        "capture_id", "record_key", "request_key", "site", "errors",
    ]


def test_json_bodies_are_parsed_in_one_step(spark):
    plan = json_records(frame(spark, "captures", []), rules(spark)[0])._jdf.queryExecution().analyzed()
    steps = [line for line in plan.toString().splitlines() if "parse_json" in line or "isnotnull(doc" in line]
    assert len(steps) == 1  # a filter on the document would repeat the parse
