"""The crawl's funnel, listings' lifespans, rule changes and reposts, on made-up rows and against plain Python."""

import datetime
from collections import defaultdict
from motorframe.plans import jobs
from motorframe.sources.tables import Tables

DAY = datetime.timedelta(days=1)
PAGE, SOLD = "<h1>x</h1></html>", '<b class="banner">Sold</b></html>'


def test_funnel_counts_match_sets_of_requests(spark, sf001):
    t = Tables(spark, sf001)
    usable = {r.capture_id for r in jobs.ingest_captures(spark, sf001).where("usable").collect()}
    caps = t.captures.select("capture_id", "request_key", "status").distinct().collect()
    status = {r.request_key: r.status for r in jobs.retry_status(spark, sf001).collect()}
    attempted = {r.request_key for r in t.attempts.select("request_key").collect()}
    priced = {r.capture_id for r in jobs.listing_history(spark, sf001).where("price is not null").collect()}
    stages = [
        attempted, {key for key, state in status.items() if state == "exhausted"}, {r.request_key for r in caps if r.status == 200},
        {r.request_key for r in caps if r.capture_id in usable},
    ]
    least = {r.request_key for r in caps if r.capture_id in priced}
    groups = defaultdict(set)
    for r in t.requests.select("site", "kind", "request_key").collect():
        groups[r.site, r.kind].add(r.request_key)
    found = jobs.crawl_funnel(spark, sf001).collect()
    assert {(r.site, r.kind) for r in found} == set(groups)
    for r in found:
        keys = groups[r.site, r.kind]
        assert (r.discovered, r.attempted, r.exhausted, r.fetched, r.usable) == (len(keys), *[len(keys & stage) for stage in stages])
        assert len(keys & least) <= r.listed <= r.usable
