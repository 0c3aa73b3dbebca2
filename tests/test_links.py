"""Listing links and next pages against a brute-force reading of the raw index pages.

The reference side cuts start tags out of the bodies with regular expressions
and resolves links with ``urllib.parse.urljoin``; it shares no code with the
jobs' HTML pass.
"""

from __future__ import annotations

import html
import json
import os
import re
from urllib.parse import urljoin

import duckdb
import pytest
from motorframe.plans import jobs

START_TAG = re.compile(r"<a\b[^>]*>", re.I)
ATTR = r"""\b{name}\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def attr(tag: str, name: str):
    m = re.search(ATTR.format(name=re.escape(name)), tag)
    if not m:
        return None
    return html.unescape(m.group(1) if m.group(1) is not None else m.group(2))


def classes(tag: str) -> list[str]:
    return (attr(tag, "class") or "").split()


def index_pages(folder: str):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT ON (capture_id) capture_id, request_key, site, url, body "
        f"FROM read_parquet('{folder}/captures.parquet') WHERE kind = 'index' AND status = 200"
    ).fetchall()


def brute_links(folder: str):
    out = []
    for capture_id, request_key, site, url, body in index_pages(folder):
        pos = 0
        for tag in START_TAG.findall(body or ""):
            if "listing-link" not in classes(tag):
                continue
            href = (attr(tag, "href") or "").strip()
            if not href or href.lower().startswith("javascript:"):
                continue
            pos += 1
            full = urljoin(url, href)
            out.append((capture_id, request_key, site, pos, href, full, full.split("&")[0]))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_detail_links(spark, folder):
    want = sorted((c, r, s, p, u) for c, r, s, p, _, u, _ in brute_links(folder))
    got = sorted(tuple(row) for row in jobs.extract_detail_links(spark, folder).collect())
    assert got == want


def test_resolved_urls(spark, folder):
    want = sorted((c, p, h, u, cut) for c, _, _, p, h, u, cut in brute_links(folder))
    got = sorted(tuple(row) for row in jobs.resolve_urls(spark, folder).collect())
    assert got == want


def with_page(url: str, page: int) -> str:
    if re.search(r"[?&]page=", url):
        return re.sub(r"([?&]page=)[^&#]*", lambda m: f"{m.group(1)}{page}", url, count=1)
    return f"{url}{'&' if '?' in url else '?'}page={page}"


def brute_next_pages(folder: str):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT ON (capture_id) capture_id, kind, url, body FROM read_parquet('{folder}/captures.parquet') "
        f"WHERE kind IN ('index', 'api') AND status = 200"
    ).fetchall()
    out = []
    for capture_id, kind, url, body in rows:
        body = body or ""
        nxt = None
        if kind == "index":
            nav = re.search(r"(?s)<nav\b[^>]*>(.*?)(?:</nav|$)", body)
            if nav and "pager" in classes(re.match(r"<nav\b[^>]*>", nav.group(0)).group(0)):
                for tag in START_TAG.findall(nav.group(1)):
                    if "next" in classes(tag) and attr(tag, "href") is not None:
                        nxt = urljoin(url, attr(tag, "href").strip())
                        break
            if nxt is None:
                m = re.search(r"<span\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?pages(?:\s[^\"']*)?[\"'][^>]*>\s*(\d+)\s*/\s*(\d+)\s*<", body)
                if m and int(m.group(1)) < int(m.group(2)):
                    nxt = with_page(url, int(m.group(1)) + 1)
        else:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            if isinstance(doc, dict) and isinstance(doc.get("results"), list) and doc["results"]:
                page, size, total = doc.get("page"), doc.get("pageSize"), doc.get("total")
                if all(isinstance(v, int) for v in (page, size, total)) and page * size < total:
                    nxt = with_page(url, page + 1)
        if nxt is not None:
            out.append((capture_id, kind, nxt))
    return sorted(out)


def test_next_pages(spark, folder):
    got = sorted(tuple(row) for row in jobs.derive_next_pages(spark, folder).collect())
    assert got == brute_next_pages(folder)


def test_crawl_frontier(spark, folder):
    from motorframe.plans.reference_sql import statements
    from tests.helpers import duck

    ranges = duck(folder).execute(statements()["expand_page_ranges"]).fetchall()
    range_rows = [(r[3], r[1]) for r in ranges]  # (url, site)
    con = duckdb.connect()
    sites = dict(con.execute(
        f"SELECT DISTINCT capture_id, site FROM read_parquet('{folder}/captures.parquet')").fetchall())
    fetched = {u for (u,) in con.execute(
        f"SELECT DISTINCT url FROM read_parquet('{folder}/captures.parquet') WHERE status = 200").fetchall()}
    candidates = [(u, s, 1) for _, _, s, _, _, u, _ in brute_links(folder)]
    candidates += [(u, sites[c], 2) for c, _, u in brute_next_pages(folder)]
    candidates += [(u, s, 3) for u, s in range_rows]
    best: dict[str, tuple] = {}
    for url, site, rank in candidates:
        if url in fetched:
            continue
        if url not in best or (rank, site) < best[url]:
            best[url] = (rank, site)
    names = {1: "link", 2: "next", 3: "range"}
    want = sorted((u, s, names[r]) for u, (r, s) in best.items())
    got = sorted(tuple(row) for row in jobs.plan_crawl_frontier(spark, folder).collect())
    assert got == want
