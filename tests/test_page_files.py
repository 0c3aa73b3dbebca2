"""Raw page files in several character sets. All pages are made up for the test."""

import tempfile
from pathlib import Path

from motorframe.operators.pages import extract_page_fields
from motorframe.sources.page_files import import_page_files
from tests.tables import rules


def test_files_in_three_sets_give_the_same_text(spark):
    sites = rules(spark)[0]
    folder = Path(tempfile.mkdtemp(prefix="page-files-"))
    title = '<meta charset="{}"><h1 class="title">{}</h1>\r\n</html>'
    files = {
        "api-cn/1": title.format("utf-8", "星河 2").encode("gbk"),  # names a wrong set
        "api-cn/2": title.format("gbk", "星河 2").encode(),
        "dot-rs/3": title.format("utf-8", "Citroën").encode("latin-1"),
        "unknown/4": title.format("", "Škoda").encode(),
        "dot-rs/5": b"",
        "dot-rs/notes": b"no capture",
        "api-cn/6": b"\xff\xff<html>",
    }
    for name, content in files.items():
        site, number = name.split("/")
        (folder / "files" / f"site={site}").mkdir(parents=True, exist_ok=True)
        (folder / "files" / f"site={site}" / f"{number}.html").write_bytes(content)
    found = import_page_files(spark, f"{folder}/files", sites, f"{folder}/captures")
    rows = {r.capture_id: r for r in found.collect()}
    assert {n: (r.site, r.charset) for n, r in rows.items()} == {
        1: ("api-cn", "GBK"), 2: ("api-cn", "UTF-8"), 3: ("dot-rs", "ISO-8859-1"), 4: ("unknown", "UTF-8"), 6: ("api-cn", "GBK"),
    }
    assert rows[3].body == files["dot-rs/3"].decode("latin-1") and rows[1].body.endswith("\r\n</html>")
    titles = {r.capture_id: r.title for r in extract_page_fields(found).collect()}
    assert titles == {1: "星河 2", 2: "星河 2", 3: "Citroën", 4: "Škoda"}


def test_many_small_files_are_read_by_few_tasks(spark):
    folder = Path(tempfile.mkdtemp(prefix="page-files-"))
    (folder / "files" / "site=dot-rs").mkdir(parents=True)
    for number in range(1200):
        (folder / "files" / "site=dot-rs" / f"{number}.html").write_text(f"<h1>{number}</h1>")
    found = import_page_files(spark, f"{folder}/files", rules(spark)[0], f"{folder}/captures")
    assert {r.capture_id: r.body for r in found.collect()} == {n: f"<h1>{n}</h1>" for n in range(1200)}
    assert len(list((folder / "captures").glob("*.parquet"))) <= spark.sparkContext.defaultParallelism
