"""One shared parse of captured HTML pages.

Spark has no HTML parser (``xpath`` needs well-formed XML), so pages are parsed
once by the standard library's tolerant ``html.parser`` inside a single
``mapInArrow`` pass.  The pass reads every element the extraction jobs need in
one walk of the page and returns them as a ``page`` struct; all later work (ordering,
filtering, rule joins, typing) is done by built-in Spark expressions.

Element semantics, shared by all jobs:
  * texts have character references decoded and surrounding white space removed;
  * a table cell or list item may hold whole tables and lists;
  * a table cell whose end tag is missing ends at the next tag, a list item at the next item or the list's end;
  * an element whose start tag is cut off by a truncated body does not count;
  * "class list has X" means X is one of the white-space separated class names.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser
from typing import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_TYPE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("price_content", T.StringType()),
        T.StructField("old_price", T.StringType()),
        T.StructField("og_image", T.StringType()),
        T.StructField("dealer_id", T.StringType()),
        T.StructField("dealer_name", T.StringType()),
        T.StructField("sold", T.BooleanType()),
        T.StructField(
            "spec_rows",
            T.ArrayType(
                T.StructType(
                    [T.StructField("label", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("spec_labels", T.ArrayType(T.StringType())),
        T.StructField("spec_values", T.ArrayType(T.StringType())),
        T.StructField("equipment", T.ArrayType(T.StringType())),
        T.StructField(
            "gallery",
            T.ArrayType(
                T.StructType(
                    [T.StructField("src", T.StringType()), T.StructField("srcset", T.StringType())]
                )
            ),
        ),
        T.StructField("description", T.StringType()),
        T.StructField(
            "links",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("href", T.StringType()), T.StructField("url", T.StringType()),
                        T.StructField("title", T.StringType()), T.StructField("price_text", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("pager_labels", T.ArrayType(T.StringType())),
        T.StructField("pager_next", T.StringType()),
        T.StructField("pages_text", T.StringType()),
        T.StructField(
            "marked_rows",
            T.ArrayType(
                T.StructType(
                    [T.StructField("label", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("ticked", T.ArrayType(T.StringType())),
        T.StructField("hidden_fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "payloads",
            T.ArrayType(
                T.StructType(
                    [T.StructField("form", T.StringType()), T.StructField("text", T.StringType())]
                )
            ),
        ),
    ]
)

# Tags that end an open cell or list item whose own end tag is missing, and those that hold such elements.
_CELL_BREAKS = {"td": {"td", "th", "tr", "thead", "tbody", "tfoot"}, "li": {"li"}}
_HOLDERS = {"td": {"table"}, "li": {"ul", "ol"}}
# A script statement that gives a variable an object or a list.
_VARIABLE = re.compile(r"\b(?:var|let|const)\s+[\w$]+\s*=\s*(?=[\[{])")
# Tags that are read below the cells even without attributes.
_READ_BARE = {"a", "img", "label", "script"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _json_variables(script: str) -> list[str]:
    """The JSON documents that a script assigns to variables, each cut at its matching bracket."""
    found, at, reader = [], 0, json.JSONDecoder(strict=False)
    while match := _VARIABLE.search(script, at):
        try:
            at = reader.raw_decode(script, match.end())[1]
            found.append(script[match.end() : at])
        except (ValueError, RecursionError):  # no JSON: an expression, or a document cut off
            at = match.end()
    return found


def _classes(attrs: dict) -> list[str]:
    return (attrs.get("class") or "").split()


class _Capture:
    """Text collected for one element until its end tag.

    A table cell whose end tag is missing keeps the text before its first inner tag. With ``whole``,
    an element that the page's end cuts off gives no text.
    """

    __slots__ = ("tag", "depth", "parts", "done", "cell", "raw", "whole", "first", "inner")

    def __init__(self, tag: str, done, cell: bool = False, raw: bool = False, whole: bool = False):
        self.tag = tag
        self.depth = 1
        self.parts: list[str] = []
        self.done = done
        self.cell = ("li" if tag == "li" else "td") if cell else None
        self.raw = raw
        self.whole = whole
        self.first: int | None = None  # parts before the first inner tag
        self.inner = 0  # open tables or lists inside the cell

    def text(self, ended: bool = True) -> str:
        joined = "".join(self.parts if ended or self.cell == "li" else self.parts[: self.first])
        return joined if self.raw else joined.strip()


class _Card:
    """One entry of a result page: an element of class ``card``, and the price found in it."""

    __slots__ = ("tag", "depth", "price", "priced")

    def __init__(self, tag: str | None):
        self.tag = tag
        self.depth = 1
        self.price: str | None = None
        self.priced = False

    def set_price(self, text: str) -> None:
        self.price = text or None


class PageReader(HTMLParser):
    """Walks one page and fills the fields of ``PAGE_TYPE``."""

    def __init__(self, base_url: str | None):
        super().__init__(convert_charrefs=True)
        self.base = base_url or ""
        self.out = {f.name: None for f in PAGE_TYPE.fields}
        self.out["sold"] = False
        self.caps: list[_Capture] = []
        # containers: name -> open depth of that element (0 = closed, None = not seen)
        self.open: dict[str, int] = {}
        self.seen: set[str] = set()
        self._container_tag: dict[str, str] = {}
        self.row: dict | None = None
        self.cards: list[_Card] = []
        self.priced_links: list[tuple[dict, _Card]] = []
        self.boxes: list[dict] = []
        self.box_labels: dict[str, str] = {}
        self.marked_label: str | None = None
        self.open_label: dict | None = None

    # -- container bookkeeping -------------------------------------------------
    def _enter(self, name: str, tag: str) -> bool:
        """Open container ``name`` the first time it is met."""
        if name in self.seen:
            return False
        self.seen.add(name)
        self.open[name] = 1
        self._container_tag[name] = tag
        return True

    def _inside(self, name: str) -> bool:
        return self.open.get(name, 0) > 0

    def _close_cells(self, tag: str | None = None) -> None:
        """End the cells that ``tag`` cuts off, or all at the end of the page."""
        if not self.caps:
            return
        for cap in [c for c in self.caps if c.cell and (tag is None or not c.inner and tag in _CELL_BREAKS[c.cell])]:
            self.caps.remove(cap)
            cap.done(cap.text(ended=False))

    def _in_cell(self, kind: str) -> bool:
        """Inside a table of a table cell, or a list of a list item, whose content is text of that cell."""
        return any(cap.cell == kind and cap.inner for cap in self.caps)

    def _finish_row(self) -> None:
        row = self.row
        if row is not None and row.get("label") is not None and row.get("value") is not None:
            self.out["spec_rows"].append({"label": row["label"], "value": row["value"]})
        self.row = None

    def _resolved(self, href: str) -> str | None:
        """The absolute URL of a link, or null for one that is no URL; the page's other links stay."""
        try:
            return urljoin(self.base, href)
        except ValueError:
            return None

    def updatepos(self, i, j):
        """Skip the count of lines, which nothing asks for."""
        return j

    def parse_marked_section(self, i, report=1):
        """Read an unknown ``<![...]>`` declaration as a comment, as browsers do."""
        return self.parse_bogus_comment(i)

    # -- parser callbacks -------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        self._close_cells(tag)
        if tag == "a":  # links do not nest
            self._end_links()
        for cap in self.caps:
            if cap.first is None:
                cap.first = len(cap.parts)
            if cap.cell and tag in _HOLDERS[cap.cell]:
                cap.inner += 1
            if cap.tag == tag and tag not in _VOID:
                cap.depth += 1
        for card in self.cards:
            card.depth += card.tag == tag and tag not in _VOID
        for name, depth in list(self.open.items()):
            if depth > 0 and self._container_tag[name] == tag and tag not in _VOID:
                self.open[name] = depth + 1
        cls = _classes(a)
        out = self.out

        if tag == "table" and "specs" in cls and self._enter("specs", "table"):
            out["spec_rows"] = []
        elif tag == "ul":
            if "spec-labels" in cls and self._enter("labels", "ul"):
                out["spec_labels"] = []
            elif "spec-values" in cls and self._enter("values", "ul"):
                out["spec_values"] = []
            elif "equipment" in cls and self._enter("equipment", "ul"):
                out["equipment"] = []
        elif tag == "div":
            if "gallery" in cls and self._enter("gallery", "div"):
                out["gallery"] = []
            elif "description" in cls and self._enter("description", "div"):
                self.caps.append(
                    _Capture("div", lambda t: out.__setitem__("description", t), raw=True)
                )
        elif tag == "nav" and "pager" in cls and self._enter("pager", "nav"):
            out["pager_labels"] = []

        if self._inside("specs") and not self._in_cell("td"):
            if tag == "tr":
                self._finish_row()
                self.row = {}
            elif tag in ("th", "td") and self.row is not None:
                key = "label" if tag == "th" else "value"
                if key not in self.row:
                    row = self.row
                    self.caps.append(_Capture(tag, lambda t, r=row, k=key: r.__setitem__(k, t), cell=True))
        if tag == "li" and not self._in_cell("li"):
            for name, key in (("labels", "spec_labels"), ("values", "spec_values")):
                if self._inside(name):
                    lst = out[key]
                    self.caps.append(_Capture("li", lambda t, l=lst: l.append(t), cell=True))
            if self._inside("equipment") and (a.get("class") or "").strip() == "on":
                lst = out["equipment"]
                self.caps.append(_Capture("li", lambda t, l=lst: l.append(t), cell=True))
        if not a and tag not in _READ_BARE:
            return
        if tag == "img" and self._inside("gallery"):
            out["gallery"].append({"src": a.get("src"), "srcset": a.get("srcset")})
        if tag == "h1" and "title" in cls and "h1" not in self.seen:
            self.seen.add("h1")
            self.caps.append(_Capture("h1", lambda t: out.__setitem__("title", t)))
        if out["price_content"] is None and a.get("itemprop") == "price" and "price" not in self.seen:
            self.seen.add("price")
            out["price_content"] = a.get("content")
        if tag == "span" and "old-price" in cls and "old" not in self.seen:
            self.seen.add("old")
            self.caps.append(_Capture("span", lambda t: out.__setitem__("old_price", t)))
        if tag == "meta" and a.get("property") == "og:image" and "og" not in self.seen:
            self.seen.add("og")
            out["og_image"] = a.get("content")
        if tag == "a":
            if "dealer" in cls and "dealer" not in self.seen:
                self.seen.add("dealer")
                out["dealer_id"] = a.get("data-id")
                self.caps.append(_Capture("a", lambda t: out.__setitem__("dealer_name", t)))
            if "listing-link" in cls:
                href = (a.get("href") or "").strip()
                if href and not href.lower().startswith("javascript:"):
                    if out["links"] is None:
                        out["links"] = []
                    link = {"href": href, "url": self._resolved(href)}
                    out["links"].append(link)
                    if self.cards:
                        self.priced_links.append((link, self.cards[-1]))
                    self.caps.append(_Capture("a", lambda t, l=link: l.__setitem__("title", t or None), whole=True))
            if self._inside("pager"):
                if "next" in cls and out["pager_next"] is None and a.get("href") is not None:
                    out["pager_next"] = self._resolved(a.get("href").strip())
                lst = out["pager_labels"]
                self.caps.append(_Capture("a", lambda t, l=lst: l.append(t)))
        if tag == "span" and "pages" in cls and "pages" not in self.seen:
            self.seen.add("pages")
            self.caps.append(_Capture("span", lambda t: out.__setitem__("pages_text", t)))
        if "banner" in cls and tag not in _VOID:
            self.caps.append(
                _Capture(tag, lambda t: out.__setitem__("sold", out["sold"] or t.lower() == "sold"))
            )

        if "card" in cls and tag not in _VOID:
            self.cards.append(_Card(tag))
        if "card-price" in cls and self.cards and not self.cards[-1].priced and tag not in _VOID:
            self.cards[-1].priced = True
            self.caps.append(_Capture(tag, self.cards[-1].set_price, whole=True))
        self._read_marks(tag, a, cls)
        if tag == "input" and (a.get("type") or "").lower() == "hidden" and a.get("name"):
            out["hidden_fields"] = out["hidden_fields"] or {}
            out["hidden_fields"].setdefault(a["name"], a.get("value") or "")
        if a.get("data-props"):
            self._payloads("attribute", [a["data-props"]])
        if tag == "script":
            nested = a.get("id") == "page-data"
            self.caps.append(_Capture(
                "script", lambda t: self._payloads(*(("script", [t]) if nested else ("variable", _json_variables(t)))), raw=True, whole=True
            ))

    def _payloads(self, form: str, texts: list[str]) -> None:
        """Note JSON documents that the page carries, by where they stand."""
        self.out["payloads"] = (self.out["payloads"] or []) + [{"form": form, "text": text} for text in texts]

    def _end_links(self) -> None:
        for cap in [c for c in self.caps if c.tag == "a" and c.whole]:
            self.caps.remove(cap)
            cap.done(cap.text())

    def _read_marks(self, tag: str, a: dict, cls: list[str]) -> None:
        """Specifications held in ``title`` attributes, and boxes with the text of their label.

        A label holds its box, or names the box's id. A label without a value is dropped.
        """
        out = self.out
        if "spec-label" in cls and a.get("title") is not None:
            self.marked_label = a["title"].strip()
        elif "spec-value" in cls and a.get("title") is not None and self.marked_label is not None:
            out["marked_rows"] = out["marked_rows"] or []
            out["marked_rows"].append({"label": self.marked_label, "value": a["title"].strip()})
            self.marked_label = None
        if tag == "label":
            box = {"id": a.get("for"), "text": None}
            self.caps.append(_Capture("label", lambda t, b=box: self._label(b, t)))
            self.open_label = box
        elif tag == "input" and (a.get("type") or "").lower() == "checkbox" and "checked" in a:
            around = [cap for cap in self.caps if cap.tag == "label"]
            box = self.open_label if around else {"id": a.get("id"), "text": None}
            self.boxes.append(box)

    def _label(self, box: dict, text: str) -> None:
        box["text"] = text
        if box["id"] is not None:
            self.box_labels.setdefault(box["id"], text)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for cap in list(self.caps):
            if cap.first is None and cap.tag != tag:
                cap.first = len(cap.parts)
            if cap.cell and tag in _HOLDERS[cap.cell]:
                cap.inner -= 1
                if cap.inner < 0:  # the end of the table or list that holds the cell
                    self.caps.remove(cap)
                    cap.done(cap.text(ended=False))
                    continue
            if cap.tag == tag and not cap.inner:
                cap.depth = 1 if cap.cell else cap.depth
                cap.depth -= 1
                if cap.depth == 0:
                    self.caps.remove(cap)
                    cap.done(cap.text())
        if tag in ("tr", "thead", "tbody", "tfoot"):
            self._close_cells(tag)
        for card in list(self.cards):
            card.depth -= card.tag == tag
            if not card.depth:
                self.cards.remove(card)
        for name, depth in list(self.open.items()):
            if depth > 0 and self._container_tag[name] == tag:
                self.open[name] = depth - 1
                if name == "specs" and depth - 1 == 0:
                    self._finish_row()
        if tag == "tr" and self._inside("specs") and not self._in_cell("td"):
            self._finish_row()

    def handle_data(self, data):
        for cap in self.caps:
            cap.parts.append(data)

    def result(self) -> dict:
        self._close_cells()
        for cap in self.caps:  # a page cut off inside an element keeps the text so far
            if not cap.whole:
                cap.done(cap.text())
        self.caps = []
        for link, card in self.priced_links:
            link["price_text"] = card.price
        texts = [self.box_labels.get(box["id"]) if box["text"] is None else box["text"] for box in self.boxes]
        self.out["ticked"] = [text for text in texts if text is not None]
        if self._inside("specs"):
            self._finish_row()
        return self.out


def read_page(body: str | None, base_url: str | None) -> dict | None:
    """Parse one page body; null bodies give null."""
    if body is None:
        return None
    reader = PageReader(base_url)
    last = body.rfind("<")
    cut = last >= 0 and ">" not in body[last:]  # the page ends inside a tag
    reader.feed(body[:last] if cut else body)
    reader.close()
    return reader.result()


def _parse_batches(batches: Iterator[pa.RecordBatch], page_arrow: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = batch.column("body").to_pylist()
        urls = batch.column("url").to_pylist()
        pages = [read_page(b, u) for b, u in zip(bodies, urls)]
        keep = [n for n in batch.schema.names if n != "body"]
        arrays = [batch.column(n) for n in keep] + [pa.array(pages, type=page_arrow)]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + ["page"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the ``page`` struct to each row of ``pages`` (which needs ``url`` and ``body``).

    All other columns pass through unchanged and ``body`` is dropped, so no join
    back to the captures is needed.  Filter and project before calling: Catalyst
    cannot push filters through the Python pass.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    out_schema = T.StructType(
        [f for f in pages.schema.fields if f.name != "body"] + [T.StructField("page", PAGE_TYPE)]
    )
    page_arrow = to_arrow_type(PAGE_TYPE)
    return pages.mapInArrow(lambda it: _parse_batches(it, page_arrow), out_schema)


def limit_arrow_batches(spark: SparkSession, rows: int = 256) -> None:
    """Keep Arrow batches of whole pages small, so a task holds few pages at once."""
    current = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if current > rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
