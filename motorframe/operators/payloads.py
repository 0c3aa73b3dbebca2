"""JSON payloads of captured responses, kept inside the JVM as VARIANT values.

Three places hold listing records:
  * API result pages: each element of ``results`` (``record_pos`` = 0-based index);
  * JSON detail responses: the ``item`` object (``record_pos`` 0);
  * HTML pages of script-layout sites: the ``listing`` object of the document in
    ``<script id="page-data">`` or assigned by ``window.__STATE__ = ...;``.

``json_records`` finds all three in one projection over the captures (no union,
one scan) and explodes them with ``posexplode``; field access is ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.functions.rules import bounded_broadcast

_PAGE_DATA = r"(?is)<script\b[^>]*\bid\s*=\s*[\"']?page-data[\"']?[^>]*>(.*?)</script"
_STATE = r"(?s)window\.__STATE__\s*=\s*(.*?);\s*</script"


def script_payload(body: Column) -> Column:
    """Text of the embedded JSON document of an HTML page, or null when there is none."""
    tagged = F.regexp_extract(body, _PAGE_DATA, 1)
    assigned = F.regexp_extract(body, _STATE, 1)
    has_tag = body.rlike(_PAGE_DATA)
    has_state = body.rlike(_STATE)
    return F.when(has_tag, tagged).when(has_state, assigned)


def parse_json(text: Column) -> Column:
    """VARIANT of a JSON text; null when it does not parse."""
    return F.try_parse_json(text)


def vget(v: Column, path: str, typ: str = "variant") -> Column:
    """``try_variant_get``: null for a missing path, a JSON null or a value of another type."""
    return F.try_variant_get(v, path, typ)


def vtext(v: Column, path: str) -> Column:
    """Scalar at ``path`` as text: strings as written, integers in plain digits."""
    return F.try_variant_get(v, path, "string")


def is_object(v: Column) -> Column:
    return vget(v, "$", "map<string,variant>").isNotNull()


def listing_object(doc: Column, is_script: Column) -> Column:
    """The one listing of a detail response's JSON document, or null when it is no object."""
    found = F.when(is_script, vget(doc, "$.listing")).otherwise(vget(doc, "$.item"))
    return F.when(is_object(found), found)


def json_price(rec: Column) -> Column:
    """A record's price if it is a JSON number; a text is in the site's format."""
    is_text = F.schema_of_variant(vget(rec, "$.price")) == "STRING"
    return F.when(~is_text, vtext(rec, "$.price").try_cast("decimal(18,2)"))


def with_layout(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Captures with their site's ``layout`` (a broadcast join of the fixed sites table)."""
    return captures.join(bounded_broadcast(sites.select("site", "layout"), sites), "site", "left")


def json_records(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per JSON listing record of status-200 captures.

    ``captures`` should already hold each capture once.  Output keeps the capture's
    columns except ``body`` and adds ``record_pos`` (int), ``rec`` (VARIANT) and
    ``page`` (the result page number of API captures).
    """
    caps = with_layout(captures.where(F.col("status") == 200), sites)
    is_script = (F.col("layout") == "script") & (F.col("kind") == "detail")
    doc = F.when(is_script, parse_json(script_payload(F.col("body")))).otherwise(
        parse_json(F.col("body"))
    )
    # Captures without a document give no records below. A filter here would parse every body twice.
    caps = caps.withColumn("doc", doc)
    single = F.when(F.col("kind") == "detail", listing_object(F.col("doc"), is_script))
    records = (
        F.when(F.col("kind") == "api", vget(F.col("doc"), "$.results", "array<variant>"))
        .when(single.isNotNull(), F.array(single))
    )
    page = F.when(F.col("kind") == "api", vget(F.col("doc"), "$.page", "int"))
    keep = [c for c in caps.columns if c not in ("body", "doc", "layout")]
    return caps.select(*keep, page.alias("page"), F.posexplode(records).alias("record_pos", "rec"))


def array_size(v: Column, path: str) -> Column:
    """Number of elements of the JSON array at ``path``; 0 when absent or null."""
    return F.coalesce(F.size(vget(v, path, "array<variant>")), F.lit(0))
