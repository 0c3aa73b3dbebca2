"""Paint catalogue and facet hierarchies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorframe.functions.text import utc_iso

KEY = ["make", "model", "year"]
ALL_MODELS = "All Models"
ALL_MAKES = "All makes"
LOOKUP_URL = "https://paint.example.com/pages/registration-lookup/"


def first_seen_fetches(paints: DataFrame) -> DataFrame:
    """Per (make, model, year) the fetch seen first: earliest fetched_at, then smallest fetch_id.

    A plain ``groupBy`` with ``min`` of a struct: partial aggregation runs before the
    shuffle, so a key fetched very many times costs one row per task, not one per fetch.
    """
    firsts = paints.groupBy(*KEY).agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first"))
    return firsts.select(*KEY, F.col("first.fetch_id").alias("fetch_id"))


def dedup_first_seen(paints: DataFrame) -> DataFrame:
    """All rows of first-seen fetches, exact repeated rows once."""
    rows = paints.dropDuplicates(["fetch_id", "pos"])
    firsts = first_seen_fetches(paints)
    kept = rows.join(firsts, KEY + ["fetch_id"], "left_semi")
    return kept.select("make", "model", "year", "fetch_id", "pos", "paint_id", "hex", "name", "fetched_at")


def drop_lone_wildcards(paints: DataFrame) -> DataFrame:
    """'All Models' rows of a make that also has another model are dropped."""
    per_make = paints.groupBy("make").agg(F.bool_or(F.col("model") != ALL_MODELS).alias("has_other"))
    joined = paints.join(per_make, "make", "left")
    return joined.where((F.col("model") != ALL_MODELS) | ~F.col("has_other")).drop("has_other")


def space_to_url(text: Column) -> Column:
    return F.replace(text, F.lit(" "), F.lit("%20"))


def build_color_catalog(paints: DataFrame) -> DataFrame:
    """Per make, model and year: the first-seen fetch's colours in order, last paint id, URL.

    Each group holds one fetch's colour list, so ``collect_list`` stays small
    however often a key was fetched.
    """
    kept = dedup_first_seen(drop_lone_wildcards(paints))
    grouped = kept.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("pos", "hex", "name", "paint_id"))).alias("paints"),
        F.max_by("paint_id", "pos").alias("catalog_id"),
        F.min("fetched_at").alias("scraped_date"),
    )
    url = F.concat(
        F.lit(LOOKUP_URL), F.col("make"), F.lit("?type=mmy&Manufacturer="), F.col("make"),
        F.lit("&Model="), F.col("model"), F.lit("&Year="), F.col("year").cast("string"),
    )
    return grouped.select(
        *KEY,
        "catalog_id",
        space_to_url(url).alias("catalog_url"),
        "scraped_date",
        F.transform("paints", lambda p: F.struct(p["hex"].alias("hex"), p["name"].alias("color_name"))).alias(
            "color_data"
        ),
    )


def write_catalog_json(catalog: DataFrame, path: str) -> None:
    """JSON lines, one record per key; null values are omitted by the JSON writer."""
    out = catalog.withColumn("scraped_date", utc_iso(F.col("scraped_date")))
    out.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def catalog_lines(catalog: DataFrame) -> DataFrame:
    """``make, model, year`` and ``line``, the record as one JSON object without its null members."""
    date = utc_iso(F.col("scraped_date")).alias("scraped_date")
    record = F.struct(*KEY, "catalog_id", "catalog_url", date, "color_data")
    return catalog.select(*KEY, F.to_json(record).alias("line"))


def export_catalog(catalog: DataFrame, path: str) -> DataFrame:
    """Write the catalogue's lines as text, replacing an earlier export, and return what was written."""
    catalog_lines(catalog).select("line").write.mode("overwrite").text(path)
    lines = catalog.sparkSession.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return lines.select(F.from_json("line", "make string, model string, year int").alias("key"), "line").select("key.*", "line")


# -- facets -----------------------------------------------------------------------------------

def drop_wildcard_members(facets: DataFrame) -> DataFrame:
    """Make and model rows; 'All Models' goes when its (site, parent) has another model."""
    rows = facets.where(F.col("facet").isin("make", "model"))
    is_model = F.col("facet") == "model"
    others = rows.where(is_model).groupBy("site", "parent").agg(
        F.bool_or(F.col("value") != ALL_MODELS).alias("has_other")
    )
    joined = rows.join(others, ["site", "parent"], "left")
    drop = (is_model & (F.col("value") == ALL_MODELS) & F.coalesce(F.col("has_other"), F.lit(False))) | (
        (F.col("facet") == "make") & (F.col("value") == ALL_MAKES)
    )
    return joined.where(~drop).select("site", "facet", "parent", "pos", "value")


def top_n_by_pos(rows: DataFrame, group: list[str], n: int, salt_buckets: int = 16) -> DataFrame:
    """The ``n`` rows of each group with the smallest ``pos``, with ``rank`` 1..n.

    Two rounds keep a very large group from landing in one task: first the best
    ``n`` within (group, salt), then the best ``n`` of those at most
    ``n * salt_buckets`` survivors per group.
    """
    salted = rows.withColumn("_salt", F.abs(F.xxhash64(*rows.columns)) % salt_buckets)
    w1 = Window.partitionBy(*group, "_salt").orderBy("pos", "value")
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy("pos", "value")
    return pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= n)


def first_n_per_parent(facets: DataFrame, site: str, n: int = 4) -> DataFrame:
    """The first ``n`` models per make and years per make|model of one site, by position."""
    kept = drop_wildcard_members(facets.where(F.col("site") == site))
    years = facets.where((F.col("site") == site) & (F.col("facet") == "year")).select(
        "site", "facet", "parent", "pos", "value"
    )
    rows = kept.where(F.col("facet") == "model").unionByName(years)
    return top_n_by_pos(rows, ["facet", "parent"], n).select("facet", "parent", "value", "rank")


def cross_facets(facets: DataFrame) -> DataFrame:
    """Every colour with every body type of the same site and market.

    An equi-join on (site, market): the pairs are the requested output, one search
    partition each, and both sides come from the fixed-size facet table.
    """
    color = facets.where(F.col("facet") == "color").select(
        "site", "market", F.col("value").alias("color"), F.col("pos").alias("color_pos")
    )
    body = facets.where(F.col("facet") == "body").select(
        "site", "market", F.col("value").alias("body"), F.col("pos").alias("body_pos")
    )
    joined = color.join(body, color["site"].eqNullSafe(body["site"]) & color["market"].eqNullSafe(body["market"]))
    return joined.select(color["site"], color["market"], "color", "body", "color_pos", "body_pos")


def slug(text: Column) -> Column:
    """Lower case, accents folded to base letters, runs of spaces or '/' to '-'."""
    from motorframe.functions.text import fold_accents

    return F.regexp_replace(fold_accents(F.lower(text)), r"[ /]+", "-")


def build_urls(facets: DataFrame) -> DataFrame:
    pairs = cross_facets(facets)
    url = F.concat(
        F.lit("https://"), F.col("site"), F.lit(".example.com/autos/"), slug(F.col("color")),
        F.lit("/"), slug(F.col("body")), F.lit("?page=1"),
    )
    return pairs.select("site", "color", "body", url.alias("url"))


def expand_hierarchy(facets: DataFrame, year_sites: list[str], trim_sites: list[str]) -> DataFrame:
    """Make, model and leaf paths.

    For ``year_sites`` the leaf is a year and a model without years gives nothing;
    for ``trim_sites`` the leaf is a trim and a model without trims keeps one row
    with a null leaf.  Children are found by equi-joins on the parent key.
    """
    makes = facets.where((F.col("facet") == "make") & F.col("parent").isNull()).select(
        "site", F.col("value").alias("make")
    )
    models = facets.where(F.col("facet") == "model").select(
        "site", F.col("parent").alias("make"), F.col("value").alias("model")
    )
    mm = makes.join(models, ["site", "make"])
    mm = mm.withColumn("path", F.concat_ws("|", "make", "model"))

    def leaves(facet: str) -> DataFrame:
        return facets.where(F.col("facet") == facet).select(
            "site", F.col("parent").alias("path"), F.col("value").alias("leaf")
        )

    with_years = mm.where(F.col("site").isin(year_sites)).join(leaves("year"), ["site", "path"], "inner")
    with_trims = mm.where(F.col("site").isin(trim_sites)).join(leaves("trim"), ["site", "path"], "left")
    return with_years.unionByName(with_trims).select("site", "make", "model", "leaf")
