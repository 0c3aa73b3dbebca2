"""Job functions: each takes a session and the folder holding the tables.

A job reads the tables it needs with their declared schemas and calls the
DataFrame operators.  Jobs whose work includes writing a table (a quarantine,
rejects, a catalogue file, a frontier) write it under a new folder in the
cluster's shared folder and return the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorframe.operators import (
    cards, catalog, discovery, enrich, mapping, monitor, normalize, pages, provenance, quality, records, suggestions,
)
from motorframe.session import run_folder, shared_dir
from motorframe.sources import captures as caps
from motorframe.sources.tables import Tables

# Sites whose facet hierarchy ends in years (the paint catalogue) or in trims.
YEAR_HIERARCHY_SITES = ["paintref"]
TRIM_HIERARCHY_SITES = ["ridefinder-us"]
CATALOGUE_SITE = "paintref"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# -- spec pairs -------------------------------------------------------------------------------

def pivot_specs(spark, root):
    t = _t(spark, root)
    return mapping.pivot_specs(t.spec_pairs, t.label_rules)


def map_labels_exact(spark, root):
    t = _t(spark, root)
    return mapping.map_labels_exact(t.spec_pairs, t.label_rules).select("record_key", "pos", "site", "field", "value")


def unmapped_labels(spark, root):
    t = _t(spark, root)
    return monitor.unmapped_labels(t.spec_pairs, t.label_rules)


def suggest_label_rules(spark, root):
    t = _t(spark, root)
    return suggestions.suggest_label_rules(t.spec_pairs, t.label_rules)


def map_labels_contains(spark, root):
    t = _t(spark, root)
    return mapping.map_labels_contains(t.spec_pairs, t.label_rules)


def coalesce_field_sources(spark, root):
    t = _t(spark, root)
    return mapping.coalesce_field_sources(t.spec_pairs, t.label_rules)


def route_layouts(spark, root):
    t = _t(spark, root)
    return mapping.route_layouts(t.spec_pairs, t.label_rules)


def concat_field_parts(spark, root):
    t = _t(spark, root)
    return normalize.concat_field_parts(t.spec_pairs, t.label_rules)


def null_sentinels(spark, root):
    t = _t(spark, root)
    return quality.null_sentinels(t.spec_pairs, t.label_rules, t.lexicon, t.sites)


def prune_empty_fields(spark, root):
    t = _t(spark, root)
    return quality.prune_empty_fields(t.spec_pairs, t.label_rules)


def conform_schema(spark, root):
    """Typed integer fields; failed casts are also written to a rejects table."""
    t = _t(spark, root)
    out = run_folder(spark, "conform_schema")
    conformed = quality.conform_schema(t.spec_pairs, t.label_rules)
    conformed.write.mode("overwrite").parquet(f"{out}/conformed")
    written = spark.read.parquet(f"{out}/conformed")
    quality.rejects_of(written).write.mode("overwrite").parquet(f"{out}/rejects")
    return written


def filter_listings(spark, root):
    t = _t(spark, root)
    return quality.filter_listings(t.spec_pairs, t.label_rules)


def validate_fields(spark, root):
    t = _t(spark, root)
    return quality.validate_fields(t.spec_pairs, t.label_rules)


def normalize_prices(spark, root):
    t = _t(spark, root)
    return normalize.normalize_prices(t.spec_pairs, t.label_rules, t.sites)


def resolve_currency(spark, root):
    t = _t(spark, root)
    return normalize.resolve_currency(t.spec_pairs, t.label_rules, t.lexicon, t.sites)


def resolve_country(spark, root):
    t = _t(spark, root)
    return normalize.resolve_country(t.spec_pairs, t.label_rules, t.lexicon, t.sites)


def listing_price_summary(spark, root):
    t = _t(spark, root)
    return normalize.listing_price_summary(t.spec_pairs, t.label_rules, t.lexicon, t.sites)


def normalize_odometers(spark, root):
    t = _t(spark, root)
    return normalize.normalize_odometers(t.spec_pairs, t.label_rules, t.sites, t.lexicon)


def expand_magnitudes(spark, root):
    t = _t(spark, root)
    return normalize.expand_magnitudes(t.spec_pairs, t.label_rules, t.sites, t.lexicon)


def normalize_engines(spark, root):
    t = _t(spark, root)
    return normalize.normalize_engines(t.spec_pairs, t.label_rules)


def normalize_counts(spark, root):
    t = _t(spark, root)
    return normalize.normalize_counts(t.spec_pairs, t.label_rules)


def normalize_years(spark, root):
    t = _t(spark, root)
    return normalize.normalize_years(t.spec_pairs, t.label_rules)


def split_locations(spark, root):
    t = _t(spark, root)
    return normalize.split_locations(t.spec_pairs, t.label_rules, t.lexicon, t.sites)


def derive_condition_flags(spark, root):
    t = _t(spark, root)
    return normalize.derive_condition_flags(t.spec_pairs, t.label_rules)


def clean_text_columns(spark, root):
    t = _t(spark, root)
    return normalize.clean_text_columns(t.spec_pairs, t.label_rules)


def normalize_color_lists(spark, root):
    t = _t(spark, root)
    return normalize.normalize_color_lists(t.spec_pairs, t.label_rules)


def translate_terms(spark, root):
    t = _t(spark, root)
    return normalize.translate_terms(t.spec_pairs, t.label_rules, t.lexicon)


def untranslated_terms(spark, root):
    t = _t(spark, root)
    return normalize.untranslated_terms(t.spec_pairs, t.label_rules, t.lexicon, t.sites)


def classify_unlabelled_cells(spark, root):
    t = _t(spark, root)
    return enrich.classify_unlabelled_cells(t.spec_pairs, t.lexicon, t.sites)


def value_after_marker(spark, root):
    t = _t(spark, root)
    return enrich.value_after_marker(t.spec_pairs, t.lexicon, t.sites)


# -- paints and facets --------------------------------------------------------------------------

def dedup_first_seen(spark, root):
    return catalog.dedup_first_seen(_t(spark, root).paints)


def build_color_catalog(spark, root):
    """The paint catalogue; it is also written as JSON lines with nulls omitted."""
    cat = catalog.build_color_catalog(_t(spark, root).paints)
    out = run_folder(spark, "build_color_catalog")
    cat.write.mode("overwrite").parquet(f"{out}/catalog")
    written = spark.read.parquet(f"{out}/catalog")
    catalog.write_catalog_json(written, f"{out}/catalog_json")
    return written


def drop_wildcard_members(spark, root):
    return catalog.drop_wildcard_members(_t(spark, root).facets)


def first_n_per_parent(spark, root):
    return catalog.first_n_per_parent(_t(spark, root).facets, CATALOGUE_SITE, 4)


def cross_facets(spark, root):
    return catalog.cross_facets(_t(spark, root).facets)


def build_urls(spark, root):
    return catalog.build_urls(_t(spark, root).facets)


def expand_hierarchy(spark, root):
    return catalog.expand_hierarchy(_t(spark, root).facets, YEAR_HIERARCHY_SITES, TRIM_HIERARCHY_SITES)


# -- crawl bookkeeping ----------------------------------------------------------------------------

def retry_status(spark, root):
    return discovery.retry_status(_t(spark, root).attempts)


def unseen_requests(spark, root):
    t = _t(spark, root)
    return discovery.unseen_requests(t.requests, t.captures)


def expand_page_ranges(spark, root):
    return discovery.expand_page_ranges(_t(spark, root).searches)


def derive_next_pages(spark, root):
    return discovery.derive_next_pages(_t(spark, root).captures).select("capture_id", "kind", "next_url")


def last_page_per_search(spark, root):
    return pages.last_page_per_search(_t(spark, root).captures)


def request_depths(spark, root):
    return discovery.request_depths(_t(spark, root).requests)


def plan_crawl_frontier(spark, root):
    """The frontier; it is also written as a requests table for the fetcher."""
    t = _t(spark, root)
    out = run_folder(spark, "plan_crawl_frontier")
    discovery.found_pages(t.captures, t.searches).write.mode("overwrite").parquet(f"{out}/frontier")
    written = spark.read.parquet(f"{out}/frontier")
    requests = discovery.frontier_requests(written, t.captures, t.searches, t.sites)
    requests.write.mode("overwrite").parquet(f"{out}/requests")
    return written.select("url", "site", "source")


# -- captures ---------------------------------------------------------------------------------------

def ingest_captures(spark, root):
    """Write each capture once, usable and quarantined ones apart; returns the split without bodies."""
    written = caps.ingest_captures(_t(spark, root).captures, run_folder(spark, "ingest_captures"))
    return written.select("capture_id", "request_key", "site", "kind", "fetched_at", "usable", "reason")


def capture_health_by_site(spark, root):
    return caps.capture_health_by_site(_t(spark, root).captures)


def stamp_provenance(spark, root):
    t = _t(spark, root)
    return provenance.stamp_provenance(t.captures, t.sites)


def derive_listing_ids(spark, root):
    t = _t(spark, root)
    return provenance.derive_listing_ids(t.captures, t.sites)


def join_index_context(spark, root):
    t = _t(spark, root)
    return provenance.join_index_context(t.captures, t.requests)


# -- HTML pages ----------------------------------------------------------------------------------------

def extract_page_fields(spark, root):
    return pages.extract_page_fields(_t(spark, root).captures)


def extract_spec_pairs(spark, root):
    t = _t(spark, root)
    return pages.extract_spec_pairs(t.captures, t.sites)


def zip_spec_lists(spark, root):
    t = _t(spark, root)
    return pages.zip_spec_lists(t.captures, t.sites)


def extract_detail_links(spark, root):
    return pages.extract_detail_links(_t(spark, root).captures)


def resolve_urls(spark, root):
    return pages.resolve_urls(_t(spark, root).captures)


def extract_features(spark, root):
    return pages.extract_features(_t(spark, root).captures)


def flag_features(spark, root):
    t = _t(spark, root)
    return pages.flag_features(t.captures, t.lexicon, t.sites)


def collect_options(spark, root):
    t = _t(spark, root)
    return pages.collect_options(t.captures, t.lexicon, t.sites)


def rewrite_image_urls(spark, root):
    return pages.rewrite_image_urls(_t(spark, root).captures)


def filter_galleries(spark, root):
    t = _t(spark, root)
    return pages.filter_galleries(t.captures, t.lexicon, t.sites)


def mine_description_fields(spark, root):
    return pages.mine_description_fields(_t(spark, root).captures)


def split_titles(spark, root):
    t = _t(spark, root)
    return pages.split_titles(t.captures, t.sites)


def assign_price_roles(spark, root):
    t = _t(spark, root)
    return pages.assign_price_roles(t.captures, t.sites)


def listing_price_changes(spark, root):
    return pages.listing_price_changes(_t(spark, root).captures)


def listing_history(spark, root):
    t = _t(spark, root)
    return monitor.listing_history(t.captures, t.sites, t.label_rules, t.lexicon)


def site_field_coverage(spark, root):
    """Weekly share of each site's listings that fill a field, to notice a changed layout or a dead rule."""
    t = _t(spark, root)
    return monitor.site_field_coverage(t.captures, t.sites, t.label_rules, t.lexicon)


def crawl_funnel(spark, root):
    """How many requests of each site and kind were tried, given up, fetched, usable and turned into listings."""
    t = _t(spark, root)
    return monitor.crawl_funnel(t.requests, t.attempts, t.captures, t.sites, t.label_rules, t.lexicon)


def listing_lifespans(spark, root):
    """How long each listing stayed on the market, and how it ended."""
    return monitor.listing_lifespans(_t(spark, root).captures)


def list_result_cards(spark, root):
    """Listings as result pages show them: own URL, title and price of every card."""
    t = _t(spark, root)
    return cards.list_result_cards(t.captures, t.sites)


def fill_from_index(spark, root):
    """Detail pages completed with the title, price and city that their result page showed."""
    t = _t(spark, root)
    return cards.fill_from_index(t.captures, t.requests, t.sites, t.lexicon)


def paint_catalog_export(spark, root):
    """The colour catalogue written as JSON lines, in place of the last export; returns the lines."""
    lines = f"{shared_dir(spark)}/motorframe/paint_catalog_export/lines"
    return catalog.export_catalog(catalog.build_color_catalog(_t(spark, root).paints), lines)


# -- JSON records ------------------------------------------------------------------------------------------

def explode_api_records(spark, root):
    t = _t(spark, root)
    return records.explode_api_records(t.captures, t.sites)


def extract_embedded_json(spark, root):
    t = _t(spark, root)
    return records.extract_embedded_json(t.captures, t.sites)


def project_json_fields(spark, root):
    t = _t(spark, root)
    return records.project_json_fields(t.captures, t.sites)


def explode_json_attributes(spark, root):
    t = _t(spark, root)
    return records.explode_json_attributes(t.captures, t.sites)


def flatten_feature_tree(spark, root):
    t = _t(spark, root)
    return records.flatten_feature_tree(t.captures, t.sites)


def merge_galleries(spark, root):
    t = _t(spark, root)
    return records.merge_galleries(t.captures, t.sites)


def normalize_inspections(spark, root):
    t = _t(spark, root)
    return records.normalize_inspections(t.captures, t.sites)


def decode_categories(spark, root):
    t = _t(spark, root)
    return records.decode_categories(t.captures, t.sites, t.lexicon)


def match_make_dictionary(spark, root):
    t = _t(spark, root)
    return records.match_make_dictionary(t.captures, t.sites, t.lexicon)


def split_cjk_titles(spark, root):
    t = _t(spark, root)
    return records.split_cjk_titles(t.captures, t.sites)


def substitute_tokens(spark, root):
    t = _t(spark, root)
    return records.substitute_tokens(t.captures, t.sites, t.lexicon)


def union_sources(spark, root):
    t = _t(spark, root)
    return records.union_sources(t.captures, t.sites)


# -- whole pipeline ----------------------------------------------------------------------------------------

def build_listings(spark, root):
    """Listings of all sites; listings and rejects are written as tables, listings returned."""
    from motorframe.plans import listings as pipeline
    from motorframe.plans.sinks import write_listings

    t = _t(spark, root)
    out = run_folder(spark, "build_listings")
    typed = pipeline.build_listings(t.captures, t.sites, t.label_rules, t.lexicon, t.requests)
    write_listings(typed, f"{out}/listings", batch_id="all")
    written = spark.read.schema(typed.schema).parquet(f"{out}/listings")
    pipeline.rejects_of(written).write.mode("overwrite").parquet(f"{out}/rejects")
    return pipeline.listing_table(written)


# -- streams ------------------------------------------------------------------------------------------------

def _stream_source(spark, root, table):
    from motorframe.streaming.jobs import read_stream

    return read_stream(spark, f"{root.rstrip('/')}/{table}.parquet", table)


def stream_ingest_captures(spark, root):
    """The capture stream ingested to usable and quarantine tables; returns the split."""
    from motorframe.streaming import jobs as streams

    out = run_folder(spark, "stream_ingest_captures")
    streams.stream_ingest_captures(_stream_source(spark, root, "captures"), f"{out}/tables", f"{out}/checkpoint")
    return streams.ingested(spark, f"{out}/tables")


def stream_dedup_captures(spark, root):
    from motorframe.streaming import jobs as streams

    out = run_folder(spark, "stream_dedup_captures")
    streams.stream_dedup_captures(_stream_source(spark, root, "captures"), f"{out}/firsts", f"{out}/checkpoint")
    return streams.deduped(spark, f"{out}/firsts")


def stream_retry_status(spark, root):
    from motorframe.streaming import jobs as streams

    out = run_folder(spark, "stream_retry_status")
    streams.stream_retry_status(_stream_source(spark, root, "attempts"), f"{out}/status", f"{out}/checkpoint")
    return streams.retry_table(spark, f"{out}/status")


def listing_rejects(spark, root):
    """Values the listings job could not parse or cast: record, site, field, raw text and reason.

    A failed conversion nulls the field and keeps the listing; this table says
    which values were lost, so rules for a site can be fixed.
    """
    from motorframe.plans import listings as pipeline

    t = _t(spark, root)
    typed = pipeline.build_listings(t.captures, t.sites, t.label_rules, t.lexicon, t.requests, columns=())
    return pipeline.rejects_of(typed)


def frontier_requests(spark, root):
    """The crawl frontier as rows of the requests table, keyed by a fingerprint of method, URL and body."""
    t = _t(spark, root)
    path = f"{run_folder(spark, 'frontier_requests')}/frontier"  # stored, since it is read twice
    discovery.found_pages(t.captures, t.searches).write.parquet(path)
    return discovery.frontier_requests(spark.read.parquet(path), t.captures, t.searches, t.sites)


def stream_listings(spark, root):
    from motorframe.streaming import jobs as streams

    t = _t(spark, root)
    out = run_folder(spark, "stream_listings")
    streams.stream_listings(
        _stream_source(spark, root, "captures"), t.sites, t.label_rules, t.lexicon,
        f"{out}/listings", f"{out}/checkpoint",
    )
    return streams.streamed_listings(spark, f"{out}/listings", t.requests)


def export_listings_json(spark, root):
    """Listings written in the wire shape (JSON lines, nulls omitted); returns what was written."""
    from motorframe.plans import listings as pipeline
    from motorframe.plans.sinks import export_json, wire_shape

    t = _t(spark, root)
    out = run_folder(spark, "export_listings_json")
    typed = pipeline.build_listings(t.captures, t.sites, t.label_rules, t.lexicon, t.requests)
    table = pipeline.listing_table(typed)
    export_json(table, f"{out}/json")
    return spark.read.schema(wire_shape(table).schema).json(f"{out}/json")


def upsert_listings(spark, root):
    """Detail captures merged into a keyed listings table, by day; the newest capture wins."""
    from motorframe.plans.sinks import merge_by_day

    t = _t(spark, root)
    out = run_folder(spark, "upsert_listings")
    pages = provenance.listing_pages(t.captures, t.sites)
    pages.write.parquet(f"{out}/pages")
    return merge_by_day(f"{out}/listings", spark.read.schema(pages.schema).parquet(f"{out}/pages"))
