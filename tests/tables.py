"""Small hand-built tables for edge-case tests.

Everything here is made up for the tests: sites, labels and listings are invented.
"""

from __future__ import annotations

from motorframe.sources.tables import SCHEMAS

SITES = [
    # site, market, source_name, default_currency, default_odometer_unit, lang, layout, group_char, decimal_char, id_rule
    ("dot-rs", "RS", "dot", "EUR", "km", "sr", "rows", ".", ",", "last_segment"),
    ("comma-us", "US", "comma", "USD", "mi", "en", "rows", ",", ".", "last_segment"),
    ("list-ng", "NG", "lister", "NGN", "km", "en", "lists", ",", ".", "dash_token"),
    ("api-cn", "CN", "apicn", "CNY", "km", "zh", "api", ",", ".", "json"),
    ("script-ke", "KE", "scripter", "KES", "km", "en", "script", ",", ".", "json"),
]

LABEL_RULES = [
    (site, prio, kind, pattern, field)
    for site in ("dot-rs", "comma-us", "list-ng")
    for prio, kind, pattern, field in [
        (1, "contains", "model", "model"),
        (2, "contains", "year", "year"),
        (3, "exact", "make", "make"),
        (4, "exact", "price", "price"),
        (5, "exact", "mileage", "odometer"),
        (6, "exact", "engine", "engine"),
        (7, "exact", "doors", "doors"),
        (8, "exact", "seats", "seats"),
        (9, "exact", "colour", "exterior_color"),
        (10, "exact", "condition", "condition"),
        (11, "exact", "location", "location"),
        (12, "exact", "registration", "registration_year"),
        (13, "exact", "trim", "trim"),
        (14, "exact", "vin", "vin"),
        (15, "exact", "msrp", "msrp"),
        (16, "exact", "year", "year"),
    ]
]

LEXICON = [
    # kind, site, field, match_kind, priority, pattern, value
    ("sentinel", None, None, "exact", 1, "-", None),
    ("sentinel", None, None, "exact", 2, "N/A", None),
    ("sentinel", None, "engine", "exact", 3, "0", None),
    ("currency_marker", None, "price", "contains", 1, "RD$", "DOP"),
    ("currency_marker", None, "price", "contains", 2, "€", "EUR"),
    ("currency_marker", None, "price", "contains", 3, "USD", "USD"),
    ("currency_marker", None, "price", "contains", 4, "RD", "DOP"),
    ("country_alias", None, "location", "exact", 1, "Serbia", "RS"),
    ("country_alias", None, "location", "exact", 2, "Dominican Republic", "DO"),
    ("magnitude", None, "odometer", "exact", 1, "K", "1000"),
    ("magnitude", None, "odometer", "exact", 1, "k", "1000"),
    ("magnitude", None, "odometer", "exact", 1, "万", "10000"),
    ("make", None, "make", "exact", 1, "Land Rover", "Land Rover"),
    ("make", None, "make", "exact", 2, "Porsche", "Porsche"),
    ("make", None, "make", "exact", 3, "Ford", "Ford"),
    ("synonym", None, "ac_installed", "exact", 1, "air conditioning", "1"),
    ("synonym", None, "upholstery", "exact", 2, "leather seats", "Leather"),
    ("synonym", None, "drive_train", "exact", 3, "4wd", "4WD"),
    ("picture_drop", None, "picture_list", "contains", 1, "placeholder", None),
    ("token", "api-cn", "odometer", "exact", 1, "&#xe52a;", "1"),
    ("token", "api-cn", "odometer", "exact", 1, "&#xe4b7;", "2"),
    ("glossary", "dot-rs", "fuel", "exact", 1, "Benzin", "Petrol"),
]


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[table])


def rules(spark):
    return frame(spark, "sites", SITES), frame(spark, "label_rules", LABEL_RULES), frame(spark, "lexicon", LEXICON)


def pairs(spark, rows: list[tuple]):
    """spec_pairs from (record_key, site, pos, label, value[, unit]) rows."""
    full = [
        (r[0], 1, r[1], "main", r[2], r[3], r[4], r[5] if len(r) > 5 else None)
        for r in rows
    ]
    return frame(spark, "spec_pairs", full)
