"""Edge cases of the normalisation jobs, on small made-up pairs."""

from __future__ import annotations

from decimal import Decimal

from motorframe.operators import mapping, normalize
from tests.tables import pairs, rules


def one(df, col):
    order = [c for c in ("record_key", "pos") if c in df.columns]
    return [r[col] for r in df.orderBy(*order).collect()]


def test_prices_follow_the_site_format(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "dot-rs", 1, "Price", "12.500 €"),
        ("b", "comma-us", 1, "price:", "USD 4,350"),
        ("c", "comma-us", 1, " PRICE ", "ASK"),
        ("d", "comma-us", 1, "price", None),
    ])
    out = normalize.normalize_prices(p, lr, sites)
    assert one(out, "amount") == [Decimal("12500.00"), Decimal("4350.00"), None, None]


def test_currency_markers_and_defaults(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "comma-us", 1, "price", "RD$ 850,000"),
        ("b", "comma-us", 1, "price", "$ 12,000"),
        ("c", "dot-rs", 1, "price", "9.000 €"),
    ])
    out = normalize.resolve_currency(p, lr, lex, sites)
    assert one(out, "currency") == ["DOP", "USD", "EUR"]


def test_odometers_with_groups_magnitudes_and_units(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "dot-rs", 1, "mileage", "185.000 km"),
        ("b", "comma-us", 1, "mileage", "45,000 mi"),
        ("c", "list-ng", 1, "mileage", "85k"),
        ("d", "list-ng", 1, "mileage", "3.8万公里"),
        ("e", "comma-us", 1, "mileage", "Up to 12,000"),
        ("f", "list-ng", 1, "mileage", "85 km"),
    ])
    out = normalize.normalize_odometers(p, lr, sites, lex).orderBy("record_key").collect()
    assert [(r.odometer_value, r.odometer_unit) for r in out] == [
        (185000, "km"), (45000, "mi"), (85000, "km"), (38000, "km"), (12000, "mi"), (85, "km"),
    ]


def test_magnitudes_need_a_suffix(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "list-ng", 1, "mileage", "85K"),
        ("b", "list-ng", 1, "mileage", "85k"),
        ("c", "list-ng", 1, "mileage", "85 km"),
    ])
    out = normalize.expand_magnitudes(p, lr, sites, lex)
    assert one(out, "value") == [85000, 85000]


def test_engines(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "list-ng", 1, "engine", "3.5L V6"),
        ("b", "list-ng", 1, "engine", "2.4L 4 Cylinder"),
        ("c", "list-ng", 1, "engine", "6.0L 12 Cylinder"),
        ("d", "list-ng", 1, "engine", "1496 cc"),
        ("e", "list-ng", 1, "engine", "0"),
    ])
    out = normalize.normalize_engines(p, lr).orderBy("record_key").collect()
    assert [(r.displacement, r.units, r.block, r.cylinders) for r in out] == [
        (Decimal("3.500"), "L", "V6", 6),
        (Decimal("2.400"), "L", None, 4),
        (Decimal("6.000"), "L", None, 12),
        (Decimal("1496.000"), "cc", None, None),
    ]


def test_counts_and_years(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "list-ng", 1, "seats", "7(2)"),
        ("a", "list-ng", 2, "doors", "4/5 vrata"),
        ("a", "list-ng", 3, "registration", "2015/3"),
        ("a", "list-ng", 4, "Model Year", "July/1998"),
        ("a", "list-ng", 5, "year", "1949 or 2012."),
    ])
    assert one(normalize.normalize_counts(p, lr), "count") == [7, 4]
    assert one(normalize.normalize_years(p, lr), "year") == [2015, 2012]


def test_locations(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "comma-us", 1, "location", "Santiago, 51000"),
        ("b", "comma-us", 1, "location", "Beograd, Serbia"),
        ("c", "comma-us", 1, "location", "Austin, TX, 73301"),
    ])
    out = normalize.split_locations(p, lr, lex, sites).orderBy("record_key").collect()
    assert [(r.city, r.state_or_province) for r in out] == [(None, "Santiago"), ("Beograd", None), ("Austin", "TX")]


def test_condition_words(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "list-ng", 1, "condition", "Tokunbo"),
        ("b", "list-ng", 1, "condition", "novo vozilo"),
        ("c", "list-ng", 1, "condition", "Seminuevo"),
        ("d", "list-ng", 1, "condition", "excellent"),
    ])
    assert one(normalize.derive_condition_flags(p, lr), "is_used") == [1, 0, 1, None]


def test_colour_lists(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "list-ng", 1, "colour", "Red - Metallic"),
        ("a", "list-ng", 2, "colour", "White - Solid"),
        ("a", "list-ng", 2, "colour", "White - Solid"),
    ])
    assert one(normalize.normalize_color_lists(p, lr), "colors") == ["Red, White"]


def test_later_pair_wins_and_pages_without_pairs_survive(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [
        ("a", "list-ng", 1, "colour", "red"),
        ("a", "list-ng", 2, "Colour:", "blue"),
        ("b", "list-ng", 1, "unknown label", "x"),
    ])
    out = mapping.pivot_specs(p, lr).orderBy("record_key").collect()
    assert [(r.record_key, r.exterior_color) for r in out] == [("a", "blue"), ("b", None)]


def test_first_rule_wins_for_a_label(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [("a", "list-ng", 1, "Model Year", "2019")])
    assert one(mapping.map_labels_contains(p, lr), "field") == ["model"]


def test_repeated_rows_do_not_change_results(spark):
    sites, lr, lex = rules(spark)
    base = [("a", "list-ng", 1, "make", "Ford"), ("a", "list-ng", 2, "price", "1,000")]
    once = pairs(spark, base)
    twice = pairs(spark, base + base).repartition(3)
    assert sorted(normalize.listing_price_summary(once, lr, lex, sites).collect()) == sorted(
        normalize.listing_price_summary(twice, lr, lex, sites).collect()
    )


def test_mileages_are_truncated(spark):
    sites, lr, lex = rules(spark)
    p = pairs(spark, [("a", "comma-us", 1, "mileage", "12345.7 mi"), ("b", "comma-us", 1, "mileage", "1.23456万公里")])
    assert one(normalize.normalize_odometers(p, lr, sites, lex).orderBy("record_key"), "odometer_value") == [12345, 12345]
    assert one(normalize.expand_magnitudes(p, lr, sites, lex), "value") == [12345]
