"""Suggested label rules: accuracy on whole tables, and independence of a site's own rules."""

from pyspark.sql import functions as F

from motorframe.operators import mapping
from motorframe.operators.suggestions import suggest_label_rules
from motorframe.plans import jobs
from motorframe.sources.tables import Tables
from tests.tables import frame, pairs


def test_most_rows_get_the_field_of_their_own_rule(spark, sf001):
    t = Tables(spark, sf001)
    found = jobs.suggest_label_rules(spark, sf001).cache()
    assert found.agg(F.sum("rows")).first()[0] == mapping.distinct_pairs(t.spec_pairs).count()
    assert found.count() == found.select("site", "label").distinct().count()
    wanted = mapping.exact_rules(t.label_rules).select("site", F.col("pattern").alias("label"), F.col("field").alias("wanted"))
    right = F.sum(F.when(F.col("field") == F.col("wanted"), F.col("rows")).otherwise(0)) / F.sum("rows")
    by_site = {r.site: r.right for r in found.join(wanted, ["site", "label"]).groupBy("site").agg(right.alias("right")).collect()}
    assert sum(by_site.values()) / len(by_site) >= 0.9
    assert by_site["carhaus-de"] >= 0.8  # no other site is in German


def test_a_site_without_rules_gets_the_same_fields(spark, sf001):
    t = Tables(spark, sf001)
    before = suggest_label_rules(t.spec_pairs, t.label_rules).where("site = 'carhaus-de'").collect()
    after = suggest_label_rules(t.spec_pairs, t.label_rules.where("site != 'carhaus-de'")).where("site = 'carhaus-de'").collect()
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)


def test_names_values_and_labels_that_fit_nothing(spark):
    # Made-up sites: the new one shares one label with the others and has two of its own.
    rows = [(f"{site}/{n}", site, pos, label, value)
            for site in ("a", "b") for n in range(6)
            for pos, label, value in [(1, "Mileage:", f"{n + 2}1.500 km"), (2, "Fuel", "Diesel"), (3, "Views", str(n))]]
    rows += [("new/1", "new", 1, " MILEAGE ", None), ("new/1", "new", 2, "Treibstoff", "diesel"), ("new/1", "new", 3, "Zzz", "§§"),
             ("new/1", "new", 4, "views", "3"), ("new/1", "new", 4, "views", "3")]
    known = [(site, 1, "exact", "mileage", "odometer") for site in "ab"] + [(site, 2, "contains", "fue", "fuel") for site in "ab"]
    label_rules = frame(spark, "label_rules", known)
    found = suggest_label_rules(pairs(spark, rows), label_rules)
    assert {tuple(r)[1:] for r in found.where("site = 'new'").collect()} == {
        ("mileage", 1, "odometer"), ("treibstoff", 1, "fuel"), ("zzz", 1, None), ("views", 1, None),
    }
    assert found.where("site = 'a' and label = 'fuel'").first().field == "fuel"
    assert suggest_label_rules(pairs(spark, rows), label_rules.limit(0)).where("field is not null").count() == 0
    assert suggest_label_rules(pairs(spark, []), label_rules).count() == 0
