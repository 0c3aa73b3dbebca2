"""Label/value pairs to listing fields: exact and substring rules, precedence, pivot.

Three orders decide which value wins, and each is carried as a column:
  * the first *rule* wins for a label (lowest ``priority``);
  * the last *pair* wins for a field (largest ``pos``);
  * the preferred *section* wins across tables (main, extra, unsectioned).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.functions.rules import bounded_broadcast
from motorframe.functions.text import is_blank, norm_label, trim_ws

# The listing fields a label rule can name, in listing order.
FIELDS = [
    "make", "model", "trim", "year", "registration_year", "odometer", "transmission",
    "fuel", "body_type", "exterior_color", "interior_color", "engine", "doors", "seats",
    "drive_train", "condition", "vin", "location", "price", "msrp", "steering_position",
]


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Spec pairs with exact repeated rows once (a row is identified by record and pos)."""
    return pairs.dropDuplicates(["record_key", "pos"])


def exact_rules(label_rules: DataFrame) -> DataFrame:
    """Exact rules reduced to one field per (site, pattern): the lowest priority wins."""
    return (
        label_rules.where(F.col("match_kind") == "exact")
        .groupBy("site", "pattern")
        .agg(F.min_by("field", "priority").alias("field"))
    )


def map_labels_exact(pairs: DataFrame, label_rules: DataFrame, dedupe: bool = True) -> DataFrame:
    """Pairs whose normalised label equals an exact rule of their site, with ``field``.

    Keeps all columns of ``pairs``; unknown labels drop out.  ``dedupe=False`` is for
    callers whose result does not change with repeated rows (max_by and min_by picks).
    """
    src = distinct_pairs(pairs) if dedupe else pairs
    rules = bounded_broadcast(
        exact_rules(label_rules).select(
            F.col("site").alias("rule_site"), F.col("pattern"), F.col("field")
        ),
        label_rules,
    )
    keyed = src.withColumn("norm", norm_label(F.col("label")))
    joined = keyed.join(
        rules, (keyed["site"] == rules["rule_site"]) & (keyed["norm"] == rules["pattern"])
    )
    return joined.drop("rule_site", "pattern", "norm")


def label_fields(pairs: DataFrame, label_rules: DataFrame, dedupe: bool = True) -> DataFrame:
    """All pairs with their exact-rule ``field`` (null when the label maps to none)."""
    src = distinct_pairs(pairs) if dedupe else pairs
    rules = bounded_broadcast(
        exact_rules(label_rules).select(
            F.col("site").alias("rule_site"), F.col("pattern"), F.col("field")
        ),
        label_rules,
    )
    keyed = src.withColumn("norm", norm_label(F.col("label")))
    joined = keyed.join(
        rules,
        (keyed["site"] == rules["rule_site"]) & (keyed["norm"] == rules["pattern"]),
        "left",
    )
    return joined.drop("rule_site", "pattern", "norm")


def site_label_rules(label_rules: DataFrame) -> DataFrame:
    """Per site: exact rules as a map (normalised label -> (priority, field)) and the
    substring rules as a priority-sorted array.

    An exact rule is then a hash lookup per row and only the few substring rules
    are scanned, which keeps the per-row work small.
    """
    exact = (
        label_rules.where(F.col("match_kind") == "exact")
        .groupBy("site", "pattern")
        .agg(F.min(F.struct("priority", "field")).alias("hit"))
        .groupBy("site")
        .agg(F.map_from_entries(F.collect_list(F.struct("pattern", "hit"))).alias("exact_rules"))
    )
    contains = (
        label_rules.where(F.col("match_kind") == "contains")
        .groupBy("site")
        .agg(F.array_sort(F.collect_list(F.struct("priority", "pattern", "field"))).alias("contains_rules"))
    )
    return exact.join(contains, "site", "full_outer")


def rule_field(norm: Column) -> Column:
    """Field of the lowest-priority exact or substring rule matching ``norm``.

    Needs the columns of ``site_label_rules`` joined to the row.
    """
    return chosen_field(*rule_hits(norm))


def rule_hits(norm: Column) -> tuple[Column, Column]:
    """The exact rule and the first substring rule that match ``norm``; null where none does."""
    exact = F.try_element_at(F.col("exact_rules"), norm)
    sub = F.try_element_at(
        F.filter(F.coalesce(F.col("contains_rules"), F.array()), lambda r: norm.contains(r["pattern"])), F.lit(1)
    )
    return exact, sub


def chosen_field(exact: Column, sub: Column) -> Column:
    """Field of the rule with the lower priority; the exact one wins a tie."""
    use_sub = sub.isNotNull() & (exact.isNull() | (sub["priority"] < exact["priority"]))
    return F.when(use_sub, sub["field"]).otherwise(exact["field"])


def map_labels_contains(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Exact and substring rules in one priority order; the first matching rule wins.

    The site's rules travel in one broadcast row (an exact-rule map and a short
    substring list), so each pair is mapped without row multiplication or shuffle.
    """
    src = distinct_pairs(pairs).withColumn("norm", norm_label(F.col("label")))
    joined = src.join(bounded_broadcast(site_label_rules(label_rules), label_rules), "site", "inner")
    return (
        joined.withColumn("field", rule_field(F.col("norm")))
        .where(F.col("field").isNotNull())
        .select("record_key", "pos", "site", "field", "value")
    )


def _last_value(field: str, value: Column | None = None, keep: Column | None = None) -> Column:
    """Value of the pair with the largest pos among those of ``field`` passing ``keep``."""
    value = F.col("value") if value is None else value
    cond = (F.col("field") == field) & value.isNotNull()
    if keep is not None:
        cond = cond & keep
    return F.max(F.when(cond, F.struct(F.col("pos").alias("p"), value.alias("v"))))["v"]


def pivot_specs(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    """One wide row per record: each field holds its last non-null mapped value.

    Every record of ``pairs`` appears, also with no mapped pair.  The pivot is a
    single ``groupBy(record_key)`` with one filtered ``max_by`` per field; repeated
    rows cannot change a ``max_by``, so no separate deduplication shuffle is run.
    """
    mapped = label_fields(pairs, label_rules, dedupe=False)
    return mapped.groupBy("record_key").agg(
        F.first("site").alias("site"), *[_last_value(f).alias(f) for f in FIELDS]
    )


def last_nonblank(mapped: DataFrame, fields: list[str]) -> DataFrame:
    """Per record, the trimmed value of the last mapped pair of each field that is not blank."""
    keep = ~is_blank(F.col("value"))
    return mapped.groupBy("record_key").agg(
        F.first("site").alias("site"),
        *[_last_value(f, trim_ws(F.col("value")), keep).alias(f) for f in fields],
    )


def section_rank() -> Column:
    """Preference of a pair's section: main 1, extra 2, none 3."""
    return F.when(F.col("section") == "main", 1).when(F.col("section") == "extra", 2).otherwise(3)


def coalesce_field_sources(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Per record and field: the best-ranked section with a non-blank value, its last pair."""
    mapped = map_labels_exact(pairs, label_rules, dedupe=False).where(~is_blank(F.col("value")))
    order = F.struct((-section_rank()).alias("rank"), F.col("pos"))
    best = mapped.groupBy("record_key", "field").agg(
        F.max_by(F.struct("value", "section"), order).alias("best")
    )
    return best.select("record_key", "field", "best.value", "best.section")


def route_layouts(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Make from the main rows; only records whose main rows have none use the extra rows.

    One ``groupBy(record_key)`` over all pairs, so records without a make still
    appear (with nulls) and no join back is needed.
    """
    mapped = label_fields(pairs, label_rules, dedupe=False)
    cond = (
        (F.col("field") == "make")
        & F.col("section").isin("main", "extra")
        & ~is_blank(F.col("value"))
    )
    rank = F.when(F.col("section") == "main", 1).otherwise(2)
    pick = F.struct(trim_ws(F.col("value")).alias("make"), F.col("section").alias("source"))
    best = mapped.groupBy("record_key").agg(
        F.max_by(F.when(cond, pick), F.when(cond, F.struct((-rank).alias("r"), F.col("pos")))).alias(
            "best"
        )
    )
    return best.select(
        "record_key", F.col("best.make").alias("make"), F.col("best.source").alias("source")
    )
