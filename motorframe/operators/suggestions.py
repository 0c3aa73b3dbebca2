"""Field suggestions for the labels of a new site, learned from the sites that have rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorframe.functions.rules import bounded_broadcast
from motorframe.functions.text import collapse_spaces, is_blank, norm_label
from motorframe.operators.mapping import distinct_pairs, exact_rules, rule_field, site_label_rules
from motorframe.session import ensure_checkpoint_dir

# How much each kind of evidence counts: the whole label, its letter triples, the words of its
# values, and the pattern of digits and letters in them.
WEIGHTS = {"label": 3.0, "letters": 1.0, "word": 1.0, "shape": 1.0}
# A share of a field's labels or values that is as good as none.
RARE = 0.001
# Evidence below this is chance: a common word or two, or a pattern that many fields have.
LEAST_SCORE = 2.0
NO_FIELD = ""


def value_shape(value: Column) -> Column:
    """Digits as 9, words as a, long codes of digits and letters as c: '12 345 km' gives '99 999 a'."""
    coded = F.regexp_replace(value, r"\b(?=\p{L}*[0-9])(?=[0-9]*\p{L})[\p{L}0-9]{10,}\b", "\u0001")
    letters = F.regexp_replace(coded, r"\p{L}+(?: \p{L}+)*", "a")
    return F.substring(F.translate(F.regexp_replace(letters, "[0-9]", "9"), "\u0001", "c"), 1, 24)


def value_words(value: Column) -> Column:
    """Words of a value; numbers of three digits or more keep only their length."""
    words = F.filter(F.split(value, r"[^\p{L}\p{M}0-9]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.when(word.rlike("[0-9]{3}"), F.regexp_replace(word, "[0-9]", "9")).otherwise(word))


def _evidence(kind: str, tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.struct(F.lit(kind).alias("kind"), token.alias("token")))


def _label_evidence(label: Column) -> Column:
    padded = F.concat(F.lit(" "), label, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1)))
    triples = F.transform(starts, lambda at: F.substring(padded, at, F.lit(3)))
    return F.concat(_evidence("label", F.array(label)), _evidence("letters", triples))


def suggest_label_rules(pairs: DataFrame, label_rules: DataFrame) -> DataFrame:
    """The listing field that each site's labels most likely stand for: ``site, label, rows, field``.

    Every site is treated as new: its own rules are never used for it. A label is compared with
    the labels of each field on all other sites, by its name and by its values, so that a label in
    a language that no other site uses can still be recognised. Each label of a field counts the
    same, however many rows its site has. ``field`` is null where nothing fits, or where the label
    is most like those that other sites leave without a rule.

    Labels are normalised as for exact rules, and exact repeated rows count once. Values are
    reduced to counts per label before anything is joined.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    values = (
        distinct_pairs(pairs)
        .select("site", norm_label(F.col("label")).alias("label"), F.lower(collapse_spaces(F.col("value"))).alias("value"))
        .groupBy("site", "label", "value")
        .agg(F.count("*").alias("rows"))
    )
    labels = values.groupBy("site", "label").agg(F.sum("rows").alias("rows")).checkpoint()

    ruled = label_rules.select("site").distinct()
    exact = exact_rules(label_rules).withColumnRenamed("pattern", "label")
    contains = bounded_broadcast(site_label_rules(label_rules), label_rules)
    known = (
        labels.select("site", "label")
        .union(exact.select("site", "label"))
        .distinct()
        .join(bounded_broadcast(ruled, label_rules), "site")  # a site without rules says nothing about its labels
        .join(bounded_broadcast(exact, label_rules), ["site", "label"], "left")
        .join(contains, "site", "left")
        .select("site", "label", F.coalesce("field", rule_field(F.col("label")), F.lit(NO_FIELD)).alias("field"))
    )

    tokens = F.concat(_evidence("word", value_words(F.col("value"))), _evidence("shape", F.array(value_shape(F.col("value")))))
    seen = values.where(~is_blank(F.col("value"))).select("site", "label", "rows", F.inline(tokens))
    named = labels.select("site", "label").union(exact.select("site", "label")).distinct()
    counted = seen.union(named.select("site", "label", F.lit(1).alias("rows"), F.inline(_label_evidence(F.col("label")))))
    counted = counted.groupBy("site", "label", "kind", "token").agg(F.sum("rows").alias("n")).checkpoint()
    totals = counted.groupBy("site", "label", "kind").agg(F.sum("n").alias("total"))
    shares = counted.join(totals, ["site", "label", "kind"]).withColumn("share", F.col("n") / F.col("total"))

    # A field's profile is the mean over its labels on other sites: all sites' sum less the own one.
    own = shares.join(known, ["site", "label"]).groupBy("site", "field", "kind", "token").agg(F.sum("share").alias("own"))
    everywhere = own.groupBy("field", "kind", "token").agg(F.sum("own").alias("all"))
    own_labels = known.groupBy("site", "field").agg(F.count("*").alias("own_labels"))
    all_labels = own_labels.groupBy("field").agg(F.sum("own_labels").alias("all_labels"))

    others = F.col("all_labels") - F.coalesce("own_labels", F.lit(0))
    mean = F.greatest(F.col("all") - F.coalesce("own", F.lit(0.0)), F.lit(0.0)) / others
    weight = F.element_at(F.create_map(*[F.lit(x) for pair in WEIGHTS.items() for x in pair]), F.col("kind"))
    scores = (
        shares.join(everywhere, ["kind", "token"])
        .join(own, ["site", "field", "kind", "token"], "left")
        .join(all_labels, "field")
        .join(own_labels, ["site", "field"], "left")
        .where(others > 0)
        .groupBy("site", "label", "field")
        .agg(F.sum(weight * F.col("share") * F.log1p(mean / RARE)).alias("score"))
    )
    best = scores.groupBy("site", "label").agg(F.max(F.struct(F.round("score", 9).alias("score"), "field")).alias("best"))
    fits = (F.col("best.score") >= LEAST_SCORE) & (F.col("best.field") != NO_FIELD)
    return labels.join(best, ["site", "label"], "left").select("site", "label", "rows", F.when(fits, F.col("best.field")).alias("field"))
