"""Joining small rule tables: a checked broadcast and per-site rule arrays."""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule tables are fixed-size dictionaries; a rule input above this many rows is
# treated as data and joined with a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 200_000


def rows_up_to(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> int:
    """Rows of ``df``, or ``max_rows + 1`` if there are more.

    The count stops there, so it stays cheap whatever the table's size, and it is
    remembered on the DataFrame object, so a rule table read once is counted once.
    """
    known = getattr(df, "_motorframe_rows", None)
    if known is None:
        known = df._motorframe_rows = df.limit(max_rows + 1).count()
    return known


def bounded_broadcast(df: DataFrame, *sources: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven bounded, else ``df`` unchanged.

    ``sources`` are the rule tables ``df`` is derived from.  A rule for all sites is
    copied to each of them, so a derived table can hold as much as the product of
    its sources.  If even that is small, ``df`` itself need not be counted.  Beyond
    the bound Spark plans an ordinary shuffled join.
    """
    if prod(max(1, rows_up_to(s, max_rows)) for s in sources or (df,)) <= max_rows or rows_up_to(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


def computed_once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once, although a lambda in ``use`` names it for every rule."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def first_rule(rules: Column, predicate) -> Column:
    """The first (lowest priority) element of a sorted rule array matching ``predicate``."""
    return F.try_element_at(F.filter(rules, predicate), F.lit(1))
