"""Text expressions: Unicode-aware trimming, label normalisation, entity decoding."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Every character that \s matches under (?U): Unicode's white space, no-break space included.
WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` alone keeps tabs and newlines).

    Only the edges are looked at, where a regular expression would try every character of the text.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def norm_label(col: Column) -> Column:
    """Label as matched against rules: trimmed, one trailing ':' dropped, trimmed, lower case."""
    return F.lower(trim_ws(F.regexp_replace(trim_ws(col), ":$", "")))


def is_blank(col: Column) -> Column:
    """True for null or white-space-only text.

    Searching for one non-space character stops at the first one, where trimming
    would rewrite the whole text (page bodies included).
    """
    return col.isNull() | ~col.rlike(r"(?U)\S")


def has_digit(col: Column) -> Column:
    return F.coalesce(col.rlike("[0-9]"), F.lit(False))


def collapse_spaces(col: Column) -> Column:
    """Every Unicode white space to a space, runs collapsed to one, then trimmed."""
    return trim_ws(F.regexp_replace(col, r"(?U)\s+", " "))


def utc_iso(ts: Column) -> Column:
    """A timestamp as UTC text with six decimals and no zone, whatever the session's time zone."""
    micros = F.unix_micros(ts)
    day, rest = F.floor(micros / F.lit(86_400_000_000)).cast("int"), F.pmod(micros, F.lit(86_400_000_000))
    clock = F.format_string(
        "%02d:%02d:%02d.%06d",
        F.floor(rest / 3_600_000_000), F.floor(rest / 60_000_000) % 60, F.floor(rest / 1_000_000) % 60, rest % 1_000_000,
    )
    return F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), clock)


@pandas_udf(StringType())
def html_unescape(values: pd.Series) -> pd.Series:
    """Decode HTML character references (named, decimal and hex), Arrow-batched."""
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


@pandas_udf(StringType())
def fold_accents(values: pd.Series) -> pd.Series:
    """Letters with accents to their base letters (NFD, combining marks removed)."""
    import unicodedata

    def fold(v):
        if not isinstance(v, str):
            return v
        return "".join(c for c in unicodedata.normalize("NFD", v) if not unicodedata.combining(c))

    return values.map(fold)
