"""Text cleaning against a plain-Python version of the same rule, on made-up values and real pairs."""

from __future__ import annotations

import html
import re

from motorframe.plans import jobs
from tests.helpers import duck

FIELDS = ("make", "model", "trim", "exterior_color", "body_type", "location")


def clean(value):
    if value is None:
        return None
    text = re.sub(r"\s+", " ", html.unescape(value)).strip(" ")
    return text


def first_word(text):
    return None if text is None else text.split(" ")[0]


def test_clean_text_columns_match_plain_python(spark, sf001):
    mapped = duck(sf001).execute(f"""
        WITH pairs AS (SELECT DISTINCT * FROM spec_pairs),
        rules AS (SELECT site, pattern, field FROM label_rules WHERE match_kind = 'exact')
        SELECT p.record_key, p.pos, r.field, p.value
        FROM pairs p JOIN rules r ON r.site = p.site
            AND r.pattern = lower(trim(regexp_replace(trim(p.label, ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
                ':$', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(160)))
        WHERE r.field IN {FIELDS}
    """).fetchall()
    want = sorted((k, p, f, clean(v), first_word(clean(v))) for k, p, f, v in mapped)
    got = sorted(tuple(r) for r in jobs.clean_text_columns(spark, sf001).collect())
    assert got == want
    assert all(clean(c) == c for _, _, _, c, _ in got)


def test_clean_rule_on_made_up_values():
    # made-up values with entities, no-break spaces and line breaks
    assert clean("  Land&nbsp;Rover\n Defender\t110 ") == "Land Rover Defender 110"
    assert clean("Caf&eacute; &amp; Bar") == "Café & Bar"
    assert clean("   ") == ""
    assert first_word(clean("Mercedes-Benz  C 200")) == "Mercedes-Benz"
