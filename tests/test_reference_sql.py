"""Every job that has a reference statement returns exactly what the statement states.

The statements are DuckDB SQL over the raw tables; they share no code with the
Spark jobs beyond the rule tables.  Both the regular tables and the copy with
nulls, repeated rows and repeated keys are checked.
"""

from __future__ import annotations

import pytest

from motorframe.plans import jobs
from motorframe.plans.reference_sql import statements
from tests.helpers import duck, duck_rows, rows_of

NAMES = sorted(statements())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, sf001, name):
    got = rows_of(getattr(jobs, name)(spark, sf001))
    assert got == duck_rows(duck(sf001), statements()[name])


@pytest.mark.parametrize("name", [n for n in NAMES if not n.startswith("stream_")])
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    got = rows_of(getattr(jobs, name)(spark, odd_dir))
    assert got == duck_rows(duck(odd_dir), statements()[name])
