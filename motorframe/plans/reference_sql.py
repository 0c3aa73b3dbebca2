"""DuckDB statements that state what a job returns, for testing the Spark jobs.

A statement is a module-level constant ``<JOB>_SQL`` in one of the modules listed
below, or a ``<job>.sql`` file beside the operator modules.  The statements read
the tables as views named like the tables.
"""

from __future__ import annotations

import importlib
from importlib import resources

_MODULES = (
    "motorframe.operators.pairs_sql",
    "motorframe.operators.catalog_sql",
    "motorframe.operators.crawl_sql",
    "motorframe.operators.records_sql",
    "motorframe.operators.pages_sql",
    "motorframe.operators.monitor_sql",
)
_FOLDERS = ("motorframe.operators",)


def statements() -> dict[str, str]:
    """All reference statements, keyed by job name."""
    found: dict[str, str] = {}
    for name in _MODULES:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    for pkg in _FOLDERS:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found


def statement(name: str) -> str:
    return statements()[name]
