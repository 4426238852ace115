"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<query>.sql`` file in this package computes one job's result from the
raw tables registered as views under their own names; the tests compare the
Spark jobs with them. Files that start with ``-- uses warehouse`` build on
the star-schema views of ``warehouse_views.sql``.
"""

from __future__ import annotations

from importlib import resources

WAREHOUSE_VIEWS = "warehouse_views"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(package: str | None = None) -> dict[str, str]:
    """Query name -> full SQL text (warehouse views inlined as CTEs where used)
    for the ``.sql`` files of ``package`` (this one by default)."""
    out = {}
    views = _read(WAREHOUSE_VIEWS).strip().rstrip(";")
    for entry in resources.files(package or __package__).iterdir():
        name = entry.name
        if not name.endswith(".sql") or name == f"{WAREHOUSE_VIEWS}.sql":
            continue
        text = entry.read_text().strip().rstrip(";")
        if text.startswith("-- uses warehouse"):
            body = text.split("\n", 1)[1]
            text = f"{views},\n{body.strip().removeprefix('WITH').strip()}" \
                if body.strip().upper().startswith("WITH") else f"{views}\n{body}"
        out[name[:-4]] = text
    return out
