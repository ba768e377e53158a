"""Reference implementations of the queries in DuckDB SQL, run against views named after the tables.

These statements deliberately favour readability over scalability. The tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Views in shared/, each listed after its dependencies.
_SHARED_VIEWS = (
    "feed_reports",
    "feed_positions",
    "feed_legs",
    "feed_totals",
    "fix_steps",
    "fix_stops",
    "csv_reports",
    "csv_positions",
    "grey_pixels",
    "grey_levels",
)
# SQL macros in shared/, called like functions. $1, $2, etc. are placeholders for the arguments.
_SHARED_FUNCTIONS = ("geodesic_km", "report_epoch")


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def statement(query_name: str) -> str:
    """Build a self-contained SQL statement for a query, adding shared views as CTEs and expanding macros."""
    body, ctes = _read(query_name), ""
    for name in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{name}\b", body + ctes):
            ctes = f"{name} AS MATERIALIZED (\n{_read(f'shared/{name}')}),\n{ctes}"
    sql = f"WITH {ctes}result AS (\n{body})\nSELECT * FROM result"
    return re.sub(rf"\b({'|'.join(_SHARED_FUNCTIONS)})\(([^()]*)\)", _expand_macro, sql)


def _expand_macro(call: re.Match) -> str:
    arguments = call[2].split(", ")
    return re.sub(
        r"\$(\d)",
        lambda placeholder: arguments[int(placeholder[1]) - 1],
        f"(\n{_read(f'shared/{call[1]}')})",
    )


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
