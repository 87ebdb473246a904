"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file each.

Each file reads the input tables as views named after them (ids as stored)
and is used by the tests to check the Spark job against an independent
formulation."""

from __future__ import annotations

from importlib import resources


def duckdb_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
