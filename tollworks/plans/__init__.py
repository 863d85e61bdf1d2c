"""Workloads composed from the operators: one module per business question.

Each module offers DataFrame-to-DataFrame functions and, for each named query, a
function of ``(spark, root)`` that reads the input tables under ``root`` and returns the
result.  Where plain SQL can state what a query returns, a ``sql/<query>.sql`` file
beside the code holds that statement for DuckDB over the same tables; the tests compare
the Spark plan against it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """SQL statements, keyed by query name, that state what a query returns."""
    folder = resources.files(__package__) / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
