"""Expected results of the queries, stated in SQL (DuckDB dialect).

One file per query, named after it, over the raw tables registered as views
under their own names.  The files are written independently of the Spark
plans -- per feature, with window functions where the Spark plan fuses
aggregations -- so comparing the two checks the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def expected_result_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query whose result SQL can state."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
