"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file beside the jobs reads the raw tables registered as
views under their names.  A file whose first line is ``-- with base`` is
prefixed with the shared common table expressions of ``_base.sql`` (clean,
flattened categories, names, enriched rows and the fact).  The tests compare
the Spark jobs with these statements, result for result.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, one ``.sql`` file per query in this package."""
    folder = resources.files(__package__)
    base = folder.joinpath("_base.sql").read_text().strip()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            text = entry.read_text()
            if text.startswith("-- with base"):
                text = f"WITH {base}\n{text.split(chr(10), 1)[1]}"
            out[entry.name[:-4]] = text
    return out
