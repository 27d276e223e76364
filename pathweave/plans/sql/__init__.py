"""Reference SQL, in DuckDB's dialect, for queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module computes the same table as the
job of that name, over the landed tables registered as views under their
names.  Tests compare the Spark jobs with these.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
