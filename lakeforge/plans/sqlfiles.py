"""Reference SQL kept beside the jobs.

Some jobs have a plain SQL statement of what they return, written for
DuckDB over the source tables registered as views under their own names.
The tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in the given package folder."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
