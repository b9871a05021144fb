"""Reference SQL kept beside the jobs.

Some jobs have a plain SQL statement of what they return, written for DuckDB
over the landing-zone tables registered as views under their own names. The
statements live as ``<job>.sql`` files next to the job's module and serve as
an independent check of the Spark plans in the tests. A statement whose first
line is ``-- starts with <file>`` continues that file, which holds what several
statements share; its name starts with an underscore.
"""

from __future__ import annotations

import os

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHARED = "-- starts with "


def _statement(folder: str, name: str) -> str:
    with open(os.path.join(folder, name), encoding="utf-8") as fh:
        text = fh.read()
    if text.startswith(_SHARED):
        first, text = text.split("\n", 1)
        text = _statement(folder, first.removeprefix(_SHARED)) + text
    return text


def reference_sql() -> dict[str, str]:
    """Every ``<job>.sql`` statement in the package, by job name."""
    return {
        name.removesuffix(".sql"): _statement(folder, name)
        for folder, _, files in os.walk(_PACKAGE_DIR)
        for name in sorted(files)
        if name.endswith(".sql") and not name.startswith("_")
    }
