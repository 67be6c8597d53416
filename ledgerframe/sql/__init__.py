"""SQL statements of query results over the stored tables, used to test the DataFrame jobs.

Each ``<query>.sql`` file beside this module states, in DuckDB SQL over views
named after the stored tables, the rows one query returns.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name → SQL text, for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
