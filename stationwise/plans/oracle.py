"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file computes the result of the query of that name
directly over the tables registered as views (observations, report_log,
stations). Tests run both and compare; the SQL is a statement of the
semantics, not a way of running the analyses.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("stationwise.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
