"""DuckDB SQL that states what each query returns, straight from the raw tables.

Each ``<query>.sql`` file here is the final SELECT of one query; it runs
after the shared WITH-clause in ``star_prelude.sql``, which types and
filters the raw lines and builds the dimensions and the fact the same
way the Spark code does, written independently.  The tables
``retail_lines``, ``country_regions``, ``segment_rules`` and
``segment_actions`` must be registered under those names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = "star_prelude.sql"


def query_sql(name: str) -> str:
    """Full DuckDB statement for query ``name``: the shared prelude plus its SELECT."""
    body = (_HERE / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return (_HERE / PRELUDE).read_text().rstrip() + "\n" + body


def all_queries() -> dict[str, str]:
    """Every query that has a check statement, by query name."""
    return {p.stem: query_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.name != PRELUDE}
