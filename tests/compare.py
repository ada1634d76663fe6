"""Row-set comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("retail_lines", "country_regions", "segment_rules", "segment_actions")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the raw tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    return ("s", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, f"{v:.6e}" if not math.isnan(v) else "nan"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    if a == b:
        return True
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return False
    if ka == "f" or kb == "f":
        fa, fb = float(va if ka != "l" else 0), float(vb if kb != "l" else 0)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y) for x, y in zip(va, vb))
    return False


def rows_match(left: list[tuple], right: list[tuple], ordered: bool = False) -> str | None:
    """None when the rows agree (as multisets, or in order); else a short description."""
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"row {i} differs:\n  spark  {x}\n  duckdb {y}"
    return None
