"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("bank_customers", "bank_transactions", "loan_offers")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row, digits: int):
    out = []
    for x in row:
        if isinstance(x, float):
            x = float(f"{x:.{digits}g}") if x else 0.0
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def normalise(rows, digits: int = 6) -> list[tuple]:
    """Rows with NaN as NULL, sorted by their values rounded to ``digits``."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: _key(r, digits))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(df: DataFrame, folder: str, sql: str, rel: float = 1e-9) -> None:
    """Same columns and, after sorting, the same rows; floats within ``rel``."""
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(expected)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w))]
    assert not bad, bad[:5]
