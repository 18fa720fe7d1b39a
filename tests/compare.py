"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets: both sides are sorted on every column (NULL first) and
matched row by row; doubles match within a relative tolerance, since summation order
differs between engines.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("spice_prices", "price_feed_lines", "feed_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{round(v, 6):+.6e}")
    if isinstance(v, (list, tuple)):
        return (3, tuple(_key(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9,
            abs_tol: float = 1e-9, float_cols: set[int] | None = None) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} vs {len(duck_rows)}")
    # Sort on the non-float columns first so near-equal doubles do not reorder rows.
    def sort_key(r):
        exact = tuple(_key(v) for i, v in enumerate(r) if not isinstance(v, float))
        return exact + tuple(_key(v) for v in r if isinstance(v, float))
    a = sorted((tuple(r) for r in spark_rows), key=sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(u, v, rel, abs_tol) for u, v in zip(x, y)):
            problems.append(f"row {i}: {x!r} vs {y!r}")
            if len(problems) > 5:
                break
    return problems


def check(spark_df, sql: str, folder: str, **tol) -> list[str]:
    """Run ``sql`` in DuckDB and compare with the collected Spark DataFrame."""
    con = duck(folder)
    duck_rows = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    if names != spark_df.columns:
        return [f"columns {spark_df.columns} vs {names}"]
    return compare([tuple(r) for r in spark_df.collect()], duck_rows, **tol)
