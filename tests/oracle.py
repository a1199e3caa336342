"""Compare a Spark result with a DuckDB reference query as multisets of rows.

Floating-point values match within a relative tolerance (engines add in
different orders); everything else must match exactly.  NaN equals NaN and
NULL equals NULL.
"""

from __future__ import annotations

import math
import os

import duckdb

FEED_NAMES = ("daily_reports", "vaccination_reports", "country_population", "population_by_year")
REL_TOL = 1e-9
ABS_TOL = 1e-6


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("v", v.replace(tzinfo=None))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return ("v", v)


def _sort_key(row):
    def k(x):
        tag, v = x
        if v is None:
            return (0, "")
        if tag == "f":
            if math.isnan(v):
                return (3, "")
            return (1, round(v, 3) if math.isfinite(v) else v)
        if tag == "l":
            return (2, repr(v))
        return (2, repr(v))

    return tuple(k(x) for x in row)


def _close(a, b) -> bool:
    ta, va = a
    tb, vb = b
    if va is None or vb is None:
        return va is None and vb is None
    if ta == "f" or tb == "f":
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if ta == "l" and tb == "l":
        return len(va) == len(vb) and all(_close(x, y) for x, y in zip(va, vb))
    return va == vb


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty if equal)."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return [f"columns differ: spark {s_cols} vs sql {d_cols}"]
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {[v for _, v in a]} != sql {[v for _, v in b]}")
            if len(problems) >= limit:
                break
    return problems
