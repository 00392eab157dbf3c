"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["daily_bars", "vendor_bars", "securities", "profile_payloads", "nasdaq_directory",
          "other_directory", "ticker_list_lines"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def mismatches(df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark frame and the statement; empty when they agree."""
    sc, sr = rows_of_spark(df)
    dc, dr = rows_of_sql(con, sql)
    problems = []
    if sc != dc:
        problems.append(f"columns differ: {sc} vs {dc}")
        return problems
    if len(sr) != len(dr):
        problems.append(f"row counts differ: spark {len(sr)} vs sql {len(dr)}")
    sr.sort(key=_sort_key)
    dr.sort(key=_sort_key)
    for a, b in zip(sr, dr):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= limit:
                break
    return problems
