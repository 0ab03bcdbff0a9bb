"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os


def duck_views(root: str):
    """A DuckDB connection with every table of ``root`` registered as a view under its name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if f != f else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list:
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return norm_rows(df.collect())


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, norm_rows(rel.fetchall())


def diff_summary(got: list, want: list, limit: int = 5) -> str:
    g, w = set(got), set(want)
    only_got = [r for r in got if r not in w][:limit]
    only_want = [r for r in want if r not in g][:limit]
    return f"rows {len(got)} vs {len(want)}; only in job: {only_got}; only in SQL: {only_want}"
