"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ("quotes", "posts", "trend", "quote_feed", "post_feed")


def duck(tables_dir: str, time_zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_of_spark(df, digits: int = 6):
    # Session time zone is UTC in tests, so naive datetimes are UTC.
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def _split(row):
    key = tuple(v if not isinstance(v, float) else None for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def same_rows(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    """Equal as multisets, floats compared with a tolerance."""
    if len(a) != len(b):
        return False
    groups_a, groups_b = {}, {}
    for rows, groups in ((a, groups_a), (b, groups_b)):
        for r in rows:
            k, f = _split(r)
            groups.setdefault(repr(k), []).append(f)
    if groups_a.keys() != groups_b.keys():
        return False
    for k, fa in groups_a.items():
        fb = groups_b[k]
        if len(fa) != len(fb):
            return False
        for x, y in zip(sorted(fa), sorted(fb)):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol) for p, q in zip(x, y)):
                return False
    return True


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    only_a = sorted(a - b, key=repr)[:limit]
    only_b = sorted(b - a, key=repr)[:limit]
    return f"spark={len(spark_rows)} sql={len(sql_rows)} only_spark={only_a} only_sql={only_b}"
