"""Helpers that compare a Spark result with SQL of the expected result, run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("match_docs", "match_listings", "match_index", "team_snapshots", "team_members",
               "matchups", "public_matches", "band_dumps", "odds_pages", "url_ledger",
               "band_cursor")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, con, sql, columns=None, digits: int = 9):
    """Spark rows and SQL rows are equal as multisets (floats rounded)."""
    columns = columns or spark_df.columns
    got = Counter(tuple(_norm(v, digits) for v in r) for r in rows_of_spark(spark_df, columns))
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    idx = [names.index(c) for c in columns]
    want = Counter(tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
    return sum(want.values())
