"""Helpers to compare Spark results with DuckDB statements and with expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_result(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<table>.parquet`` of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_equal(got_rows, want_rows) -> None:
    """Two row collections are equal as multisets; floats within a small tolerance."""
    got, want = normalise(got_rows), normalise(want_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} of {len(got)} rows differ, first: {bad[:3]}"


def assert_matches_sql(spark_df, sql: str, base_dir: str) -> None:
    """A Spark result has the SQL statement's column names and rows."""
    columns, want = duckdb_result(sql, base_dir)
    assert columns == spark_df.columns
    assert_rows_equal([tuple(r) for r in spark_df.collect()], want)
