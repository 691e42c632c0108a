"""Row-set comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb

TABLES = ("catalog_raw", "seed_lists", "scoring_requests", "type_predictions", "stop_terms", "documents")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # The Spark JVM shares the machine; keep DuckDB well inside the rest.
    con.execute("SET memory_limit = '4GB'")
    con.execute("SET threads = 4")
    # Spill into a fresh scratch folder, not the working directory.
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='duck-spill-')}'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, cols, digits):
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql, cols, digits):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c], digits) for c in cols))
    return sorted(out, key=_key)


def assert_same(df, con, sql, digits: int = 6):
    cols = df.columns
    got = spark_rows(df, cols, digits)
    try:
        want = duck_rows(con, sql, cols, digits)
    finally:
        con.close()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
