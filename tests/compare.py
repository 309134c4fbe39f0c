"""Comparing a Spark result with a DuckDB statement over the same tables."""

import datetime
import glob
import math
import os

import duckdb


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def sort_key(row, key):
    return tuple((v is None, "" if v is None else v) for v in (row[k] for k in key))


def compare(spark_df, con, sql, key, rel=1e-9):
    cols = spark_df.columns
    got = [{c: _norm(r[c]) for c in cols} for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [{c: _norm(v) for c, v in zip(names, row)} for row in res.fetchall()]
    assert set(names) >= set(cols), (names, cols)
    got.sort(key=lambda r: sort_key(r, key))
    want.sort(key=lambda r: sort_key(r, key))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = []
    for g, w in zip(got, want):
        for c in cols:
            if not _close(g[c], w[c], rel):
                bad.append((c, {k: g[k] for k in key}, str(g[c])[:200], str(w[c])[:200]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:3]}"
