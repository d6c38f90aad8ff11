"""Comparison helpers for the tests: multiset equality with float tolerance."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for name in ("trip_legs", "zones", "leg_points", "study_boundary"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    con.close()
    return out


def assert_same_multiset(got, want, label=""):
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).items())[:5]
        missing = list((cw - cg).items())[:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)}; extra {extra}; missing {missing}")
