"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, key_cols=None, rel=1e-9, abs_=1e-9):
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key_cols:
        idx = [cols.index(k) for k in key_cols]
        got_map = {tuple(r[i] for i in idx): r for r in got}
        want_map = {tuple(r[i] for i in idx): r for r in want}
        assert len(got_map) == len(got), "duplicate keys in result"
        assert got_map.keys() == want_map.keys(), "key sets differ"
        pairs = [(got_map[k], want_map[k]) for k in want_map]
    else:
        pairs = list(zip(sorted(got, key=_key), sorted(want, key=_key)))
    for g, w in pairs:
        assert len(g) == len(w)
        for c, x, y in zip(cols, g, w):
            assert close(x, y, rel, abs_), f"column {c}: {x!r} != {y!r} in {g} vs {w}"
