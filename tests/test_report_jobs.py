"""Report parsing checked against Python's JSON reader over the same table."""

from __future__ import annotations

import json
import math
import os

import duckdb

from orderlens.operators import reports as R
from orderlens.plans import report_jobs as J


def _python_rows(base_dir):
    rows = duckdb.sql(f"SELECT run_id, series_key, run_at, body FROM '{os.path.join(base_dir, 'model_reports.parquet')}'").fetchall()
    out = {}
    for run_id, key, run_at, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        ok = isinstance(doc, dict) and all(isinstance(v, dict) for v in doc.values())
        models = []
        if ok:
            for pos, (name, vals) in enumerate(doc.items(), start=1):
                def num(k):
                    v = vals.get(k)
                    if isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(v):
                        return float(v)
                    return None
                models.append((name, pos, num("RMSE"), num("MAE"), num("MAPE")))
        out[run_id] = (key, run_at, models)
    return out


def test_metrics_store_read(spark, sf001):
    want = _python_rows(sf001)
    got = {(r.run_id, r.model): r for r in J.metrics_store_read(spark, sf001).collect()}
    expected = {(rid, m[0]): m for rid, (_, _, ms) in want.items() for m in ms}
    assert got.keys() == expected.keys()
    for k, m in expected.items():
        r = got[k]
        assert (r.position, r.rmse, r.mae, r.mape) == m[1:]


def test_best_model(spark, sf001):
    want = _python_rows(sf001)
    got = {r.run_id: r for r in J.best_model(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for rid, (_, _, ms) in want.items():
        usable = [m for m in ms if m[2] is not None]
        best = min(usable, key=lambda m: (m[2], m[1])) if usable else None
        r = got[rid]
        assert r.n_models == len(usable)
        assert r.best_model == (best[0] if best else "lstm")
        assert r.best_rmse == (best[2] if best else None)


def test_current_model_choice(spark, sf001):
    want = _python_rows(sf001)
    latest = {}
    for rid, (key, run_at, _) in want.items():
        if key not in latest or (run_at, rid) > latest[key]:
            latest[key] = (run_at, rid)
    got = {r.series_key: r for r in J.current_model_choice(spark, sf001).collect()}
    assert {k: v[1] for k, v in latest.items()} == {k: r.run_id for k, r in got.items()}


def test_dirty_bodies(spark):
    # made-up report bodies for the test: NaN tokens, ties, non-object values, cut-off text
    bodies = [
        (1, '{"lstm": {"RMSE": 2.0}, "attention": {"RMSE": 2.0}, "transformer": {"RMSE": 1.0, "MAPE": NaN}}'),
        (2, '{"attention": {"RMSE": 3.0}, "lstm": {"RMSE": 3.0}}'),
        (3, '{"lstm": {"RMSE": NaN}}'),
        (4, '{"lstm": 5}'),
        (5, '{"lstm": {"RMSE": 1'),
        (6, ''),
        (7, '{}'),
    ]
    df = spark.createDataFrame(bodies, "run_id long, body string")
    best = {r.run_id: (r.best_model, r.best_rmse, r.n_models) for r in R.with_best_model(df).collect()}
    assert best[1] == ("transformer", 1.0, 3)
    assert best[2] == ("attention", 3.0, 2)
    assert best[3] == ("lstm", None, 0)
    for k in (4, 5, 6, 7):
        assert best[k] == ("lstm", None, 0)
    rows = R.report_rows(df.withColumn("series_key", df.run_id.cast("string"))
                         .withColumn("run_at", df.run_id.cast("timestamp"))).collect()
    assert sorted({r.run_id for r in rows}) == [1, 2, 3]
    nan_row = [r for r in rows if r.run_id == 1 and r.model == "transformer"][0]
    assert nan_row.mape is None and nan_row.position == 3
