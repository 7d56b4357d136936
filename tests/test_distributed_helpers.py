"""Distributed helpers against brute-force versions on rows the tests build."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlens.operators.quantiles import approx_quantiles, exact_quantiles


def test_exact_quantiles_match_numpy_with_groups_and_nulls(spark):
    # made-up values for the test: repeated values, nulls, a one-value group and an all-null group
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.integers(0, 20, 501)]
    rows += [("b", float(v)) for v in rng.normal(size=64)]
    rows += [("c", 7.0), ("d", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.75]
    got = {r.g: r for r in exact_quantiles(df, ["x"], probs, ["g"]).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for i, p in enumerate(probs):
            assert abs(got[g][f"q_{i}"] - np.percentile(vals, 100 * p)) < 1e-12
        assert got[g].n == len(vals)
    assert "d" not in got or got["d"]["q_0"] is None
    approx = {r.g: r for r in approx_quantiles(df, ["x"], [0.5], ["g"]).collect()}
    for g in ("a", "b"):
        vals = np.sort([v for k, v in rows if k == g and v is not None])
        lo = np.searchsorted(vals, approx[g].q_0, side="left") + 1
        hi = np.searchsorted(vals, approx[g].q_0, side="right")
        assert approx[g].q_0 in vals
        target = len(vals) / 2
        assert lo - (0.01 * len(vals) + 1) <= target <= hi + (0.01 * len(vals) + 1)


def test_exact_quantiles_global_over_several_columns(spark):
    df = spark.range(1001).select((F.col("id") * 3 % 101).cast("double").alias("u"),
                                  F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).cast("double").alias("v"))
    got = {r.column_name: r for r in exact_quantiles(df, ["u", "v"], [0.1, 0.9]).collect()}
    pdf = df.toPandas()
    for c in ("u", "v"):
        vals = pdf[c].dropna().to_numpy()
        assert abs(got[c].q_0 - np.percentile(vals, 10)) < 1e-9
        assert abs(got[c].q_1 - np.percentile(vals, 90)) < 1e-9
