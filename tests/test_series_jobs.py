"""Daily-series jobs against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans import series_jobs as J
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (J.daily_rollup, J.DAILY_ROLLUP_SQL, ["city", "date"]),
    (J.daily_summary, J.DAILY_SUMMARY_SQL, ["date"]),
    (J.gap_filled_daily, J.GAP_FILLED_DAILY_SQL, ["city", "date"]),
    (J.lag_features, J.LAG_FEATURES_SQL, ["city", "date"]),
    (J.rolling_mean, J.ROLLING_MEAN_SQL, ["city", "date"]),
    (J.rolling_std, J.ROLLING_STD_SQL, ["city", "date"]),
    (J.ema, J.EMA_SQL, ["city", "date"]),
    (J.trend_diff, J.TREND_DIFF_SQL, ["city", "date"]),
    (J.pct_change, J.PCT_CHANGE_SQL, ["city", "date"]),
    (J.momentum, J.MOMENTUM_SQL, ["city", "date"]),
    (J.anomaly_flags, J.ANOMALY_FLAGS_SQL, ["city", "date"]),
    (J.chronological_split, J.CHRONOLOGICAL_SPLIT_SQL, ["city", "date"]),
    (J.restaurant_daily_features, J.RESTAURANT_DAILY_FEATURES_SQL, ["city", "restaurant", "date"]),
    (J.calendar_features, J.CALENDAR_FEATURES_SQL, ["date"]),
    (J.cyclical_features, J.CYCLICAL_FEATURES_SQL, ["date"]),
    (J.fourier_terms, J.FOURIER_TERMS_SQL, ["date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    want = duck(sf001).execute(sql).fetchall()
    assert_same_rows(job(spark, sf001), want, key, rel=1e-9, abs_=1e-9)


def test_daily_feature_table(spark, sf0001):
    df = J.daily_feature_job(spark, sf0001)
    assert len(df.columns) == 1 + 1 + 51
    assert df.count() > 0
    assert df.dropna().count() == df.count()
    lead = df.groupBy("city").agg({"date": "min"}).collect()
    assert lead


def test_ema_matches_pandas_with_nulls_and_long_series(spark):
    import numpy as np
    import pandas as pd

    from orderlens.operators import series as S
    # made-up revenue series for the test: three keys, one of a single row, with about 10% nulls
    rng = np.random.default_rng(5)
    rows = []
    for key, n in (("a", 300), ("b", 1), ("c", 130)):
        for i in range(n):
            v = None if rng.random() < 0.1 else float(rng.normal(100, 30))
            rows.append((key, pd.Timestamp("2022-01-01") + pd.Timedelta(days=i), v))
    pdf = pd.DataFrame(rows, columns=["city", "date", "x"])
    df = spark.createDataFrame(pdf).withColumn("date", F.to_date("date"))
    got = {(r.city, str(r.date)): r for r in S.add_ema_columns(df, "x", ["city"], block=16).collect()}
    for key, g in pdf.groupby("city"):
        for span in (7, 14, 30):
            want = g["x"].ewm(span=span, adjust=True).mean().to_numpy()
            for d, w in zip(g["date"], want):
                v = got[(key, str(d.date()))][f"x_ema_{span}"]
                if np.isnan(w):
                    assert v is None
                else:
                    assert abs(v - w) <= 1e-9 * max(1.0, abs(w))
