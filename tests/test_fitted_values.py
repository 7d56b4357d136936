"""Fitted and derived columns compared value by value with pandas."""

import numpy as np
import pandas as pd
import pytest

from orderlens.operators import prepare as P
from orderlens.plans import prepare_jobs, regression_jobs, series_jobs


@pytest.fixture(scope="module")
def orders(sf0001):
    o = pd.read_parquet(f"{sf0001}/order_lines.parquet").drop_duplicates("order_id")
    return o.assign(day=o["datetime"].dt.normalize())


def group_filled(o, known):
    """Gaps of the median columns filled from ``known`` by city and category, then overall after that fill."""
    o, known = o.copy(), known.copy()
    for c in P.MEDIAN_COLUMNS:
        medians = known.groupby(["city", "category"])[c].median()
        fill = lambda d: d[c].fillna(pd.Series(medians.reindex(pd.MultiIndex.from_frame(d[["city", "category"]])).to_numpy(), d.index))
        overall = fill(known).median()
        o[c] = fill(o).fillna(overall)
    return o


def test_preprocessed_orders(spark, sf0001, orders):
    o = group_filled(orders, orders)
    for c in P.MODE_COLUMNS:
        o[c] = o[c].fillna(o[c].value_counts().sort_index().idxmax())
    for c in P.CAP_COLUMNS:
        q1, q3 = o[c].quantile(0.25), o[c].quantile(0.75)
        o[c] = o[c].clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    mean = o["total_amount"].mean()
    for c in P.TARGET_ENCODED:
        stats = o.groupby(c)["total_amount"].agg(["sum", "count"])
        o[f"{c}_encoded"] = o[c].map((stats["sum"] + 10 * mean) / (stats["count"] + 10))
    for c in P.LABEL_COLUMNS:
        o[f"{c}_le"] = o[c].map({v: i for i, v in enumerate(sorted(o[c].unique()))})
    found = prepare_jobs.preprocess_orders(spark, sf0001).toPandas().set_index("order_id").sort_index()
    want = o.set_index("order_id").sort_index()
    for c in [*P.SCALED_MEASURES, *P.ENCODED]:
        values = want[c].astype(float)
        scaled = (values - values.min()) / ((values.max() - values.min()) or 1)
        np.testing.assert_allclose(found[c].astype(float), scaled, atol=1e-9, err_msg=c)


def test_uploads_use_the_stored_parameters(spark, sf0001, monkeypatch):
    first = prepare_jobs.preprocess_uploaded_orders(spark, sf0001).collect()
    monkeypatch.setattr(prepare_jobs, "fit_preprocessing", None)
    assert first and sorted(prepare_jobs.preprocess_uploaded_orders(spark, sf0001).collect(), key=str) == sorted(first, key=str)


def test_daily_features(spark, sf0001, orders):
    days = np.sort(orders["day"].unique())
    o = group_filled(orders, orders[orders["day"] <= days[int(len(days) * 0.7) - 1]])
    daily = o.groupby(["city", "day"]).agg(revenue=("total_amount", "sum"), rating=("rating", "mean"), prep=("preparation_time", "mean")).reset_index()
    by_city = daily.groupby("city")["revenue"]
    daily["lag"], daily["mean"] = by_city.shift(7), by_city.transform(lambda s: s.rolling(30, min_periods=1).mean())
    daily["std"], daily["diff"] = by_city.transform(lambda s: s.rolling(7, min_periods=1).std()), by_city.diff()
    daily = daily[by_city.cumcount() >= 30]
    found = series_jobs.daily_feature_job(spark, sf0001).toPandas()
    found = found.assign(day=pd.to_datetime(found["date"])).merge(daily, on=["city", "day"], how="outer")
    assert len(found) == len(daily)
    for ours, theirs in (("daily_revenue", "revenue"), ("avg_rating", "rating"), ("avg_prep_time", "prep"), ("daily_revenue_lag_7", "lag"),
                         ("daily_revenue_roll_mean_30", "mean"), ("daily_revenue_roll_std_7", "std"), ("trend_diff_1", "diff")):
        np.testing.assert_allclose(found[ours], found[theirs], atol=1e-6, err_msg=ours)
    assert (found["day_of_week"] == found["day"].dt.dayofweek).all() and (found["day_of_year_feat"] == found["day"].dt.dayofyear).all()
    assert (found["quarter"] == found["day"].dt.quarter).all() and (found["week_of_year"] == found["day"].dt.isocalendar().week).all()


def test_forecast_ranking_follows_the_forecasts(spark, sf0001):
    ranked = regression_jobs.forecast_ranking(spark, sf0001).toPandas()
    forecasts = regression_jobs.revenue_regression(spark, sf0001).toPandas()
    for city, rows in ranked.groupby("city"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1)) and rows["rmse"].is_monotonic_increasing
        own = forecasts[forecasts["city"] == city]
        error = (own["actual"] - own["predicted"]).to_numpy()
        got = rows[rows["model"] == regression_jobs.MODEL].iloc[0]
        np.testing.assert_allclose([got["rmse"], got["mae"]], [np.sqrt(np.mean(error**2)), np.mean(np.abs(error))], rtol=1e-6)
