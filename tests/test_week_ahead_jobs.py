"""Week-ahead forecasts on small order feeds made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderlens.operators.reports import report_rows
from orderlens.operators.week_ahead import TreeSettings
from orderlens.plans import week_ahead_jobs as J
from orderlens.session import output_path

START = dt.datetime(2023, 1, 2, 12)


def feed(spark, folder, rows):
    """A folder with an order feed of ``(city, restaurant, day number, amount)`` and a calendar of one holiday."""
    orders = [(f"ORD-{n}", city, restaurant, START + dt.timedelta(days=day), float(amount)) for n, (city, restaurant, day, amount) in enumerate(rows)]
    spark.createDataFrame(orders, "order_id string, city string, restaurant string, datetime timestamp_ntz, total_amount double").write.parquet(
        f"{folder}/order_lines.parquet")
    spark.createDataFrame([(5, 2)], "month int, day int").write.parquet(f"{folder}/holiday_calendar.parquet")
    return str(folder)


def weekly(day):
    return 100 + 50 * (day % 7)


def test_weekly_series_go_on_and_short_ones_get_forecasts(spark, tmp_path, monkeypatch):
    rows = [("a", "Big" if day % 2 else "BIG ", day, weekly(day)) for day in range(120)] + [("a", "Small", day, weekly(day) / 10) for day in range(120)]
    base = feed(spark, tmp_path / "in", rows + [("b", "New", 119, 80), ("b", "New", 119, 10)])
    found = J.next_week_forecast(spark, base).collect()
    assert len(found) == 3 * 7 and {r.step for r in found} == set(range(1, 8))
    ahead = {(r.restaurant, (r.date - START.date()).days): r for r in found}
    big = next(name for name, _ in ahead if name.strip().lower() == "big")
    for day in range(120, 127):
        assert abs(ahead[big, day].predicted - weekly(day)) < 5 and ahead[big, day].seasonal_naive == weekly(day)
        assert abs(ahead["Small", day].predicted - weekly(day) / 10) < 0.5
        assert math.isfinite(ahead["New", day].predicted) and ahead["New", day].seasonal_naive == (90 if day == 126 else None)
        assert ahead[big, day].is_holiday == (day == 120)

    reports = report_rows(spark.read.parquet(output_path(spark, "metrics_store"))).where("series_key = 'next_week'")
    assert {r.model for r in reports.collect()} >= {"boosted_trees", "seasonal_naive", "linear_trend"}

    # The stored model scores the same feed again without being fitted.
    monkeypatch.setattr(J.WA, "fit_trees", None)
    assert sorted(J.next_week_forecast(spark, base).collect()) == sorted(found)


@pytest.fixture
def two_settings(monkeypatch):
    monkeypatch.setattr(J, "SETTINGS", [TreeSettings(depth=2, rounds=4), TreeSettings(depth=1, rounds=4)])


def city_rows(last=100, later=1.0):
    """Two cities, one with orders on every third day only; amounts from day 55 on are multiplied."""
    return [(city, "r", day, (weekly(day) + day * 7 % 13) * (later if day >= 55 else 1)) for city, step in (("a", 1), ("b", 3)) for day in range(0, last, step)]


def forecasts_of(days, known, later):
    """Pairs of origin and day ahead, counted one by one."""
    valid = [d for d in days if known <= d < known + later]
    origins = [max(d for d in days if d < known), *valid]
    return sum(min(7, sum(d > origin for d in valid)) for origin in origins)


def test_tuning_counts_reuses_and_ignores_later_days(spark, tmp_path, two_settings, monkeypatch):
    base = feed(spark, tmp_path / "in", city_rows())
    found = J.forecast_tuning(spark, base).orderBy("setting", "train_pct").collect()
    assert [(r.setting, r.train_pct) for r in found] == [(s, p) for s in (1, 2) for p in (55, 65, 75)]
    for r in found:
        assert r.n_forecasts == sum(forecasts_of(range(0, 100, step), r.train_pct, 10) for step in (1, 3))
        assert r.rmse >= r.mae >= 0 and 1 <= r.best_round <= 4
    means = {s: sum(r.rmse for r in found if r.setting == s) for s in (1, 2)}
    assert {r.setting for r in found if r.is_chosen} == {min(means, key=lambda s: (means[s], s))}

    rounds = J.training_rounds(spark, base).collect()
    for r in found:
        own = {x["round"]: x for x in rounds if (x.setting, x.train_pct) == (r.setting, r.train_pct)}
        assert [n for n, x in own.items() if x.is_best] == [r.best_round]
        assert own[r.best_round].held_out_loss == min(x.held_out_loss for x in own.values())

    other = feed(spark, tmp_path / "other", city_rows(later=9.0))
    changed = J.forecast_tuning(spark, other).where("train_pct = 55").orderBy("setting").collect()
    assert [r.best_round for r in changed] == [r.best_round for r in found if r.train_pct == 55]
    assert changed[0].rmse > 2 * found[0].rmse

    monkeypatch.setattr(J.WA, "fit_trees", None)
    assert J.forecast_tuning(spark, base).orderBy("setting", "train_pct").collect() == found
    scored = J.city_week_forecast(spark, base).collect()
    assert {(r.city, r.step) for r in scored} == {(c, s) for c in "ab" for s in range(1, 8)}


def test_a_stopped_run_goes_on_after_its_last_stage(spark, tmp_path, two_settings, monkeypatch):
    base, fitted, fit = feed(spark, tmp_path / "in", city_rows(60)), [], J.period_fit

    def stopping(rows, days, number, train_pct):
        if len(fitted) == 3:
            raise RuntimeError("stopped")
        fitted.append((number, train_pct))
        return fit(rows, days, number, train_pct)

    monkeypatch.setattr(J, "FITS_AT_A_TIME", 1)
    monkeypatch.setattr(J, "period_fit", stopping)
    with pytest.raises(RuntimeError):
        J.forecast_tuning(spark, base)
    done = list(fitted)
    monkeypatch.setattr(J, "period_fit", lambda *task: fitted.append(task[2:]) or fit(*task))
    assert J.forecast_tuning(spark, base).count() == 6
    assert len(done) == 3 and len(fitted) == 6 and len(set(fitted)) == 6
