"""Demand multipliers found again in orders made up from known ones."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.reports import report_rows
from orderlens.plans.demand_factor_jobs import demand_factor_fit
from orderlens.session import output_path

WEATHER = {"Clear": 1.0, "Rainy": 1.6, "Stormy": 0.3}
HOLIDAYS = {(3, 1): 2.5, (3, 12): 0.5}


def write_tables(spark, base, hours):
    """``hours``: city, datetime, weather and number of orders; lookups hold other multipliers than the orders follow."""
    counts = spark.createDataFrame(hours, "city string, datetime timestamp_ntz, weather string, n int")
    orders = counts.withColumn("i", F.explode(F.when(F.col("n") > 0, F.sequence(F.lit(1), "n"))))
    orders.select(F.concat_ws("-", "city", "datetime", "i").alias("order_id"), "city", "datetime", "weather").write.parquet(f"{base}/order_lines.parquet")
    for name, rows, schema in (
            ("weather_factors", [("Clear", 1.0), ("Rainy", 0.8), ("Stormy", 0.7), ("Hail", 0.4)], "weather string, multiplier double"),
            ("holiday_calendar", [(1, 3, 1, "a", 1.2), (2, 3, 12, "b", 1.2), (3, 8, 8, "c", 1.3)],
             "holiday_id long, month int, day int, holiday_name string, multiplier double"),
            ("hour_weights", [(h, 1.0) for h in range(24)], "hour int, weight double"),
            ("city_profiles", [("a", 100.0, 0.0, 0), ("b", 10.0, 0.0, 0)], "city string, base_daily_orders double, daily_growth double, hot_climate int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


@pytest.mark.parametrize("level", [4.0, 0.5])
def test_multipliers_of_the_orders_are_found(spark, tmp_path, level):
    """Also where most hours have no order, so that their weather is unknown."""
    rng, hours = np.random.default_rng(3), []
    for city, size in (("a", 1.0), ("b", 0.5)):
        for hour in range(24 * 90):
            at = dt.datetime(2023, 1, 15) + dt.timedelta(hours=hour)
            weather = str(rng.choice(list(WEATHER), p=[0.5, 0.3, 0.2]))
            rate = level * size * WEATHER[weather] * HOLIDAYS.get((at.month, at.day), 1.0) * (2.0 if at.hour >= 12 else 0.5) * (1.5 if at.weekday() >= 5 else 1.0)
            hours.append((city, at, weather, int(rng.poisson(rate))))
    found = {(r.factor, r.level): r for r in demand_factor_fit(spark, write_tables(spark, tmp_path / "in", hours)).collect()}
    assert len(found) == 4 + 3 + 24 and sum(r.n_orders for (factor, _), r in found.items() if factor == "hour") == sum(h[3] for h in hours)

    near = 0.1 if level > 1 else 0.35
    estimated = {key: r.estimated for key, r in found.items()}
    for name in ("Rainy", "Stormy"):
        assert estimated["weather", name] / estimated["weather", "Clear"] == pytest.approx(WEATHER[name], rel=near)
    assert estimated["holiday", "1"] == pytest.approx(2.5, rel=near) and estimated["holiday", "2"] == pytest.approx(0.5, rel=near + 0.1)
    halves = [sum(estimated["hour", str(h)] for h in part) for part in (range(12), range(12, 24))]
    assert halves[1] / halves[0] == pytest.approx(4, rel=near)
    for factor in ("weather", "hour"):
        rows = [r for r in found.values() if r.factor == factor and r.n_orders]
        assert sum(r.n_orders * r.estimated for r in rows) == pytest.approx(sum(r.n_orders * r.current for r in rows))
    assert estimated["weather", "Hail"] is None and estimated["holiday", "3"] is None

    new = spark.read.parquet(output_path(spark, "demand_factors", "weather_factors"))
    assert new.where("weather = 'Hail'").first().multiplier == 0.4
    models = report_rows(spark.read.parquet(output_path(spark, "metrics_store"))).where("series_key = 'expected_demand'")
    assert {r.model for r in models.collect()} == {"current", "refitted"}


def test_no_orders_give_no_estimates(spark, tmp_path):
    rows = demand_factor_fit(spark, write_tables(spark, tmp_path / "in", [("a", dt.datetime(2023, 1, 1), "Clear", 0)])).collect()
    assert len(rows) == 31 and all(r.estimated is None and r.n_orders == 0 for r in rows)
