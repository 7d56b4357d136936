"""The regression forecast on a planted series, and the metrics store it fills."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orderlens.operators.reports import report_rows, with_best_model, write_reports
from orderlens.plans.regression_jobs import regression_forecasts
from orderlens.sources.publish import read_latest


def test_regression_beats_the_mean_on_a_planted_season(spark):
    """Two made-up series with a weekly season and a trend."""
    rows = [(city, dt.date(2023, 1, 1) + dt.timedelta(days=i), scale * (100 + i / 10 + 30 * math.sin(2 * math.pi * i / 7)),
             math.sin(2 * math.pi * i / 7), math.cos(2 * math.pi * i / 7)) for city, scale in (("a", 1.0), ("b", 1.2)) for i in range(300)]
    series = spark.createDataFrame(rows, "city string, date date, daily_revenue double, sine double, cosine double")
    found = regression_forecasts(series, ["city"], ["daily_revenue", "sine", "cosine"]).collect()
    assert {r.city for r in found} == {"a", "b"} and min(r.date for r in found) > dt.date(2023, 8, 1)
    mean = sum(r[2] for r in rows) / len(rows)
    assert sum((r.actual - r.predicted)**2 for r in found) < 0.1 * sum((r.actual - mean)**2 for r in found)


def test_stored_reports_read_back(spark, tmp_path):
    ranked = spark.createDataFrame([("x", "late", 2, 3.0, 2.0, None), ("x", "early", 1, 1.0, 0.5, 4.0), ("y", "early", 1, 2.0, 1.0, 5.0)],
                                   "city string, model string, rank int, rmse double, mae double, mape double")
    write_reports(ranked, ["city"], str(tmp_path / "store"))
    stored = read_latest(spark, str(tmp_path / "store"))
    rows = report_rows(stored).orderBy("series_key", "position").collect()
    assert [(r.series_key, r.model, r.rmse, r.mape) for r in rows] == [("x", "early", 1.0, 4.0), ("x", "late", 3.0, None), ("y", "early", 2.0, 5.0)]
    assert stored.select("run_id").distinct().count() == 2


def test_invalid_reports_give_no_rows(spark):
    """Report bodies made up for the test."""
    good = '{"lstm": {"RMSE": 2.0, "MAE": 1.0, "MAPE": NaN}}'
    bodies = [good, good + " trailing", '{"lstm": null}', '{"lstm": 3}', "{}", "", '{"lstm": {"RMSE"']
    reports = spark.createDataFrame([(i, "all", b) for i, b in enumerate(bodies)], "run_id long, series_key string, body string")
    reports = reports.withColumn("run_at", F.lit("2024-01-01").cast("timestamp"))
    assert [(r.run_id, r.mape) for r in report_rows(reports).collect()] == [(0, None)]
    assert {r.run_id: r.n_models for r in with_best_model(reports).collect()} == {i: int(i == 0) for i in range(len(bodies))}
