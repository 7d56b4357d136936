"""Cancellation risk on an order feed made up for the tests, in which hail and empty shelves lead to cancellations."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderlens.operators import outcome_model as OM
from orderlens.operators.reports import report_rows
from orderlens.plans import cancellation_jobs as C
from orderlens.session import output_path


def feed(spark, folder, later_flags=False):
    """100 days of 30 orders; with ``later_flags`` what only gets known later differs in the last 15 days."""
    rng, rows = random.Random(2), []
    for n in range(3000):
        weather, stock = rng.choice(["Sunny", "Rain", "Hail", None]), rng.choice(["In Stock", "Out", None])
        cancelled = int(rng.random() < 0.02 + 0.5 * (weather == "Hail") + 0.3 * (stock == "Out"))
        day = n // 30
        if later_flags and day >= 85:
            cancelled = 1 - cancelled
        rows.append((f"ORD-{n}", dt.datetime(2024, 1, 1, n % 24) + dt.timedelta(days=day), "a", f"r{rng.randrange(5)}", weather, stock, cancelled,
                     1.0 if later_flags and day >= 85 else 4.0, None if n % 9 == 0 else float(rng.randrange(30))))
    o = spark.createDataFrame(rows, "order_id string, datetime timestamp_ntz, city string, restaurant string, weather string, inventory_status string, "
                                    "cancellation_flag int, rating double, temperature double")
    o = o.withColumns({c: F.lit("x") for c in C.TEXTS if c not in o.columns} | {c: F.lit(1.0) for c in C.NUMBERS if c not in o.columns})
    o.withColumn("discount_pct", F.lit(None).cast("double")).write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame([("ORD-2999", dt.datetime(2024, 6, 1), 1, None)], "order_id string, updated_at timestamp_ntz, cancellation_flag int, rating double").write.parquet(
        f"{folder}/order_updates.parquet")
    return str(folder)


def test_risk_follows_weather_and_stock_and_nothing_known_later(spark, tmp_path, monkeypatch):
    base = feed(spark, tmp_path / "a")
    found = {r.order_id: r for r in C.cancellation_risk(spark, base).collect()}
    assert set(found) == {f"ORD-{n}" for n in range(85 * 30, 3000)} and all(0 <= r.risk <= 1 for r in found.values())
    assert found["ORD-2999"].cancelled == 1
    risks = {flag: [r.risk for r in found.values() if r.cancelled == flag] for flag in (0, 1)}
    assert sum(risks[1]) / len(risks[1]) > 1.5 * sum(risks[0]) / len(risks[0])
    errors = {r.model: r.rmse for r in report_rows(spark.read.parquet(output_path(spark, "metrics_store"))).where("series_key = 'cancellation_risk'").collect()}
    assert errors["outcome_model"] < errors["constant_rate"]

    changed = {r.order_id: r for r in C.cancellation_risk(spark, feed(spark, tmp_path / "b", later_flags=True)).collect()}
    assert {i: r.risk for i, r in changed.items()} == {i: r.risk for i, r in found.items()}
    assert changed["ORD-2998"].cancelled != found["ORD-2998"].cancelled

    # The stored model and rates score the same orders again.
    monkeypatch.setattr(OM, "fit_outcome", None)
    assert {r.order_id: r.risk for r in C.cancellation_risk(spark, base).collect()} == {i: r.risk for i, r in found.items()}


def test_rates_leave_out_the_own_fold(spark):
    rows = [("x", 0, 1), ("x", 0, 1), ("x", 1, 0), ("y", 1, 1), (None, 0, 0)]
    df = spark.createDataFrame(rows, "value string, fold int, yes int")
    rates = {(r.column_name, r.value, r.fold): r.rate for r in OM.outcome_rates(df, ["value"], "yes", F.col("fold")).collect()}
    for value, fold in {(v, f) for v, f, _ in rows} | {(v, -1) for v, _, _ in rows}:
        others = [y for v, f, y in rows if v == value and f != fold]
        assert abs(rates["value", value, fold] - (sum(others) + 20 * 0.6) / (len(others) + 20)) < 1e-12
    assert rates[None, None, -1] == 0.6 and len(rates) == 8


def test_no_training_day(spark, tmp_path):
    feed(spark, tmp_path / "all")
    one_day = str(tmp_path / "day")
    spark.read.parquet(str(tmp_path / "all/order_lines.parquet")).where("datetime < '2024-01-02'").write.parquet(f"{one_day}/order_lines.parquet")
    spark.read.parquet(str(tmp_path / "all/order_updates.parquet")).write.parquet(f"{one_day}/order_updates.parquet")
    assert [tuple(r) for r in C.cancellation_risk(spark, one_day).select("risk").distinct().collect()] == [(0.5,)]


def test_models_of_all_penalties_share_medians_and_scales(spark):
    rows = spark.createDataFrame([(n % 2, float(n % 2), None if n % 5 == 0 else float(n)) for n in range(40)], "yes int, kind_odds double, size double")
    light, strong = OM.fit_outcome(rows, "yes", ["kind"], ["size"], (0.01, 10.0))
    assert [s.uid for s in light.stages[:-1]] == [s.uid for s in strong.stages[:-1]]
    spread = [OM.outcome_probability(m, rows).agg(F.max("probability") - F.min("probability")).first()[0] for m in (light, strong)]
    assert spread[0] > 2 * spread[1] > 0
