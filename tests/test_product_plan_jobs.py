"""Product plans on small order feeds made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators.reports import report_rows
from orderlens.plans import product_plan_jobs as J
from orderlens.session import output_path

START = dt.datetime(2023, 1, 2, 12)
ORDERS = "order_id string, city string, restaurant string, product string, datetime timestamp_ntz, quantity int"


def feed(spark, folder, rows):
    orders = [(f"ORD-{n}", *node, START + dt.timedelta(days=day), quantity) for n, (*node, day, quantity) in enumerate(rows)]
    spark.createDataFrame(orders + orders[:5], ORDERS).write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame([(5, 2)], "month int, day int").write.parquet(f"{folder}/holiday_calendar.parquet")
    return str(folder)


def weekly(product, day):
    """Soup sells early in the week, cake late."""
    return 2 + 3 * (day % 7) if product == "cake" else 20 - 3 * (day % 7)


def test_weekly_sales_go_on_and_levels_add_up(spark, tmp_path, monkeypatch):
    rows = [(city, "Big" if day % 2 else "BIG ", product, day, weekly(product, day)) for city in "ab" for product in ("cake", "soup") for day in range(119)]
    rows += [("a", "New", "tea", 118, 3), ("a", "Old", "pie", 0, 7), ("b", "Free", "tap water", 100, 0)]
    base = feed(spark, tmp_path / "in", rows)
    found = J.kitchen_demand_plan(spark, base).collect()
    nodes = {(r.level, r.city, r.restaurant, r.product, (r.date - START.date()).days): r for r in found}
    assert len(nodes) == len(found) == 7 * (1 + 2 + 5 + 7)
    assert all(r.predicted >= 0 and r.step == (r.date - START.date()).days - 118 for r in found)

    by_node = {}
    for r in found:
        if r.level:
            parent = (r.level - 1, *(list(r[1:r.level]) + [None] * (4 - r.level)), (r.date - START.date()).days)
            total = by_node.setdefault(parent, [0.0, 0])
            total[0] += r.predicted
            total[1] += r.last_week
    assert all(abs(nodes[p].predicted - total) < 1e-6 * max(1, total) and nodes[p].last_week == week for p, (total, week) in by_node.items())

    products = [(key, r) for key, r in nodes.items() if key[0] == 3 and key[3] in ("cake", "soup")]
    assert all(r.last_week == weekly(key[3], key[4]) for key, r in products)
    error = sum(abs(r.predicted - weekly(key[3], key[4])) for key, r in products)
    assert error < 0.3 * sum(abs(11 - weekly(key[3], key[4])) for key, _ in products)

    reports = report_rows(spark.read.parquet(output_path(spark, "metrics_store"))).where("series_key LIKE 'product_plan_level_%'")
    assert reports.select("series_key", "model").distinct().count() == 8

    # The stored model plans again without being fitted.
    monkeypatch.setattr(J.WA, "fit_trees", None)
    assert sorted(J.kitchen_demand_plan(spark, base).collect(), key=str) == sorted(found, key=str)


def test_one_day_and_no_day(spark, tmp_path):
    day = J.kitchen_demand_plan(spark, feed(spark, tmp_path / "day", [("a", "r", "p", 0, 2)])).where("level = 3").collect()
    assert len(day) == 7 and all(r.predicted > 0 for r in day) and [r.last_week for r in sorted(day)] == [0] * 6 + [2]
    empty = tmp_path / "none"
    spark.createDataFrame([], ORDERS).write.parquet(f"{empty}/order_lines.parquet")
    spark.createDataFrame([(5, 2)], "month int, day int").write.parquet(f"{empty}/holiday_calendar.parquet")
    assert J.kitchen_demand_plan(spark, str(empty)).where(F.col("level") > 0).count() == 0
