"""The shared order table on a small feed, uploads and corrections made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators.order_table import all_orders
from orderlens.plans.order_table_jobs import unified_orders
from orderlens.session import output_path
from orderlens.sources.tables import ORDER_COLUMNS, order_lines, order_updates

DAY = dt.datetime(2024, 3, 1, 12)


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """Four orders of the real layout, one of them repeated."""
    row = spark.read.parquet(f"{sf0001}/order_lines.parquet").where("discount_pct IS NOT NULL").limit(1)
    ids = spark.createDataFrame([(f"ORD-{n}", DAY + dt.timedelta(days=n % 2), n % 2, float(n)) for n in (1, 2, 3, 4, 4)],
                                "order_id string, datetime timestamp_ntz, cancellation_flag int, rating double")
    feed = row.drop(*ids.columns).crossJoin(ids).select(*row.columns).withColumn("date", F.col("datetime").cast("date") - 1)
    return feed, str(tmp_path)


def write(spark, folder, uploads, updates):
    """The feed is given; uploads are ``(file_id, order_id, day, restaurant, rating)``."""
    feed, base = folder
    feed.write.mode("overwrite").parquet(f"{base}/order_lines.parquet")
    lines = []
    for file_id in sorted({u[0] for u in uploads}):
        lines.append((file_id, "x.csv", 0, ",".join(ORDER_COLUMNS)))
        for n, (_, order_id, day, restaurant, rating) in enumerate((u for u in uploads if u[0] == file_id), 1):
            values = {"order_id": order_id, "datetime": f"{day} 10:00:00", "restaurant": restaurant, "rating": rating}
            lines.append((file_id, "x.csv", n, ",".join(str(values.get(c, "")) for c in ORDER_COLUMNS)))
    spark.createDataFrame(lines, "file_id long, file_name string, line_no int, line string").write.mode("overwrite").parquet(f"{base}/upload_lines.parquet")
    spark.createDataFrame([(i, DAY + dt.timedelta(hours=h), flag, rating, None) for i, h, flag, rating in updates],
                          "order_id string, updated_at timestamp_ntz, cancellation_flag int, rating double, reason string").write.mode(
        "overwrite").parquet(f"{base}/order_updates.parquet")
    return base


def stored_tables(spark):
    root = output_path(spark, "tables")
    return {name for name in (os.listdir(root) if os.path.isdir(root) else []) if name.startswith("unified_orders")}


def test_precedence_corrections_and_changed_days(spark, folder):
    before = stored_tables(spark)
    uploads = [(1, "ORD-1", "2024-03-09", "Upload", 1), (1, "UP-1", "2024-03-05", "Old", 1), (2, "UP-1", "2024-03-05", "Older", 2),
               (2, "UP-1", "2024-03-06", "Newest", 3), (2, "", "2024-03-06", "Nameless", 3)]
    updates = [("ORD-2", 5, 1, None), ("ORD-2", 3, 0, 1.5), ("UP-1", 1, 1, None), ("gone", 1, 1, 1.0), ("ORD-2", 5, 1, None)]
    base = write(spark, folder, uploads, updates)
    found = {r.order_id: r for r in unified_orders(spark, base).collect()}
    assert sorted(found) == ["ORD-1", "ORD-2", "ORD-3", "ORD-4", "UP-1"]
    assert {i: r.source for i, r in found.items() if r.source == "upload"} == {"UP-1": "upload"}
    assert (found["UP-1"].restaurant, found["UP-1"].rating, found["UP-1"].cancellation_flag) == ("Newest", 3.0, 1)
    assert (found["ORD-2"].rating, found["ORD-2"].cancellation_flag) == (1.5, 1) and found["ORD-3"].rating == 3.0
    assert found["ORD-1"].date == dt.date(2024, 3, 2) and found["UP-1"].date == dt.date(2024, 3, 6)

    table = f"{output_path(spark, 'tables')}/{(stored_tables(spark) - before).pop()}"
    assert spark.read.parquet(f"{table}/uploads_without_id").count() == 1 and spark.read.parquet(f"{table}/unknown_updates").count() == 1
    assert sorted(unified_orders(spark, base).collect()) == sorted(found.values()) and spark.read.parquet(f"{table}/changes").select("run").distinct().count() == 1

    # A later file moves one order to another day and changes nothing else.
    base = write(spark, folder, [*uploads, (3, "UP-1", "2024-03-07", "Moved", 4)], updates)
    moved = unified_orders(spark, base)
    assert {r.order_id: r.restaurant for r in moved.collect()} == {i: r.restaurant for i, r in found.items()} | {"UP-1": "Moved"}
    changes = spark.read.parquet(f"{table}/changes")
    last = changes.agg(F.max("run")).first()[0]
    assert {(r.date, r.rows) for r in changes.where(F.col("run") == last).collect()} == {(dt.date(2024, 3, 6), 0), (dt.date(2024, 3, 7), 1)}

    one_day = moved.where("date = DATE'2024-03-07'")
    assert one_day.count() == 1
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_whole_orders_are_read_once(spark, sf0001):
    """Uploads are compared with the feed by order ids alone."""
    feed = order_lines(spark, sf0001)
    uploads = spark.createDataFrame([], feed.withColumns({"file_id": F.lit(1), "line_no": F.lit(1)}).schema)
    plan = all_orders(feed, uploads, order_updates(spark, sf0001))._jdf.queryExecution().sparkPlan().toString()
    assert sum("FileScan" in line and "datetime#" in line for line in plan.splitlines()) == 1
