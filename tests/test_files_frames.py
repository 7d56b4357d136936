"""File readers and frame-level upload preparation on small files the tests write."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from orderlens.operators import frames as FR
from orderlens.sources import files as FL
from orderlens.sources.tables import ORDER_COLUMNS


def _export_line(order_id, ts, qty="2", price="10.5", amount="21.0", restaurant="Blue Ember"):
    values = {c: "" for c in ORDER_COLUMNS}
    values.update({"order_id": order_id, "datetime": ts, "city": "Arvenport", "restaurant": restaurant,
                   "quantity": qty, "unit_price": price, "total_amount": amount, "delivery_partner": "N/A",
                   "year": ts[:4] if ts[:4].isdigit() else ""})
    return ",".join(f'"{v}"' if "," in v else v for v in (values[c] for c in ORDER_COLUMNS))


def test_read_sales_csv_types_by_name(spark, tmp_path):
    # made-up export rows for the test: a quoted name with a comma, bad numbers, a bad timestamp
    lines = [",".join(ORDER_COLUMNS),
             _export_line("ORD-1", "2023-05-01 10:00:00", restaurant="Fern, Flame"),
             _export_line("ORD-2", "2023-05-01 11:00:00", qty="2.5", price="n/a"),
             _export_line("ORD-3", "01/05/2023 12:00", amount="7,5"),
             _export_line("ORD-4", "2023-02-30 10:00:00")]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n")
    df = FL.read_sales_csv(spark, str(path))
    rows = {r.order_id: r for r in df.collect()}
    assert set(rows) == {"ORD-1", "ORD-2"}
    assert rows["ORD-1"].restaurant == "Fern, Flame" and rows["ORD-1"].quantity == 2
    assert rows["ORD-1"].date == dt.date(2023, 5, 1) and rows["ORD-1"].delivery_partner == "N/A"
    assert rows["ORD-2"].quantity is None and rows["ORD-2"].unit_price is None
    assert df.columns[:2] == ["order_id", "datetime"]
    kept = FL.read_sales_csv(spark, str(path), drop_undated=False)
    assert kept.count() == 4
    out = FL.write_csv(df.select("order_id", "restaurant"), str(tmp_path / "out_csv"))
    back = spark.read.option("header", True).csv(out)
    assert sorted(r.restaurant for r in back.collect()) == ["Blue Ember", "Fern, Flame"]


def test_materialize_parquet_is_reused(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("\n".join([",".join(ORDER_COLUMNS), _export_line("ORD-1", "2024-01-02 10:00:00")]) + "\n")
    from orderlens.sources.publish import complete_runs
    target = str(tmp_path / "table")
    assert FL.materialize_parquet(spark, str(path), target).count() == 1
    runs = complete_runs(spark, target)
    assert FL.materialize_parquet(spark, str(path), target).count() == 1
    assert complete_runs(spark, target) == runs and len(runs) == 1
    assert os.path.isdir(os.path.join(runs[0].replace("file:", ""), "year=2024"))
    # a newer source file makes the next call build a new run beside the old one
    os.utime(path, (os.path.getmtime(path) + 5, os.path.getmtime(path) + 5))
    FL.materialize_parquet(spark, str(path), target)
    assert len(complete_runs(spark, target)) == 2


def test_read_table_dispatch_and_frame_preparation(spark, tmp_path):
    # a made-up shop export with its own header names and mixed date layouts
    csv_path = tmp_path / "SHOP.CSV"
    csv_path.write_text(" Order Date ,Store Name,Net Sales,Paid,Zip\n"
                        "2022-03-07,Corrowick Commons,297.77,yes,15769\n"
                        "2022-12-05,Ferry Street Diner,98.55,no,43295\n"
                        "not a date,Ferry Street Diner,10.00,no,43295\n")
    df = FR.normalize_names(FL.read_table(spark, str(csv_path)))
    assert df.columns == ["order_date", "store_name", "net_sales", "paid", "zip"]
    ts = FR.detect_datetime(df.withColumn("order_date", df["order_date"].cast("string")))
    assert ts == "order_date"
    cal = FR.derive_calendar(df.withColumn("order_date", df["order_date"].cast("string")), ts)
    got = {r.store_name + str(r.net_sales): (r.date, r.weekday, r.year) for r in cal.collect()}
    assert got["Corrowick Commons297.77"] == (dt.date(2022, 3, 7), 0, 2022)
    with_ids = FR.ensure_order_id(cal, ["order_date", "store_name", "net_sales"])
    ids = sorted(r.order_id for r in with_ids.collect())
    assert ids == ["ORD-1", "ORD-2", "ORD-3"]
    roles = {r.column_name: r.role for r in FR.infer_roles(df, ts).collect()}
    assert roles["order_date"] == "date" and roles["net_sales"] == "metric"
    assert roles["zip"] == "none" and roles["store_name"] == "dimension"
    json_path = tmp_path / "upload.json"
    json_path.write_text(json.dumps([{"date": "2022-12-06", "store": "Cinder Box", "net_sales": 249.18}]))
    assert FL.read_table(spark, str(json_path)).count() == 1
    with pytest.raises(ValueError):
        FL.read_table(spark, str(tmp_path / "book.xlsx"))


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Net Sales` int, ` net sales ` int")
    with pytest.raises(ValueError):
        FR.normalize_names(df)


def test_summaries_follow_available_columns(spark):
    # made-up upload rows for the test: repeated order ids, a null rating, no cancellation column
    df = spark.createDataFrame(
        [("A1", "2022-03-07", 10.0, 4.0, "x"), ("A1", "2022-03-07", 10.0, 4.0, "x"),
         ("A2", "2022-03-07", 30.0, None, "y"), ("A3", "2022-03-08", 5.0, 2.0, "x")],
        "order_id string, date string, total_amount double, rating double, store string")
    rows = {r.date: r for r in FR.summarize_daily(df).collect()}
    assert rows["2022-03-07"].orders == 2 and rows["2022-03-07"].avg_rating == 4.0
    assert rows["2022-03-08"].revenue == 5.0
    assert "cancel_rate" not in FR.summarize_daily(df).columns
    assert FR.summarize_daily(df.drop("date")).count() == 0
    over = FR.dataset_overview(df, ["store"], "date").first()
    assert over.n_rows == 4 and over.n_store == 2 and over.n_days == 2


def test_read_json_table_in_both_forms(spark, tmp_path):
    # made-up uploads for the test: the same two rows as records and in column form
    folder = tmp_path / "json"
    folder.mkdir()
    (folder / "records.json").write_text(json.dumps(
        [{"store": "Cinder Box", "net_sales": 249.18, "orders": 30},
         {"store": "Anchor Bakehouse", "net_sales": None, "orders": 11}]))
    got = {r.store: r for r in FL.read_json_table(spark, str(folder / "records.json")).collect()}
    assert got["Cinder Box"].orders == 30 and got["Cinder Box"].net_sales == 249.18
    assert got["Anchor Bakehouse"].net_sales is None
    (folder / "columns.json").write_text(json.dumps(
        {"store": {"0": "Cinder Box", "1": "Anchor Bakehouse"}, "orders": {"0": 30, "1": 11}}))
    cols = FL.read_json_table(spark, str(folder / "columns.json"))
    assert dict(cols.dtypes)["orders"] == "bigint"
    assert sorted((r.row_index, r.store, r.orders) for r in cols.collect()) == [
        (0, "Cinder Box", 30), (1, "Anchor Bakehouse", 11)]
