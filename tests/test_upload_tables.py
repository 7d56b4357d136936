"""Typed uploads, daily summaries and stored preprocessing, checked against plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators import prepare as P
from orderlens.operators import upload_tables as UT
from orderlens.plans import prepare_jobs
from orderlens.sources.publish import read_latest, write_runs

# Uploads made up for these tests.
SHOP = ["Order ID,When,total_amount,Paid,Note,Empty,Paid", "7,2024-03-01 10:00,10.5,true,NA,,1", "8,2024-03-01, 4 ,FALSE, kept ,n/a,2,surplus",
        "9,2024-03-02,none,,x", ",2024-03-02,5,true,7,,99999999999999999999", "10,soon,1,true,,,3"]
RECORDS = ['[{"zone": "2024-01-01", "Date": "2024-05-01", "rating": 4, "order_id": "a"},',
           '{"Date": "2024-05-01 08:30", "rating": "3", "order_id": ""}, {"Date": null, "rating": 1}]']
COLUMNS = ['', '{"city": {"0": "Bo", "1": "Bo"}, "z": {"0": "2024-06-01", "1": "2024-06-02"}, "a": {"0": "2023-01-01", "1": "2023-01-01"},',
           '"total_amount": {"0": 2.5, "1": "x"}}']


def lines(spark):
    files = {1: ("shop.csv", SHOP), 2: ("records.json", RECORDS), 3: ("columns.JSON", COLUMNS)}
    rows = [(i, name, n, line) for i, (name, content) in files.items() for n, line in enumerate(content)]
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string")


def test_csv_columns_get_the_type_that_fits_all_values(spark):
    csv = lines(spark).where("file_id = 1")
    types = UT.column_types(csv)
    assert [r.type for r in types.orderBy("position").collect()] == ["bigint", "string", "double", "boolean", "string", "double", "double"]
    cells = {(r.line_no, r.position): r for r in UT.typed_cells(csv, types).collect()}
    assert set(cells) == {(line, at) for line in range(1, 6) for at in range(7)}
    assert cells[2, 0].bigint_value == 8 and cells[4, 0].bigint_value is None
    assert cells[2, 2].double_value == 4.0 and cells[3, 2].double_value is None
    assert cells[2, 3].boolean_value is False and cells[3, 3].boolean_value is None
    assert cells[1, 4].string_value == "NA" and cells[2, 4].string_value == " kept " and cells[5, 4].string_value is None


def test_files_of_one_layout_are_written_together(spark, tmp_path, monkeypatch):
    """Each has its own table, also one without records and one whose header has the names of the folders."""
    files = {1: ["file_id,run", "1,a", "2,b"], 2: ["file_id,run", "3,c"], 3: ["Paid"], 4: ["file_id,run", "4,d"]}
    csv = spark.createDataFrame([(i, n, line) for i, content in files.items() for n, line in enumerate(content)], "file_id long, line_no int, line string")
    jobs = []
    monkeypatch.setattr(UT, "write_runs", lambda *args: jobs.append(args) or write_runs(*args))
    UT.write_typed_tables(csv, UT.column_types(csv), str(tmp_path))
    got = {i: read_latest(spark, f"{tmp_path}/file_id={i}") for i in files}
    assert {i: sorted(map(tuple, t.collect())) for i, t in got.items()} == {1: [(1, "a"), (2, "b")], 2: [(3, "c")], 3: [], 4: [(4, "d")]}
    assert got[1].dtypes == [("file_id", "bigint"), ("run", "string")] and got[3].dtypes == [("paid", "double")] and len(jobs) == 2


def test_daily_summary_uses_the_columns_a_file_has(spark):
    rows = lines(spark)
    got = {(r.file_id, r.date): tuple(r)[2:] for r in UT.daily_summary(rows.where("file_id = 1"), rows.where("file_id > 1")).collect()}
    day = dt.date
    assert got == {
        (1, day(2024, 3, 1)): (2, 14.5, 7.25, None, None),
        (1, day(2024, 3, 2)): (1, 5.0, 5.0, None, None),
        (2, day(2024, 5, 1)): (1, None, None, 3.5, None),
        (3, day(2024, 6, 1)): (1, 2.5, 2.5, None, None),
        (3, day(2024, 6, 2)): (1, 0.0, None, None, None),
    }


def test_stored_preprocessing_gives_the_fitted_result_and_handles_unseen_values(spark, sf0001):
    fitted, stored = prepare_jobs.fit_preprocessing(spark, sf0001)
    raw = prepare_jobs.orders(spark, sf0001)
    columns = ["order_id", *P.SCALED_MEASURES, *P.ENCODED]
    again = P.apply_stored(raw, stored).select(columns)
    assert again.exceptAll(fitted.select(columns)).isEmpty() and again.count() == fitted.count()
    new = raw.limit(1).withColumns({"product": F.lit("never sold"), "customer_id": F.lit(None).cast("string"), "weather": F.lit("hail")})
    row = P.apply_stored(new, stored).first()
    low, high = stored["minmax"].where("column_name = 'product_encoded'").select("min", "max").first()
    mean = stored["overall_mean"].first()["mean"]
    assert abs(row.product_encoded - (mean - low) / (high - low)) < 1e-12
    assert row.customer_id_encoded is None and row.weather_le is None
