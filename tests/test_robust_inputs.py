"""Long fields, awkward headers, outer spaces, empty sources and zero totals; all rows are made up for the tests."""

import csv

from pyspark.sql import functions as F
from orderlens.operators.analytics import revenue_breakdown, revenue_drill_down
from orderlens.operators.forecast_eval import scenario_table
from orderlens.operators.upload_tables import table_names
from orderlens.sources.files import CSV_OPTIONS, read_sales_csv, write_csv

UPLOAD = "file_id long, file_name string, line_no int, line string"


def test_csv_export_keeps_outer_spaces(spark, tmp_path):
    path = write_csv(spark.createDataFrame([(" a ",), ("b",)], "name string"), str(tmp_path / "out"))
    assert {r.name for r in spark.read.options(**CSV_OPTIONS).csv(path).collect()} == {" a ", "b"}


def test_csv_export_keeps_quotes_and_commas(spark, tmp_path):
    names = ['Joe "Big" Diner, East', '"', 'back\\slash', 'a, b']
    path = write_csv(spark.createDataFrame([(n, 2) for n in names], "restaurant string, quantity int"), str(tmp_path / "out"))
    assert sorted((r.restaurant, r.quantity) for r in read_sales_csv(spark, path).collect()) == sorted((n, 2) for n in names)
    with open(next(tmp_path.glob("out/*/part-*.csv"))) as file:
        assert set(names) >= {row["restaurant"] for row in csv.DictReader(file)}


def test_blank_headers_beside_generated_names():
    assert table_names(["", "column_0", "", "x"]) == ["column__0", "column_0", "column_2", "x"]


def test_many_scenarios_and_zero_totals(spark):
    scenarios = spark.range(20_000).select(F.col("id").alias("scenario_id"), F.lit("s").alias("scenario_name"),
                                           F.lit(1.0).alias("demand_multiplier"), F.lit(2.0).alias("price_multiplier"))
    base = spark.createDataFrame([("x", 5.0), ("y", 0.0)], "city string, base_revenue double")
    assert scenario_table(base, scenarios, ["city"]).count() == 40_000
    free = spark.createDataFrame([("x", "r", "p", "c", 0.0)], "city string, restaurant string, product string, category string, total_amount double")
    assert {r.share for r in revenue_breakdown(free).collect()} == {None}
    assert {r.share_of_parent for r in revenue_drill_down(free).collect()} == {1.0, None}
