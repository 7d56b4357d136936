"""Cleaning and encoding jobs against DuckDB statements and their stated error bounds."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from orderlens.operators import prepare as P
from orderlens.plans import prepare_jobs as J
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (J.impute_group_median, J.IMPUTE_GROUP_MEDIAN_SQL, ["order_id"]),
    (J.impute_mode, J.IMPUTE_MODE_SQL, ["order_id"]),
    (J.cap_outliers, J.CAP_OUTLIERS_SQL, ["order_id"]),
    (J.outlier_report, J.OUTLIER_REPORT_SQL, ["column_name"]),
    (J.target_encode, J.TARGET_ENCODE_SQL, ["column_name", "value"]),
    (J.label_encode, J.LABEL_ENCODE_SQL, ["column_name", "value"]),
    (J.minmax_scale, J.MINMAX_SCALE_SQL, ["order_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    want = duck(sf001).execute(sql).fetchall()
    assert_same_rows(job(spark, sf001), want, key, rel=1e-9, abs_=1e-9)


def test_null_report_counts(spark, sf001):
    rows = {r.column_name: r for r in J.null_report(spark, sf001).collect()}
    assert len(rows) == 32
    con = duck(sf001)
    n = con.execute("SELECT COUNT(DISTINCT order_id) FROM order_lines").fetchone()[0]
    for c in ["rating", "weather", "customer_id", "order_id"]:
        want = con.execute(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE {c} IS NULL").fetchone()[0]
        assert rows[c].n_null == want and rows[c].n_orders == n


def _rank_ok(values_sorted, fill, target_pos, n):
    lo = bisect.bisect_left(values_sorted, fill)
    hi = bisect.bisect_right(values_sorted, fill)
    assert hi > lo, f"{fill} is not a value of the column"
    # some 1-based rank of the value lies within 0.01·n + 1 of the target position
    return any(abs((r + 1) - target_pos) <= 0.01 * n + 1 for r in (lo, hi - 1)) or lo + 1 <= target_pos <= hi


def test_approx_fences_within_rank_bound(spark, sf001):
    o = J.orders(spark, sf001).select(*P.CAP_COLUMNS)
    fences = {r.column_name: r for r in P.fit_fences(o, approx=True).collect()}
    for c in P.CAP_COLUMNS:
        vals = sorted(r[0] for r in o.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect())
        n = len(vals)
        for q, p in ((fences[c].q1, 0.25), (fences[c].q3, 0.75)):
            assert _rank_ok(vals, q, (n - 1) * p + 1, n)


def test_approx_medians_fill_every_null(spark, sf001):
    exact = {r.order_id: r for r in J.impute_group_median(spark, sf001).collect()}
    approx = {r.order_id: r for r in J.impute_group_median_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, r in exact.items():
        for c in P.MEDIAN_COLUMNS:
            assert (r[c] is None) == (approx[k][c] is None)


def test_scaled_values_in_unit_interval(spark, sf001):
    df = J.minmax_scale(spark, sf001)
    bad = df.where(" OR ".join(f"({c} < 0 OR {c} > 1)" for c in P.SCALED_MEASURES)).count()
    assert bad == 0


def test_minmax_round_trip(spark):
    # made-up rows for the test, with a null and a constant column
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0), (2.0, 5.0)], "a double, b double")
    params = P.fit_minmax(df, ["a", "b"])
    scaled = P.apply_minmax(df, params, ["a", "b"])
    assert [r.b for r in scaled.collect()] == [0.0, 0.0, 0.0, 0.0]
    back = P.apply_minmax(scaled, params, ["a"], inverse=True)
    assert [r.a for r in back.collect()] == [1.0, 3.0, None, 2.0]


def test_preprocess_runs_and_scales(spark, sf0001):
    df = J.preprocess_orders(spark, sf0001)
    cols = set(df.columns)
    assert {"restaurant_encoded", "city_le", "weather_le"} <= cols
    row = df.agg(F.min("city_le"), F.max("city_le"), F.count(F.lit(1))).first()
    assert row[0] == 0.0 and row[1] == 1.0 and row[2] > 0


def test_null_report_keeps_one_number_for_all_flags(spark):
    """More than 63 columns need a second number; a repeated record counts once."""
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string").select(
        "id", *(F.when(F.col("id") == "a", F.lit(float("nan") if i % 2 else 1.0)).alias(f"c{i}") for i in range(70)))
    report = P.null_report(rows, "id")
    assert {r.column_name: (r.n_null, r.n_orders) for r in report.collect()} == {"id": (1, 3)} | {f"c{i}": (3 if i % 2 else 2, 3) for i in range(70)}
    shuffled = next(line for line in P.null_report(rows.select("id", "c0", "c1"), "id")._jdf.queryExecution().executedPlan().toString().splitlines()
                    if "Exchange hashpartitioning" in line)
    assert shuffled.count("#") == 2 + shuffled.count("plan_id=#")


def test_whole_rows_meet_their_codes_in_one_shuffle(spark, monkeypatch):
    """Frequent values, rare ones, nulls, unknown values and an id that reads like a value; copies count once."""
    monkeypatch.setattr(P, "FREQUENT_VALUES", 4)
    rows = [("1", "often", 1.0), ("2", "often", 2.0), ("3", "often", 3.0), ("4", "rare", 4.0), ("rare", None, 5.0), ("6", "new", 6.0), ("7", "odd", None)]
    orders = spark.createDataFrame(rows + rows[2:5], "id string, customer string, amount double")
    codes = spark.createDataFrame([("often", 3, 0.5), ("rare", 1, 0.25), ("odd", 0, 0.125)], "value string, n long, encoded double")
    found = P.distinct_encoded(orders, codes, "customer", "id")
    expected = {"often": 0.5, "rare": 0.25, "odd": 0.125}
    assert sorted(found.collect(), key=lambda r: r.id) == sorted([(*r, expected.get(r[1])) for r in rows])
    exchanges = [line for line in P.distinct_encoded(orders, codes, "customer", "id")._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and sum("REPARTITION_BY_NUM" in line for line in exchanges) == 1


def test_ranges_of_codes_are_those_of_the_coded_rows(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 9.0), (None, 4.0)], "customer string, total_amount double")
    codes = P.fit_target_encoding(rows, ["customer"])
    coded = P.apply_dictionary(rows, codes, ["customer"], "encoded", "_encoded")
    assert P.dictionary_minmax(codes, "encoded", "_encoded").collect() == P.fit_minmax(coded, ["customer_encoded"]).collect()
