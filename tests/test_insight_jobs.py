"""Order history, drivers of unusual days and recommendations against DuckDB statements."""

import pytest

from orderlens.operators.insights import recommendations
from orderlens.plans import insight_jobs as I
from orderlens.plans import order_table_jobs as O
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (O.order_history, O.ORDER_HISTORY_SQL, ["order_id", "version"]),
    (I.anomaly_drivers, I.ANOMALY_DRIVERS_SQL, ["city", "date", "dimension", "value"]),
    (I.customer_recommendations, I.CUSTOMER_RECOMMENDATIONS_SQL, ["customer_id", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    want = duck(sf001).execute(sql).fetchall()
    assert want
    assert_same_rows(job(spark, sf001), want, key, rel=1e-6, abs_=1e-6)


def test_contributions_add_up(spark, sf001):
    sums = I.anomaly_drivers(spark, sf001).groupBy("city", "date", "dimension").agg({"share": "sum"}).collect()
    assert sums and all(abs(r["sum(share)"] - 1) < 1e-9 for r in sums)


def test_recommendations_shuffle_only_what_customers_have(spark):
    """Candidates, up to the whole catalogue for each customer, stay where they are made."""
    owned = spark.createDataFrame([("a", "tea"), ("a", "cake"), ("b", "tea"), ("c", "soup")], "customer_id string, product string")
    likeness = spark.createDataFrame([(p, o, x) for one, two, x in (("tea", "cake", 0.5), ("tea", "soup", 0.25), ("cake", "soup", 0.125), ("tea", "pie", 0.0))
                                      for p, o in ((one, two), (two, one))], "product string, other string, likeness double")
    found = recommendations(owned, likeness, k=1)
    assert sorted(map(tuple, found.collect())) == [("a", 1, "soup", 0.375), ("b", 1, "cake", 0.5), ("c", 1, "tea", 0.25)]
    plan = recommendations(owned, likeness)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
