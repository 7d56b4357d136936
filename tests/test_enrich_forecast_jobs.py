"""Enrichment, checks and benchmark forecasts against DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from orderlens.plans import enrich_jobs as N
from orderlens.plans import forecast_jobs as FJ
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (N.enrich_holidays, N.ENRICH_HOLIDAYS_SQL, ["order_id"]),
    (N.seasonal_index, N.SEASONAL_INDEX_SQL, ["datetime"]),
    (N.expected_demand, N.EXPECTED_DEMAND_SQL, ["city", "datetime"]),
    (N.demand_residuals, N.DEMAND_RESIDUALS_SQL, ["city", "month"]),
    (N.net_amount_check, N.NET_AMOUNT_CHECK_SQL, ["order_id"]),
    (N.calendar_consistency_check, N.CALENDAR_CONSISTENCY_CHECK_SQL, ["column_name"]),
    (FJ.baseline_forecast, FJ.BASELINE_FORECAST_SQL, ["city", "model", "date"]),
    (FJ.forecast_error_metrics, FJ.FORECAST_ERROR_METRICS_SQL, ["city", "model"]),
    (FJ.confidence_bands, FJ.CONFIDENCE_BANDS_SQL, ["city", "date"]),
    (FJ.scenario_what_if, FJ.SCENARIO_WHAT_IF_SQL, ["city", "scenario_id"]),
    (FJ.forecast_backtest, FJ.FORECAST_BACKTEST_SQL, ["city", "model", "cut"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    want = duck(sf001).execute(sql).fetchall()
    assert want
    assert_same_rows(job(spark, sf001), want, key, rel=1e-9, abs_=1e-7)


def test_calendar_quarantine_written(spark, sf001):
    counts = {r.column_name: r.n_mismatch for r in N.calendar_consistency_check(spark, sf001).collect()}
    from orderlens.session import output_path
    from orderlens.sources.publish import read_latest
    q = read_latest(spark, output_path(spark, "quarantine", "calendar_mismatches"))
    assert q.count() >= max(counts.values())
