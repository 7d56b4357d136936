"""Every job with a DuckDB statement, run over the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests import test_analytics_jobs, test_enrich_forecast_jobs, test_prepare_jobs, test_series_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

CASES = [*test_series_jobs.CASES, *test_analytics_jobs.CASES, *test_prepare_jobs.CASES,
         *test_enrich_forecast_jobs.CASES]


@pytest.fixture(scope="module")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_matches_sql(spark, odd, job, sql, key):
    want = duck(odd).execute(sql).fetchall()
    assert_same_rows(job(spark, odd), want, key, rel=1e-9, abs_=1e-7)
