"""Dashboard and exploration jobs against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from orderlens.plans import analytics_jobs as J
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (J.kpis, J.KPIS_SQL, ["month"]),
    (J.revenue_trend, J.REVENUE_TREND_SQL, ["week_start"]),
    (J.breakdown, J.BREAKDOWN_SQL, ["dimension", "value"]),
    (J.drill_down, J.DRILL_DOWN_SQL, ["level", "city", "restaurant", "product"]),
    (J.temporal_heatmap, J.TEMPORAL_HEATMAP_SQL, ["weekday"]),
    (J.factor_impact, J.FACTOR_IMPACT_SQL, ["weather"]),
    (J.cohort_retention, J.COHORT_RETENTION_SQL, ["cohort_month", "months_since"]),
    (J.top_bottom_products, J.TOP_BOTTOM_PRODUCTS_SQL, ["city", "kind", "rank"]),
    (J.demand_patterns, J.DEMAND_PATTERNS_SQL, ["product", "period_kind", "period"]),
    (J.product_insights, J.PRODUCT_INSIGHTS_SQL, ["product"]),
    (J.search_rows, J.SEARCH_ROWS_SQL, ["order_id"]),
    (J.holiday_lift, J.HOLIDAY_LIFT_SQL, ["holiday_id"]),
    (J.new_customer_flag_check, J.NEW_CUSTOMER_FLAG_CHECK_SQL, ["is_new_customer", "is_first"]),
    (J.restaurant_name_variants, J.RESTAURANT_NAME_VARIANTS_SQL, ["restaurant"]),
    (J.explore_filtered_overview, J.EXPLORE_FILTERED_OVERVIEW_SQL, None),
    (J.filtered_export_csv, J.FILTERED_EXPORT_CSV_SQL, ["order_id"]),
    (J.facet_values, J.FACET_VALUES_SQL, ["column_name", "value"]),
    (J.date_bounds, J.DATE_BOUNDS_SQL, None),
    (J.canonical_restaurant_revenue, J.CANONICAL_RESTAURANT_REVENUE_SQL, ["city", "restaurant"]),
    (J.delivery_partner_summary, J.DELIVERY_PARTNER_SUMMARY_SQL, ["delivery_partner"]),
    (J.payment_mix_monthly, J.PAYMENT_MIX_MONTHLY_SQL, ["month", "payment_method"]),
    (J.restaurant_weekly_trend, J.RESTAURANT_WEEKLY_TREND_SQL, ["city", "restaurant", "week_start"]),
    (J.customer_value_segments, J.CUSTOMER_VALUE_SEGMENTS_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    want = duck(sf001).execute(sql).fetchall()
    got = job(spark, sf001)
    assert want, "oracle returned no rows"
    assert_same_rows(got, want, key, rel=1e-9, abs_=1e-9)


def test_overview_estimates_within_bound(spark, sf001):
    row = J.dataset_overview_approx(spark, sf001).first()
    exact = duck(sf001).execute("""
        SELECT COUNT(*), COUNT(DISTINCT order_id), COUNT(DISTINCT customer_id),
               COUNT(DISTINCT restaurant), COUNT(DISTINCT CAST(datetime AS DATE)) FROM order_lines""").fetchone()
    assert row["n_records"] == exact[0]
    for got, want in zip(row[1:], exact[1:]):
        assert abs(got - want) <= 0.05 * want


def test_search_ignores_term_case(spark, sf001):
    a = {r.order_id for r in J.search_rows(spark, sf001, "café").collect()}
    b = {r.order_id for r in J.search_rows(spark, sf001, "CAFÉ").collect()}
    assert a == b and a


def test_drill_down_children_sum_to_parent(spark, sf001):
    rows = J.drill_down(spark, sf001).collect()
    total = [r.revenue for r in rows if r.level == 0][0]
    assert abs(sum(r.revenue for r in rows if r.level == 1) - total) < 1e-6
