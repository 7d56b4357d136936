"""Enrichment and data-quality jobs: holidays, seasonality, expected demand, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import enrich as N
from orderlens.session import output_path
from orderlens.sources.publish import write_run
from orderlens.sources.tables import distinct_orders, lookup, order_lines, orders

O = "WITH o AS (SELECT DISTINCT * FROM order_lines)"


def enrich_holidays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holiday name, multiplier and flag of every order from the holiday calendar."""
    o = orders(spark, base_dir, ["datetime"])
    return N.holiday_columns(o, lookup(spark, base_dir, "holiday_calendar")).select(
        "order_id", "holiday_name", "holiday_multiplier", "is_holiday")


ENRICH_HOLIDAYS_SQL = O + """
SELECT o.order_id, h.holiday_name, COALESCE(h.multiplier, 1.0) AS holiday_multiplier,
  CASE WHEN COALESCE(h.multiplier, 1.0) > 1 THEN 1 ELSE 0 END AS is_holiday
FROM o LEFT JOIN holiday_calendar h ON h.month = month(o.datetime) AND h.day = day(o.datetime)
"""


def seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly × hourly × weekly seasonality of every order hour."""
    hours = order_lines(spark, base_dir).select("datetime").distinct()
    return N.seasonal_index(hours, lookup(spark, base_dir, "hour_weights")).select("datetime", "seasonal_index")


_YEARLY = ("(1 + 0.10 * sin(2 * pi() * dayofyear({t}) / 365) + 0.06 * cos(2 * pi() * dayofyear({t}) / 365)"
           " + 0.04 * sin(2 * 2 * pi() * dayofyear({t}) / 365))")
_WEEKLY = "(CASE WHEN isodow({t}) >= 6 THEN 1.25 ELSE 0.90 + 0.03 * (isodow({t}) - 1) END)"

SEASONAL_INDEX_SQL = f"""
SELECT d.datetime, {_YEARLY.format(t='d.datetime')} * w.weight * {_WEEKLY.format(t='d.datetime')} AS seasonal_index
FROM (SELECT DISTINCT datetime FROM order_lines) d LEFT JOIN hour_weights w ON w.hour = hour(d.datetime)
"""


def _expected(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.expected_city_hours(
        orders(spark, base_dir, ["city", "datetime", "weather"]),
        lookup(spark, base_dir, "hour_weights"), lookup(spark, base_dir, "holiday_calendar"),
        lookup(spark, base_dir, "weather_factors"), lookup(spark, base_dir, "city_profiles"))


def expected_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected orders per city and hour from seasonality, holidays, weather and growth."""
    return _expected(spark, base_dir)


EXPECTED_DEMAND_SQL = O + f""",
wc AS (SELECT city, datetime, weather, COUNT(*) AS n FROM o WHERE weather IS NOT NULL GROUP BY 1, 2, 3),
hw AS (SELECT city, datetime, weather FROM wc QUALIFY ROW_NUMBER() OVER (PARTITION BY city, datetime ORDER BY n DESC, weather) = 1),
h AS (SELECT city, datetime, COUNT(*) AS actual_orders FROM o GROUP BY 1, 2),
x AS (SELECT h.city, h.datetime, hw.weather, h.actual_orders,
        {_YEARLY.format(t='h.datetime')} * w.weight * {_WEEKLY.format(t='h.datetime')}
        * COALESCE(hc.multiplier, 1.0) * COALESCE(wf.multiplier, 1.0)
        * (1 + cp.daily_growth * date_diff('day', DATE '2022-01-01', CAST(h.datetime AS DATE))) AS demand_index,
        cp.base_daily_orders
      FROM h LEFT JOIN hw USING (city, datetime)
      LEFT JOIN hour_weights w ON w.hour = hour(h.datetime)
      LEFT JOIN holiday_calendar hc ON hc.month = month(h.datetime) AND hc.day = day(h.datetime)
      LEFT JOIN weather_factors wf ON wf.weather = hw.weather
      LEFT JOIN city_profiles cp ON cp.city = h.city)
SELECT city, datetime, weather, demand_index, demand_index * base_daily_orders / 24 AS expected_orders, actual_orders FROM x
"""


def demand_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against expected orders per city and month."""
    return N.demand_residuals(_expected(spark, base_dir))


DEMAND_RESIDUALS_SQL = "WITH e AS (" + EXPECTED_DEMAND_SQL + """)
SELECT city, date_trunc('month', CAST(datetime AS DATE))::DATE AS month, COUNT(*) AS n_hours,
  CAST(SUM(actual_orders) AS BIGINT) AS actual, SUM(expected_orders) AS expected,
  CASE WHEN SUM(expected_orders) <> 0 THEN SUM(actual_orders) / SUM(expected_orders) END AS ratio,
  SUM(actual_orders) - SUM(expected_orders) AS residual
FROM e GROUP BY 1, 2
"""


def net_amount_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose stored total differs from price × quantity × discount by more than a cent."""
    o = orders(spark, base_dir, ["total_amount", "unit_price", "quantity", "discount_pct"])
    return N.net_amount_mismatches(o).select("order_id", "total_amount", "expected_amount", "ratio")


NET_AMOUNT_CHECK_SQL = O + """,
e AS (SELECT order_id, total_amount,
        CAST(ROUND(CAST(unit_price AS DECIMAL(20,6)) * quantity * (100 - CAST(discount_pct AS DECIMAL(12,6))) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DOUBLE) AS expected_amount
      FROM o)
SELECT order_id, total_amount, expected_amount,
  CASE WHEN expected_amount <> 0 THEN total_amount / expected_amount END AS ratio
FROM e WHERE expected_amount IS NOT NULL
  AND ABS(CAST(total_amount AS DECIMAL(18,2)) - CAST(expected_amount AS DECIMAL(18,2))) > 0.01
"""


def calendar_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disagreements between stored calendar columns and the timestamp, per column.

    Mismatching orders are written (once each) to a quarantine table with the
    names of the columns that disagree. The mismatch test runs on the raw
    rows, so only mismatching rows are de-duplicated; the per-column counts
    are read back from the small quarantine table.
    """
    raw = order_lines(spark, base_dir)
    path = write_run(distinct_orders(N.calendar_mismatches(raw)), output_path(spark, "quarantine",
                                                                             "calendar_mismatches"))
    n_orders = raw.select("order_id").distinct().count()
    return N.mismatch_counts(spark.read.parquet(path), n_orders)


CALENDAR_CONSISTENCY_CHECK_SQL = O + """
SELECT 'date' AS column_name, COUNT(*) FILTER (WHERE date IS DISTINCT FROM CAST(datetime AS DATE)) AS n_mismatch, COUNT(*) AS n_orders FROM o
UNION ALL SELECT 'hour', COUNT(*) FILTER (WHERE hour IS DISTINCT FROM hour(datetime)), COUNT(*) FROM o
UNION ALL SELECT 'weekday', COUNT(*) FILTER (WHERE weekday IS DISTINCT FROM isodow(datetime) - 1), COUNT(*) FROM o
UNION ALL SELECT 'month', COUNT(*) FILTER (WHERE month IS DISTINCT FROM month(datetime)), COUNT(*) FROM o
UNION ALL SELECT 'year', COUNT(*) FILTER (WHERE year IS DISTINCT FROM year(datetime)), COUNT(*) FROM o
UNION ALL SELECT 'day_of_year', COUNT(*) FILTER (WHERE day_of_year IS DISTINCT FROM dayofyear(datetime)), COUNT(*) FROM o
"""
