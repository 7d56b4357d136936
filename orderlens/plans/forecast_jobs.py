"""Benchmark forecasts of daily city revenue and their evaluation.

The daily series is ``(city, date, actual)`` with ``actual`` the exact daily
revenue, split 70/15/15 by position. Baselines and metrics are built-in
window and aggregate expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import cents
from orderlens.operators import forecast_eval as FE
from orderlens.operators import series as S
from orderlens.sources.tables import lookup, orders

CITY = ["city"]


def daily_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    d = S.daily_revenue(orders(spark, base_dir, ["city", "datetime", "total_amount"]), CITY).withColumnRenamed("daily_revenue", "actual")
    return S.add_split(d.select("city", "date", "actual"), CITY)


def baseline_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal-naive and linear-trend forecasts for each city's test rows."""
    return FE.baseline_forecasts(daily_actuals(spark, base_dir), CITY)


SERIES_SQL = """WITH o AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT city, CAST(datetime AS DATE) AS date,
             CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS actual FROM o GROUP BY 1, 2),
r AS (SELECT city, date, actual, ROW_NUMBER() OVER (PARTITION BY city ORDER BY date) - 1 AS row_index,
             COUNT(*) OVER (PARTITION BY city) AS n,
             LAG(actual, 7) OVER (PARTITION BY city ORDER BY date) AS sn FROM d),
s AS (SELECT *, CASE WHEN row_index < FLOOR(CAST(n AS DOUBLE) * 0.7) THEN 'train'
                     WHEN row_index < FLOOR(CAST(n AS DOUBLE) * (0.7 + 0.15)) THEN 'validation'
                     ELSE 'test' END AS split FROM r),
fit AS (SELECT city, COUNT(*) AS k, REGR_SLOPE(actual, row_index) AS b, REGR_INTERCEPT(actual, row_index) AS a
        FROM s WHERE split = 'train' GROUP BY 1),
f AS (SELECT s.city, 'seasonal_naive' AS model, s.date, s.actual, s.sn AS predicted FROM s WHERE split = 'test'
      UNION ALL
      SELECT s.city, 'linear_trend', s.date, s.actual, CASE WHEN fit.k >= 2 THEN fit.a + fit.b * s.row_index END
      FROM s LEFT JOIN fit USING (city) WHERE split = 'test')"""

BASELINE_FORECAST_SQL = SERIES_SQL + "\nSELECT city, model, date, actual, predicted FROM f"


def forecast_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE and MAPE of the baseline forecasts per city and model."""
    return FE.error_metrics(baseline_forecast(spark, base_dir), CITY)


FORECAST_ERROR_METRICS_SQL = SERIES_SQL + """
SELECT city, model, COUNT(*) AS n, SQRT(AVG((actual - predicted) * (actual - predicted))) AS rmse,
  AVG(ABS(actual - predicted)) AS mae,
  100 * AVG(CASE WHEN actual <> 0 THEN ABS((actual - predicted) / actual) END) AS mape
FROM f WHERE predicted IS NOT NULL GROUP BY 1, 2
"""


def confidence_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal-naive test forecasts with a 90% band from validation residuals."""
    return FE.residual_bands(daily_actuals(spark, base_dir), CITY)


CONFIDENCE_BANDS_SQL = SERIES_SQL + """,
q AS (SELECT city, QUANTILE_CONT(actual - sn, 0.05) AS q05, QUANTILE_CONT(actual - sn, 0.95) AS q95
      FROM s WHERE split = 'validation' AND sn IS NOT NULL GROUP BY 1),
b AS (SELECT s.city, s.date, s.actual, s.sn AS predicted, s.sn + q.q05 AS lower, s.sn + q.q95 AS upper
      FROM s LEFT JOIN q USING (city) WHERE split = 'test')
SELECT city, date, actual, predicted, lower, upper,
  CASE WHEN lower IS NOT NULL AND upper IS NOT NULL THEN actual >= lower AND actual <= upper END AS covered
FROM b
"""


def scenario_what_if(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's seasonal-naive test revenue under every what-if scenario."""
    f = baseline_forecast(spark, base_dir).where(F.col("model") == "seasonal_naive")
    base = f.groupBy("city").agg(
        (F.coalesce(F.sum(cents("predicted")), F.lit(0)).cast("double") / 100.0).alias("base_revenue"))
    return FE.scenario_table(base, lookup(spark, base_dir, "scenarios"), CITY)


SCENARIO_WHAT_IF_SQL = SERIES_SQL + """,
b AS (SELECT city, COALESCE(CAST(SUM(CAST(predicted AS DECIMAL(18,2))) AS DOUBLE), 0) AS base_revenue
      FROM f WHERE model = 'seasonal_naive' GROUP BY 1)
SELECT city, scenario_id, scenario_name, base_revenue,
  base_revenue * demand_multiplier * price_multiplier AS scenario_revenue,
  base_revenue * demand_multiplier * price_multiplier - base_revenue AS change,
  CASE WHEN base_revenue <> 0 THEN 100 * (base_revenue * demand_multiplier * price_multiplier - base_revenue) / base_revenue END AS change_pct
FROM b, scenarios
"""


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal-naive and linear-trend errors per city at origins 60%, 70% and 80% into the series."""
    return FE.rolling_origin_backtest(daily_actuals(spark, base_dir), CITY)


FORECAST_BACKTEST_SQL = """WITH o AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT city, CAST(datetime AS DATE) AS date,
             CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS actual FROM o GROUP BY 1, 2),
r AS (SELECT city, date, actual, ROW_NUMBER() OVER (PARTITION BY city ORDER BY date) - 1 AS row_index,
             COUNT(*) OVER (PARTITION BY city) AS n,
             LAG(actual, 7) OVER (PARTITION BY city ORDER BY date) AS sn FROM d),
c AS (SELECT * FROM (VALUES (1, 0.6), (2, 0.7), (3, 0.8)) t(cut, f)),
rc AS (SELECT r.*, c.cut, CAST(FLOOR(CAST(n AS DOUBLE) * c.f) AS INTEGER) AS origin_idx FROM r CROSS JOIN c),
h AS (SELECT city, cut, COUNT(*) AS k, REGR_SLOPE(actual, row_index) AS b, REGR_INTERCEPT(actual, row_index) AS a,
        arg_max(date, row_index) AS origin FROM rc WHERE row_index < origin_idx GROUP BY 1, 2),
t AS (SELECT rc.*, h.k, h.a, h.b, h.origin FROM rc JOIN h USING (city, cut)
      WHERE row_index >= origin_idx AND row_index < origin_idx + 7),
f AS (SELECT city, cut, origin, 'seasonal_naive' AS model, actual, sn AS predicted FROM t
      UNION ALL SELECT city, cut, origin, 'linear_trend', actual, CASE WHEN k >= 2 THEN a + b * row_index END FROM t)
SELECT city, model, CAST(cut AS INTEGER) AS cut, origin, COUNT(*) AS n,
  SQRT(AVG((actual - predicted) * (actual - predicted))) AS rmse, AVG(ABS(actual - predicted)) AS mae,
  100 * AVG(CASE WHEN actual <> 0 THEN ABS((actual - predicted) / actual) END) AS mape
FROM f WHERE predicted IS NOT NULL GROUP BY city, model, cut, origin
"""
