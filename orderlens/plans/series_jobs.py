"""Daily-series jobs per city: rollups, window features, splits and training windows.

Each job reads the order feed under ``base_dir``, keeps each order once, and
returns a lazy DataFrame. The SQL constants beside the jobs state the same
results for DuckDB over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import calendar_columns, cyclical_columns, day_of, fourier_columns
from orderlens.functions.money import money_sum
from orderlens.operators import series as S
from orderlens.sources.tables import orders

CITY = ["city"]

DISTINCT_ORDERS_SQL = "WITH o AS (SELECT DISTINCT * FROM order_lines)"

DAILY_REVENUE_SQL = DISTINCT_ORDERS_SQL + """,
d AS (
  SELECT city, CAST(datetime AS DATE) AS date,
         CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue,
         COUNT(*) AS daily_orders
  FROM o GROUP BY 1, 2)"""


def daily_city_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.daily_revenue(orders(spark, base_dir, ["city", "datetime", "total_amount"]), CITY)


# ---------------------------------------------------------------- daily rollup

def daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per city and day with the thirteen forecasting measures."""
    return S.daily_rollup(orders(spark, base_dir, ["city", "datetime", *S.ROLLUP_INPUTS]), CITY)


DAILY_ROLLUP_SQL = DISTINCT_ORDERS_SQL + """
SELECT city, CAST(datetime AS DATE) AS date,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue,
       COUNT(*) AS daily_orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS avg_order_value,
       AVG(rating) AS avg_rating, AVG(temperature) AS avg_temperature,
       AVG(preparation_time) AS avg_prep_time, AVG(discount_pct) AS avg_discount,
       AVG(competitor_price_index) AS avg_competitor_idx, AVG(demand_index) AS avg_demand_idx,
       AVG(cancellation_flag) AS cancel_rate,
       AVG(CASE WHEN order_type = 'Delivery' THEN 1.0 ELSE 0.0 END) AS pct_delivery,
       AVG(is_new_customer) AS pct_new_customer,
       CAST(MAX(is_holiday) AS INTEGER) AS is_holiday
FROM o GROUP BY 1, 2
"""


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall daily orders, revenue, mean order value, mean rating and cancel rate."""
    o = S.with_day(orders(spark, base_dir, ["datetime", "total_amount", "rating", "cancellation_flag"]))
    return (o.groupBy("date")
            .agg(F.count(F.lit(1)).alias("daily_orders"),
                 money_sum("total_amount").alias("daily_revenue"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg(F.col("cancellation_flag").cast("double")).alias("cancel_rate"))
            .withColumn("avg_order_value", F.col("daily_revenue") / F.col("daily_orders"))
            .select("date", "daily_orders", "daily_revenue", "avg_order_value", "avg_rating",
                    "cancel_rate"))


DAILY_SUMMARY_SQL = DISTINCT_ORDERS_SQL + """
SELECT CAST(datetime AS DATE) AS date, COUNT(*) AS daily_orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS avg_order_value,
       AVG(rating) AS avg_rating, AVG(cancellation_flag) AS cancel_rate
FROM o GROUP BY 1
"""


def gap_filled_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue and orders per city with every day between first and last present."""
    daily = daily_city_revenue(spark, base_dir)
    return S.gap_fill(daily, CITY).select("city", "date", "daily_revenue", "daily_orders",
                                          "is_filled")


GAP_FILLED_DAILY_SQL = DAILY_REVENUE_SQL + """,
b AS (SELECT city, MIN(date) AS lo, MAX(date) AS hi FROM d GROUP BY 1),
cal AS (SELECT city, CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT cal.city, cal.date, COALESCE(d.daily_revenue, 0.0) AS daily_revenue,
       COALESCE(d.daily_orders, 0) AS daily_orders, d.city IS NULL AS is_filled
FROM cal LEFT JOIN d ON cal.city = d.city AND cal.date = d.date
"""


# ---------------------------------------------------------------- window features

def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_city_revenue(spark, base_dir)
    return d.select("city", "date", "daily_revenue",
                    *[c.alias(n) for n, c in S.lag_columns("daily_revenue", CITY).items()])


LAG_FEATURES_SQL = DAILY_REVENUE_SQL + """
SELECT city, date, daily_revenue,
  LAG(daily_revenue, 1) OVER w AS daily_revenue_lag_1,
  LAG(daily_revenue, 7) OVER w AS daily_revenue_lag_7,
  LAG(daily_revenue, 14) OVER w AS daily_revenue_lag_14,
  LAG(daily_revenue, 30) OVER w AS daily_revenue_lag_30
FROM d WINDOW w AS (PARTITION BY city ORDER BY date)
"""


def rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_city_revenue(spark, base_dir)
    return d.select("city", "date", "daily_revenue",
                    *[c.alias(n) for n, c in S.rolling_mean_columns("daily_revenue", CITY).items()])


ROLLING_MEAN_SQL = DAILY_REVENUE_SQL + """
SELECT city, date, daily_revenue,
  AVG(daily_revenue) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS daily_revenue_roll_mean_7,
  AVG(daily_revenue) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS daily_revenue_roll_mean_14,
  AVG(daily_revenue) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS daily_revenue_roll_mean_30
FROM d WINDOW w AS (PARTITION BY city ORDER BY date)
"""


def rolling_std(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_city_revenue(spark, base_dir)
    return d.select("city", "date", "daily_revenue",
                    *[c.alias(n) for n, c in S.rolling_std_columns("daily_revenue", CITY).items()])


ROLLING_STD_SQL = DAILY_REVENUE_SQL + """
SELECT city, date, daily_revenue,
  COALESCE(STDDEV_SAMP(daily_revenue) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS daily_revenue_roll_std_7,
  COALESCE(STDDEV_SAMP(daily_revenue) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) AS daily_revenue_roll_std_14,
  COALESCE(STDDEV_SAMP(daily_revenue) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0) AS daily_revenue_roll_std_30
FROM d WINDOW w AS (PARTITION BY city ORDER BY date)
"""


def ema(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_city_revenue(spark, base_dir)
    return S.add_ema_columns(d.select("city", "date", "daily_revenue"), "daily_revenue", CITY)


EMA_SQL = DAILY_REVENUE_SQL + """,
r AS (SELECT city, date, daily_revenue,
             ROW_NUMBER() OVER (PARTITION BY city ORDER BY date) AS t FROM d)
SELECT a.city, a.date, a.daily_revenue,
  SUM(POW(1 - 2 / 8.0, a.t - b.t) * b.daily_revenue) / SUM(POW(1 - 2 / 8.0, a.t - b.t)) AS daily_revenue_ema_7,
  SUM(POW(1 - 2 / 15.0, a.t - b.t) * b.daily_revenue) / SUM(POW(1 - 2 / 15.0, a.t - b.t)) AS daily_revenue_ema_14,
  SUM(POW(1 - 2 / 31.0, a.t - b.t) * b.daily_revenue) / SUM(POW(1 - 2 / 31.0, a.t - b.t)) AS daily_revenue_ema_30
FROM r a JOIN r b ON a.city = b.city AND b.t <= a.t
GROUP BY a.city, a.date, a.daily_revenue
"""


def trend_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_city_revenue(spark, base_dir)
    w = S.series_window(CITY)
    return d.select("city", "date", "daily_revenue",
                    (F.col("daily_revenue") - F.lag("daily_revenue", 1).over(w)).alias("trend_diff_1"),
                    (F.col("daily_revenue") - F.lag("daily_revenue", 7).over(w)).alias("trend_diff_7"))


TREND_DIFF_SQL = DAILY_REVENUE_SQL + """
SELECT city, date, daily_revenue,
  daily_revenue - LAG(daily_revenue, 1) OVER w AS trend_diff_1,
  daily_revenue - LAG(daily_revenue, 7) OVER w AS trend_diff_7
FROM d WINDOW w AS (PARTITION BY city ORDER BY date)
"""


def pct_change(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_city_revenue(spark, base_dir)
    return S.add_trend_features(d, "daily_revenue", CITY).select(
        "city", "date", "daily_revenue", "trend_pct_change_7")


PCT_CHANGE_SQL = DAILY_REVENUE_SQL + """,
l AS (SELECT city, date, daily_revenue, LAG(daily_revenue, 7) OVER (PARTITION BY city ORDER BY date) AS v FROM d)
SELECT city, date, daily_revenue,
  CASE WHEN v IS NULL OR v = 0 THEN 0.0 ELSE daily_revenue / v - 1 END AS trend_pct_change_7
FROM l
"""


def momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_city_revenue(spark, base_dir)
    return S.add_trend_features(d, "daily_revenue", CITY).select(
        "city", "date", "daily_revenue", "momentum")


MOMENTUM_SQL = DAILY_REVENUE_SQL + """,
m AS (SELECT city, date, daily_revenue,
  AVG(daily_revenue) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s,
  AVG(daily_revenue) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS l
  FROM d WINDOW w AS (PARTITION BY city ORDER BY date))
SELECT city, date, daily_revenue,
  COALESCE(CASE WHEN l = 0 THEN s ELSE s / l END, 1.0) AS momentum
FROM m
"""


def anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose city revenue is over 3 standard deviations from the preceding 30 rows."""
    d = daily_city_revenue(spark, base_dir)
    return S.add_anomaly_flags(d, "daily_revenue", CITY).select(
        "city", "date", "daily_revenue", "mean_30", "std_30", "z_score", "is_anomaly")


ANOMALY_FLAGS_SQL = DAILY_REVENUE_SQL + """,
s AS (SELECT city, date, daily_revenue,
  COUNT(daily_revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n,
  AVG(daily_revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS m,
  STDDEV_SAMP(daily_revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS sd
  FROM d WINDOW w AS (PARTITION BY city ORDER BY date)),
z AS (SELECT city, date, daily_revenue,
  CASE WHEN n >= 2 THEN m END AS mean_30, CASE WHEN n >= 2 THEN sd END AS std_30 FROM s)
SELECT city, date, daily_revenue, mean_30, std_30,
  CASE WHEN std_30 IS NOT NULL AND std_30 <> 0 THEN (daily_revenue - mean_30) / std_30 END AS z_score,
  COALESCE(ABS(CASE WHEN std_30 IS NOT NULL AND std_30 <> 0 THEN (daily_revenue - mean_30) / std_30 END) > 3, false) AS is_anomaly
FROM z
"""


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_city_revenue(spark, base_dir).select("city", "date")
    return S.add_split(d, CITY).select("city", "date", "row_index", "split")


CHRONOLOGICAL_SPLIT_SQL = DAILY_REVENUE_SQL + """,
r AS (SELECT city, date, CAST(ROW_NUMBER() OVER (PARTITION BY city ORDER BY date) - 1 AS INTEGER) AS row_index,
             COUNT(*) OVER (PARTITION BY city) AS n FROM d)
SELECT city, date, row_index,
  CASE WHEN row_index < FLOOR(CAST(n AS DOUBLE) * 0.7) THEN 'train'
       WHEN row_index < FLOOR(CAST(n AS DOUBLE) * (0.7 + 0.15)) THEN 'validation'
       ELSE 'test' END AS split
FROM r
"""


def restaurant_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per city and restaurant with a 7-row lag and 7-row mean.

    One restaurant can hold a large share of all orders; the rollup combines
    its rows inside each input task before the shuffle, and the windows then
    see at most one row per series and day.
    """
    keys = ["city", "restaurant"]
    d = S.daily_revenue(orders(spark, base_dir, [*keys, "datetime", "total_amount"]), keys)
    w = S.series_window(keys)
    return d.select(*keys, "date", "daily_revenue", "daily_orders",
                    F.lag("daily_revenue", 7).over(w).alias("lag_7"),
                    F.avg("daily_revenue").over(w.rowsBetween(-6, 0)).alias("roll_mean_7"))


RESTAURANT_DAILY_FEATURES_SQL = DISTINCT_ORDERS_SQL + """,
d AS (SELECT city, restaurant, CAST(datetime AS DATE) AS date,
             CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue,
             COUNT(*) AS daily_orders FROM o GROUP BY 1, 2, 3)
SELECT city, restaurant, date, daily_revenue, daily_orders,
  LAG(daily_revenue, 7) OVER w AS lag_7,
  AVG(daily_revenue) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll_mean_7
FROM d WINDOW w AS (PARTITION BY city, restaurant ORDER BY date)
"""


# ---------------------------------------------------------------- calendar features of order days

def order_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct calendar days with orders (repeats cannot add days, so no de-duplication)."""
    from orderlens.sources.tables import order_lines
    return order_lines(spark, base_dir).select(day_of("datetime").alias("date")).distinct()


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_days(spark, base_dir).withColumns(calendar_columns("date"))


CALENDAR_FEATURES_SQL = """
SELECT DISTINCT CAST(datetime AS DATE) AS date,
  CAST(isodow(CAST(datetime AS DATE)) - 1 AS INTEGER) AS day_of_week,
  CAST(day(datetime) AS INTEGER) AS day_of_month, CAST(month(datetime) AS INTEGER) AS month_num,
  CAST(quarter(datetime) AS INTEGER) AS quarter,
  CASE WHEN isodow(CAST(datetime AS DATE)) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CAST(weekofyear(datetime) AS INTEGER) AS week_of_year,
  CAST(dayofyear(datetime) AS INTEGER) AS day_of_year_feat
FROM order_lines
"""


def cyclical_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_days(spark, base_dir).withColumns(cyclical_columns("date"))


CYCLICAL_FEATURES_SQL = """
SELECT date, sin(2 * pi() * 12 / 24) AS hour_sin, cos(2 * pi() * 12 / 24) AS hour_cos,
  sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
  sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
FROM (SELECT DISTINCT CAST(datetime AS DATE) AS date FROM order_lines)
"""


def fourier_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_days(spark, base_dir).withColumns(fourier_columns("date"))


FOURIER_TERMS_SQL = """
SELECT date,
  sin(2 * pi() * 1 * dayofyear(date) / 365) AS fourier_sin_1, cos(2 * pi() * 1 * dayofyear(date) / 365) AS fourier_cos_1,
  sin(2 * pi() * 2 * dayofyear(date) / 365) AS fourier_sin_2, cos(2 * pi() * 2 * dayofyear(date) / 365) AS fourier_cos_2,
  sin(2 * pi() * 3 * dayofyear(date) / 365) AS fourier_sin_3, cos(2 * pi() * 3 * dayofyear(date) / 365) AS fourier_cos_3,
  sin(2 * pi() * 4 * dayofyear(date) / 365) AS fourier_sin_4, cos(2 * pi() * 4 * dayofyear(date) / 365) AS fourier_cos_4
FROM (SELECT DISTINCT CAST(datetime AS DATE) AS date FROM order_lines)
"""


# ---------------------------------------------------------------- training windows

def model_ready_daily(orders_df: DataFrame, keys=CITY) -> DataFrame:
    """Daily rollup with rows holding any null measure dropped, split 70/15/15."""
    daily = S.daily_rollup(orders_df, keys).dropna(subset=S.DAILY_MEASURES)
    return S.add_split(daily, keys)


def training_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-day input windows and the next 7 days' revenue, per city and split."""
    return S.sliding_windows(model_ready_daily(orders(spark, base_dir, ["city", "datetime", *S.ROLLUP_INPUTS])), keys=CITY)


# ---------------------------------------------------------------- daily feature table

FEATURE_EXTRA = [
    "daily_revenue_lag_1", "daily_revenue_lag_7", "daily_revenue_lag_14", "daily_revenue_lag_30",
    "daily_revenue_roll_mean_7", "daily_revenue_roll_mean_14", "daily_revenue_roll_mean_30",
    "daily_revenue_roll_std_7", "daily_revenue_roll_std_14", "daily_revenue_roll_std_30",
    "daily_revenue_ema_7", "daily_revenue_ema_14", "daily_revenue_ema_30",
    "day_of_week", "day_of_month", "month_num", "quarter", "is_weekend", "week_of_year", "day_of_year_feat",
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "fourier_sin_1", "fourier_cos_1", "fourier_sin_2", "fourier_cos_2",
    "fourier_sin_3", "fourier_cos_3", "fourier_sin_4", "fourier_cos_4",
    "trend_diff_1", "trend_diff_7", "trend_pct_change_7", "momentum",
]
"""Derived feature columns of the daily feature table, after the 13 daily measures."""

FEATURE_INPUTS = [m for m in S.DAILY_MEASURES if m != "daily_revenue"] + FEATURE_EXTRA + ["daily_revenue"]
"""The 51 model inputs of a feature row: 12 measures, 38 derived features, then the target."""


def daily_features(orders_df: DataFrame, keys=CITY) -> DataFrame:
    """Daily rollup plus lag, rolling, EMA, calendar, cyclical, Fourier and trend features,
    with rows holding any null dropped (this removes each series' 30-row lead-in)."""
    daily = S.daily_rollup(orders_df, keys)
    feats = (S.add_window_features(daily, "daily_revenue", keys)
             .withColumns(calendar_columns("date"))
             .withColumns(cyclical_columns("date"))
             .withColumns(fourier_columns("date")))
    return feats.select(*keys, "date", *S.DAILY_MEASURES, *FEATURE_EXTRA).dropna()


def cleaned_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with missing measures filled by their city-and-category median (else the overall median).

    Only the columns the daily rollup reads are kept. Amounts are not capped
    or scaled here, so revenue stays in currency. Medians come from the training days
    alone, so that nothing of the later days enters a model.
    """
    from orderlens.operators import prepare as P
    o = orders(spark, base_dir, ["city", "datetime", *S.ROLLUP_INPUTS, "category"])
    days = [r.day for r in o.select(day_of("datetime").alias("day")).distinct().orderBy("day").collect()]
    training = days[:int(len(days) * S.TRAIN_RATIO)] or days
    known = o.where(day_of("datetime") <= F.lit(training[-1])) if training else o
    med, fallback = P.fit_group_medians(known.select("city", "category", *P.MEDIAN_COLUMNS))
    return P.apply_group_medians(o, med, fallback)


def daily_feature_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write a new run of the daily feature table (Parquet, partitioned by city) and return it."""
    from orderlens.session import output_path
    from orderlens.sources.publish import write_run
    table = target or output_path(spark, "tables", "daily_features")
    path = write_run(daily_features(cleaned_orders(spark, base_dir)), table, partition_by=["city"])
    t = spark.read.parquet(path)
    return t.select("city", *[c for c in t.columns if c != "city"])
