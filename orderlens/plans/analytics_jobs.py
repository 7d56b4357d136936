"""Dashboard and exploration jobs over the order feed.

Every job reads ``order_lines`` under ``base_dir`` (and a lookup where
named), keeps each order once where counts or sums need it, and returns a
lazy DataFrame. SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import analytics as A
from orderlens.operators import explore as E
from orderlens.session import output_path
from orderlens.sources.files import CSV_OPTIONS
from orderlens.sources.publish import write_run
from orderlens.sources.tables import lookup, order_lines, orders

O = "WITH o AS (SELECT DISTINCT * FROM order_lines)"
REV = "CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)"


def kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.monthly_kpis(orders(spark, base_dir, ["datetime", "total_amount", "customer_id"]))


KPIS_SQL = O + f""",
m AS (SELECT date_trunc('month', CAST(datetime AS DATE))::DATE AS month,
             SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev, COUNT(*) AS orders,
             COUNT(DISTINCT customer_id) AS customers FROM o GROUP BY 1)
SELECT a.month, CAST(a.rev AS DOUBLE) AS revenue, a.orders, CAST(a.rev AS DOUBLE) / a.orders AS avg_order_value,
  a.customers,
  CASE WHEN b.rev IS NOT NULL AND b.rev <> 0 THEN 100.0 * CAST(a.rev - b.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) END AS revenue_change_pct,
  CASE WHEN b.orders IS NOT NULL AND b.orders <> 0 THEN 100.0 * (a.orders - b.orders) / b.orders END AS orders_change_pct
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 1 MONTH
"""


def revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.weekly_revenue_trend(orders(spark, base_dir, ["datetime", "total_amount"]))


REVENUE_TREND_SQL = O + f""",
w AS (SELECT date_trunc('week', CAST(datetime AS DATE))::DATE AS week_start, {REV} AS revenue,
             COUNT(*) AS orders FROM o GROUP BY 1)
SELECT week_start, revenue, orders,
  AVG(revenue) OVER (ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg_4
FROM w
"""


def breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.revenue_breakdown(orders(spark, base_dir, ["category", "city", "total_amount"]))


BREAKDOWN_SQL = O + f""",
b AS (SELECT 'category' AS dimension, category AS value, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev, COUNT(*) AS orders FROM o GROUP BY 2
      UNION ALL
      SELECT 'city', city, SUM(CAST(total_amount AS DECIMAL(18,2))), COUNT(*) FROM o GROUP BY 2)
SELECT dimension, value, CAST(rev AS DOUBLE) AS revenue, orders,
  CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY dimension) AS DOUBLE) AS share
FROM b
"""


def drill_down(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.revenue_drill_down(orders(spark, base_dir, ["city", "restaurant", "product", "total_amount"]))


DRILL_DOWN_SQL = O + """,
r AS (SELECT 3 AS level, city, restaurant, product, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev, COUNT(*) AS orders FROM o GROUP BY 2, 3, 4
      UNION ALL SELECT 2, city, restaurant, NULL, SUM(CAST(total_amount AS DECIMAL(18,2))), COUNT(*) FROM o GROUP BY 2, 3
      UNION ALL SELECT 1, city, NULL, NULL, SUM(CAST(total_amount AS DECIMAL(18,2))), COUNT(*) FROM o GROUP BY 2
      UNION ALL SELECT 0, NULL, NULL, NULL, SUM(CAST(total_amount AS DECIMAL(18,2))), COUNT(*) FROM o)
SELECT c.level, c.city, c.restaurant, c.product, CAST(c.rev AS DOUBLE) AS revenue, c.orders,
  CASE WHEN c.level = 0 THEN 1.0 ELSE CAST(c.rev AS DOUBLE) / CAST(p.rev AS DOUBLE) END AS share_of_parent
FROM r c LEFT JOIN r p ON p.level = c.level - 1
  AND (c.level < 2 OR p.city = c.city) AND (c.level < 3 OR p.restaurant = c.restaurant)
"""


def temporal_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.weekday_hour_heatmap(orders(spark, base_dir, ["datetime"]))


TEMPORAL_HEATMAP_SQL = O + """,
c AS (SELECT isodow(CAST(datetime AS DATE)) - 1 AS wd, hour(datetime) AS h, COUNT(*) AS n FROM o GROUP BY 1, 2)
SELECT CAST(d.wd AS INTEGER) AS weekday, """ + ", ".join(
    f"CAST(COALESCE(SUM(CASE WHEN h = {h} THEN n END), 0) AS BIGINT) AS h{h:02d}" for h in range(24)) + """
FROM (SELECT UNNEST(range(7)) AS wd) d LEFT JOIN c ON c.wd = d.wd GROUP BY d.wd
"""


def factor_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.weather_impact(orders(spark, base_dir, ["city", "datetime", "weather", "total_amount"]))


FACTOR_IMPACT_SQL = O + """,
wc AS (SELECT city, datetime, weather, COUNT(*) AS n FROM o WHERE weather IS NOT NULL GROUP BY 1, 2, 3),
hw AS (SELECT city, datetime, weather FROM wc
       QUALIFY ROW_NUMBER() OVER (PARTITION BY city, datetime ORDER BY n DESC, weather) = 1),
h AS (SELECT city, datetime, COUNT(*) AS orders, SUM(CAST(total_amount AS DECIMAL(18,2))) AS amt FROM o GROUP BY 1, 2),
k AS (SELECT hw.weather, h.orders, h.amt FROM h JOIN hw USING (city, datetime))
SELECT weather, COUNT(*) AS n_hours, SUM(orders) / COUNT(*) AS orders_per_hour,
  CAST(SUM(amt) AS DOUBLE) / SUM(orders) AS avg_order_value,
  (SUM(orders) / COUNT(*)) / ((SELECT SUM(orders) FROM k) / (SELECT COUNT(*) FROM k)) - 1 AS lift
FROM k GROUP BY weather
"""


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.cohort_retention(order_lines(spark, base_dir)).select(
        "cohort_month", "months_since", "active", "cohort_size", "retention")


COHORT_RETENTION_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(datetime AS DATE))::DATE AS month
            FROM order_lines WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, month, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
             COUNT(*) AS active FROM c GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, a.active, s.active AS cohort_size, a.active / s.active AS retention
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.months_since = 0
"""


def top_bottom_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_bottom(orders(spark, base_dir, ["city", "product", "total_amount"]))


TOP_BOTTOM_PRODUCTS_SQL = O + """,
r AS (SELECT city, product, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev FROM o GROUP BY 1, 2),
k AS (SELECT city, product, rev,
        ROW_NUMBER() OVER (PARTITION BY city ORDER BY rev DESC, product) AS t,
        ROW_NUMBER() OVER (PARTITION BY city ORDER BY rev ASC, product) AS b FROM r)
SELECT city, 'top' AS kind, CAST(t AS INTEGER) AS rank, product, CAST(rev AS DOUBLE) AS revenue FROM k WHERE t <= 3
UNION ALL
SELECT city, 'bottom', CAST(b AS INTEGER), product, CAST(rev AS DOUBLE) FROM k WHERE b <= 3
"""


def demand_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.demand_patterns(orders(spark, base_dir, ["product", "datetime", "quantity"]))


DEMAND_PATTERNS_SQL = O + """,
p AS (SELECT product, SUM(quantity) AS total FROM o GROUP BY 1),
periods AS (SELECT 'weekday' AS period_kind, UNNEST(range(7)) AS period, 7.0 AS n
            UNION ALL SELECT 'month', UNNEST(range(1, 13)), 12.0),
u AS (SELECT product, 'weekday' AS period_kind, isodow(CAST(datetime AS DATE)) - 1 AS period, SUM(quantity) AS units FROM o GROUP BY 1, 3
      UNION ALL SELECT product, 'month', month(datetime), SUM(quantity) FROM o GROUP BY 1, 3)
SELECT p.product, periods.period_kind, CAST(periods.period AS INTEGER) AS period,
  CAST(COALESCE(u.units, 0) AS BIGINT) AS units, COALESCE(u.units, 0) / (p.total / periods.n) AS relative_demand
FROM p CROSS JOIN periods
LEFT JOIN u ON u.product = p.product AND u.period_kind = periods.period_kind AND u.period = periods.period
"""


def product_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.product_insights(orders(spark, base_dir, ["product", "datetime", "total_amount"]))


PRODUCT_INSIGHTS_SQL = O + """,
d AS (SELECT MAX(CAST(datetime AS DATE)) AS last_day FROM o),
p AS (SELECT product, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev,
        SUM(CASE WHEN CAST(datetime AS DATE) >= last_day - 89 THEN CAST(total_amount AS DECIMAL(18,2)) ELSE 0 END) AS recent,
        SUM(CASE WHEN CAST(datetime AS DATE) BETWEEN last_day - 179 AND last_day - 90 THEN CAST(total_amount AS DECIMAL(18,2)) ELSE 0 END) AS prior
      FROM o, d GROUP BY 1),
s AS (SELECT product, CAST(rev AS DOUBLE) AS revenue, CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER () AS DOUBLE) AS share,
        CASE WHEN prior <> 0 THEN CAST(recent AS DOUBLE) / CAST(prior AS DOUBLE) - 1 END AS growth FROM p),
r AS (SELECT *, PERCENT_RANK() OVER (ORDER BY share) AS share_rank FROM s)
SELECT product, revenue, share, growth, share_rank,
  CASE WHEN share_rank >= 0.75 AND growth > 0 THEN 'star' WHEN growth < -0.1 THEN 'declining'
       WHEN share_rank < 0.25 THEN 'niche' ELSE 'steady' END AS label
FROM r
"""

SEARCH_COLUMNS = ["restaurant", "product", "category", "city"]


def search_rows(spark: SparkSession, base_dir: str, term: str = "CAFÉ") -> DataFrame:
    """Orders whose restaurant, product, category or city contains ``term``, ignoring case."""
    o = orders(spark, base_dir, SEARCH_COLUMNS)
    return (o.where(E.search_predicate(term, SEARCH_COLUMNS))
            .select("order_id", "restaurant", "product",
                    E.matched_columns(term, SEARCH_COLUMNS).alias("matched")))


SEARCH_ROWS_SQL = O + """
SELECT order_id, restaurant, product,
  list_filter([CASE WHEN contains(lower(restaurant), lower('CAFÉ')) THEN 'restaurant' END,
               CASE WHEN contains(lower(product), lower('CAFÉ')) THEN 'product' END,
               CASE WHEN contains(lower(category), lower('CAFÉ')) THEN 'category' END,
               CASE WHEN contains(lower(city), lower('CAFÉ')) THEN 'city' END], lambda x: x IS NOT NULL) AS matched
FROM o
WHERE contains(lower(restaurant), lower('CAFÉ')) OR contains(lower(product), lower('CAFÉ'))
   OR contains(lower(category), lower('CAFÉ')) OR contains(lower(city), lower('CAFÉ'))
"""


def holiday_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.holiday_lift(orders(spark, base_dir, ["datetime", "total_amount"]), lookup(spark, base_dir, "holiday_calendar"))


HOLIDAY_LIFT_SQL = O + """,
d AS (SELECT CAST(datetime AS DATE) AS day, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS rev FROM o GROUP BY 1),
hd AS (SELECT d.*, h.holiday_id FROM d LEFT JOIN holiday_calendar h ON h.month = month(d.day) AND h.day = day(d.day)),
base AS (SELECT AVG(rev) AS b FROM hd WHERE holiday_id IS NULL),
per AS (SELECT h.holiday_id, h.holiday_name, h.multiplier, COUNT(hd.day) AS n_days, AVG(hd.rev) AS mean_revenue
        FROM holiday_calendar h LEFT JOIN hd ON hd.holiday_id = h.holiday_id GROUP BY 1, 2, 3)
SELECT holiday_id, holiday_name, multiplier, n_days, mean_revenue,
  CASE WHEN mean_revenue IS NOT NULL AND b IS NOT NULL AND b <> 0 THEN mean_revenue / b - 1 END AS lift
FROM per, base
"""


def new_customer_flag_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.new_customer_flag_check(orders(spark, base_dir, ["customer_id", "datetime", "is_new_customer"]))


NEW_CUSTOMER_FLAG_CHECK_SQL = O + """,
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY datetime, order_id) = 1 AS is_first
      FROM o WHERE customer_id IS NOT NULL)
SELECT CAST(is_new_customer AS INTEGER) AS is_new_customer, is_first, COUNT(*) AS n_orders FROM f GROUP BY 1, 2
"""


def restaurant_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.restaurant_name_variants(orders(spark, base_dir, ["restaurant"]))


RESTAURANT_NAME_VARIANTS_SQL = O + """,
r AS (SELECT restaurant, COUNT(*) AS n_orders, lower(regexp_replace(restaurant, '^\\s+|\\s+$', '', 'g')) AS name_key
      FROM o WHERE restaurant IS NOT NULL GROUP BY 1),
c AS (SELECT *, FIRST_VALUE(restaurant) OVER (PARTITION BY name_key ORDER BY n_orders DESC, restaurant) AS canonical FROM r)
SELECT restaurant, name_key, canonical, n_orders, restaurant = canonical AS is_canonical FROM c
"""

# Dashboard filter defaults of the overview: days, order types and categories.
OVERVIEW_START = dt.date(2023, 3, 1)
OVERVIEW_END = dt.date(2023, 8, 31)
OVERVIEW_SELECTIONS = {"order_type": ["Delivery", "Takeaway"], "category": []}


def explore_filtered_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = E.apply_filters(orders(spark, base_dir, ["datetime", "order_type", "category", "city"]), OVERVIEW_START, OVERVIEW_END, OVERVIEW_SELECTIONS)
    return E.filtered_overview(kept)


EXPLORE_FILTERED_OVERVIEW_SQL = O + """
SELECT COUNT(*) AS n_orders, COUNT(DISTINCT city) AS n_cities, COUNT(DISTINCT category) AS n_categories,
  COUNT(DISTINCT CAST(datetime AS DATE)) AS n_days
FROM o WHERE CAST(datetime AS DATE) BETWEEN DATE '2023-03-01' AND DATE '2023-08-31'
  AND order_type IN ('Delivery', 'Takeaway')
"""

# Export filters: first quarter of 2024, two cities, and a search term.
EXPORT_START = dt.date(2024, 1, 1)
EXPORT_END = dt.date(2024, 3, 31)
EXPORT_SELECTIONS = {"city": ["Arvenport", "Corrowick"]}
EXPORT_TERM = "lantern"
EXPORT_COLUMNS = ["order_id", "datetime", "city", "restaurant", "product", "quantity", "total_amount"]


def filtered_export_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the filtered orders as a new CSV folder (header, no index) and return them."""
    kept = E.apply_filters(orders(spark, base_dir, EXPORT_COLUMNS), EXPORT_START, EXPORT_END, EXPORT_SELECTIONS,
                           EXPORT_TERM, ["restaurant", "product"]).select(*EXPORT_COLUMNS)
    target = out_dir or output_path(spark, "exports", "filtered_orders_csv")
    path = write_run(kept, target, fmt="csv", options=CSV_OPTIONS)
    return spark.read.options(**CSV_OPTIONS).schema(kept.schema).csv(path)


FILTERED_EXPORT_CSV_SQL = O + """
SELECT order_id, datetime, city, restaurant, product, quantity, total_amount FROM o
WHERE CAST(datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND city IN ('Arvenport', 'Corrowick')
  AND (contains(lower(restaurant), 'lantern') OR contains(lower(product), 'lantern'))
"""

FACET_DIMENSIONS = ["city", "category", "payment_method", "order_type", "delivery_partner", "weather",
                    "inventory_status"]


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.facet_values(orders(spark, base_dir, FACET_DIMENSIONS), FACET_DIMENSIONS, distinct_ids=True)


FACET_VALUES_SQL = """
WITH l AS (UNPIVOT (SELECT order_id, city, category, payment_method, order_type, delivery_partner, weather, inventory_status FROM order_lines)
           ON city, category, payment_method, order_type, delivery_partner, weather, inventory_status
           INTO NAME column_name VALUE value),
p AS (SELECT column_name, value, COUNT(DISTINCT order_id) AS n_orders FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") AS INTEGER) AS position, n_orders FROM p
"""


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.date_bounds(order_lines(spark, base_dir))


DATE_BOUNDS_SQL = """
SELECT MIN(CAST(datetime AS DATE)) AS first_date, MAX(CAST(datetime AS DATE)) AS last_date,
  MIN(datetime) AS first_ts, MAX(datetime) AS last_ts FROM order_lines
"""


def dataset_overview_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.approx_overview(order_lines(spark, base_dir))


def canonical_restaurant_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per city and restaurant with case and spacing variants of a name merged."""
    return A.canonical_restaurant_revenue(orders(spark, base_dir, ["city", "restaurant", "total_amount"]))


CANONICAL_RESTAURANT_REVENUE_SQL = O + """,
r AS (SELECT restaurant, COUNT(*) AS n, lower(regexp_replace(restaurant, '^\\s+|\\s+$', '', 'g')) AS k
      FROM o WHERE restaurant IS NOT NULL GROUP BY 1),
c AS (SELECT restaurant, FIRST_VALUE(restaurant) OVER (PARTITION BY k ORDER BY n DESC, restaurant) AS canonical FROM r)
SELECT o.city, c.canonical AS restaurant, CAST(SUM(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
  COUNT(*) AS orders, COUNT(DISTINCT o.restaurant) AS n_variants
FROM o JOIN c ON c.restaurant = o.restaurant GROUP BY 1, 2
"""


def delivery_partner_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue, preparation time, rating and cancellation rate per delivery partner."""
    cols = ["delivery_partner", "total_amount", "preparation_time", "rating", "cancellation_flag"]
    return A.partner_summary(orders(spark, base_dir, cols))


DELIVERY_PARTNER_SUMMARY_SQL = O + """
SELECT delivery_partner, COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
  AVG(preparation_time) AS avg_prep_time, AVG(rating) AS avg_rating, AVG(cancellation_flag) AS cancel_rate
FROM o WHERE delivery_partner IS NOT NULL GROUP BY 1
"""


def payment_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly orders, revenue and revenue share per payment method."""
    return A.payment_mix(orders(spark, base_dir, ["datetime", "payment_method", "total_amount"]))


PAYMENT_MIX_MONTHLY_SQL = O + """,
m AS (SELECT date_trunc('month', CAST(datetime AS DATE))::DATE AS month, payment_method, COUNT(*) AS orders,
        SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev FROM o GROUP BY 1, 2)
SELECT month, payment_method, orders, CAST(rev AS DOUBLE) AS revenue,
  CASE WHEN SUM(rev) OVER (PARTITION BY month) <> 0
       THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM m
"""


def restaurant_weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly revenue per city and canonical restaurant with a four-week moving average."""
    return A.restaurant_weekly_trend(orders(spark, base_dir, ["city", "restaurant", "datetime", "total_amount"]))


RESTAURANT_WEEKLY_TREND_SQL = O + """,
r AS (SELECT restaurant, COUNT(*) AS n, lower(regexp_replace(restaurant, '^\\s+|\\s+$', '', 'g')) AS k
      FROM o WHERE restaurant IS NOT NULL GROUP BY 1),
c AS (SELECT restaurant, FIRST_VALUE(restaurant) OVER (PARTITION BY k ORDER BY n DESC, restaurant) AS canonical FROM r),
w AS (SELECT o.city, c.canonical AS restaurant, date_trunc('week', CAST(o.datetime AS DATE))::DATE AS week_start,
        CAST(SUM(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, COUNT(*) AS orders
      FROM o JOIN c ON c.restaurant = o.restaurant GROUP BY 1, 2, 3)
SELECT city, restaurant, week_start, revenue, orders,
  AVG(revenue) OVER (PARTITION BY city, restaurant ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg_4
FROM w
"""


def customer_value_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, revenue, first and last order day, recency and a value segment."""
    return A.customer_value_segments(orders(spark, base_dir, ["customer_id", "datetime", "total_amount"]))


CUSTOMER_VALUE_SEGMENTS_SQL = O + """,
p AS (SELECT customer_id, COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
        MIN(CAST(datetime AS DATE)) AS first_order_date, MAX(CAST(datetime AS DATE)) AS last_order_date
      FROM o WHERE customer_id IS NOT NULL GROUP BY 1),
q AS (SELECT QUANTILE_CONT(revenue, 0.5) AS q50, QUANTILE_CONT(revenue, 0.8) AS q80,
        QUANTILE_CONT(revenue, 0.95) AS q95, MAX(last_order_date) AS d FROM p)
SELECT customer_id, orders, revenue, first_order_date, last_order_date,
  CAST(date_diff('day', last_order_date, d) AS INTEGER) AS recency_days,
  CASE WHEN revenue >= q95 THEN 'top' WHEN revenue >= q80 THEN 'high' WHEN revenue >= q50 THEN 'mid' ELSE 'low' END AS segment,
  date_diff('day', last_order_date, d) >= 90 AS lapsed
FROM p, q
"""
