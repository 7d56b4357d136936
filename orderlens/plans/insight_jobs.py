"""Jobs that explain unusual revenue and recommend products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import insights as I
from orderlens.operators.analytics import restaurant_name_variants
from orderlens.operators.enrich import small_lookup
from orderlens.plans.series_jobs import ANOMALY_FLAGS_SQL
from orderlens.session import cut_lineage, output_path
from orderlens.sources.publish import save_table
from orderlens.sources.tables import orders

DIMENSIONS = ["restaurant", "category", "product", "order_type"]


def anomaly_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which restaurants, categories, products and order types made each flagged day of a city unusual, and by how much."""
    o = orders(spark, base_dir, ["city", "datetime", "total_amount", *DIMENSIONS])
    names = restaurant_name_variants(o, "restaurant").select("restaurant", "canonical")
    o = o.join(small_lookup(names, 1_000_000), "restaurant").drop("restaurant").withColumnRenamed("canonical", "restaurant")
    return I.revenue_drivers(o, DIMENSIONS)


ANOMALY_DRIVERS_SQL = "WITH flags AS (" + ANOMALY_FLAGS_SQL + """),
orders_once AS (SELECT DISTINCT * FROM order_lines),
spellings AS (SELECT restaurant, COUNT(*) AS n, lower(regexp_replace(restaurant, '^\\s+|\\s+$', '', 'g')) AS k FROM orders_once GROUP BY 1),
names AS (SELECT restaurant, FIRST_VALUE(restaurant) OVER (PARTITION BY k ORDER BY n DESC, restaurant) AS canonical FROM spellings),
days AS (SELECT city, date, daily_revenue, is_anomaly, ROW_NUMBER() OVER (PARTITION BY city ORDER BY date) AS at FROM flags),
spans AS (SELECT f.city, f.date, f.daily_revenue, d.date AS day, d.daily_revenue AS before, f.at = d.at AS own
          FROM days f JOIN days d ON d.city = f.city AND d.at BETWEEN f.at - 30 AND f.at WHERE f.is_anomaly),
gaps AS (SELECT city, date, COUNT(*) - 1 AS n, ANY_VALUE(daily_revenue) - AVG(before) FILTER (WHERE NOT own) AS gap FROM spans GROUP BY 1, 2),
cells AS (SELECT city, CAST(datetime AS DATE) AS day, CAST(total_amount AS DECIMAL(18,2)) AS amount,
            UNNEST(['restaurant', 'category', 'product', 'order_type']) AS dimension, UNNEST([canonical, category, product, order_type]) AS value
          FROM orders_once JOIN names USING (restaurant)),
sums AS (SELECT s.city, s.date, dimension, value, CAST(COALESCE(SUM(amount) FILTER (WHERE own), 0) AS DOUBLE) AS actual,
           CAST(COALESCE(SUM(amount) FILTER (WHERE NOT own), 0) AS DOUBLE) AS earlier
         FROM spans s JOIN cells c ON c.city = s.city AND c.day = s.day GROUP BY 1, 2, 3, 4)
SELECT city, date, dimension, value, actual, earlier / n AS expected, actual - earlier / n AS contribution, (actual - earlier / n) / gap AS share
FROM sums JOIN gaps USING (city, date)
"""


def customer_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three products for every customer, judged by what customers with the same products order. The likeness of all pairs is stored."""
    owned = cut_lineage(orders(spark, base_dir, ["customer_id", "product"]).where("customer_id IS NOT NULL").select(
        "customer_id", "product").distinct(), "owned_products")
    return I.recommendations(owned, save_table(I.product_likeness(owned), output_path(spark, "tables", "product_likeness")))


CUSTOMER_RECOMMENDATIONS_SQL = """
WITH h AS (SELECT DISTINCT customer_id, product FROM order_lines WHERE customer_id IS NOT NULL),
n AS (SELECT product, COUNT(*) AS n FROM h GROUP BY 1),
l AS (SELECT a.product, b.product AS other, COUNT(*) / SQRT(ANY_VALUE(na.n)::DOUBLE * ANY_VALUE(nb.n)) AS likeness
      FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.product <> b.product
      JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product GROUP BY 1, 2),
s AS (SELECT h.customer_id, l.other AS product, ROUND(SUM(likeness), 6) AS score FROM h JOIN l USING (product) GROUP BY 1, 2),
r AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product) AS rank
      FROM s ANTI JOIN h USING (customer_id, product) WHERE score > 0)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product, score FROM r WHERE rank <= 3
"""
