"""Streaming jobs over the order feed, and the batch merge of the correction feed.

The streaming jobs keep their checkpoints and tables under a folder derived
from the source path, so running a job again resumes where it stopped and
adds only new input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import output_path
from orderlens.sources.publish import save_table, write_run
from orderlens.sources.tables import order_updates, orders
from orderlens.streaming import orders_stream as ST

UPSERT_COLUMNS = ["order_id", "cancellation_flag", "rating", "n_updates", "last_updated_at"]


def _paths(spark: SparkSession, name: str, source: str) -> ST.StreamPaths:
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return ST.StreamPaths(output_path(spark, "streams", f"{name}-{digest}"))


def _source(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the correction feed into the orders: one current row per order.

    A new run of the current-orders table (all order columns) is written
    under the output root, and updates of orders that are not in it go to a
    quarantine table. The merge is a keyed aggregate of the feed, so applying the same feed again
    or in another order gives the same table.
    """
    updates = order_updates(spark, base_dir)
    current = save_table(ST.apply_updates(orders(spark, base_dir), ST.latest_updates(updates)), output_path(spark, "tables", "current_orders"))
    write_run(updates.join(current.select("order_id"), "order_id", "left_anti"), output_path(spark, "quarantine", "unknown_order_updates"))
    return current.select(*UPSERT_COLUMNS)


def stream_order_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source(base_dir, "order_lines")
    return ST.dedup_orders(spark, src, _paths(spark, "order_dedup", src))


def stream_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source(base_dir, "order_lines")
    return ST.daily_rollup_stream(spark, src, _paths(spark, "daily_rollup", src))


def stream_hourly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source(base_dir, "order_lines")
    return ST.hourly_orders_stream(spark, src, _paths(spark, "hourly_orders", src))


def stream_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source(base_dir, "order_lines")
    return ST.anomaly_flags_stream(spark, src, _paths(spark, "anomaly_flags", src))


def stream_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source(base_dir, "order_lines")
    return ST.daily_features_stream(spark, src, _paths(spark, "daily_features", src))


def stream_order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source(base_dir, "order_updates")
    out = ST.upsert_stream(spark, src, orders(spark, base_dir), _paths(spark, "order_upsert", src))
    return out.select(*UPSERT_COLUMNS)


ORDER_UPSERT_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_lines),
u AS (SELECT DISTINCT order_id, updated_at, cancellation_flag, rating FROM order_updates
      WHERE order_id IN (SELECT order_id FROM o)),
m AS (SELECT order_id, arg_max(cancellation_flag, updated_at) FILTER (WHERE cancellation_flag IS NOT NULL) AS cf,
        arg_max(rating, updated_at) FILTER (WHERE rating IS NOT NULL) AS r,
        COUNT(*) AS n, MAX(updated_at) AS last_updated_at FROM u GROUP BY 1)
SELECT o.order_id, COALESCE(m.cf, o.cancellation_flag) AS cancellation_flag, COALESCE(m.r, o.rating) AS rating,
  COALESCE(m.n, 0) AS n_updates, m.last_updated_at
FROM o LEFT JOIN m USING (order_id)
"""

STREAM_DAILY_ROLLUP_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_lines
           WHERE ingested_at < CAST(CAST(datetime AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY)
SELECT city, CAST(datetime AS DATE) AS date, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue,
  COUNT(*) AS daily_orders FROM o GROUP BY 1, 2
"""

STREAM_HOURLY_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT *, date_trunc('hour', datetime) AS ws FROM order_lines),
t AS (SELECT city, ws, COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM o WHERE ingested_at < ws + INTERVAL 2 HOUR GROUP BY 1, 2),
l AS (SELECT city, ws, COUNT(DISTINCT order_id) AS late FROM o WHERE ingested_at >= ws + INTERVAL 2 HOUR GROUP BY 1, 2)
SELECT t.city, t.ws AS window_start, t.orders, t.revenue, COALESCE(l.late, 0) AS late
FROM t LEFT JOIN l USING (city, ws)
"""

STREAM_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM order_lines"

STREAM_ANOMALY_FLAGS_SQL = "WITH d AS (" + STREAM_DAILY_ROLLUP_SQL + """),
s AS (SELECT city, date, daily_revenue,
  COUNT(daily_revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n,
  AVG(daily_revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS m,
  STDDEV_SAMP(daily_revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS sd
  FROM d WINDOW w AS (PARTITION BY city ORDER BY date)),
z AS (SELECT city, date, daily_revenue,
  CASE WHEN n >= 2 AND sd IS NOT NULL AND sd <> 0 THEN (daily_revenue - m) / sd END AS z_score FROM s)
SELECT city, date, daily_revenue, z_score, COALESCE(ABS(z_score) > 3, false) AS is_anomaly FROM z
"""
