"""The current order table that reports share, and the history of its orders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.order_table import all_orders, order_states
from orderlens.plans.upload_jobs import sales_export_ingest
from orderlens.session import cut_lineage, output_path
from orderlens.sources.dated_table import is_current, read_days, update_days
from orderlens.sources.publish import save_table, write_run
from orderlens.sources.tables import order_lines, order_updates, orders


def unified_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order of the feed and of uploaded sales exports once, with its corrections.

    An order of the feed is taken whole from there. The table is stored by day: an
    update writes only days whose orders changed, and is skipped while no source is newer. Uploaded
    rows without an order id and corrections of unknown orders are quarantined.
    """
    base = base_dir.rstrip("/")
    table = output_path(spark, "tables", f"unified_orders-{hashlib.sha1(base.encode()).hexdigest()[:12]}")
    uploads, updates = sales_export_ingest(spark, base), order_updates(spark, base)
    rows = all_orders(order_lines(spark, base), uploads, updates)
    if not is_current(spark, table, [f"{base}/{name}.parquet" for name in ("order_lines", "upload_lines", "order_updates")]):
        rows = cut_lineage(rows, "all_orders")
        write_run(uploads.where("order_id IS NULL"), f"{table}/uploads_without_id")
        write_run(updates.join(rows.select("order_id"), "order_id", "left_anti"), f"{table}/unknown_updates")
        update_days(rows, table)
    return read_days(spark, table, rows.schema)


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state an order has had and when it was known; stored, with corrections of unknown orders quarantined."""
    known, updates = orders(spark, base_dir, ["ingested_at", "cancellation_flag", "rating"]), order_updates(spark, base_dir)
    write_run(updates.join(known.select("order_id"), "order_id", "left_anti"), output_path(spark, "quarantine", "unknown_history_updates"))
    return save_table(order_states(known, updates), output_path(spark, "tables", "order_history"))


ORDER_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT order_id, ingested_at, cancellation_flag, rating FROM order_lines),
u AS (SELECT DISTINCT order_id, updated_at, cancellation_flag, rating FROM order_updates WHERE order_id IN (SELECT order_id FROM o)),
t AS (SELECT order_id, ingested_at AS valid_from FROM o
      UNION SELECT u.order_id, GREATEST(u.updated_at, o.ingested_at) FROM u JOIN o USING (order_id)),
s AS (SELECT t.order_id, t.valid_from,
        arg_max(u.cancellation_flag, u.updated_at) FILTER (WHERE u.cancellation_flag IS NOT NULL) AS cf,
        arg_max(u.rating, u.updated_at) FILTER (WHERE u.rating IS NOT NULL) AS r
      FROM t LEFT JOIN u ON u.order_id = t.order_id AND u.updated_at <= t.valid_from GROUP BY 1, 2)
SELECT s.order_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, s.valid_from, LEAD(s.valid_from) OVER w AS valid_to,
  COALESCE(s.cf, o.cancellation_flag) AS cancellation_flag, COALESCE(s.r, o.rating) AS rating
FROM s JOIN o USING (order_id) WINDOW w AS (PARTITION BY s.order_id ORDER BY s.valid_from)
"""
