"""One current row per order from the order feed, uploaded exports and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of
from orderlens.sources.tables import ORDER_COLUMNS, distinct_orders
from orderlens.streaming.orders_stream import latest_updates

COLUMNS = [ORDER_COLUMNS[0], "source", *ORDER_COLUMNS[1:]]


def last_uploaded(uploads: DataFrame) -> DataFrame:
    """Of the uploaded rows of one order, that of the greatest ``file_id``, then ``line_no``. Rows without ``order_id`` are left out."""
    row = F.struct(*(c for c in ORDER_COLUMNS if c != "order_id"))
    return uploads.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.max_by(row, F.struct("file_id", "line_no")).alias("row")).select("order_id", "row.*")


def all_orders(feed: DataFrame, uploads: DataFrame, updates: DataFrame) -> DataFrame:
    """Every order once, with its ``source`` and corrections: whole from the feed if it is there, else from the uploads."""
    own = distinct_orders(feed, ORDER_COLUMNS)
    added = last_uploaded(uploads).join(feed.select("order_id"), "order_id", "left_anti")
    rows = corrected(own, updates).withColumn("source", F.lit("feed")).unionByName(corrected(added, updates).withColumn("source", F.lit("upload")))
    return rows.withColumn("date", day_of("datetime")).select(*COLUMNS)


def corrected(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """``orders`` with the last cancellation flag and rating that a correction sets."""
    last = latest_updates(updates).select("order_id", "_cf", "_rating")
    return orders.join(last, "order_id", "left").withColumns({
        "cancellation_flag": F.coalesce("_cf", "cancellation_flag"), "rating": F.coalesce("_rating", "rating")}).select(*orders.columns)


def order_states(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state of an order's cancellation flag and rating, with the time from which and until which it was known.

    An order is known from its ``ingested_at``, a correction from its
    ``updated_at`` but never before its order. Each such time makes one version, even if it changes no value.
    """
    own = orders.select("order_id", "ingested_at", F.lit(None).cast("timestamp_ntz").alias("updated_at"), "cancellation_flag", "rating")
    known = updates.dropDuplicates(["order_id", "updated_at"]).join(own.select("order_id", "ingested_at"), "order_id").select(own.columns)
    in_time = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    # Corrections known at one time make one version: the state after the last of them.
    states = own.unionByName(known).select(
        "order_id", F.greatest("ingested_at", "updated_at").alias("valid_from"), "updated_at",
        *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("cancellation_flag", "rating")))
    states = states.withColumn("valid_to", F.lead("valid_from").over(in_time)).where("valid_to IS NULL OR valid_to > valid_from")
    return states.select("order_id", F.row_number().over(in_time).cast("int").alias("version"), "valid_from", "valid_to", "cancellation_flag", "rating")
