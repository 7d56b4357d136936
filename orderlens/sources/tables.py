"""Readers for the order feed and its lookup tables.

Tables are Parquet files named ``<table>.parquet`` under a base folder.
Readers return lazy DataFrames, so projections and filters written later
reach the Parquet scan as pruned columns and pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ORDER_COLUMNS = [
    "order_id", "datetime", "date", "hour", "weekday", "month", "year", "day_of_year",
    "city", "restaurant", "category", "product", "quantity", "unit_price", "discount_pct",
    "total_amount", "payment_method", "order_type", "delivery_partner", "customer_id",
    "is_new_customer", "rating", "weather", "temperature", "is_holiday", "holiday_multiplier",
    "competitor_price_index", "demand_index", "inventory_status", "preparation_time",
    "cancellation_flag",
]
"""The 31 columns of a sales export, in export order."""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw order feed, repeated deliveries included."""
    return read_table(spark, base_dir, "order_lines")


def distinct_orders(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each order once, projected to ``columns`` (plus ``order_id``).

    A repeated delivery is an identical copy of the whole record, so a
    ``distinct`` over any projection that includes ``order_id`` keeps exactly
    one row per order. Projecting first means only the needed Parquet
    columns are read, the de-duplication is a hash aggregate on its grouping
    keys alone, and filters on those columns are pushed below it to the scan.
    The shuffle hashes on keys that include the near-unique ``order_id``, so
    it stays balanced however skewed cities, restaurants or customers are.
    """
    cols = list(dict.fromkeys(["order_id", *(columns if columns is not None else df.columns)]))
    return df.select(*cols).distinct()


def orders(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The order feed with each order once, limited to ``columns`` when given."""
    return distinct_orders(order_lines(spark, base_dir), columns)


def order_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_updates")


def upload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_lines")


def model_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_reports")


def lookup(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A fixed-size dimension table (cities, weather, holidays, hours, scenarios)."""
    return read_table(spark, base_dir, name)
