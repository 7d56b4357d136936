"""File readers and writers for sales tables: CSV, JSON and Parquet.

``read_sales_csv`` reads every field as text (the CSV reader binds a
declared schema by position, not by header name) and types the order
columns by name with the same rules as uploaded exports: bad numbers and
timestamps become null instead of failing the job. ``read_table`` picks the
reader from the file extension. ``materialize_parquet`` keeps a Parquet
copy of a CSV source and rebuilds it when it is missing, empty, unreadable
or older than the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import text as T
from orderlens.functions.calendar import day_of
from orderlens.operators.uploads import DOUBLE_COLUMNS, INT_COLUMNS
from orderlens.sources.publish import publish
from orderlens.sources.tables import ORDER_COLUMNS


def type_order_columns(df: DataFrame, drop_undated: bool = True) -> DataFrame:
    """Type the order columns present in a text-only frame, by name.

    ``datetime`` must be ``yyyy-MM-dd HH:mm:ss``; numbers are an optional
    minus, digits and an optional dot fraction (integer columns also reject
    non-whole numbers); empty text becomes null; ``date`` is re-derived from
    ``datetime``. Rows without a valid timestamp are dropped unless
    ``drop_undated`` is false.
    """
    out = {}
    for c in df.columns:
        raw = F.col(c)
        if c == "datetime":
            out[c] = T.parse_iso_datetime(raw)
        elif c in INT_COLUMNS:
            out[c] = T.parse_int(raw)
        elif c in DOUBLE_COLUMNS:
            out[c] = T.parse_double(raw)
        elif c != "date":
            out[c] = F.when(raw != "", raw)
    typed = df.withColumns(out)
    if "datetime" in df.columns:
        typed = typed.withColumn("date", day_of("datetime"))
        if drop_undated:
            typed = typed.where(F.col("datetime").isNotNull())
    order = [c for c in ORDER_COLUMNS if c in typed.columns] + [c for c in typed.columns if c not in ORDER_COLUMNS]
    return typed.select(*order)


def read_sales_csv(spark: SparkSession, path: str, drop_undated: bool = True) -> DataFrame:
    """A sales export CSV (header line, quoted fields) typed by column name."""
    raw = (spark.read.option("header", True).option("inferSchema", False).option("quote", '"')
           .option("escape", '"').option("multiLine", False).csv(path))
    return type_order_columns(raw, drop_undated)


_VARIANT_TYPES = {"STRING": "string", "BIGINT": "bigint", "INT": "bigint", "SMALLINT": "bigint",
                  "TINYINT": "bigint", "DOUBLE": "double", "FLOAT": "double", "BOOLEAN": "boolean"}


def read_json_table(spark: SparkSession, path: str) -> DataFrame:
    """A JSON document per file, as records (array of objects) or columns (field → row index → value).

    Each file is parsed as one variant value; fields become columns typed by
    the merged type of their values (numbers as bigint or double, text as
    string, anything mixed as string). Field names are a schema decision and
    are brought to the driver once; the rows stay distributed.
    """
    from orderlens.operators.uploads import json_values
    docs = spark.read.text(path, wholetext=True).select(
        F.monotonically_increasing_id().alias("file_id"), F.col("value").alias("doc"))
    values = json_values(docs)
    types = (values.groupBy("field").agg(F.schema_of_variant_agg("val").alias("t"))
             .orderBy("field").collect())
    fields = [(r["field"], _VARIANT_TYPES.get(r["t"], "double" if r["t"].startswith("DECIMAL") else "string"))
              for r in types]
    wide = (values.groupBy("file_id", "row_index").pivot("field", [f for f, _ in fields])
            .agg(F.first("val")))
    return wide.select("file_id", "row_index", *[
        F.coalesce(F.try_variant_get(F.col(f), "$", t), F.lit(None).cast(t)).alias(f) if t != "string"
        else F.when(F.schema_of_variant(F.col(f)) == "STRING", F.try_variant_get(F.col(f), "$", "string"))
        .otherwise(F.to_json(F.col(f))).alias(f)
        for f, t in fields]).orderBy("file_id", "row_index")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read by extension (case ignored): CSV with inferred types, JSON records, or Parquet."""
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv"):
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    if lower.endswith(".json"):
        return read_json_table(spark, path)
    if lower.endswith(".parquet"):
        return spark.read.parquet(path)
    raise ValueError(f"unsupported file type: {path}")


def materialize_parquet(spark: SparkSession, csv_path: str, target: str,
                        partition_by: Sequence[str] = ("year",)) -> DataFrame:
    """The typed sales table as Parquet partitioned by year, reused while it is current."""
    return publish(spark, target, [csv_path], lambda: read_sales_csv(spark, csv_path), partition_by=partition_by)


CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
"""Options that write text values as they are, spaces at their ends included, and quotes within a value doubled."""


def write_csv(df: DataFrame, table: str) -> str:
    """A new CSV run folder under ``table`` with a header line and no index column; returns its path."""
    from orderlens.sources.publish import write_run
    return write_run(df, table, fmt="csv", options=CSV_OPTIONS)
