"""Preparing an uploaded table held as a DataFrame: names, timestamp column, calendar, ids, roles.

These are the frame-level counterparts of the line-based upload jobs, for
tables read with :func:`orderlens.sources.files.read_table`. Only schema
decisions (which column holds the timestamps, which columns are metrics)
bring a one-row summary to the driver; the data itself stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from orderlens.functions import text as T
from orderlens.functions.calendar import day_of, weekday0
from orderlens.operators.uploads import DIMENSION_MAX_DISTINCT, METRIC_EXCLUDED_PARTS


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, spaces to underscores; colliding names are an error."""
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    dup = sorted({n for n in names if names.count(n) > 1})
    if dup:
        raise ValueError(f"column names collide after normalising: {dup}")
    return df.toDF(*names)


def detect_datetime(df: DataFrame, formats: Sequence[str] = tuple(T.TIMESTAMP_FORMATS)) -> str | None:
    """The timestamp column: ``datetime``, else ``date``, else the first text column
    where more than half of all rows parse with one of ``formats``."""
    for name in ("datetime", "date"):
        if name in df.columns:
            return name
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not texts:
        return None
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count(T.parse_timestamp_any(F.col(c), formats)).alias(f"_p{i}") for i, c in enumerate(texts)]
                 ).first()
    for i, c in enumerate(texts):
        if row[f"_p{i}"] * 2 > row["_n"]:
            return c
    return None


def derive_calendar(df: DataFrame, ts_col: str, formats: Sequence[str] = tuple(T.TIMESTAMP_FORMATS)) -> DataFrame:
    """Parse ``ts_col`` into ``datetime``, overwrite ``date``, and add the calendar columns that are absent."""
    field = df.schema[ts_col].dataType
    if isinstance(field, (TimestampType, TimestampNTZType, DateType)):
        ts = F.col(ts_col).cast("timestamp_ntz")
    else:
        ts = T.parse_timestamp_any(F.col(ts_col), formats)
    out = df.withColumn("datetime", ts).withColumn("date", day_of("datetime"))
    parts = {"hour": F.hour("datetime"), "weekday": weekday0("datetime"), "month": F.month("datetime"),
             "year": F.year("datetime"), "day_of_year": F.dayofyear("datetime")}
    return out.withColumns({k: v for k, v in parts.items() if k not in df.columns})


def ensure_order_id(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``ORD-1`` … ``ORD-n`` in the order of ``order_cols`` when there is no ``order_id``.

    Numbering uses range partitioning and per-partition offsets, so a large
    table is numbered by many tasks.
    """
    if "order_id" in df.columns:
        return df
    from orderlens.operators.uploads import line_positions
    keyed = df.withColumn("_all", F.lit(0)).withColumn("_ord", F.struct(*order_cols))
    ranked = line_positions(keyed, "_all", "_ord", "_rank")
    return ranked.withColumn("order_id", F.concat(F.lit("ORD-"), F.col("_rank").cast("string"))).drop(
        "_all", "_ord", "_rank")


def infer_roles(df: DataFrame, date_col: str | None,
                excluded: Sequence[str] = tuple(METRIC_EXCLUDED_PARTS)) -> DataFrame:
    """``(column_name, role, n_distinct)``: date, metric (numeric or boolean, name not excluded),
    dimension (text with fewer than 50 distinct values) or none."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    counts = df.agg(*[F.count_distinct(c).alias(c) for c in texts]).first() if texts else {}
    rows = []
    for f in df.schema.fields:
        n = counts[f.name] if f.name in texts else None
        if f.name == date_col:
            role = "date"
        elif isinstance(f.dataType, (NumericType, BooleanType)):
            role = "none" if any(p in f.name for p in excluded) else "metric"
        elif f.name in texts and n < DIMENSION_MAX_DISTINCT:
            role = "dimension"
        else:
            role = "none"
        rows.append((f.name, role, n))
    return df.sparkSession.createDataFrame(rows, "column_name string, role string, n_distinct bigint")


def summarize_daily(df: DataFrame) -> DataFrame:
    """Daily orders and whichever of revenue, mean order value, mean rating and cancellation
    rate the table's columns allow.

    Groups by ``date``, else by the raw ``datetime``; a table with neither
    gives an empty result. Orders are distinct ``order_id`` values when the
    column exists, else rows.
    """
    cols = set(df.columns)
    key = "date" if "date" in cols else "datetime" if "datetime" in cols else None
    if key is None:
        return df.sparkSession.createDataFrame([], "date date, orders bigint")
    aggs = [(F.count_distinct("order_id") if "order_id" in cols else F.count(F.lit(1))).alias("orders")]
    if "total_amount" in cols:
        aggs.append(F.sum(F.col("total_amount").cast("double")).alias("revenue"))
        aggs.append(F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"))
    if "rating" in cols:
        aggs.append(F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    if "cancellation_flag" in cols:
        aggs.append(F.avg(F.col("cancellation_flag").cast("double")).alias("cancel_rate"))
    return df.groupBy(key).agg(*aggs).orderBy(key)


def dataset_overview(df: DataFrame, dimensions: Sequence[str], date_col: str | None) -> DataFrame:
    """Row count and exact distinct counts of the first two dimensions and of the date column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for d in list(dimensions)[:2]:
        aggs.append(F.count_distinct(d).alias(f"n_{d}"))
    if date_col:
        aggs.append(F.count_distinct(F.to_date(F.col(date_col))).alias("n_days"))
    return df.agg(*aggs)
