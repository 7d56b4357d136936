"""Interactive exploration: date-range and facet filters, text search and summaries.

Filters are plain Catalyst predicates. The date range is written as a
half-open timestamp range on ``datetime`` so that Parquet row-group
statistics can skip data; facet filters are ``IN`` lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of


def date_range_predicate(start: dt.date | None, end: dt.date | None, ts: str = "datetime") -> Column | None:
    """Days ``start`` … ``end`` inclusive as ``start <= ts < end + 1 day``; None unless both are given."""
    if start is None or end is None:
        return None
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return (F.col(ts) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(ts) < F.lit(hi).cast("timestamp_ntz"))


def facet_predicate(selections: Mapping[str, Sequence[str]]) -> Column | None:
    """AND of one IN-list per column; an empty list means no filter, nulls never match."""
    preds = [F.col(c).isin(list(v)) for c, v in selections.items() if v]
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def search_predicate(term: str, columns: Sequence[str]) -> Column:
    """Case-insensitive substring match in any of ``columns`` (no accent folding)."""
    needle = F.lower(F.lit(term))
    out = None
    for c in columns:
        p = F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        out = p if out is None else out | p
    return out


def matched_columns(term: str, columns: Sequence[str]) -> Column:
    """Names of the columns whose lower-cased value contains the lower-cased term, in order."""
    needle = F.lower(F.lit(term))
    flags = F.array(*[F.when(F.lower(F.col(c)).contains(needle), F.lit(c)) for c in columns])
    return F.filter(flags, lambda x: x.isNotNull())


def apply_filters(df: DataFrame, start=None, end=None, selections: Mapping[str, Sequence[str]] | None = None,
                  term: str | None = None, search_columns: Sequence[str] = ()) -> DataFrame:
    for p in (date_range_predicate(start, end), facet_predicate(selections or {}),
              search_predicate(term, search_columns) if term else None):
        if p is not None:
            df = df.where(p)
    return df


def filtered_overview(df: DataFrame) -> DataFrame:
    """Kept orders, distinct cities, categories and days (all 0 when nothing is kept)."""
    return df.agg(F.count(F.lit(1)).alias("n_orders"),
                  F.count_distinct("city").alias("n_cities"),
                  F.count_distinct("category").alias("n_categories"),
                  F.count_distinct(day_of("datetime")).alias("n_days"))


def facet_values(df: DataFrame, dims: Sequence[str], id_col: str = "order_id",
                 distinct_ids: bool = False) -> DataFrame:
    """Sorted distinct non-null values per dimension with the number of distinct orders.

    All dimensions are unpivoted into one ``(column_name, value)`` stream so a
    single scan and a single aggregation serve every filter widget. With
    ``distinct_ids=True`` each id already occurs once, so orders are counted
    with a map-side combined ``count`` instead of a distinct count.
    """
    long = (df.select(id_col, *[F.col(d).cast("string").alias(d) for d in dims])
            .unpivot([id_col], list(dims), "column_name", "value")
            .where(F.col("value").isNotNull()))
    n = F.count(F.lit(1)) if distinct_ids else F.count_distinct(id_col)
    per = long.groupBy("column_name", "value").agg(n.alias("n_orders"))
    w = Window.partitionBy("column_name").orderBy("value")
    return per.select("column_name", "value", F.row_number().over(w).cast("int").alias("position"),
                      "n_orders")


def date_bounds(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return df.agg(F.min(day_of(ts)).alias("first_date"), F.max(day_of(ts)).alias("last_date"),
                  F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def approx_overview(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Row count plus HyperLogLog distinct estimates.

    Uses mergeable DataSketches HLL sketches (``hll_sketch_agg``); with
    ``lg_config_k = 14`` the relative standard error is about 0.8%, and each
    task keeps one fixed-size sketch per column however many rows it reads.
    """
    def estimate(col):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)), F.lit(0)).cast("long")

    return df.agg(F.count(F.lit(1)).alias("n_records"),
                  estimate(F.col("order_id")).alias("approx_orders"),
                  estimate(F.col("customer_id")).alias("approx_customers"),
                  estimate(F.col("restaurant")).alias("approx_restaurants"),
                  estimate(day_of("datetime").cast("string")).alias("approx_days"))
