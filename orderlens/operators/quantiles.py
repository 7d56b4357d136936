"""Exact and approximate quantiles for many columns and groups in one pass.

Exact quantiles are computed from value counts rather than by buffering every
value of a group in one task: the columns are unpivoted into
``(column_name, value)`` pairs, counted per ``(group, column_name, value)``
with map-side combining. Counts of narrow ranges of values tell which ranges
hold the interpolation positions, and only their values are sorted. So many
tasks share the values of a column, whatever share of the rows a group has.

Quantile p of n sorted values is taken at 0-based position (n − 1)·p,
interpolated linearly between neighbours (the default of pandas and of
Spark's ``percentile``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, column_name, value, cnt)`` over all values, nulls included (value null)."""
    long = (df.select(*groups, *[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot(list(groups), list(columns), "column_name", "value")
            .withColumn("value", F.when(~F.isnan("value"), F.col("value"))))
    return long.groupBy(*groups, "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def value_range(value: Column) -> Column:
    """Number of the range that holds a value, in the order of values. A range spans about one percent of its values' size."""
    size = F.floor(F.least(F.log2(F.abs(value)), F.lit(1100.0)) * 64) + 100_000
    return F.when(value == 0, 0).when(value > 0, size).otherwise(-size)


def quantiles_from_counts(counts: DataFrame, probs: Sequence[float], groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, column_name, n, q_<i>…)`` from a value-count table (null values ignored).

    ``q_<i>`` is the interpolated quantile for ``probs[i]``; null when a
    group has no non-null value.
    """
    part = [*groups, "column_name"]
    c = counts.where(F.col("value").isNotNull()).withColumn("_range", value_range(F.col("value")))
    # Only the ranges that hold a wanted position are sorted by value.
    w = Window.partitionBy(*part)
    ranges = c.groupBy(*part, "_range").agg(F.sum("cnt").alias("_in")).withColumns({
        "_before": F.coalesce(F.sum("_in").over(w.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("_in").over(w)})
    wanted = [at((F.col("_n") - 1).cast("double") * F.lit(float(p))) for p in probs for at in (F.floor, F.ceil)]
    holds = reduce(lambda a, b: a | b, ((F.col("_before") <= k) & (k < F.col("_before") + F.col("_in")) for k in wanted))
    ranges = ranges.where(holds).select(*(F.col(k).alias(f"_of_{k}") for k in [*part, "_range"]), "_before", "_n")
    c = c.join(ranges, reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*part, "_range"])))
    inside = Window.partitionBy(*part, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    c = (c.withColumn("_end", F.col("_before") + F.sum("cnt").over(inside))
         .withColumn("_start", F.col("_end") - F.col("cnt")))
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)

        def covers(k):
            return (F.col("_start") <= k) & (k < F.col("_end"))

        c = c.withColumn(f"_lo{i}", F.when(covers(lo), F.col("value")))
        c = c.withColumn(f"_hi{i}", F.when(covers(hi), F.col("value")))
        c = c.withColumn(f"_fr{i}", pos - lo)
        aggs += [F.max(f"_lo{i}").alias(f"_lo{i}"), F.max(f"_hi{i}").alias(f"_hi{i}"),
                 F.max(f"_fr{i}").alias(f"_fr{i}")]
    out = c.groupBy(*part).agg(F.max("_n").alias("n"), *aggs)
    return out.select(*part, "n", *[
        (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q_{i}")
        for i in range(len(probs))])


def with_percent_rank(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add each row's percent rank by ``column``, null first; only rows of like size are sorted together."""
    rows = df.withColumn("_range", F.coalesce(value_range(F.col(column)), F.lit(-(10**9))))
    every = Window.partitionBy()
    ranges = rows.groupBy("_range").agg(F.count("*").alias("_in")).select(
        "_range", (F.sum("_in").over(Window.orderBy("_range")) - F.col("_in")).alias("_before"), F.sum("_in").over(every).alias("_n"))
    before = F.col("_before") + F.rank().over(Window.partitionBy("_range").orderBy(column)) - 1
    return rows.join(ranges, "_range").withColumn(
        name, F.when(F.col("_n") > 1, before.cast("double") / (F.col("_n") - 1)).otherwise(0.0)).drop("_range", "_before", "_n")


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    groups: Sequence[str] = ()) -> DataFrame:
    return quantiles_from_counts(value_counts(df, columns, groups), probs, groups)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     groups: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Same layout as :func:`exact_quantiles` from ``percentile_approx``.

    Each result is a value of the column whose rank is within about
    ``n / accuracy`` of the exact position; memory per group is bounded by
    ``accuracy`` instead of the group size.
    """
    long = (df.select(*groups, *[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot(list(groups), list(columns), "column_name", "value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))
    out = long.groupBy(*groups, "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(map(float, probs)), accuracy).alias("_q"))
    return out.select(*groups, "column_name", "n",
                      *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probs))])
