"""Enrichment from lookup tables and data-quality checks on stored columns.

Lookups (holiday calendar, hour weights, weather factors, city profiles,
scenarios) are fixed-size dimension tables. They are broadcast only after a
row-count check (:func:`small_lookup`), so a lookup that unexpectedly grows
falls back to a shuffle join instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of, weekday0, weekly_factor, yearly_factor
from orderlens.functions.money import cents

LOOKUP_BROADCAST_MAX_ROWS = 100_000


def small_lookup(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension table proven small first (size statistic, else row count)."""
    from orderlens.session import is_small
    return F.broadcast(df) if is_small(df, max_rows) else df


def holiday_columns(orders: DataFrame, calendar: DataFrame, ts: str = "datetime") -> DataFrame:
    """Attach ``holiday_name``, ``holiday_multiplier`` (1.0 if none) and ``is_holiday``
    by the month and day of ``ts``; 29 February matches only in leap years."""
    cal = small_lookup(calendar.select(F.col("month").alias("_hm"), F.col("day").alias("_hd"),
                                       "holiday_name", F.col("multiplier").alias("_hmult")))
    o = orders.withColumns({"_hm": F.month(ts), "_hd": F.dayofmonth(ts)})
    mult = F.coalesce(F.col("_hmult"), F.lit(1.0))
    return (o.drop("holiday_name", "holiday_multiplier", "is_holiday")
            .join(cal, ["_hm", "_hd"], "left")
            .withColumn("holiday_multiplier", mult)
            .withColumn("is_holiday", F.when(mult > 1, 1).otherwise(0))
            .drop("_hm", "_hd", "_hmult"))


def seasonal_index(hours: DataFrame, hour_weights: DataFrame, ts: str = "datetime") -> DataFrame:
    """``seasonal_index`` = yearly × hourly × weekly factor of each timestamp.

    The hourly factor comes from the ``hour_weights`` table; yearly and weekly
    factors are closed-form expressions.
    """
    hw = small_lookup(hour_weights.select(F.col("hour").alias("_h"), F.col("weight").alias("_w")))
    return (hours.withColumn("_h", F.hour(ts)).join(hw, "_h", "left")
            .withColumn("seasonal_index", yearly_factor(ts) * F.col("_w") * weekly_factor(ts))
            .drop("_h", "_w"))


def expected_city_hours(orders: DataFrame, hour_weights: DataFrame, calendar: DataFrame,
                        weather_factors: DataFrame, cities: DataFrame,
                        origin: str = "2022-01-01") -> DataFrame:
    """Expected orders per city and order hour, next to the actual count.

    ``demand_index`` = seasonal × holiday × weather factor × (1 + growth·days
    since ``origin``); expected = demand_index × base daily orders / 24. The
    hour's weather is its most frequent non-null value (ties to the smallest).
    """
    hours = (orders.groupBy("city", "datetime")
             .agg(F.count(F.lit(1)).alias("actual_orders"),
                  F.mode("weather", deterministic=True).alias("weather")))
    hours = seasonal_index(hours, hour_weights)
    cal = small_lookup(calendar.select(F.col("month").alias("_hm"), F.col("day").alias("_hd"),
                                       F.col("multiplier").alias("_hol")))
    wf = small_lookup(weather_factors.select("weather", F.col("multiplier").alias("_wf")))
    cp = small_lookup(cities.select("city", "base_daily_orders", "daily_growth"))
    days = F.datediff(day_of("datetime"), F.lit(origin).cast("date"))
    out = (hours.withColumns({"_hm": F.month("datetime"), "_hd": F.dayofmonth("datetime")})
           .join(cal, ["_hm", "_hd"], "left")
           .join(wf, "weather", "left")
           .join(cp, "city", "left"))
    demand = (F.col("seasonal_index") * F.coalesce(F.col("_hol"), F.lit(1.0))
              * F.coalesce(F.col("_wf"), F.lit(1.0)) * (F.lit(1.0) + F.col("daily_growth") * days))
    return out.select("city", "datetime", "weather", demand.alias("demand_index"),
                      (demand * F.col("base_daily_orders") / 24.0).alias("expected_orders"),
                      "actual_orders")


def demand_residuals(city_hours: DataFrame) -> DataFrame:
    """Actual against expected orders per city and month."""
    m = (city_hours.groupBy("city", F.trunc(day_of("datetime"), "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("n_hours"), F.sum("actual_orders").alias("actual"),
              F.sum("expected_orders").alias("expected")))
    return m.select("city", "month", "n_hours", "actual", "expected",
                    F.when(F.col("expected") != 0, F.col("actual") / F.col("expected")).alias("ratio"),
                    (F.col("actual") - F.col("expected")).alias("residual"))


def expected_net_amount(price: Column, quantity: Column, discount_pct: Column) -> Column:
    """``price × quantity × (1 − discount/100)`` in exact decimal arithmetic,
    rounded to cents with halves away from zero."""
    p = price.cast("decimal(20,6)")
    q = quantity.cast("decimal(10,0)")
    d = discount_pct.cast("decimal(12,6)")
    exact = p * q * (F.lit(1).cast("decimal(1,0)") - d / F.lit(100).cast("decimal(3,0)"))
    return F.round(exact, 2).cast("double")


def net_amount_mismatches(orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose stored total differs from the recomputed net amount by more than a cent."""
    exp = expected_net_amount(F.col("unit_price"), F.col("quantity"), F.col("discount_pct"))
    o = orders.select("order_id", "total_amount", exp.alias("expected_amount"))
    diff = F.abs(cents("total_amount") - cents("expected_amount"))
    return (o.where(F.col("expected_amount").isNotNull() & (diff > int(round(tolerance * 100))))
            .withColumn("ratio", F.when(F.col("expected_amount") != 0,
                                        F.col("total_amount") / F.col("expected_amount"))))


CALENDAR_CHECKS = ["date", "hour", "weekday", "month", "year", "day_of_year"]


def derived_calendar(ts: Column) -> dict[str, Column]:
    return {"date": day_of(ts), "hour": F.hour(ts), "weekday": weekday0(ts), "month": F.month(ts),
            "year": F.year(ts), "day_of_year": F.dayofyear(ts)}


def calendar_mismatches(orders: DataFrame, ts: str = "datetime") -> DataFrame:
    """Orders whose stored calendar columns disagree with their timestamp,
    with the names of the disagreeing columns (a null stored value disagrees)."""
    derived = derived_calendar(F.col(ts))
    flags = F.array(*[F.when(~F.coalesce(F.col(c) == derived[c], F.lit(False)), F.lit(c))
                      for c in CALENDAR_CHECKS])
    return (orders.withColumn("mismatched_columns", F.filter(flags, lambda x: x.isNotNull()))
            .where(F.size("mismatched_columns") > 0))


def mismatch_counts(quarantine: DataFrame, n_orders: int) -> DataFrame:
    """Per checked column: quarantined orders naming it, and the number of orders."""
    counts = quarantine.agg(*[F.count_if(F.array_contains("mismatched_columns", c)).alias(c)
                              for c in CALENDAR_CHECKS])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_mismatch")) for c in CALENDAR_CHECKS])
    return counts.select(F.explode(arr).alias("_r")).select(
        "_r.column_name", "_r.n_mismatch", F.lit(n_orders).cast("long").alias("n_orders"))
