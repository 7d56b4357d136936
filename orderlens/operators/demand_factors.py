"""Multipliers of the demand model estimated from actual orders.

Orders per city and hour are taken as the product of a level per city and
month, the yearly season within the month, weekday, holiday, hour and weather.
The weather of an hour without orders is unknown. So each order counts as one
over its weather's multiplier where the other factors are fitted, which needs
no weather of empty hours, and weather is fitted on hours with orders only, as
a Poisson count that is at least one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from copy import deepcopy
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of, weekday0, yearly_factor

ROUNDS, SETTLED = 20, 0.002
"""Most rounds of fitting, and the relative change of all multipliers below which it ends."""

PRIOR_ORDERS = 10.0
"""Orders that a weather's current multiplier weighs as much as; it decides where hours with several orders are rare."""


@dataclass
class Factors:
    """Multipliers by level; a level that is missing has 1. Holidays are keyed by month * 100 + day."""
    weather: dict[str, float]
    hour: dict[int, float]
    weekday: dict[int, float] = field(default_factory=dict)
    holiday: dict[int, float] = field(default_factory=dict)


def change(before: Factors, after: Factors) -> float:
    """The largest relative change of a multiplier."""
    pairs = [(old.get(level, 1.0), new) for old, now in zip(vars(before).values(), vars(after).values()) for level, new in now.items()]
    return max((abs(new / old - 1) for old, new in pairs), default=0.0)


def looked_up(factors: dict, level: Column) -> Column:
    if not factors:
        return F.lit(1.0)
    return F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for pair in factors.items() for x in pair)), level), F.lit(1.0))


def city_days(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per city and day from its first order to its last, with the hours that have orders.

    ``holiday`` is null on ordinary days. An hour's weather is its most frequent one.
    """
    hours = orders.groupBy("city", day_of("datetime").alias("date"), F.hour("datetime").alias("hour")).agg(
        F.count("*").alias("n"), F.mode("weather", deterministic=True).alias("weather"))
    days = hours.groupBy("city", "date").agg(F.collect_list(F.struct("hour", "n", "weather")).alias("hours"))
    calendar = days.groupBy("city").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    listed = holidays.select((F.col("month") * 100 + F.col("day")).alias("holiday")).distinct()
    return (calendar.join(days, ["city", "date"], "left")
            .join(F.broadcast(listed), F.month("date") * 100 + F.dayofmonth("date") == F.col("holiday"), "left")
            .select("city", "date", "holiday", weekday0("date").alias("weekday"), yearly_factor("date").alias("season"),
                    F.coalesce("hours", F.array().cast(days.schema["hours"].dataType)).alias("hours")))


def levelled(days: DataFrame, factors: Factors) -> DataFrame:
    """Add ``adjusted``, the day's orders at a weather of 1, and ``usual``, what its city, month and season let expect."""
    weight = lambda h: h["n"] / looked_up(factors.weather, h["weather"])
    shape = F.col("season") * looked_up(factors.weekday, F.col("weekday")) * looked_up(factors.holiday, F.col("holiday"))
    month = Window.partitionBy("city", F.trunc("date", "month"))
    found = days.withColumn("adjusted", F.aggregate("hours", F.lit(0.0), lambda total, h: total + weight(h)))
    return found.withColumn("usual", F.col("season") * F.sum("adjusted").over(month) / F.sum(shape).over(month))


def fit_days(sums: list, factors: Factors) -> None:
    """Update weekdays and holidays from orders and usual orders per pair of both."""
    orders, usual = defaultdict(float), defaultdict(float)
    for r in sums:
        orders["weekday", r.weekday] += r.adjusted
        usual["weekday", r.weekday] += r.usual * factors.holiday.get(r.holiday, 1.0)
    factors.weekday = {d: orders["weekday", d] / usual["weekday", d] for kind, d in orders if orders[kind, d] > 0}
    for r in sums:
        if r.holiday is not None:
            orders["holiday", r.holiday] += r.adjusted
            usual["holiday", r.holiday] += r.usual * factors.weekday.get(r.weekday, 1.0)
    factors.holiday = {d: orders[kind, d] / usual[kind, d] for kind, d in orders if kind == "holiday" and orders[kind, d] > 0}


def fit_hours(sums: list, factors: Factors, current: dict[str, float]) -> None:
    """Update hours from their shares of all orders, and weather by one Newton step on the logarithms of its multipliers."""
    by_hour, by_weather = defaultdict(float), defaultdict(lambda: [0.0, 0.0, 0.0])
    for r in sums:
        by_hour[r.hour] += r.n / factors.weather.get(r.weather, 1.0)
        if r.weather in current:
            by_weather[r.weather] = [a + b for a, b in zip(by_weather[r.weather], (r.n, r.expected, r.variance))]
    total = sum(by_hour.values())
    factors.hour = {hour: n / total for hour, n in by_hour.items()}
    for weather, (n, expected, variance) in by_weather.items():
        prior = PRIOR_ORDERS * factors.weather[weather] / current[weather]
        step = (n - expected + PRIOR_ORDERS - prior) / (variance + prior)
        factors.weather[weather] *= math.exp(max(-1.0, min(1.0, step)))


def fit_factors(days: DataFrame, weather: dict[str, float]) -> Factors:
    """Fit all multipliers to ``days`` of :func:`city_days`; ``weather`` has the current, positive multiplier of each weather.

    Each round sums the days up to at most a row per weekday and holiday, and one per
    hour and weather. Hours are given as shares of a day.
    """
    factors = Factors(dict(weather), {h: 1 / 24 for h in range(24)})
    for _ in range(ROUNDS):
        before = deepcopy(factors)
        found = levelled(days, factors)
        fit_days(found.groupBy("weekday", "holiday").agg(F.sum("adjusted").alias("adjusted"), F.sum("usual").alias("usual")).collect(), factors)
        day = F.col("usual") * looked_up(factors.weekday, F.col("weekday")) * looked_up(factors.holiday, F.col("holiday"))
        hours = levelled(days, factors).select(day.alias("day"), F.explode("hours").alias("h")).select("day", "h.*")
        known = F.when(F.col("weather").isin(list(weather)), F.col("weather"))
        rate = F.greatest(F.lit(1e-9), F.col("day") * looked_up(factors.hour, F.col("hour")) * looked_up(factors.weather, F.col("weather")))
        # Mean and variance of a Poisson count that is known to be at least one.
        mean = F.col("rate") / -F.expm1(-F.col("rate"))
        fit_hours(hours.withColumn("rate", rate).groupBy("hour", known.alias("weather")).agg(
            F.sum("n").alias("n"), F.sum(mean).alias("expected"), F.sum(mean * (1 + F.col("rate") - mean)).alias("variance")).collect(), factors, weather)
        if change(before, factors) < SETTLED:
            break
    return factors


def factor_levels(orders: DataFrame, weather: DataFrame, holidays: DataFrame, hours: DataFrame) -> DataFrame:
    """``factor, level, current, n_orders``: a row per row of each lookup table, with the orders at exactly that level."""
    at = orders.groupBy("weather", F.hour("datetime").alias("hour"), (F.month("datetime") * 100 + F.dayofmonth("datetime")).alias("day")).agg(
        F.count("*").alias("n"))
    levels = [("weather", weather.select(F.col("weather").alias("key"), F.col("weather").alias("level"), F.col("multiplier").alias("current"))),
              ("holiday", holidays.select((F.col("month") * 100 + F.col("day")).alias("key"), F.col("holiday_id").cast("string").alias("level"),
                                          F.col("multiplier").alias("current"))),
              ("hour", hours.select(F.col("hour").alias("key"), F.col("hour").cast("string").alias("level"), F.col("weight").alias("current")))]
    parts = []
    for (factor, table), column in zip(levels, ("weather", "day", "hour")):
        counts = at.groupBy(F.col(column).alias("key")).agg(F.sum("n").alias("n"))
        parts.append(table.join(counts, "key", "left").select(
            F.lit(factor).alias("factor"), F.col("key").cast("string").alias("key"), "level", F.col("current").cast("double").alias("current"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n_orders")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def estimated_levels(levels: DataFrame, factors: Factors) -> DataFrame:
    """Add ``estimated`` to :func:`factor_levels`, null without orders.

    Holidays are relative to ordinary days. Weather and hours are scaled so that their mean over all orders stays as it is.
    """
    fitted = levels.sparkSession.createDataFrame(
        [(name, str(key), float(value)) for name in ("weather", "holiday", "hour") for key, value in getattr(factors, name).items()],
        "factor string, key string, fitted double")
    found = levels.join(F.broadcast(fitted), ["factor", "key"], "left").withColumn("fitted", F.when(F.col("n_orders") > 0, F.col("fitted")))
    every = Window.partitionBy("factor")
    scale = F.sum(F.col("n_orders") * F.col("current")).over(every) / F.sum(F.col("n_orders") * F.col("fitted")).over(every)
    return found.select("factor", "level", "current", (F.col("fitted") * F.when(F.col("factor") == "holiday", 1.0).otherwise(scale)).alias("estimated"),
                        "n_orders")


def refitted_table(table: DataFrame, levels: DataFrame, factor: str, key: str, value: str) -> DataFrame:
    """The lookup ``table`` with its estimated multipliers in column ``value``; levels without orders keep the current one."""
    new = levels.where(F.col("factor") == factor).select(F.col("level").alias("_level"), "estimated")
    return table.join(F.broadcast(new), F.col(key).cast("string") == F.col("_level"), "left").withColumn(
        value, F.coalesce("estimated", value)).select(*table.columns)
