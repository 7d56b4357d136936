"""Units of every product of a restaurant on the days ahead, adding up to city and network totals.

A restaurant's units are forecast as a whole, since most products sell too rarely for a
forecast of their own, and are shared among its products as they sold on that weekday.
Totals are sums of product forecasts, so all levels agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.week_ahead import WEEK, WEEKS

NODE = ["city", "restaurant", "product"]
PRIOR_UNITS = 4.0
"""Units that a product's share of all sales so far weighs as much as, beside its sales on a weekday in recent weeks."""


def product_shares(units: DataFrame, origins: Sequence) -> DataFrame:
    """Each product's share of its restaurant's units by weekday, as known at each day of ``origins``.

    ``units`` has a row per :data:`NODE` and ``date`` with sales. Gives ``*NODE, origin, shares``, an
    array with Monday first; shares of a restaurant's products add up to 1.
    """
    known = units.withColumn("origin", F.explode(F.filter(F.array(*map(F.lit, origins)), lambda o: o >= F.col("date"))))
    recent = F.datediff("origin", "date") < WEEK * WEEKS
    sold = known.groupBy(*NODE, "origin").agg(
        F.sum("units").alias("ever"),
        F.array(*(F.coalesce(F.sum(F.when(recent & (F.weekday("date") == d), F.col("units"))), F.lit(0)) for d in range(WEEK))).alias("recent"))
    menu = Window.partitionBy("city", "restaurant", "origin")
    usual = F.when(F.sum("ever").over(menu) > 0, F.col("ever") / F.sum("ever").over(menu)).otherwise(1 / F.count("*").over(menu))
    shares = F.array(*((F.col("recent")[d] + PRIOR_UNITS * usual) / (F.sum(F.col("recent")[d]).over(menu) + PRIOR_UNITS) for d in range(WEEK)))
    return sold.select(*NODE, "origin", shares.alias("shares"))


def product_forecasts(restaurants: DataFrame, units: DataFrame, origins: Sequence) -> DataFrame:
    """Share ``predicted`` units per restaurant, ``origin`` and ``date`` among its products; adds the units of that day and a week before."""
    found = restaurants.select("city", "restaurant", "origin", "date", "step", "predicted").join(
        product_shares(units, origins), ["city", "restaurant", "origin"]).withColumn(
        "predicted", F.col("predicted") * F.get("shares", F.weekday("date")))
    before = units.select(*NODE, F.date_add("date", WEEK).alias("date"), F.col("units").alias("last_week"))
    found = found.join(before, [*NODE, "date"], "left").join(units.withColumnRenamed("units", "actual"), [*NODE, "date"], "left")
    return found.select(*NODE, "date", "step", "predicted", F.coalesce("last_week", F.lit(0)).alias("last_week"), F.coalesce("actual", F.lit(0)).alias("actual"))


def all_levels(products: DataFrame) -> DataFrame:
    """Sums for the network (level 0), each city (1), restaurant (2) and product (3); columns below a row's level are null."""
    day = [F.col("date"), F.col("step")]
    sets = [[*day, *map(F.col, NODE[:level])] for level in range(len(NODE) + 1)]
    below = sum(F.grouping(c).cast("int") for c in NODE)
    return products.groupingSets(sets, *day, *NODE).agg(
        (len(NODE) - below).cast("int").alias("level"), *(F.sum(c).alias(c) for c in ("predicted", "last_week", "actual"))).select(
        "level", *NODE, "date", "step", "predicted", "last_week", "actual")
