"""What lies behind unusual days, and what customers may want next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of
from orderlens.functions.money import cents
from orderlens.operators.enrich import small_lookup
from orderlens.operators.series import add_anomaly_flags, daily_revenue
from orderlens.session import cut_lineage

LOOKBACK = 30
OWNED_PER_TASK = 100_000


def revenue_drivers(orders: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """For each flagged day of a city, how far each value's revenue lies from its mean on the days before.

    Those are the up to 30 days with orders that the flag compares with.
    ``contribution`` adds up to the day's gap over the values of each dimension, and ``share`` to 1.
    """
    values = cut_lineage(orders.select("city", day_of("datetime").alias("day"), cents("total_amount").alias("cents"), *dimensions).unpivot(
        ["city", "day", "cents"], list(dimensions), "dimension", "value").groupBy("city", "day", "dimension", "value").agg(
        F.sum("cents").alias("cents")), "value_days")
    before = Window.partitionBy("city").orderBy("date").rowsBetween(-LOOKBACK, -1)
    daily = daily_revenue(orders, ["city"]).withColumn("earlier", F.collect_list("date").over(before))
    flagged = add_anomaly_flags(daily, "daily_revenue", ["city"], LOOKBACK).where("is_anomaly").select(
        "city", "date", "earlier", (F.col("daily_revenue") - F.col("mean_30")).alias("gap"))
    compared = flagged.select("city", "date", "gap", F.size("earlier").alias("n"), F.explode(F.concat("earlier", F.array("date"))).alias("day"))
    sums = compared.join(values, ["city", "day"]).groupBy("city", "date", "dimension", "value").agg(
        F.sum(F.when(F.col("day") == F.col("date"), F.col("cents")).otherwise(0)).alias("now"),
        F.sum(F.when(F.col("day") < F.col("date"), F.col("cents")).otherwise(0)).alias("then"), F.first("n").alias("n"), F.first("gap").alias("gap"))
    actual, expected = F.col("now").cast("double") / 100, F.col("then").cast("double") / 100 / F.col("n")
    return sums.select("city", "date", "dimension", "value", actual.alias("actual"), expected.alias("expected"),
                       (actual - expected).alias("contribution"), ((actual - expected) / F.col("gap")).alias("share"))


def product_likeness(owned: DataFrame) -> DataFrame:
    """``product, other, likeness`` of all pairs that a customer has both of; ``owned`` has a row per customer and product."""
    holders = owned.groupBy("product").agg(F.count("*").alias("n"))
    # A customer has at most as many products as the catalogue.
    pairs = owned.join(owned.withColumnRenamed("product", "other"), "customer_id").where("product != other").groupBy("product", "other").agg(
        F.count("*").alias("both"))
    likeness = F.col("both") / F.sqrt(F.col("n").cast("double") * F.col("m"))
    return pairs.join(holders, "product").join(holders.toDF("other", "m"), "other").select("product", "other", likeness.alias("likeness"))


def recommendations(owned: DataFrame, likeness: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products that each customer lacks and that are most like those they have.

    All candidates of a customer, up to the whole catalogue, are made, summed and
    ranked in one task, so only the products that customers have are shuffled.
    """
    # Each product is paired with itself too: that tells which candidates the customer has already.
    itself = likeness.select("other").distinct().select(F.col("other").alias("product"), "other", F.lit(None).cast("double").alias("likeness"))
    tasks = max(int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions")), owned.count() // OWNED_PER_TASK + 1)
    scores = owned.repartition(tasks, "customer_id").join(small_lookup(likeness.unionByName(itself)), "product").groupBy(
        "customer_id", F.col("other").alias("product")).agg(
        F.round(F.sum("likeness"), 6).alias("score"), F.bool_or(F.col("product") == F.col("other")).alias("has"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    return scores.where("score > 0 AND NOT has").withColumn("rank", F.row_number().over(best).cast("int")).where(
        F.col("rank") <= k).select("customer_id", "rank", "product", "score")
