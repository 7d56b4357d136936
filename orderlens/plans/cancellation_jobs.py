"""Risk that an order gets cancelled, from what is known when it is placed."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of
from orderlens.operators import forecast_eval as FE
from orderlens.operators import outcome_model as OM
from orderlens.operators.order_table import corrected
from orderlens.operators.reports import write_reports
from orderlens.operators.series import TRAIN_RATIO, VAL_RATIO
from orderlens.session import cut_lineage, output_path
from orderlens.sources.models import current_version, load_model, save_model
from orderlens.sources.tables import order_updates, orders

TEXTS = ["city", "restaurant", "category", "product", "payment_method", "order_type", "delivery_partner", "weather", "inventory_status"]
NUMBERS = ["quantity", "unit_price", "discount_pct", "total_amount", "is_new_customer", "temperature", "is_holiday", "competitor_price_index",
           "demand_index", "hour", "weekday"]
"""Order columns that are known when an order is placed."""

PENALTIES = (0.001, 0.01, 0.1)


def placed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is known of each order when it is placed, whether it was ``cancelled`` in the end, and the ``part`` its day belongs to."""
    o = orders(spark, base_dir, ["datetime", *TEXTS, *(c for c in NUMBERS if c not in ("hour", "weekday")), "cancellation_flag", "rating"])
    o = corrected(o, order_updates(spark, base_dir)).withColumns({
        "date": day_of("datetime"), "hour": F.hour("datetime"), "weekday": F.weekday("datetime"), "cancelled": F.col("cancellation_flag").cast("int")})
    o = cut_lineage(o.select("order_id", "date", "cancelled", *TEXTS, *NUMBERS), "placed_orders")
    days = [r.date for r in o.select("date").distinct().orderBy("date").collect()]
    learned, chosen = days[:int(len(days) * TRAIN_RATIO)], days[:int(len(days) * (TRAIN_RATIO + VAL_RATIO))]

    def up_to(last: list) -> Column:
        return F.col("date") <= F.lit(last[-1]) if last else F.lit(False)

    return o.withColumn("part", F.when(up_to(learned), "train").when(up_to(chosen), "validation").otherwise("test"))


def cancellation_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk of each order of the test days, the last 15% of the feed.

    The model learns from the first 70% of the days; the days between choose how much it is held back.
    It is stored with its preprocessing and used until the orders or their corrections change.
    Its errors on the test days go to the metrics store, beside those of a constant rate.
    Without an order to learn from, every risk is one half.
    """
    base = base_dir.rstrip("/")
    placed = placed_orders(spark, base)
    test, train = placed.where("part = 'test'"), placed.where("part = 'train' AND cancelled IS NOT NULL")
    result = ["order_id", "city", "date", "cancelled", "risk"]
    if train.isEmpty():
        return test.withColumn("risk", F.lit(0.5)).select(*result)

    def later(rows: DataFrame, rates: DataFrame) -> DataFrame:
        return OM.with_rates(rows, TEXTS, rates, F.lit(OM.ALL_FOLDS))

    def fit() -> str:
        rates = cut_lineage(OM.outcome_rates(train, TEXTS, "cancelled", OM.fold_of("order_id")), "cancellation_rates")
        known = cut_lineage(OM.with_rates(train, TEXTS, rates, OM.fold_of("order_id")), "cancellation_training")
        checked = cut_lineage(later(placed.where("part = 'validation' AND cancelled IS NOT NULL"), rates), "cancellation_validation")
        models = OM.fit_outcome(known, "cancelled", TEXTS, NUMBERS, PENALTIES)
        for i, model in enumerate(models):
            checked = OM.outcome_probability(model, checked).withColumnRenamed("probability", f"risk_{i}")
        losses = [loss or 0.0 for loss in checked.agg(*(OM.log_loss(F.col("cancelled"), F.col(f"risk_{i}")) for i in range(len(models)))).first()]
        best = models[losses.index(min(losses))]
        rate = rates.where("column_name IS NULL").first()["rate"]
        found = OM.outcome_probability(best, later(test, rates)).select(F.lit("cancellation_risk").alias("series"), F.col("cancelled").alias("actual"), F.explode(
            F.array(F.struct(F.lit("outcome_model").alias("model"), F.col("probability").alias("predicted")),
                    F.struct(F.lit("constant_rate").alias("model"), F.lit(rate).alias("predicted")))).alias("f")).select("series", "actual", "f.*")
        write_reports(FE.rank_models(FE.error_metrics(found, ["series"]), ["series"]), ["series"], output_path(spark, "metrics_store"))
        return save_model(spark, best, folder, {"rates": rates})

    folder = output_path(spark, "models", f"cancellation_risk-{hashlib.sha1(base.encode()).hexdigest()[:12]}")
    version = current_version(spark, folder, [f"{base}/{name}.parquet" for name in ("order_lines", "order_updates")], fit)
    scored = OM.outcome_probability(load_model(spark, folder, version), later(test, spark.read.parquet(f"{version}/rates")))
    return scored.withColumnRenamed("probability", "risk").select(*result)
