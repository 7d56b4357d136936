"""What every kitchen will have to cook in the next seven days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of
from orderlens.operators import week_ahead as WA
from orderlens.operators.analytics import restaurant_name_variants
from orderlens.operators.enrich import small_lookup
from orderlens.operators.forecast_eval import error_metrics, rank_models
from orderlens.operators.product_plan import NODE, all_levels, product_forecasts
from orderlens.operators.reports import write_reports
from orderlens.plans.week_ahead_jobs import MODEL, SERIES, order_source, stored_folder
from orderlens.session import cut_lineage, output_path
from orderlens.sources.models import current_model
from orderlens.sources.tables import lookup, orders

INPUTS = [*WA.INPUTS, WA.HOLIDAY]
SETTINGS = WA.TreeSettings(depth=3, step_size=0.1, rounds=20)
HOLD_OUT_WEEKS = 4


def product_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per city, restaurant (spellings merged), product and day with orders."""
    sold = orders(spark, base_dir, [*NODE, "datetime", "quantity"])
    names = restaurant_name_variants(sold).select("restaurant", "canonical")
    sold = sold.join(small_lookup(names, 1_000_000), "restaurant").drop("restaurant").withColumnRenamed("canonical", "restaurant")
    return sold.groupBy(*NODE, day_of("datetime").alias("date")).agg(F.sum("quantity").cast("long").alias("units"))


def restaurant_weeks(units: DataFrame, last: dt.date, holidays: DataFrame) -> DataFrame:
    """Rows to forecast a restaurant's units from, with every day from its first order to ``last``."""
    daily = units.groupBy(*SERIES, "date").agg(F.sum("units").cast("double").alias("sold"))
    calendar = daily.groupBy(*SERIES).agg(F.explode(F.sequence(F.min("date"), F.lit(last))).alias("date"))
    daily = calendar.join(daily, [*SERIES, "date"], "left").select(*SERIES, "date", F.coalesce("sold", F.lit(0.0)).alias("revenue"))
    return WA.week_ahead_rows(daily, SERIES, holidays, stride=WA.WEEK)


def restaurant_forecasts(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """By ``model``; without one, each weekday's mean."""
    return WA.forecast(model, rows) if model else rows.withColumn("predicted", F.col("expected"))


def hold_out_errors(model: PipelineModel | None, rows: DataFrame, units: DataFrame, origins: list[dt.date]) -> DataFrame:
    """Errors per level of the plans made on the days ``origins``, beside those of last week's units."""
    plans = all_levels(product_forecasts(restaurant_forecasts(model, rows.where(F.col("origin").isin(origins))), units, origins))
    both = plans.select(F.concat(F.lit("product_plan_level_"), "level").alias("series"), "actual", F.explode(F.array(
        F.struct(F.lit(MODEL).alias("model"), "predicted"),
        F.struct(F.lit("seasonal_naive").alias("model"), F.col("last_week").cast("double").alias("predicted")))).alias("f"))
    return rank_models(error_metrics(both.select("series", "actual", "f.*"), ["series"]), ["series"])


def kitchen_demand_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of every product that each restaurant will sell on the seven days after the feed ends, with all totals.

    A product's shares need sales up to the day of the plan, so in the hold-out a
    product's first week is not planned. The hold-out is the last four weeks, by a model of the
    days before; the errors per level go to the metrics store. The model fitted on all
    days is stored and reused while the feed is unchanged.
    """
    units = cut_lineage(product_units(spark, base_dir), "product_units")
    last = units.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    rows = cut_lineage(restaurant_weeks(units, last, lookup(spark, base_dir, "holiday_calendar")), "restaurant_weeks")
    past = rows.where("actual IS NOT NULL")

    def fit() -> PipelineModel:
        origins = [last - dt.timedelta(weeks=n) for n in range(1, HOLD_OUT_WEEKS + 1)]
        before = past.where(F.col("date") <= F.lit(origins[-1]))
        compared = None if before.isEmpty() else WA.fit_trees(before, INPUTS, SETTINGS, SETTINGS.rounds)
        write_reports(hold_out_errors(compared, past, units, origins), ["series"], output_path(spark, "metrics_store"))
        return WA.fit_trees(past, INPUTS, SETTINGS, SETTINGS.rounds)

    model = None if past.isEmpty() else current_model(spark, stored_folder(spark, "product_plan", base_dir), [order_source(base_dir)], fit)
    ahead = restaurant_forecasts(model, rows.where("actual IS NULL"))
    return all_levels(product_forecasts(ahead, units, [last])).drop("actual")
