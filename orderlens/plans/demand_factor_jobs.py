"""Demand multipliers that follow what customers really order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of
from orderlens.operators import demand_factors as DF
from orderlens.operators.enrich import expected_city_hours
from orderlens.operators.forecast_eval import error_metrics, rank_models
from orderlens.operators.reports import write_reports
from orderlens.session import cut_lineage, output_path
from orderlens.sources.publish import write_run
from orderlens.sources.tables import lookup, orders

KNOWN_SHARE = 0.85
"""Share of the days before those on which the multipliers are compared."""

TABLES = {"weather_factors": ("weather", "weather", "multiplier"), "holiday_calendar": ("holiday", "holiday_id", "multiplier"),
          "hour_weights": ("hour", "hour", "weight")}
"""Factor, key column and value column of each lookup table."""


def fitted_levels(placed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Current and estimated multiplier of every level, from the orders ``placed``."""
    current = {r.weather: r.multiplier for r in tables["weather_factors"].where("multiplier > 0").collect()}
    factors = DF.fit_factors(cut_lineage(DF.city_days(placed, tables["holiday_calendar"]), "city_days"), current)
    return cut_lineage(DF.estimated_levels(DF.factor_levels(placed, *(tables[name] for name in TABLES)), factors), "demand_factors")


def refitted(tables: dict[str, DataFrame], levels: DataFrame) -> dict[str, DataFrame]:
    return {name: DF.refitted_table(tables[name], levels, *columns) for name, columns in TABLES.items()}


def demand_factor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current and estimated multiplier of every weather, holiday and hour.

    The new multipliers are written as lookup tables under ``demand_factors``, in the
    form of the current ones. The metrics store gets the errors of expected orders per
    city and hour on the last 15% of days, by the current multipliers and by those
    fitted on the days before.
    """
    placed = cut_lineage(orders(spark, base_dir, ["city", "datetime", "weather"]), "placed_orders")
    tables = {name: lookup(spark, base_dir, name) for name in TABLES}
    levels = fitted_levels(placed, tables)
    for name, table in refitted(tables, levels).items():
        write_run(table, output_path(spark, "demand_factors", name))

    first, last = placed.agg(F.min(day_of("datetime")), F.max(day_of("datetime"))).first()
    if first is not None:
        known = F.lit(first + (last - first) * KNOWN_SHARE)
        earlier, later = placed.where(day_of("datetime") <= known), placed.where(day_of("datetime") > known)
        cities = lookup(spark, base_dir, "city_profiles")
        compared = [expected_city_hours(later, used["hour_weights"], used["holiday_calendar"], used["weather_factors"], cities).select(
            F.lit("expected_demand").alias("series"), F.lit(name).alias("model"), F.col("actual_orders").alias("actual"), F.col("expected_orders").alias("predicted"))
            for name, used in (("current", tables), ("refitted", refitted(tables, fitted_levels(earlier, tables))))]
        write_reports(rank_models(error_metrics(compared[0].unionByName(compared[1]), ["series"]), ["series"]), ["series"], output_path(spark, "metrics_store"))
    return levels
