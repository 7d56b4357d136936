"""Forecasts of the next seven days of many daily series by one ensemble of boosted trees.

Each row pairs a day of a series, the origin, with one of the days ahead of it.
All its inputs are known at the origin. What is learned is how far the day ahead
departs from the mean of its weekday in the eight weeks before, in units of the series' usual
revenue. So one model serves series of any size, and a strictly weekly series
is continued as it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, MinMaxScaler, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.series import series_window

HORIZON, WEEK = 7, 7
WEEKS = 8
"""Weeks whose days of the same weekday are averaged."""

INPUTS = ["weekday_mean", "last_same", "week_mean", "month_mean", "trend", "step", "weekday", "season_sin", "season_cos"]
HOLIDAY = "is_holiday"


def week_ahead_rows(daily: DataFrame, keys: Sequence[str], holidays: DataFrame | None = None, stride: int = 1) -> DataFrame:
    """One row per origin and day ahead of ``daily`` (``*keys, date, revenue``, in rows of days).

    ``actual`` is null where the series has ended, and ``week_ago`` where it had not begun.
    ``next_date`` is the day after the origin. Only every ``stride``-th
    origin is used, counted back from the last, so that with 7 every day is
    forecast from one origin. ``holidays`` has a ``month`` and ``day`` per row.
    """
    w = series_window(keys)
    recent = F.reverse(F.collect_list("revenue").over(w.rowsBetween(1 - WEEK * WEEKS, 0)))
    ahead = F.collect_list(F.struct("date", "revenue")).over(w.rowsBetween(1, HORIZON))
    usual = F.avg("revenue").over(w.rowsBetween(1 - 13 * WEEK, 0))
    origins = daily.select(*keys, F.col("date").alias("origin"), recent.alias("recent"), ahead.alias("ahead"), usual.alias("usual"),
                           F.avg("revenue").over(w.rowsBetween(1 - WEEK, 0)).alias("week_mean"),
                           F.avg("revenue").over(w.rowsBetween(1 - 4 * WEEK, 0)).alias("month_mean"),
                           F.row_number().over(series_window(keys).orderBy(F.col("date").desc())).alias("back"))
    origins = origins.where((F.col("back") - 1) % stride == 0).withColumn("scale", F.when(F.col("usual") > 0, F.col("usual")).otherwise(1.0))
    rows = origins.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    same = F.filter(F.transform(F.sequence(F.lit(1), F.lit(WEEKS)), lambda k: F.get("recent", k * WEEK - F.col("step"))), lambda v: v.isNotNull())
    mean = F.when(F.size(same) > 0, F.aggregate(same, F.lit(0.0), lambda a, v: a + v) / F.size(same)).otherwise(F.col("month_mean"))
    target = F.get("ahead", F.col("step") - 1)
    rows = rows.select(*keys, "origin", "step", "scale", F.coalesce(target["date"], F.date_add("origin", F.col("step"))).alias("date"),
                       F.coalesce(F.get("ahead", F.lit(0))["date"], F.date_add("origin", 1)).alias("next_date"),
                       target["revenue"].alias("actual"), mean.alias("expected"), F.get("recent", WEEK - F.col("step")).alias("week_ago"),
                       "week_mean", "month_mean")
    year = 2 * F.pi() * F.dayofyear("date") / 365.25
    rows = rows.withColumns({
        "weekday_mean": F.col("expected") / F.col("scale"), "last_same": F.coalesce("week_ago", "expected") / F.col("scale"),
        "trend": (F.col("week_mean") - F.col("month_mean")) / F.col("scale"), "week_mean": F.col("week_mean") / F.col("scale"),
        "month_mean": F.col("month_mean") / F.col("scale"), "weekday": F.weekday("date"), "season_sin": F.sin(year), "season_cos": F.cos(year)})
    if holidays is None:
        return rows
    listed = holidays.select(F.col("month").alias("_month"), F.col("day").alias("_day")).distinct()
    return rows.join(listed, (F.month("date") == F.col("_month")) & (F.dayofmonth("date") == F.col("_day")), "left").withColumn(
        HOLIDAY, F.col("_month").isNotNull().cast("int")).drop("_month", "_day")


@dataclass(frozen=True)
class TreeSettings:
    depth: int = 4
    step_size: float = 0.2
    rounds: int = 30
    patience: int = 10


def departure() -> Column:
    """What the trees learn."""
    return (F.col("actual") - F.col("expected")) / F.col("scale")


def tree_pipeline(inputs: Sequence[str], settings: TreeSettings, rounds: int, series: str | None = None) -> Pipeline:
    """Median imputation, scaling and boosted trees; all of it is fitted on the rows it is given.

    ``series`` names a column with few values, which is encoded by their mean departure.
    """
    encoding, inputs = [], list(inputs)
    if series:
        encoding = [StringIndexer(inputCol=series, outputCol="series_number", handleInvalid="keep"),
                    TargetEncoder(inputCols=["series_number"], outputCols=["series_encoded"], labelCol="departure", targetType="continuous",
                                  handleInvalid="keep", smoothing=10.0)]
        inputs.append("series_encoded")
    filled = [f"{c}_filled" for c in inputs]
    return Pipeline(stages=[
        *encoding, Imputer(inputCols=inputs, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="unscaled"), MinMaxScaler(inputCol="unscaled", outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="departure", predictionCol="predicted_departure", maxDepth=settings.depth,
                     stepSize=settings.step_size, maxIter=rounds, minInstancesPerNode=20, seed=7, cacheNodeIds=True)])


def boosting_history(rows: DataFrame, held_out: DataFrame, inputs: Sequence[str], settings: TreeSettings,
                     series: str | None = None) -> list[tuple[int, float, float]]:
    """``(round, training loss, held-out loss)`` up to ``patience`` rounds after the best one, by mean squared error."""
    model = tree_pipeline(inputs, settings, settings.rounds, series).fit(rows.withColumn("departure", departure()))
    before, trees = PipelineModel(model.stages[:-1]), model.stages[-1]
    losses = [trees.evaluateEachIteration(before.transform(part.withColumn("departure", departure())), "squared") for part in (rows, held_out)]
    history = [(n, *both) for n, both in enumerate(zip(*losses), 1)]
    for n in range(1, len(history)):
        best = best_round(history[:n])
        if n - best >= settings.patience:
            return history[:n]
    return history


def best_round(history: Sequence[tuple[int, float, float]]) -> int:
    """The first round with the lowest held-out loss."""
    return min(history, key=lambda h: (h[2], h[0]))[0]


def fit_trees(rows: DataFrame, inputs: Sequence[str], settings: TreeSettings, rounds: int, series: str | None = None) -> PipelineModel:
    return tree_pipeline(inputs, settings, rounds, series).fit(rows.where("actual IS NOT NULL").withColumn("departure", departure()))


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted``, in currency and never below zero."""
    found = model.transform(rows)
    return found.select(*rows.columns, F.greatest(F.lit(0.0), F.col("expected") + F.col("scale") * F.col("predicted_departure")).alias("predicted"))
