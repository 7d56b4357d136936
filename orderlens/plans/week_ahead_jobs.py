"""Revenue of the next seven days: per restaurant, and per city with settings chosen on the history.

Every fit is stored as it ends. A job that was stopped goes on from there, and
a job whose orders have not changed since only reads what is stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import forecast_eval as FE
from orderlens.operators import week_ahead as WA
from orderlens.operators.analytics import restaurant_name_variants
from orderlens.operators.enrich import small_lookup
from orderlens.operators.reports import write_reports
from orderlens.operators.series import daily_revenue
from orderlens.session import cut_lineage, output_path
from orderlens.sources.models import current_model, load_model
from orderlens.sources.publish import latest_run, publish, write_run
from orderlens.sources.tables import lookup, orders

MODEL = "boosted_trees"
SERIES = ["city", "restaurant"]
KNOWN_SHARE = 0.85
"""Share of the days before the hold-out."""


def order_source(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/order_lines.parquet"


def stored_folder(spark: SparkSession, name: str, base_dir: str) -> str:
    """Folder of what ``name`` keeps for this order feed."""
    return output_path(spark, "models", f"{name}-{hashlib.sha1(order_source(base_dir).encode()).hexdigest()[:12]}")


def restaurant_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every restaurant, spellings merged, on every day from its first order to the last day of the feed."""
    o = orders(spark, base_dir, ["city", "restaurant", "datetime", "total_amount"])
    names = restaurant_name_variants(o, "restaurant").select("restaurant", "canonical")
    o = o.join(small_lookup(names, 1_000_000), "restaurant").drop("restaurant").withColumnRenamed("canonical", "restaurant")
    daily = cut_lineage(daily_revenue(o, SERIES), "restaurant_days")
    last = daily.agg(F.max("date")).first()[0]
    calendar = daily.groupBy(*SERIES).agg(F.min("date").alias("first")).select(*SERIES, F.explode(F.sequence("first", F.lit(last))).alias("date"))
    return calendar.join(daily, [*SERIES, "date"], "left").select(*SERIES, "date", F.coalesce("daily_revenue", F.lit(0.0)).alias("revenue"))


def hold_out_forecasts(rows: DataFrame, model: PipelineModel | None, known: dt.date, keys: list[str]) -> DataFrame:
    """Forecasts of the days after ``known`` by the trees, last week's value and a line through the days before."""
    day = F.datediff("date", F.lit(known)).cast("double")
    lines = rows.where(F.col("date") <= F.lit(known)).groupBy(*keys).agg(
        F.regr_slope("actual", day).alias("slope"), F.regr_intercept("actual", day).alias("intercept"))
    later = rows.where((F.col("date") > F.lit(known)) & F.col("actual").isNotNull())
    found = predicted(model, later).join(lines, keys, "left")
    return found.select(*keys, "date", "actual", F.explode(F.array(*(
        F.struct(F.lit(name).alias("model"), value.alias("predicted")) for name, value in (
            (MODEL, F.col("predicted")), ("seasonal_naive", F.col("week_ago")), ("linear_trend", F.col("intercept") + F.col("slope") * day)))
    )).alias("f")).select(*keys, "date", "actual", "f.*")


def predicted(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Forecasts by ``model``; without one, each weekday's mean."""
    return WA.forecast(model, rows) if model else rows.withColumn("predicted", F.col("expected"))


def ranked_errors(forecasts: DataFrame, series: str) -> DataFrame:
    """Errors of each model over all forecasts together, best first."""
    return FE.rank_models(FE.error_metrics(forecasts.withColumn("series", F.lit(series)), ["series"]), ["series"])


def next_week_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each restaurant's revenue on the seven days after the feed ends.

    One model serves all restaurants. The number of its rounds is chosen on the
    last days before the hold-out. Its errors on the hold-out, beside those of
    two simple forecasts, go to the metrics store; then it is fitted on all days
    and stored.
    """
    rows = cut_lineage(WA.week_ahead_rows(restaurant_days(spark, base_dir), SERIES, lookup(spark, base_dir, "holiday_calendar"), stride=WA.WEEK),
                       "restaurant_weeks")
    inputs, settings = [*WA.INPUTS, WA.HOLIDAY], WA.TreeSettings(depth=4, rounds=30)
    past = rows.where("actual IS NOT NULL")

    def fit() -> PipelineModel:
        first, last = past.agg(F.min("date"), F.max("date")).first()
        known, chosen_on = (first + (last - first) * share for share in (KNOWN_SHARE, KNOWN_SHARE**2))
        learned, checked = past.where(F.col("date") <= F.lit(chosen_on)), past.where((F.col("date") > F.lit(chosen_on)) & (F.col("date") <= F.lit(known)))
        rounds = 1 if learned.isEmpty() or checked.isEmpty() else WA.best_round(WA.boosting_history(learned, checked, inputs, settings))
        before = past.where(F.col("date") <= F.lit(known))
        compared = None if before.isEmpty() else WA.fit_trees(before, inputs, settings, rounds)
        write_reports(ranked_errors(hold_out_forecasts(past, compared, known, SERIES), "next_week"), ["series"], output_path(spark, "metrics_store"))
        return WA.fit_trees(past, inputs, settings, rounds)

    model = None if past.isEmpty() else current_model(
        spark, stored_folder(spark, "next_week", base_dir), [order_source(base_dir)], fit)
    return predicted(model, rows.where("actual IS NULL")).select(
        *SERIES, "date", "step", "predicted", F.col("week_ago").alias("seasonal_naive"), (F.col(WA.HOLIDAY) == 1).alias(WA.HOLIDAY))


SETTINGS = [WA.TreeSettings(depth=3, step_size=0.1, rounds=30), WA.TreeSettings(depth=3, step_size=0.3, rounds=30),
            WA.TreeSettings(depth=5, step_size=0.1, rounds=30), WA.TreeSettings(depth=5, step_size=0.3, rounds=30)]
"""What the city forecaster may be; numbered from 1."""

TRAIN_PCTS = (55, 65, 75)
FITS_AT_A_TIME = 6

FIT_COLUMNS = ("setting int, parameters string, train_pct int, n_forecasts bigint, best_round int, rmse double, mae double, mape double, "
               "rounds array<struct<round:int,train_loss:double,held_out_loss:double,is_best:boolean>>")


def city_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = daily_revenue(orders(spark, base_dir, ["city", "datetime", "total_amount"]), ["city"])
    return WA.week_ahead_rows(daily.withColumnRenamed("daily_revenue", "revenue"), ["city"])


def fit_until(rows: DataFrame, days: list[dt.date], settings: WA.TreeSettings) -> tuple[PipelineModel | None, list[tuple[int, float, float]]]:
    """A model of the orders of ``days``, and the losses of its rounds; the last of these days choose how many it has."""
    inner = days[:int(len(days) * KNOWN_SHARE)]
    if not inner:
        return None, []
    past = rows.where(F.col("actual").isNotNull() & (F.col("date") <= F.lit(days[-1])))
    learned, checked = past.where(F.col("date") <= F.lit(inner[-1])), past.where(F.col("date") > F.lit(inner[-1]))
    if learned.isEmpty() or checked.isEmpty():
        return None, []
    history = WA.boosting_history(learned, checked, WA.INPUTS, settings, "city")
    return WA.fit_trees(past, WA.INPUTS, settings, WA.best_round(history), "city"), history


def forecast_errors(model: PipelineModel | None, rows: DataFrame, first: dt.date, last: dt.date) -> tuple:
    """``n, rmse, mae, mape`` of the days after ``first`` up to ``last``, forecast from ``first`` or later."""
    asked = rows.where(F.col("actual").isNotNull() & (F.col("date") > F.lit(first)) & (F.col("date") <= F.lit(last))
                       & (F.col("next_date") > F.lit(first)))
    found = FE.error_metrics(predicted(model, asked).withColumn("model", F.lit(MODEL)), []).first()
    return (found.n, found.rmse, found.mae, found.mape) if found else (0, None, None, None)


def period_fit(rows: DataFrame, days: list[dt.date], number: int, train_pct: int) -> DataFrame:
    """One row: how setting ``number`` does on the tenth of the days that follows the first ``train_pct`` percent."""
    spark, settings = rows.sparkSession, SETTINGS[number - 1]
    known = days[:len(days) * train_pct // 100]
    later = days[len(known):len(known) + len(days) // 10]
    model, history = fit_until(rows, known, settings)
    best = WA.best_round(history) if history else 0
    errors = forecast_errors(model, rows, known[-1] if known else dt.date.min, later[-1]) if later else (0, None, None, None)
    text = f"depth={settings.depth}, step_size={settings.step_size}, rounds={settings.rounds}, patience={settings.patience}"
    return spark.createDataFrame([(number, text, train_pct, errors[0], best, *errors[1:], [(*h, h[0] == best) for h in history])], FIT_COLUMNS)


def forecast_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of every setting of the city forecaster in three later periods, with the chosen one marked.

    Each fit is a stage of its own, stored with the losses of all its rounds. The chosen setting
    is fitted once more on all days but the last 15%, on which no choice was based; its errors there
    go to the metrics store and the model becomes the version that :func:`city_week_forecast` uses.
    """
    folder, sources = stored_folder(spark, "city_week", base_dir), [order_source(base_dir)]
    rows = publish(spark, f"{folder}/rows", sources, lambda: city_weeks(spark, base_dir))
    days = [r.date for r in rows.select(F.col("origin").alias("date")).distinct().orderBy("date").collect()]

    def stage(task: tuple[int, int]) -> DataFrame:
        number, train_pct = task
        return publish(spark, f"{folder}/fits/setting={number}/train_pct={train_pct}", sources, lambda: period_fit(rows, days, number, train_pct))

    tasks = [(number, train_pct) for number in range(1, len(SETTINGS) + 1) for train_pct in TRAIN_PCTS]
    with ThreadPool(FITS_AT_A_TIME) as pool:
        fits = reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(stage), tasks))
    fits = cut_lineage(fits.coalesce(1), "fits")
    means = fits.groupBy("setting").agg(F.avg("rmse").alias("rmse")).orderBy(F.col("rmse").asc_nulls_last(), "setting")
    chosen = (means.first() or {"setting": 1})["setting"]
    store_chosen(spark, folder, sources, rows, days, chosen, fits)
    return fits.select("setting", "parameters", "train_pct", "n_forecasts", "best_round", "rmse", "mae", "mape",
                       (F.col("setting") == chosen).alias("is_chosen"))


def store_chosen(spark: SparkSession, folder: str, sources: list[str], rows: DataFrame, days: list[dt.date], chosen: int, fits: DataFrame) -> None:
    """Fit and store the chosen setting, unless that is done, and report its errors on the last days."""
    def fit() -> PipelineModel:
        known = days[:int(len(days) * KNOWN_SHARE)]
        model, _ = fit_until(rows, known, SETTINGS[chosen - 1])
        if model is None:
            raise ValueError("too few days to fit a forecast")
        n, rmse, mae, mape = forecast_errors(model, rows, known[-1], days[-1])
        final = spark.createDataFrame([("city_week_hold_out", f"setting_{chosen}", n, rmse, mae, mape)],
                                      "series string, model string, n long, rmse double, mae double, mape double")
        compared = fits.select(F.concat(F.lit("city_week_"), "train_pct").alias("series"), F.concat(F.lit("setting_"), "setting").alias("model"),
                               F.col("n_forecasts").alias("n"), "rmse", "mae", "mape")
        write_reports(FE.rank_models(compared.unionByName(final), ["series"]), ["series"], output_path(spark, "metrics_store"))
        return model

    if len(days) >= 2 * WA.HORIZON:
        current_model(spark, f"{folder}/chosen", sources, fit)


def training_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and held-out loss of every boosting round of every fit of :func:`forecast_tuning`, the best round marked."""
    forecast_tuning(spark, base_dir)
    folder = stored_folder(spark, "city_week", base_dir)
    runs = [latest_run(spark, f"{folder}/fits/setting={n}/train_pct={p}") for n in range(1, len(SETTINGS) + 1) for p in TRAIN_PCTS]
    return spark.read.schema(FIT_COLUMNS).parquet(*runs).select("setting", "train_pct", F.explode("rounds").alias("r")).select("setting", "train_pct", "r.*")


def city_week_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's revenue on the seven days after its last, by the stored model; only the first run has to choose and fit it."""
    folder = f"{stored_folder(spark, 'city_week', base_dir)}/chosen"
    if latest_run(spark, folder) is None:
        forecast_tuning(spark, base_dir)
    ahead = city_weeks(spark, base_dir).where("actual IS NULL")
    newest = ahead.groupBy("city").agg(F.max("origin").alias("origin"))
    return WA.forecast(load_model(spark, folder), ahead.join(newest, ["city", "origin"])).select("city", "date", "step", "predicted")
