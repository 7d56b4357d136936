"""Benchmark forecasts, error metrics, residual bands and what-if scenarios.

All functions work on a daily series table ``(*keys, date, actual, split,
row_index)`` and use only built-in aggregates and windows: the seasonal-naive
forecast is a lag, the linear trend a per-series ``regr_slope`` /
``regr_intercept`` over the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.series import series_window

MODEL_ORDER = ["lstm", "attention", "transformer", "seasonal_naive", "linear_trend"]
"""Tie-break order of models with equal error."""


def seasonal_naive(daily: DataFrame, keys: Sequence[str], season: int = 7) -> DataFrame:
    """Prediction = the actual value ``season`` rows earlier in the series."""
    return daily.withColumn("predicted", F.lag("actual", season).over(series_window(keys)))


def linear_trend(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least-squares line of actual on row index, fitted on the train rows of each series."""
    fit = (daily.where(F.col("split") == "train").groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("_n"),
                F.regr_slope("actual", F.col("row_index").cast("double")).alias("_slope"),
                F.regr_intercept("actual", F.col("row_index").cast("double")).alias("_icept")))
    pred = F.when(F.col("_n") >= 2, F.col("_icept") + F.col("_slope") * F.col("row_index"))
    return daily.join(fit, list(keys), "left").withColumn("predicted", pred).drop("_n", "_slope", "_icept")


def baseline_forecasts(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, model, date, actual, predicted)`` on the test rows for both baselines."""
    cols = [*keys, "model", "date", "actual", "predicted"]
    sn = seasonal_naive(daily, keys).where(F.col("split") == "test").withColumn("model", F.lit("seasonal_naive"))
    lt = linear_trend(daily, keys).where(F.col("split") == "test").withColumn("model", F.lit("linear_trend"))
    return sn.select(*cols).unionByName(lt.select(*cols))


def error_metrics(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """RMSE, MAE and MAPE (percent, over nonzero actuals) per series and model."""
    f = forecasts.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    err = F.col("actual") - F.col("predicted")
    return f.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(F.col("actual") != 0, F.abs(err / F.col("actual"))))).alias("mape"))


def rank_models(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank per series by RMSE; equal RMSE ranked in :data:`MODEL_ORDER`."""
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    w = Window.partitionBy(*keys).orderBy(F.col("rmse").asc_nulls_last(), order, F.col("model"))
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def residual_bands(daily: DataFrame, keys: Sequence[str], low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Seasonal-naive test forecasts with a band from validation residual quantiles.

    Residual quantiles interpolate linearly (``percentile``); the residuals of
    a series are bounded by its number of validation days.
    """
    sn = seasonal_naive(daily, keys)
    res = (sn.where((F.col("split") == "validation") & F.col("predicted").isNotNull())
           .groupBy(*keys)
           .agg(F.percentile(F.col("actual") - F.col("predicted"), [low, high]).alias("_q")))
    test = sn.where(F.col("split") == "test").join(res, list(keys), "left")
    lower = F.col("predicted") + F.col("_q")[0]
    upper = F.col("predicted") + F.col("_q")[1]
    out = test.select(*keys, "date", "actual", "predicted", lower.alias("lower"), upper.alias("upper"))
    covered = F.when(F.col("lower").isNotNull() & F.col("upper").isNotNull(),
                     (F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper")))
    return out.withColumn("covered", covered)


def scenario_table(base: DataFrame, scenarios: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each series' base revenue under every scenario's demand and price multipliers.

    The result has a row for each pair by definition; ``base`` holds one row per series.
    """
    out = base.select(*keys, "base_revenue").crossJoin(scenarios.select(
        F.col("scenario_id").cast("bigint"), "scenario_name", F.col("demand_multiplier").cast("double"),
        F.col("price_multiplier").cast("double")))
    scen = F.col("base_revenue") * F.col("demand_multiplier") * F.col("price_multiplier")
    change = scen - F.col("base_revenue")
    return out.select(*keys, "scenario_id", "scenario_name", "base_revenue", scen.alias("scenario_revenue"),
                      change.alias("change"),
                      F.when(F.col("base_revenue") != 0, F.lit(100.0) * change / F.col("base_revenue"))
                      .alias("change_pct"))


BACKTEST_CUTS = (0.6, 0.7, 0.8)


def rolling_origin_backtest(daily: DataFrame, keys: Sequence[str], cuts: Sequence[float] = BACKTEST_CUTS,
                            horizon: int = 7) -> DataFrame:
    """Baseline errors at several forecast origins per series.

    For each cut fraction f the origin is row ``int(n·f)`` of the series:
    rows before it are history, the next ``horizon`` rows are scored. The
    seasonal-naive forecast is the value 7 rows earlier; the linear trend is
    fitted on the history rows of that origin. Each daily row is repeated
    once per cut (an ``explode`` of the cut list), so the work is rows × cuts.
    """
    keys = list(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    base = (daily.withColumn("_n", n)
            .withColumn("_sn", F.lag("actual", 7).over(series_window(keys)))
            .withColumn("_cut", F.explode(F.array(*[F.lit(i + 1) for i in range(len(cuts))])))
            .withColumn("_origin", F.element_at(F.array(*[F.lit(float(c)) for c in cuts]), F.col("_cut")))
            .withColumn("_origin", F.floor(F.col("_n").cast("double") * F.col("_origin")).cast("int")))
    hist = (base.where(F.col("row_index") < F.col("_origin"))
            .groupBy(*keys, "_cut")
            .agg(F.count(F.lit(1)).alias("_h"),
                 F.regr_slope("actual", F.col("row_index").cast("double")).alias("_b"),
                 F.regr_intercept("actual", F.col("row_index").cast("double")).alias("_a"),
                 F.max_by("date", "row_index").alias("origin")))
    test = base.where((F.col("row_index") >= F.col("_origin")) & (F.col("row_index") < F.col("_origin") + horizon))
    joined = test.join(hist, [*keys, "_cut"])
    trend = F.when(F.col("_h") >= 2, F.col("_a") + F.col("_b") * F.col("row_index"))
    rows = joined.select(*keys, F.col("_cut").alias("cut"), "origin", "actual",
                         F.explode(F.array(F.struct(F.lit("seasonal_naive").alias("model"), F.col("_sn").alias("p")),
                                           F.struct(F.lit("linear_trend").alias("model"), trend.alias("p"))))
                         .alias("_m")).select(*keys, "cut", "origin", "actual", "_m.model",
                                              F.col("_m.p").alias("predicted"))
    return error_metrics(rows, [*keys, "cut", "origin"]).select(
        *keys, "model", F.col("cut").cast("int"), "origin", "n", "rmse", "mae", "mape")
