"""Next-day revenue forecasts by one regression over all series, and their ranking against simple forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import forecast_eval as FE
from orderlens.operators import series as S
from orderlens.operators.reports import write_reports
from orderlens.plans.forecast_jobs import CITY, baseline_forecast
from orderlens.plans.series_jobs import FEATURE_INPUTS, daily_feature_job
from orderlens.session import cut_lineage, output_path

MODEL = "linear_regression"
PENALTY = 0.1


def regression_forecasts(features: DataFrame, keys: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    """Forecast each test row's ``daily_revenue`` from the ``inputs`` of the row before it.

    ``features`` has one complete row per series and day. One ridge regression
    is fitted on the training rows of all series together, so its cost and its
    parameters don't grow with the number of series.
    """
    keys, order = list(keys), S.series_window(list(keys))
    rows = features.select(*keys, *{*inputs, "daily_revenue"}, F.col("date").alias("_known"),
                           F.lead("daily_revenue").over(order).alias("actual"), F.lead("date").over(order).alias("date"))
    rows = cut_lineage(S.add_split(rows.where("actual IS NOT NULL"), keys), "regression_rows")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(inputs), outputCol="_inputs"),
        LinearRegression(featuresCol="_inputs", labelCol="actual", predictionCol="predicted", regParam=PENALTY),
    ]).fit(rows.where("split = 'train'"))
    return model.transform(rows.where("split = 'test'")).select(
        *keys, F.lit(MODEL).alias("model"), "date", "actual", "predicted")


def revenue_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day revenue forecasts for each city's test days, from the daily feature table."""
    return regression_forecasts(daily_feature_job(spark, base_dir), CITY, FEATURE_INPUTS)


def forecast_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the regression and the two simple forecasts per city by RMSE, and store one report per city.

    All models are compared on the days that the regression forecasts.
    """
    regression = cut_lineage(revenue_regression(spark, base_dir), "regression")
    simple = baseline_forecast(spark, base_dir).join(regression.select("city", "date"), ["city", "date"], "left_semi")
    forecasts = regression.unionByName(simple.select(regression.columns))
    ranked = cut_lineage(FE.rank_models(FE.error_metrics(forecasts, CITY).select(
        "city", "model", "rmse", "mae", "mape"), CITY), "forecast_ranking")
    write_reports(ranked, CITY, output_path(spark, "metrics_store"))
    return ranked
