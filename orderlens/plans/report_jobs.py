"""Jobs over stored model-comparison reports (the metrics store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import reports as R
from orderlens.sources.tables import model_reports


def metrics_store_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stored report and model with RMSE, MAE and MAPE."""
    return R.report_rows(model_reports(spark, base_dir))


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning model of every stored report."""
    return R.with_best_model(model_reports(spark, base_dir)).select(
        "run_id", "series_key", "best_model", "best_rmse", "n_models")


def current_model_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each series, the winner of its most recent report."""
    latest = R.latest_per_series(model_reports(spark, base_dir))
    return R.with_best_model(latest).select("series_key", "run_id", "run_at", "best_model", "best_rmse",
                                            "n_models")
