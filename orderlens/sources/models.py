"""Fitted Spark ML pipelines as versions of a stored model.

Each save is a new run folder, complete once it holds a ``_SUCCESS`` marker, so
a stopped save is never loaded and earlier versions stay. A model holds its
preprocessing, so any session can score new rows with it without fitting.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.publish import RUN_PREFIX, _fs, latest_modification, latest_run, new_run_id


def save_model(spark: SparkSession, model: PipelineModel, folder: str, tables: Mapping[str, DataFrame] | None = None) -> str:
    """Store ``model``, and ``tables`` of parameters that it needs, as the newest version under ``folder``; gives the version's path."""
    version = f"{folder.rstrip('/')}/{RUN_PREFIX}{new_run_id()}"
    model.save(f"{version}/model")
    for name, table in (tables or {}).items():
        table.write.parquet(f"{version}/{name}")
    path, fs = _fs(spark, f"{version}/_SUCCESS")
    fs.create(path).close()
    return version


def load_model(spark: SparkSession, folder: str, version: str | None = None) -> PipelineModel:
    """The newest complete version under ``folder``, or the one at path ``version``."""
    version = version or latest_run(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no complete version of {folder}")
    return PipelineModel.load(f"{version}/model")


def current_version(spark: SparkSession, folder: str, sources: Sequence[str], save: Callable[[], str]) -> str:
    """The newest version if no source has changed since, else the one that ``save`` stores."""
    version = latest_run(spark, folder)
    written = latest_modification(spark, f"{version}/_SUCCESS") if version else None
    current = written is not None and all((latest_modification(spark, source) or 0) <= written for source in sources)
    return version if current else save()


def current_model(spark: SparkSession, folder: str, sources: Sequence[str], fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The newest version if no source has changed since, else a newly fitted one, which is stored."""
    return load_model(spark, folder, current_version(spark, folder, sources, lambda: save_model(spark, fit(), folder)))
