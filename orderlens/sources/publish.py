"""Publishing derived tables without ever deleting existing data.

Every write goes to a new run folder ``<table>/run=<time>-<id>`` created by
that write (the writer fails rather than replace anything). Readers take the
newest run folder that holds a ``_SUCCESS`` marker, so a failed or partial
write is never read, and earlier runs stay available until an operator
removes them.

A published table is reused when its newest complete run can be read, holds
rows, and is newer than every source file; otherwise a new run is built.
File times come from the Hadoop file system of the path, so the same check
works on local disks and on cluster storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

RUN_PREFIX = "run="


def new_run_id() -> str:
    """Sortable, unique name of one write: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_modification(spark: SparkSession, path: str) -> int | None:
    """Newest modification time (ms) of a file or of the files under a folder; None if absent."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return status.getModificationTime()
    newest = status.getModificationTime()
    files = fs.listFiles(p, True)
    while files.hasNext():
        newest = max(newest, files.next().getModificationTime())
    return newest


def complete_runs(spark: SparkSession, table: str) -> list[str]:
    """Run folders of ``table`` that hold a ``_SUCCESS`` marker, oldest first."""
    p, fs = _fs(spark, table)
    if not fs.exists(p):
        return []
    runs = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(RUN_PREFIX):
            marker = status.getPath().toString() + "/_SUCCESS"
            if fs.exists(_fs(spark, marker)[0]):
                runs.append(status.getPath().toString())
    return sorted(runs)


def latest_run(spark: SparkSession, table: str) -> str | None:
    runs = complete_runs(spark, table)
    return runs[-1] if runs else None


def write_run(df: DataFrame, table: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
              options: dict | None = None) -> str:
    """Write ``df`` into a new run folder of ``table`` and return that folder."""
    path = f"{table.rstrip('/')}/{RUN_PREFIX}{new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_runs(df: DataFrame, key: str, folder: str, table: str) -> set[str]:
    """Write the rows of each value of ``key`` into a new run folder of the table ``<folder>/<table>=<value>``, all in one job.

    Returns the values. The rows are first written together, in a folder that only this call uses.
    """
    spark, run = df.sparkSession, RUN_PREFIX + new_run_id()
    written, fs = _fs(spark, f"{folder.rstrip('/')}/_written/{run}")
    df.write.mode("errorifexists").partitionBy(key).parquet(written.toString())
    values = set()
    for status in fs.listStatus(written):
        if status.isDirectory():
            value = status.getPath().getName().split("=", 1)[1]
            target, _ = _fs(spark, f"{folder.rstrip('/')}/{table}={value}/{run}")
            fs.mkdirs(target.getParent())
            if not fs.rename(status.getPath(), target):
                raise OSError(f"cannot move {status.getPath()} to {target}")
            fs.create(_fs(spark, f"{target}/_SUCCESS")[0]).close()
            values.add(value)
    return values


def read_latest(spark: SparkSession, table: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    path = latest_run(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete run of {table}")
    return spark.read.format(fmt).options(**(options or {})).load(path)


def save_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new run of ``table`` and continue from the written copy."""
    path = write_run(df, table, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)


def is_reusable(spark: SparkSession, run: str | None, sources: Sequence[str]) -> bool:
    if run is None:
        return False
    written = latest_modification(spark, run.rstrip("/") + "/_SUCCESS")
    if written is None:
        return False
    for src in sources:
        t = latest_modification(spark, src)
        if t is not None and t > written:
            return False
    try:
        return not spark.read.parquet(run).isEmpty()
    except Exception:
        return False


def publish(spark: SparkSession, table: str, sources: Sequence[str], build: Callable[[], DataFrame],
            partition_by: Sequence[str] = ()) -> DataFrame:
    """The newest complete run of ``table``, building a new run unless it is reusable."""
    run = latest_run(spark, table)
    if not is_reusable(spark, run, sources):
        built = build()
        # The declared schema also reads a run without rows, which has no data file.
        return spark.read.schema(built.schema).parquet(write_run(built, table, partition_by=partition_by))
    return spark.read.parquet(run)
