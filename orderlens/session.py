"""Spark session defaults and shared storage locations.

Every job in this library is a lazy DataFrame plan. The helpers here only
decide where jobs write durable tables (sinks, checkpoints, model stores) so
that a job that loses executors can be re-run from a written table instead of
recomputing a long lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.orderlens.outputDir"


def build_session(master: str = "local[*]", app_name: str = "orderlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; the session time zone is pinned to UTC so
    that timestamp_ntz values and calendar days agree everywhere; Python
    workers use one BLAS thread each, since every task is already one core.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """True when tasks run in the driver's own process and so share its disk."""
    return spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster")


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs publish.

    ``spark.orderlens.outputDir`` when set, else a folder inside the
    session's warehouse directory, which on a cluster is shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not is_local(spark) and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.sql.warehouse.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/orderlens"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def shared_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables that the driver and every executor can read.

    This is the session's checkpoint folder (``spark.checkpoint.dir``), else
    ``spark.orderlens.outputDir``. Only a local session, whose tasks share the
    driver's disk, may fall back to the warehouse folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    if is_local(spark):
        return output_root(spark)
    raise ValueError("set spark.checkpoint.dir (or spark.orderlens.outputDir) to a folder that all executors share")


def cut_lineage(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from the copy.

    A lost executor then re-reads the written table instead of recomputing the
    plan behind it. Every call writes a folder of its own.
    """
    path = "/".join([shared_dir(df.sparkSession), "stages", f"{name}-{uuid.uuid4().hex}"])
    df.write.mode("error").parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SMALL_PLAN_BYTES = 8 * 1024 * 1024
"""Plans whose size statistic is at most this are small enough to broadcast without counting."""


def plan_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size statistic of ``df`` (file sizes for scans, upper-bound estimates above them)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def is_small(df: DataFrame, max_rows: int, max_bytes: int = SMALL_PLAN_BYTES) -> bool:
    """True when ``df`` is proven small: by its size statistic when that is tiny, else by counting rows."""
    size = plan_size_bytes(df)
    if size is not None and size <= max_bytes:
        return True
    return df.count() <= max_rows
