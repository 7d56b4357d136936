"""A table stored by day of which an update rewrites only the days that changed.

Rows lie in ``data/run=<id>/date=<day>``. ``changes/run=<id>`` lists the days a
run wrote, with a row count and checksum each, and completes the run. A day's
rows are those of the last run that lists it. Nothing written is ever
altered, so readers keep a whole state while an update is under way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlens.session import cut_lineage
from orderlens.sources.publish import complete_runs, latest_modification, latest_run, new_run_id

DAY = "date"


def day_checksums(rows: DataFrame) -> DataFrame:
    """``date, rows, checksum``; the checksum doesn't depend on the order of rows."""
    return rows.groupBy(DAY).agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*sorted(rows.columns))).alias("checksum"))


def current_days(spark: SparkSession, table: str) -> DataFrame | None:
    """``date, run, rows, checksum`` of every day's last version; a day without rows has been emptied."""
    runs = complete_runs(spark, f"{table}/changes")
    if not runs:
        return None
    return spark.read.option("basePath", f"{table}/changes").parquet(*runs).groupBy(DAY).agg(
        F.max(F.struct("run", "rows", "checksum")).alias("last")).select(DAY, "last.*")


def is_current(spark: SparkSession, table: str, sources: Sequence[str]) -> bool:
    """True when the last update is newer than every source."""
    run = latest_run(spark, f"{table}/changes")
    written = latest_modification(spark, f"{run}/_SUCCESS") if run else None
    return written is not None and all((latest_modification(spark, source) or 0) <= written for source in sources)


def update_days(rows: DataFrame, table: str) -> None:
    """Bring ``table`` to the state ``rows``, which has one row per key and a ``date``."""
    spark, run = rows.sparkSession, new_run_id()
    stored = current_days(spark, table)
    if stored is not None:
        new = day_checksums(rows).select(DAY, "rows", "checksum")
        old = stored.select(DAY, F.col("rows").alias("old_rows"), F.col("checksum").alias("old_checksum"))
        changed = cut_lineage(new.join(old, DAY, "full").where(
            "NOT (coalesce(rows, 0) = coalesce(old_rows, 0) AND coalesce(checksum, 0) = coalesce(old_checksum, 0))").select(
            DAY, F.coalesce("rows", F.lit(0)).alias("rows"), "checksum"), "changed_days")
        rows = rows.where(F.col(DAY).isin([r[DAY] for r in changed.select(DAY).collect()]))
    path = f"{table}/data/run={run}"
    rows.hint("rebalance", DAY).write.mode("errorifexists").partitionBy(DAY).parquet(path)
    if stored is None:
        changed = day_checksums(spark.read.schema(rows.schema).parquet(path))
    changed.coalesce(1).write.mode("errorifexists").parquet(f"{table}/changes/run={run}")


def read_days(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current rows. A filter on ``date`` reads only the folders of its days."""
    days_of = defaultdict(list)
    for day in current_days(spark, table).where("rows > 0").select("run", DAY).toLocalIterator():
        days_of[day["run"]].append(day[DAY])
    if not days_of:
        return spark.createDataFrame([], schema)
    stored = StructType(schema.fields).add("run", StringType())
    rows = spark.read.schema(stored).option("basePath", f"{table}/data").parquet(*(f"{table}/data/run={run}" for run in days_of))
    return rows.where(reduce(lambda a, b: a | b, ((F.col("run") == run) & F.col(DAY).isin(days) for run, days in days_of.items()))).select(
        *schema.names)
