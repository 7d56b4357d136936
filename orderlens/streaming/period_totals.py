"""Totals per series and period of an order stream, kept up to date from new records alone.

Each micro-batch stores its new orders and their totals in folders of its own.
An order counts once: those of earlier batches are looked up, but only in the
periods that the batch touches. So a run costs what is new, old records are
never summed again, and no order is lost however files are delayed. A
repeated micro-batch replaces its first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderlens.sources.publish import _fs, latest_run, write_run

BATCH = "batch="


def batch_runs(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """The newest complete run of every micro-batch in ``table``, or of those before one."""
    path, fs = _fs(spark, table)
    if not fs.exists(path):
        return []
    numbers = sorted(int(s.getPath().getName()[len(BATCH):]) for s in fs.listStatus(path) if s.getPath().getName().startswith(BATCH))
    runs = [latest_run(spark, f"{table}/{BATCH}{n}") for n in numbers if before is None or n < before]
    return [run for run in runs if run]


def totals(records: DataFrame, keys: Sequence[str], sums: Sequence[str], tops: Sequence[str]) -> DataFrame:
    return records.groupBy(*keys, "start", "on_time").agg(
        F.count("*").alias("orders"), *(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in tops))


def period_totals(stream: DataFrame, folder: str, checkpoint: str, keys: Sequence[str], sums: Sequence[str], tops: Sequence[str]) -> DataFrame:
    """Take in what is new in ``stream`` and return ``*keys, start, on_time, orders`` and the totals of all orders so far.

    ``stream`` has ``order_id``, the ``keys``, the ``start`` of the period, whether the record
    came ``on_time``, and the columns to add up (``sums``) or take the greatest of (``tops``).
    New late orders are also added to ``<folder>/late_records``.
    """
    spark, schema = stream.sparkSession, stream.schema

    def take_in(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        new = batch.dropDuplicates(["order_id", "start"])
        earlier = batch_runs(session, f"{folder}/records", number)
        if earlier:
            first, last = batch.agg(F.min("start"), F.max("start")).first()
            known = session.read.schema(schema).parquet(*earlier).where(F.col("start").between(F.lit(first), F.lit(last)))
            new = new.join(known.select("order_id", "start"), ["order_id", "start"], "left_anti").select(*schema.names)
        records = session.read.schema(schema).parquet(write_run(new.sortWithinPartitions("start"), f"{folder}/records/{BATCH}{number}"))
        write_run(records.where("NOT on_time"), f"{folder}/late_records/{BATCH}{number}")
        write_run(totals(records, keys, sums, tops), f"{folder}/totals/{BATCH}{number}")

    query = stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    parts = totals(spark.createDataFrame([], schema), keys, sums, tops)
    if runs := batch_runs(spark, f"{folder}/totals"):
        parts = spark.read.schema(parts.schema).parquet(*runs)

    def added(name: str) -> Column:
        if parts.schema[name].dataType != DoubleType():
            return F.sum(name)
        # In a fixed order, so that later runs give the same sum to the last digit.
        return F.aggregate(F.array_sort(F.collect_list(name)), F.lit(0.0), lambda a, b: a + b)

    return parts.groupBy(*keys, "start", "on_time").agg(*(added(c).alias(c) for c in ("orders", *sums)), *(F.max(c).alias(c) for c in tops))
