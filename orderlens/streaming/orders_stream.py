"""Structured Streaming jobs over the order feed and its correction feed.

Every job reads its source with ``readStream`` (new files of a folder, or
one file), keeps exactly-once results through a checkpoint folder and
file sinks, and runs with ``trigger(availableNow=True)`` so that a call
processes everything available and stops; calling it again resumes from the
checkpoint. Lateness is decided per record from its own timestamps, so the
final tables do not depend on how the input was cut into micro-batches or in
which order its files arrived.

Event-time columns are derived as ``TIMESTAMP`` from the source's
``timestamp_ntz`` values (the session time zone is UTC).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of
from orderlens.functions.money import cents
from orderlens.operators.series import DAILY_MEASURES, add_anomaly_flags, add_window_features
from orderlens.session import cut_lineage
from orderlens.sources.publish import complete_runs, save_table, write_run
from orderlens.streaming.period_totals import period_totals

FILES_PER_BATCH = 1000


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"


def file_stream(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet folder (or a single file) as a stream of its files.

    The schema is read from the source once. A single file is addressed by a
    glob that matches only its own name, since the file source watches
    folders and patterns.
    """
    schema = spark.read.parquet(source).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = source.rstrip("/")
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def order_stream(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The order feed as a stream of its files."""
    return file_stream(spark, source, files_per_trigger)


def _run(writer, timeout_s: float | None = None) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


def _append(rows: DataFrame, paths: StreamPaths, name: str, table: str | None = None) -> DataFrame:
    """Add the stream's new rows to ``table`` (by default ``name``), each exactly once, and return the table."""
    path = paths.table(table or name)
    _run(rows.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint(name)).option("path", path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- de-duplication


def dedup_orders(spark: SparkSession, source: str, paths: StreamPaths, max_repeat_gap: str = "14 days") -> DataFrame:
    """Write each order once and return all orders.

    Repeated deliveries are identical and arrive within ``max_repeat_gap`` of
    arrival time, so de-duplication state per order is dropped once the
    arrival-time watermark passes that gap. The file sink commits each
    micro-batch exactly once, so a restart neither loses nor repeats orders.

    The watermark also drops records of files that come late. So a second
    stream keeps all records, and after each run the orders that are missing
    from the sink table are added to the table ``orders_behind_watermark``.
    """
    s = order_stream(spark, source)
    out = (s.withColumn("_arrival", F.col("ingested_at").cast("timestamp"))
           .withWatermark("_arrival", max_repeat_gap).dropDuplicatesWithinWatermark(["order_id"])
           .drop("_arrival"))
    once = _append(out, paths, "order_dedup", "orders_once")
    missing = _without(_append(s, paths, "order_records"), once).dropDuplicates(["order_id"])
    behind = paths.table("orders_behind_watermark")
    if runs := complete_runs(spark, behind):
        missing = _without(missing, spark.read.schema(s.schema).parquet(*runs))
    if not missing.isEmpty():
        write_run(missing, behind)
    if not (runs := complete_runs(spark, behind)):
        return once
    # A repeat of a late order may have reached the sink table in a later run.
    return once.unionByName(_without(spark.read.schema(s.schema).parquet(*runs), once))


def _without(orders: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``orders`` whose order is not in ``known``."""
    ids = known.select(F.col("order_id").alias("_known"))
    return orders.join(ids, F.col("order_id").eqNullSafe(F.col("_known")), "left_anti")


# ---------------------------------------------------------------- period rollups


def _periods(spark: SparkSession, source: str, paths: StreamPaths, name: str, start: Column, limit: str,
             sums: dict[str, Column] | None = None, tops: dict[str, Column] | None = None) -> DataFrame:
    """``orders``, ``revenue`` and further totals per city and period, apart for records that were ``on_time``.

    A record is on time when it arrives before its period's start plus
    ``limit``. Only new records are read. ``close`` is the end of that time and
    ``seen`` the latest arrival.
    """
    sums = {"cents": cents("total_amount"), **(sums or {})}
    tops = {"seen": F.col("ingested_at").cast("timestamp"), **(tops or {})}
    close = F.col("start").cast("timestamp") + F.expr(f"INTERVAL {limit}")
    s = order_stream(spark, source).withColumn("start", start).select(
        "order_id", "city", "start", (F.col("ingested_at").cast("timestamp") < close).alias("on_time"),
        *(c.alias(n) for n, c in (sums | tops).items()))
    periods = period_totals(s, paths.table(f"{name}_periods"), paths.checkpoint(f"{name}_periods"), ["city"], list(sums), list(tops))
    return cut_lineage(periods.withColumns({"close": close, "revenue": F.col("cents").cast("double") / 100.0}), name)


def _publish_closed(rows: DataFrame, paths: StreamPaths, name: str) -> None:
    """Add the periods that have closed by the latest arrival, and are not there yet, to table ``name``.

    Those that are there with other values go to the table ``name``_corrections.
    """
    spark, seen = rows.sparkSession, rows.agg(F.max("seen")).first()[0]
    closed = rows.where(F.col("close") <= F.lit(seen)).drop("close", "seen")
    before = complete_runs(spark, paths.table(name))
    if before:
        published = spark.read.schema(closed.schema).parquet(*before)
        _correct(closed, published, paths.table(f"{name}_corrections"))
        closed = closed.join(published, ["city", "date"], "left_anti")
    write_run(closed, paths.table(name))


def _correct(closed: DataFrame, published: DataFrame, table: str) -> None:
    """Add the rows of ``closed`` that differ from their latest version to ``table``; the highest ``version`` of a row holds."""
    runs = complete_runs(closed.sparkSession, table)
    known = published.withColumn("version", F.lit(0))
    if runs:
        known = known.unionByName(closed.sparkSession.read.schema(known.schema).parquet(*runs))
    values = F.struct(*(c for c in closed.columns if c not in ("city", "date")))
    latest = known.groupBy("city", "date").agg(F.max_by(values, "version").alias("_latest"))
    changed = closed.join(latest, ["city", "date"]).where(~values.eqNullSafe(F.col("_latest"))).drop("_latest")
    if not changed.isEmpty():
        write_run(changed.withColumn("version", F.lit(len(runs) + 1)), table)


def _daily(spark: SparkSession, source: str, paths: StreamPaths, allowed_lateness: str) -> DataFrame:
    limit = f"{1 + int(allowed_lateness.split()[0])} days"
    periods = _periods(spark, source, paths, "daily", day_of("datetime"), limit)
    return periods.where("on_time").select("city", F.col("start").alias("date"), F.col("revenue").alias("daily_revenue"),
                          F.col("orders").alias("daily_orders"), "close", "seen")


def daily_rollup_stream(spark: SparkSession, source: str, paths: StreamPaths,
                        allowed_lateness: str = "2 days") -> DataFrame:
    """Daily revenue and order count per city from on-time records.

    A record is on time when it arrives before the end of its day plus
    ``allowed_lateness``; later records go to a side table. Each day is added
    to the ``daily_rollup`` table once, after its limit has passed; if a later run
    changes it, its new values go to ``daily_rollup_corrections``. The result
    also holds the days still open, which a later run brings up to date.
    """
    daily = _daily(spark, source, paths, allowed_lateness)
    _publish_closed(daily, paths, "daily_rollup")
    return daily.drop("close", "seen")


def hourly_orders_stream(spark: SparkSession, source: str, paths: StreamPaths,
                         allowed_lateness: str = "1 hour") -> DataFrame:
    """Orders and revenue per city and hour from on-time records, with late counts.

    On time: arrival before the hour's end plus ``allowed_lateness``. Late
    records are kept in a side table; ``late`` counts the distinct late orders
    of each city and hour window.
    """
    limit = f"{1 + int(allowed_lateness.split()[0])} hours"
    start = F.date_trunc("hour", "datetime").cast("timestamp_ntz")
    periods = _periods(spark, source, paths, "hourly_orders", start, limit)
    late = periods.where("NOT on_time").select("city", "start", F.col("orders").alias("late"))
    return periods.where("on_time").join(late, ["city", "start"], "left").select(
        "city", F.col("start").alias("window_start"), "orders", "revenue", F.coalesce("late", F.lit(0)).alias("late"))


def anomaly_flags_stream(spark: SparkSession, source: str, paths: StreamPaths,
                         allowed_lateness: str = "2 days") -> DataFrame:
    """Flag each city-day against the preceding 30 days.

    A flag is added to the ``anomaly_flags`` table once, after its day has
    closed; if a later run changes it, it goes to ``anomaly_flags_corrections``.
    The result also holds flags of days still open, which a later run
    brings up to date.
    """
    daily = _daily(spark, source, paths, allowed_lateness)
    flags = add_anomaly_flags(daily, "daily_revenue", ["city"]).select(
        "city", "date", "daily_revenue", "z_score", "is_anomaly", "close", "seen")
    _publish_closed(flags, paths, "anomaly_flags")
    return flags.drop("close", "seen")


MEANS = {"avg_rating": "rating", "avg_temperature": "temperature", "avg_prep_time": "preparation_time", "avg_discount": "discount_pct",
         "avg_competitor_idx": "competitor_price_index", "avg_demand_idx": "demand_index", "cancel_rate": "cancellation_flag",
         "pct_new_customer": "is_new_customer"}
"""Daily measures that are means of an order column."""


def daily_features_stream(spark: SparkSession, source: str, paths: StreamPaths, allowed_lateness: str = "2 days") -> DataFrame:
    """The daily measures of each city and their lags, moving figures and trends, from on-time records.

    Only new orders are read; the features come from the daily totals. A day is
    added to the ``daily_features`` table once, after its limit has passed; if a later run
    changes it, its new values go to ``daily_features_corrections``. The result also
    holds the days still open.
    """
    sums = {"delivery": (F.coalesce(F.col("order_type") == "Delivery", F.lit(False))).cast("long")}
    for name, column in MEANS.items():
        sums |= {name: F.col(column).cast("double"), f"{name}_n": F.col(column).isNotNull().cast("long")}
    periods = _periods(spark, source, paths, "daily_features", day_of("datetime"), f"{1 + int(allowed_lateness.split()[0])} days", sums,
                       {"is_holiday": F.col("is_holiday").cast("int")})
    daily = periods.where("on_time").select(
        "city", F.col("start").alias("date"), F.col("revenue").alias("daily_revenue"), F.col("orders").alias("daily_orders"),
        (F.col("revenue") / F.col("orders")).alias("avg_order_value"), *(F.when(F.col(f"{m}_n") > 0, F.col(m) / F.col(f"{m}_n")).alias(m) for m in MEANS),
        (F.col("delivery") / F.col("orders")).alias("pct_delivery"), "is_holiday", "close", "seen")
    features = add_window_features(daily, "daily_revenue", ["city"])
    rows = features.select("city", "date", *DAILY_MEASURES, *(c for c in features.columns if c not in daily.columns), "close", "seen")
    _publish_closed(rows, paths, "daily_features")
    return rows.drop("close", "seen")


# ---------------------------------------------------------------- correction feed


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per order: latest non-null cancellation flag and rating, update count, last update time.

    ``max_by`` over the update time keeps only values that are set, so an
    update that leaves a field unchanged never overrides an older one.
    """
    u = updates.dropDuplicates(["order_id", "updated_at"])
    return u.groupBy("order_id").agg(
        F.max_by("cancellation_flag", F.when(F.col("cancellation_flag").isNotNull(), F.col("updated_at")))
        .alias("_cf"),
        F.max_by("rating", F.when(F.col("rating").isNotNull(), F.col("updated_at"))).alias("_rating"),
        F.count(F.lit(1)).alias("n_updates"),
        F.max("updated_at").alias("last_updated_at"))


def apply_updates(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """Current orders: every order column, with corrected flag and rating and update counters."""
    out = orders.join(merged, "order_id", "left")
    return (out.withColumn("cancellation_flag", F.coalesce("_cf", "cancellation_flag"))
            .withColumn("rating", F.coalesce("_rating", "rating"))
            .withColumn("n_updates", F.coalesce("n_updates", F.lit(0)))
            .drop("_cf", "_rating"))


def upsert_stream(spark: SparkSession, updates_source: str, orders: DataFrame, paths: StreamPaths) -> DataFrame:
    """Merge the correction stream into the current-orders table.

    The stream adds new corrections to a table, each exactly once. A run then
    merges them with ``orders`` in one join, however many micro-batches there
    were, and writes the current orders with all their columns. The merge takes
    the latest values per order, so a replayed feed changes nothing.
    Corrections of unknown orders go to a quarantine table.
    """
    updates = _append(file_stream(spark, updates_source), paths, "order_updates")
    current = save_table(apply_updates(orders, latest_updates(updates)), paths.table("current_orders"))
    write_run(updates.join(current.select("order_id"), "order_id", "left_anti"), paths.table("unknown_updates"))
    return current
