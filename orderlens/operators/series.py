"""Daily series: roll orders up per series key and day, then derive window features.

A *series* is the set of daily rows sharing the values of ``keys`` (for
example ``["city"]``). Every window here is ``partitionBy(*keys)
.orderBy(date)``; the frames count rows, not calendar days, because days
without orders have no row unless :func:`gap_fill` adds them.

The rollup runs on order lines with partial (map-side) aggregation, so a hot
key is combined inside each input task before the shuffle. Windows run only
on the rolled-up rows, whose number is bounded by series × days, never on
order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of
from orderlens.functions.money import money_sum

DAILY_MEASURES = [
    "daily_revenue", "daily_orders", "avg_order_value", "avg_rating", "avg_temperature",
    "avg_prep_time", "avg_discount", "avg_competitor_idx", "avg_demand_idx", "cancel_rate",
    "pct_delivery", "pct_new_customer", "is_holiday",
]

ROLLUP_INPUTS = [
    "total_amount", "rating", "temperature", "preparation_time", "discount_pct", "competitor_price_index",
    "demand_index", "cancellation_flag", "order_type", "is_new_customer", "is_holiday",
]
"""Order columns read by :func:`daily_rollup`."""

WINDOW_INPUTS = [
    "daily_orders", "avg_order_value", "avg_rating", "avg_temperature", "avg_prep_time",
    "avg_discount", "avg_competitor_idx", "avg_demand_idx", "cancel_rate", "pct_delivery",
    "pct_new_customer", "is_holiday", "daily_revenue",
]
"""Per-row model inputs of a training window, in vector order."""


def series_window(keys: Sequence[str], order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def with_day(df: DataFrame, ts: str = "datetime", day: str = "date") -> DataFrame:
    """Replace ``day`` by the calendar day of ``ts`` (stored day columns can disagree)."""
    return df.withColumn(day, day_of(ts))


def daily_revenue(orders: DataFrame, keys: Sequence[str] = ("city",),
                  amount: str = "total_amount") -> DataFrame:
    """``(*keys, date, daily_revenue, daily_orders)``: exact revenue and order count per day."""
    return (with_day(orders.select(*keys, "datetime", amount))
            .groupBy(*keys, "date")
            .agg(money_sum(amount).alias("daily_revenue"),
                 F.count(F.lit(1)).alias("daily_orders")))


def daily_rollup(orders: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """The thirteen daily measures used for forecasting, one row per series and day.

    Cancelled orders count like any other. Means skip nulls; a day whose
    values are all null gets a null mean. An order type other than exactly
    ``Delivery`` (null included) counts as non-delivery.
    """
    keys = list(keys)
    rev = money_sum("total_amount")
    n = F.count(F.lit(1))
    return (with_day(orders)
            .groupBy(*keys, "date")
            .agg(rev.alias("daily_revenue"),
                 n.alias("daily_orders"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg("temperature").alias("avg_temperature"),
                 F.avg("preparation_time").alias("avg_prep_time"),
                 F.avg("discount_pct").alias("avg_discount"),
                 F.avg("competitor_price_index").alias("avg_competitor_idx"),
                 F.avg("demand_index").alias("avg_demand_idx"),
                 F.avg(F.col("cancellation_flag").cast("double")).alias("cancel_rate"),
                 F.avg(F.when(F.col("order_type") == "Delivery", 1.0).otherwise(0.0))
                 .alias("pct_delivery"),
                 F.avg(F.col("is_new_customer").cast("double")).alias("pct_new_customer"),
                 F.max("is_holiday").cast("int").alias("is_holiday"))
            .withColumn("avg_order_value", F.col("daily_revenue") / F.col("daily_orders"))
            .select(*keys, "date", *DAILY_MEASURES))


def gap_fill(daily: DataFrame, keys: Sequence[str] = ("city",),
             zero_cols: Sequence[str] = ("daily_revenue", "daily_orders")) -> DataFrame:
    """Add a row for every calendar day between a series' first and last day.

    The calendar is generated per series with ``sequence`` + ``explode`` from
    the series' bounds (one small aggregate), then left-joined to the daily
    rows; both sides are keyed by ``(*keys, date)`` so the join shuffles the
    daily rows once. Filled days get 0 in ``zero_cols`` and ``is_filled``.
    """
    keys = list(keys)
    bounds = daily.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    calendar = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    out = calendar.join(daily.withColumn("_has", F.lit(True)), [*keys, "date"], "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(daily.schema[c].dataType)) for c in zero_cols}
    return (out.withColumns(fills)
            .withColumn("is_filled", F.col("_has").isNull())
            .drop("_has"))


# ---------------------------------------------------------------- window features


def lag_columns(target: str, keys: Sequence[str], lags: Sequence[int] = (1, 7, 14, 30)) -> dict[str, Column]:
    w = series_window(keys)
    return {f"{target}_lag_{k}": F.lag(target, k).over(w) for k in lags}


def rolling_mean_columns(target: str, keys: Sequence[str],
                         sizes: Sequence[int] = (7, 14, 30)) -> dict[str, Column]:
    w = series_window(keys)
    return {f"{target}_roll_mean_{n}": F.avg(target).over(w.rowsBetween(1 - n, 0)) for n in sizes}


def rolling_std_columns(target: str, keys: Sequence[str],
                        sizes: Sequence[int] = (7, 14, 30)) -> dict[str, Column]:
    """Sample standard deviation over the last n rows; 0 when the frame holds one value."""
    w = series_window(keys)
    return {f"{target}_roll_std_{n}":
            F.coalesce(F.stddev_samp(target).over(w.rowsBetween(1 - n, 0)), F.lit(0.0))
            for n in sizes}


EMA_BLOCK = 64
"""Rows per block of the exponential-mean scan (bounds r^-k to a safe range)."""


def _block_fold(decay: float, num: str, den: str):
    """Horner step over block-end values: carry = carry · decay + block value."""
    def step(acc, e):
        return F.struct((acc["n"] * decay + e[num]).alias("n"), (acc["d"] * decay + e[den]).alias("d"))
    return step


def add_ema_columns(df: DataFrame, target: str, keys: Sequence[str], spans: Sequence[int] = (7, 14, 30),
                    block: int = EMA_BLOCK) -> DataFrame:
    """Adjusted exponential means ``Σ rⁱ·x[t−i] / Σ rⁱ`` over the whole history, ``r = 1 − 2/(span+1)``.

    Exact blocked scan in linear time: rows are cut into blocks of ``block``
    positions; inside a block a running window sum of ``r^-k·x`` scaled by
    ``r^k`` gives the block-local part, and the carry from all earlier blocks
    is a fold over the block-end values only (one per ``block`` rows). A null
    value adds no weight but still ages the older values.
    """
    keys = list(keys)
    w = series_window(keys)
    t = F.row_number().over(w) - 1
    out = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / block)).withColumn(
        "_k", F.col("_t") - F.col("_b") * block)
    x = F.col(target).cast("double")
    wb = Window.partitionBy(*keys, "_b").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    locs = {}
    for s in spans:
        r = 1.0 - 2.0 / (s + 1.0)
        inv = F.pow(F.lit(1.0 / r), F.col("_k"))
        scale = F.pow(F.lit(r), F.col("_k"))
        locs[f"_n{s}"] = scale * F.sum(inv * F.coalesce(x, F.lit(0.0))).over(wb)
        locs[f"_d{s}"] = scale * F.sum(inv * F.when(x.isNull(), 0.0).otherwise(1.0)).over(wb)
    out = out.withColumns(locs)
    ends = F.collect_list(F.when(F.col("_k") == block - 1, F.struct(*[F.col(c) for c in locs]))).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    carries = {}
    for s in spans:
        step = _block_fold((1.0 - 2.0 / (s + 1.0)) ** block, f"_n{s}", f"_d{s}")
        carries[f"_e{s}"] = F.when(F.col("_k") == block - 1, F.aggregate(
            ends, F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("d")), step))
    out = out.withColumns(carries)
    final = {}
    for s in spans:
        r = 1.0 - 2.0 / (s + 1.0)
        carry = F.last(f"_e{s}", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        decay = F.pow(F.lit(r), F.col("_k") + 1)
        num = F.col(f"_n{s}") + decay * F.coalesce(carry["n"], F.lit(0.0))
        den = F.col(f"_d{s}") + decay * F.coalesce(carry["d"], F.lit(0.0))
        final[f"{target}_ema_{s}"] = F.when(den > 0, num / den)
    helpers = ["_t", "_b", "_k", *locs, *carries]
    return out.withColumns(final).drop(*helpers)


def trend_columns(target: str, keys: Sequence[str]) -> dict[str, Column]:
    """Row-on-row and 7-row differences, percent change and 7/30-row momentum.

    Percent change forward-fills nulls first and maps undefined or infinite
    results to 0; momentum divides by 1 when the 30-row mean is 0 and is 1
    when undefined.
    """
    w = series_window(keys)
    filled = F.last(target, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    short = F.avg(target).over(w.rowsBetween(-6, 0))
    long_ = F.avg(target).over(w.rowsBetween(-29, 0))
    return {
        "trend_diff_1": F.col(target) - F.lag(target, 1).over(w),
        "trend_diff_7": F.col(target) - F.lag(target, 7).over(w),
        "_ffill": filled,
        "_short": short,
        "_long": long_,
    }


def add_trend_features(df: DataFrame, target: str, keys: Sequence[str]) -> DataFrame:
    w = series_window(keys)
    cols = trend_columns(target, keys)
    out = df.withColumns(cols)
    prev = F.lag("_ffill", 7).over(w)
    pct = F.try_divide(F.col("_ffill"), prev) - 1
    mom = F.when(F.col("_long") == 0, F.col("_short")).otherwise(F.col("_short") / F.col("_long"))
    return (out.withColumn("trend_pct_change_7",
                           F.when(pct.isNull() | F.isnan(pct) | (F.abs(pct) == float("inf")), 0.0)
                           .otherwise(pct))
            .withColumn("momentum", F.coalesce(F.when(~F.isnan(mom), mom), F.lit(1.0)))
            .drop("_ffill", "_short", "_long"))


def add_window_features(df: DataFrame, target: str = "daily_revenue",
                        keys: Sequence[str] = ("city",)) -> DataFrame:
    """Lags, rolling means and deviations, EMAs and trend indicators in one projection.

    All windows share one partitioning and ordering, so Spark sorts each
    series once for the whole set.
    """
    keys = list(keys)
    cols = {}
    cols.update(lag_columns(target, keys))
    cols.update(rolling_mean_columns(target, keys))
    cols.update(rolling_std_columns(target, keys))
    return add_trend_features(add_ema_columns(df.withColumns(cols), target, keys), target, keys)


def anomaly_columns(target: str, keys: Sequence[str], lookback: int = 30) -> dict[str, Column]:
    """Z-score of each row against the preceding ``lookback`` rows (current row excluded)."""
    w = series_window(keys).rowsBetween(-lookback, -1)
    n = F.count(target).over(w)
    mean = F.when(n >= 2, F.avg(target).over(w))
    std = F.when(n >= 2, F.stddev_samp(target).over(w))
    return {"mean_30": mean, "std_30": std}


def add_anomaly_flags(df: DataFrame, target: str = "daily_revenue", keys: Sequence[str] = ("city",),
                      lookback: int = 30, threshold: float = 3.0) -> DataFrame:
    out = df.withColumns(anomaly_columns(target, keys, lookback))
    z = F.when((F.col("std_30").isNotNull()) & (F.col("std_30") != 0),
               (F.col(target) - F.col("mean_30")) / F.col("std_30"))
    return (out.withColumn("z_score", z)
            .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False))))


# ---------------------------------------------------------------- splits and windows

TRAIN_RATIO = 0.7
VAL_RATIO = 0.15


def add_split(df: DataFrame, keys: Sequence[str] = ("city",), train_ratio: float = TRAIN_RATIO,
              val_ratio: float = VAL_RATIO) -> DataFrame:
    """Label rows train / validation / test by position in time within each series.

    Cuts are ``int(n·train)`` and ``int(n·(train + val))`` computed in
    binary double arithmetic and truncated, so n = 90 gives 62 / 14 / 14.
    """
    keys = list(keys)
    w = series_window(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys) if keys else Window.partitionBy())
    idx = F.row_number().over(w) - 1
    n_rows = F.col("_n").cast("double")
    return (df.withColumn("row_index", idx.cast("int"))
            .withColumn("_n", n)
            .withColumn("split",
                        F.when(F.col("row_index") < F.floor(n_rows * F.lit(train_ratio)), "train")
                        .when(F.col("row_index") < F.floor(n_rows * F.lit(train_ratio + val_ratio)),
                              "validation")
                        .otherwise("test"))
            .drop("_n"))


def sliding_windows(df: DataFrame, inputs: Sequence[str] = tuple(WINDOW_INPUTS),
                    target: str = "daily_revenue", keys: Sequence[str] = ("city",),
                    seq_len: int = 30, horizon: int = 7) -> DataFrame:
    """One row per window start inside each series and split.

    ``x`` holds the float vectors of ``seq_len`` consecutive rows, ``y`` the
    next ``horizon`` targets; windows never cross a split. ``origin`` is the
    day of the window's last input row.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "split").orderBy("date")
    vec = F.array(*[F.col(c).cast("float") for c in inputs])
    x = F.collect_list(vec).over(w.rowsBetween(0, seq_len - 1))
    y = F.collect_list(F.col(target).cast("float")).over(w.rowsBetween(seq_len, seq_len + horizon - 1))
    origin = F.lead("date", seq_len - 1).over(w)
    return (df.select(*keys, "split", "date", x.alias("x"), y.alias("y"), origin.alias("origin"))
            .where(F.size("y") == horizon)
            .select(*keys, "split", "origin", "x", "y"))
