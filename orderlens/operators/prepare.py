"""Cleaning and encoding of order rows for modelling.

Every step is split into *fit*, which returns a small parameter DataFrame
(medians, modes, fences, dictionaries, min/max), and *apply*, which joins or
inlines those parameters into the rows. Fitted parameters can be written as
Parquet and reused on new rows.

Parameter tables are bounded by groups × columns or by distinct values, and
are joined with a checked broadcast (:func:`join_params`), so applying them
never shuffles the order rows by a possibly skewed business key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import FINE, fine_parts
from orderlens.operators.quantiles import (approx_quantiles, quantiles_from_counts,
                                            value_counts)
from orderlens.session import cut_lineage, is_small

MEDIAN_COLUMNS = ["rating", "temperature", "preparation_time", "competitor_price_index", "discount_pct"]
MODE_COLUMNS = ["weather", "delivery_partner", "inventory_status"]
CAP_COLUMNS = ["total_amount", "quantity", "preparation_time", "unit_price"]
TARGET_ENCODED = ["restaurant", "product", "customer_id"]
LABEL_COLUMNS = ["city", "category", "payment_method", "order_type", "delivery_partner", "weather",
                 "inventory_status"]
SCALED_MEASURES = ["quantity", "unit_price", "discount_pct", "total_amount", "rating", "temperature",
                   "competitor_price_index", "demand_index", "preparation_time", "holiday_multiplier"]

BROADCAST_MAX_ROWS = 500_000
"""Largest parameter table joined by broadcast; larger ones use a shuffle join."""


def small_params(params: DataFrame, key: str) -> dict:
    """A fitted per-column parameter table as ``{key value: {field: value}}``.

    These tables hold one row per fitted column, so like a fitted Spark ML
    model they are brought to the driver once and applied as literals.
    """
    return {r[key]: r.asDict() for r in params.collect()}


def join_params(rows: DataFrame, params: DataFrame, on: Sequence[str], how: str = "left",
                materialize: bool = True) -> DataFrame:
    """Join a fitted parameter table to the rows, broadcasting it only when it
    is proven small (its stored size, else a row count under
    :data:`BROADCAST_MAX_ROWS`).

    The table is first materialised (unless it was read from storage
    already), so checking its size does not recompute the fit.
    """
    if materialize:
        params = cut_lineage(params, "params")
    if is_small(params, BROADCAST_MAX_ROWS):
        params = F.broadcast(params)
    return rows.join(params, list(on), how)


# ---------------------------------------------------------------- group median imputation


def fit_group_medians(df: DataFrame, columns: Sequence[str] = tuple(MEDIAN_COLUMNS),
                      groups: Sequence[str] = ("city", "category"),
                      approx: bool = False, accuracy: int = 10000) -> tuple[DataFrame, DataFrame]:
    """Group medians and the fallback medians taken after the group fill.

    Returns ``(group_medians, fallback)``: ``group_medians`` has one row per
    group and column; ``fallback`` one row per column. Rows with a null group
    key get no group median (a null key never matches), so they use the
    fallback.

    The exact fallback needs the median of the column after the group fill.
    The filled column holds the original values plus, for each group, its
    null count repeated at its median, so the fallback is computed from the
    per-group value counts alone, without a second pass over the rows.
    """
    groups = list(groups)
    if approx:
        med = cut_lineage(approx_quantiles(df, columns, [0.5], groups, accuracy).select(
            *groups, "column_name", F.col("q_0").alias("median"))
            .where(F.col("median").isNotNull()), "group_medians")
        filled = _fill_from_groups(df, columns, groups, med, materialize=False)
        fallback = approx_quantiles(filled, columns, [0.5], (), accuracy).select(
            "column_name", F.col("q_0").alias("median"))
        return med, fallback
    counts = cut_lineage(value_counts(df, columns, groups), "value_counts")
    med = (quantiles_from_counts(counts, [0.5], groups)
           .select(*groups, "column_name", F.col("q_0").alias("median"))
           .where(F.col("median").isNotNull()))
    nulls = counts.where(F.col("value").isNull()).select(*groups, "column_name", F.col("cnt"))
    keyed = [F.col(g).isNotNull() for g in groups]
    has_key = keyed[0]
    for k in keyed[1:]:
        has_key = has_key & k
    added = (nulls.where(has_key).join(med, [*groups, "column_name"])
             .select("column_name", F.col("median").alias("value"), "cnt"))
    originals = counts.where(F.col("value").isNotNull()).select("column_name", "value", "cnt")
    global_counts = originals.unionByName(added).groupBy("column_name", "value").agg(F.sum("cnt").alias("cnt"))
    fallback = quantiles_from_counts(global_counts, [0.5]).select("column_name", F.col("q_0").alias("median"))
    return med, fallback


def _wide_group_params(med: DataFrame, columns: Sequence[str], groups: Sequence[str]) -> DataFrame:
    return (med.groupBy(*groups).pivot("column_name", list(columns)).agg(F.first("median"))
            .select(*groups, *[F.col(c).alias(f"_med_{c}") for c in columns]))


def _fill_from_groups(df: DataFrame, columns, groups, med: DataFrame, materialize: bool = True) -> DataFrame:
    wide = _wide_group_params(med, columns, groups)
    joined = join_params(df, wide, groups, materialize=materialize)
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in columns}).drop(
        *[f"_med_{c}" for c in columns])


def apply_group_medians(df: DataFrame, med: DataFrame, fallback: DataFrame,
                        columns: Sequence[str] = tuple(MEDIAN_COLUMNS),
                        groups: Sequence[str] = ("city", "category"), materialized: bool = False) -> DataFrame:
    """Fill nulls with the group median, then with the fallback median.

    ``materialized=True`` tells that ``med`` was read from storage, so it is
    not written again before its size check.
    """
    filled = _fill_from_groups(df, columns, list(groups), med, materialize=not materialized)
    fb = small_params(fallback, "column_name")
    return filled.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(fb.get(c, {}).get("median")))
                               for c in columns})


# ---------------------------------------------------------------- mode imputation


def fit_modes(df: DataFrame, columns: Sequence[str] = tuple(MODE_COLUMNS)) -> DataFrame:
    """Most frequent non-null value per column, ties to the smallest (code point order)."""
    return (df.select(*columns).unpivot([], list(columns), "column_name", "value")
            .where(F.col("value").isNotNull())
            .groupBy("column_name").agg(F.mode("value", deterministic=True).alias("mode")))


def apply_modes(df: DataFrame, modes: DataFrame, columns: Sequence[str] = tuple(MODE_COLUMNS)) -> DataFrame:
    fill = small_params(modes, "column_name")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fill.get(c, {}).get("mode"))) for c in columns})


# ---------------------------------------------------------------- IQR fences


def fit_fences(df: DataFrame, columns: Sequence[str] = tuple(CAP_COLUMNS), approx: bool = False,
               accuracy: int = 10000, counts: DataFrame | None = None) -> DataFrame:
    """``(column_name, q1, q3, lower, upper, n_values)`` with fences at 1.5 × IQR."""
    if approx:
        q = approx_quantiles(df, columns, [0.25, 0.75], (), accuracy)
    else:
        q = quantiles_from_counts(counts if counts is not None else value_counts(df, columns), [0.25, 0.75])
    iqr = F.col("q_1") - F.col("q_0")
    return q.select("column_name", F.col("q_0").alias("q1"), F.col("q_1").alias("q3"),
                    (F.col("q_0") - 1.5 * iqr).alias("lower"), (F.col("q_1") + 1.5 * iqr).alias("upper"),
                    F.col("n").alias("n_values"))


def apply_fences(df: DataFrame, fences: DataFrame, columns: Sequence[str] = tuple(CAP_COLUMNS)) -> DataFrame:
    """Clip each column to its fences; nulls stay null; results are doubles."""
    out = {}
    params = small_params(fences, "column_name")
    for c in columns:
        f = params.get(c, {})
        lo, hi = F.lit(f.get("lower")).cast("double"), F.lit(f.get("upper")).cast("double")
        x = F.col(c).cast("double")
        out[c] = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return df.withColumns(out)


def outlier_report(df: DataFrame, columns: Sequence[str] = tuple(CAP_COLUMNS)) -> DataFrame:
    """Fences and the number of values strictly below and above them, per column."""
    counts = cut_lineage(value_counts(df, columns), "value_counts")
    fences = fit_fences(df, columns, counts=counts)
    side = (counts.where(F.col("value").isNotNull()).join(fences.select("column_name", "lower", "upper"),
                                                           "column_name")
            .groupBy("column_name")
            .agg(F.sum(F.when(F.col("value") < F.col("lower"), F.col("cnt")).otherwise(0)).alias("n_below"),
                 F.sum(F.when(F.col("value") > F.col("upper"), F.col("cnt")).otherwise(0)).alias("n_above")))
    return fences.join(side, "column_name").select("column_name", "q1", "q3", "lower", "upper", "n_below",
                                                   "n_above", "n_values")


# ---------------------------------------------------------------- encodings


def fit_target_encoding(df: DataFrame, columns: Sequence[str] = tuple(TARGET_ENCODED),
                        target: str = "total_amount", smoothing: float = 10.0) -> DataFrame:
    """``(column_name, value, n, encoded)``: mean target shrunk to the overall mean.

    ``encoded = (n·mean + m·global) / (n + m)`` with n counting rows with a
    non-null target; the row's own target is included. Sums are exact,
    also of capped amounts. The overall mean is one more group of the same aggregation, so
    the rows are scanned once.
    """
    everything = "__all__"
    long = (df.select(target, *[F.col(c).cast("string").alias(c) for c in columns],
                      F.lit("*").alias(everything))
            .unpivot([target], [*columns, everything], "column_name", "value")
            .where(F.col("value").isNotNull()))
    per = cut_lineage(long.groupBy("column_name", "value").agg(
        F.count(target).alias("n"), F.coalesce(F.sum(fine_parts(target)), F.lit(0)).alias("_sum")), "target_sums")
    overall = small_params(per.where(F.col("column_name") == everything), "column_name").get(everything)
    g = F.lit(overall["_sum"] / FINE / overall["n"] if overall and overall["n"] else None).cast("double")
    enc = (F.col("_sum").cast("double") / FINE + F.lit(smoothing) * g) / (F.col("n") + F.lit(smoothing))
    return per.where(F.col("column_name") != everything).select("column_name", "value", "n", enc.alias("encoded"))


def fit_overall_mean(df: DataFrame, target: str = "total_amount") -> DataFrame:
    """``(column_name, mean)`` of the target over all rows: the encoding of values unknown when it was fitted."""
    return df.agg((F.sum(fine_parts(target)).cast("double") / FINE / F.count(target)).alias("mean")).select(
        F.lit(target).alias("column_name"), "mean")


def fit_label_codes(df: DataFrame, columns: Sequence[str] = tuple(LABEL_COLUMNS)) -> DataFrame:
    """``(column_name, value, code)``: 0-based rank in code point order; null is the text ``nan``."""
    vals = (df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias(c) for c in columns])
            .unpivot([], list(columns), "column_name", "value")
            .distinct())
    w = Window.partitionBy("column_name").orderBy("value")
    return vals.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_dictionary(df: DataFrame, table: DataFrame, columns: Sequence[str], value_col: str,
                     suffix: str, null_key: str | None = None, materialized: bool = False) -> DataFrame:
    """Add ``{column}{suffix}`` by looking each value up in a fitted dictionary."""
    for c in columns:
        d = table.where(F.col("column_name") == c).select(F.col("value").alias(f"_k_{c}"),
                                                         F.col(value_col).alias(f"{c}{suffix}"))
        key = F.coalesce(F.col(c).cast("string"), F.lit(null_key)) if null_key else F.col(c).cast("string")
        df = join_params(df.withColumn(f"_k_{c}", key), d, [f"_k_{c}"], materialize=not materialized).drop(
            f"_k_{c}")
    return df


FREQUENT_VALUES = 10_000
"""Values held by more than one in so many rows are at most so many, so they are sent to every task."""
ROWS_PER_TASK = 250_000


def distinct_encoded(rows: DataFrame, table: DataFrame, column: str, id_col: str) -> DataFrame:
    """Distinct ``rows`` with ``{column}_encoded``, looked up in a ``(value, n, encoded)`` table of any size.

    Both take one shuffle of the rows: copies of a row have the same value, so they meet
    where the value meets its code. Rows with a frequent value or none are
    spread by ``id_col`` instead. The number of tasks grows with the rows,
    so what a task holds doesn't.
    """
    n = rows.count()
    often = F.col("n") > n // FREQUENT_VALUES
    frequent = table.where(often).select(F.col("value").alias("_value"), F.col("encoded").alias("_frequent"))
    rare = table.where(~often).select(F.col("value").alias("_key"), F.col("encoded").alias("_rare"))
    value = F.col(column).cast("string")
    spread = rows.join(F.broadcast(frequent), value == F.col("_value"), "left").withColumn(
        "_key", F.when(value.isNull() | F.col("_value").isNotNull(), F.col(id_col).cast("string")).otherwise(value)).drop("_value")
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // ROWS_PER_TASK + 1)
    once = spread.repartition(tasks, "_key").distinct()
    # An id may read like a value.
    encoded = F.coalesce("_frequent", F.when(value == F.col("_key"), F.col("_rare")))
    return once.join(rare.hint("shuffle_hash"), "_key", "left").select(*rows.columns, encoded.alias(f"{column}_encoded"))


# ---------------------------------------------------------------- min-max scaling


def fit_minmax(df: DataFrame, columns: Sequence[str] = tuple(SCALED_MEASURES)) -> DataFrame:
    """``(column_name, min, max)`` over the non-null values of each column (one pass)."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in columns])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min"),
                             F.col(f"max_{c}").alias("max")) for c in columns])
    return row.select(F.explode(arr).alias("_p")).select("_p.*")


def dictionary_minmax(table: DataFrame, value_col: str, suffix: str) -> DataFrame:
    """What :func:`fit_minmax` finds in the columns that a dictionary adds to the rows it was fitted on: each of its values is in some row."""
    return table.groupBy(F.concat("column_name", F.lit(suffix)).alias("column_name")).agg(
        F.min(F.col(value_col).cast("double")).alias("min"), F.max(F.col(value_col).cast("double")).alias("max"))


def apply_minmax(df: DataFrame, params: DataFrame, columns: Sequence[str] = tuple(SCALED_MEASURES),
                 inverse: bool = False) -> DataFrame:
    """Scale to [0, 1] with ``(x − min) / (max − min)``, 0 for a constant column;
    ``inverse=True`` maps scaled values back."""
    out = {}
    fitted = small_params(params, "column_name")
    for c in columns:
        f = fitted.get(c, {})
        lo, hi = F.lit(f.get("min")).cast("double"), F.lit(f.get("max")).cast("double")
        x = F.col(c).cast("double")
        if inverse:
            out[c] = lo + x * (hi - lo)
        else:
            out[c] = F.when(x.isNull(), None).when(hi == lo, 0.0).otherwise((x - lo) / (hi - lo))
    return df.withColumns(out)


# ---------------------------------------------------------------- stored parameters

ENCODED = [*[f"{c}_encoded" for c in TARGET_ENCODED], *[f"{c}_le" for c in LABEL_COLUMNS]]


def apply_stored(rows: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Clean, encode and scale new rows by parameter tables that were fitted and stored before.

    Nothing is fitted here, so a row's result doesn't depend on other rows.
    Values unknown to the target encoding get the overall mean, those unknown
    to the label codes null.
    """
    rows = apply_group_medians(rows, stored["medians"], stored["fallback"], materialized=True)
    rows = apply_fences(apply_modes(rows, stored["modes"]), stored["fences"])
    rows = apply_dictionary(rows, stored["target_encoding"], TARGET_ENCODED, "encoded", "_encoded", materialized=True)
    mean = F.lit(small_params(stored["overall_mean"], "column_name")["total_amount"]["mean"])
    rows = rows.withColumns({f"{c}_encoded": F.coalesce(f"{c}_encoded", F.when(F.col(c).isNotNull(), mean)) for c in TARGET_ENCODED})
    rows = apply_dictionary(rows, stored["label_codes"], LABEL_COLUMNS, "code", "_le", null_key="nan", materialized=True)
    return apply_minmax(rows, stored["minmax"], [*SCALED_MEASURES, *ENCODED])


# ---------------------------------------------------------------- null report


FLAGS_PER_NUMBER = 63
"""Null flags that are held in one long."""


def null_report(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Missing cells per column (floating-point NaN counts as missing).

    With ``id_col`` the rows are repeated deliveries of records keyed by it:
    each record is counted once by de-duplicating ``(id, null flags)``, so
    the shuffle carries one bit per column instead of every value.
    """
    from pyspark.sql.types import DoubleType, FloatType

    def missing(field):
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    fields = df.schema.fields
    bits = [F.shiftleft(missing(f).cast("long"), i % FLAGS_PER_NUMBER) for i, f in enumerate(fields)]
    flags = df.select(*([F.col(id_col).alias("_id")] if id_col else []), *[
        reduce(Column.bitwiseOR, bits[at:at + FLAGS_PER_NUMBER]).alias(f"_flags{at // FLAGS_PER_NUMBER}")
        for at in range(0, len(bits), FLAGS_PER_NUMBER)])
    if id_col:
        flags = flags.distinct()
    row = flags.agg(F.count(F.lit(1)).alias("_n"), *[
        F.count_if(F.getbit(f"_flags{i // FLAGS_PER_NUMBER}", F.lit(i % FLAGS_PER_NUMBER)) == 1).alias(f"_m{i}") for i in range(len(fields))])
    arr = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_null"))
                    for i, f in enumerate(fields)])
    return row.select(F.explode(arr).alias("_r"), "_n").select(
        "_r.column_name", "_r.n_null", F.col("_n").alias("n_orders"))
