"""Stored model-comparison reports: parsing, winners and the current choice per series.

A report body is a JSON object from model name to ``{"RMSE", "MAE",
"MAPE"}``. Bodies are parsed with ``from_json`` into an ordered map (the
map keeps the body's own model order); the bare token ``NaN`` parses as a
number and is then treated as missing. Everything runs row by row with
higher-order functions, except the latest-report choice, which is a
map-side combined ``max_by`` per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.publish import write_run

REPORT_SCHEMA = "map<string, struct<RMSE: double, MAE: double, MAPE: double>>"
DEFAULT_MODEL = "lstm"
BARE_NAN = r"(:\s*)NaN(?=\s*[,}])"
"""The one token that reports may hold although JSON has no such number."""


def _clean(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def parsed_results(body: Column) -> Column:
    """Array of ``struct(position, model, rmse, mae, mape)`` in body order;
    null for an unreadable body (not an object of objects)."""
    # As the only element of an array, a body with anything after its object is invalid too.
    alone = F.concat(F.lit("["), body, F.lit("]"))
    valid = F.try_parse_json(F.regexp_replace(alone, BARE_NAN, "$1null")).isNotNull()
    read = F.from_json(alone, f"array<{REPORT_SCHEMA}>")
    m = F.get(read, F.lit(0))
    m = F.when(valid & (F.size(read) == 1) & F.forall(F.map_values(m), lambda v: v.isNotNull()), m)
    entries = F.map_entries(m)
    idx = F.sequence(F.lit(1), F.greatest(F.size(entries), F.lit(1)))
    zipped = F.arrays_zip(idx.alias("position"), entries.alias("e"))
    return F.transform(zipped, lambda z: F.struct(
        z["position"].alias("position"), z["e"]["key"].alias("model"),
        _clean(z["e"]["value"]["RMSE"]).alias("rmse"), _clean(z["e"]["value"]["MAE"]).alias("mae"),
        _clean(z["e"]["value"]["MAPE"]).alias("mape")))


def report_rows(reports: DataFrame) -> DataFrame:
    """One row per report and model of a readable, non-empty body."""
    r = reports.select("run_id", "series_key", "run_at", F.explode(parsed_results(F.col("body"))).alias("_r"))
    return r.where(F.col("_r.model").isNotNull()).select(
        "run_id", "series_key", "run_at", "_r.model", F.col("_r.position").cast("int").alias("position"),
        "_r.rmse", "_r.mae", "_r.mape")


def with_best_model(reports: DataFrame) -> DataFrame:
    """Add ``best_model``, ``best_rmse`` and ``n_models`` to every report row.

    The winner has the lowest RMSE, ties to the model listed first; with no
    usable RMSE the winner is ``lstm`` and ``best_rmse`` is null.
    """
    usable = F.filter(F.coalesce(parsed_results(F.col("body")), F.array()),
                      lambda r: r["rmse"].isNotNull() & r["model"].isNotNull())
    ranked = F.array_sort(F.transform(usable, lambda r: F.struct(r["rmse"].alias("rmse"),
                                                                 r["position"].alias("position"),
                                                                 r["model"].alias("model"))))
    best = F.get(ranked, 0)
    return reports.withColumns({
        "best_model": F.coalesce(best["model"], F.lit(DEFAULT_MODEL)),
        "best_rmse": best["rmse"],
        "n_models": F.size(usable).cast("int"),
    })


def latest_per_series(reports: DataFrame) -> DataFrame:
    """The most recent report per series (greatest run_at, ties to the greatest run_id)."""
    latest = (reports.groupBy("series_key")
              .agg(F.max_by(F.struct("run_id", "run_at", "body"), F.struct("run_at", "run_id")).alias("_r")))
    return latest.select("series_key", "_r.run_id", "_r.run_at", "_r.body")


def write_reports(metrics: DataFrame, keys: Sequence[str], table: str) -> str:
    """Store one report per series as a new run of ``table``: a JSON object from model to its errors, in rank order."""
    errors = F.struct(F.col("rmse").alias("RMSE"), F.col("mae").alias("MAE"), F.col("mape").alias("MAPE"))
    per = metrics.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rank", "model", errors.alias("errors")))).alias("_r"))
    body = F.to_json(F.map_from_arrays(F.transform("_r", lambda r: r["model"]), F.transform("_r", lambda r: r["errors"])))
    reports = per.select(F.concat_ws("/", *keys).alias("series_key"), F.current_timestamp().cast("timestamp_ntz").alias("run_at"),
                         body.alias("body"))
    return write_run(reports.withColumn("run_id", F.xxhash64("series_key", "run_at")), table)
