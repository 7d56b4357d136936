"""Uploaded files as typed tables, and daily figures from whatever columns a file has.

Each file's layout (names, types and which column holds what) is a few small
rows. They are joined to the records, which are never assembled by file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import text as T
from orderlens.operators import uploads as U
from orderlens.session import cut_lineage, is_small
from orderlens.sources.publish import write_run, write_runs

MISSING_TEXTS = ["", "na", "n/a", "nan", "null", "none"]
"""Trimmed lower-case texts that stand for a missing value."""
MEASURES = ["order_id", "total_amount", "rating", "cancellation_flag"]
MAX_FILES = 100_000
"""Layouts of at most this many files are sent to every task."""


def per_file(rows: DataFrame, layouts: DataFrame, on: list[str]) -> DataFrame:
    """Join small per-file rows to records without moving the records, if the layouts are proven small."""
    return rows.join(F.broadcast(layouts) if is_small(layouts, MAX_FILES) else layouts, on)


def typed_value(value: Column, kind: str) -> Column:
    """``value`` as ``kind``; null where it is missing. Text stays as written, but for the empty text."""
    if kind == "string":
        return F.when(value != "", value)
    trimmed = T.strip_ws(value)
    return F.when(~F.lower(trimmed).isin(MISSING_TEXTS), trimmed).try_cast(kind)


def column_types(csv_lines: DataFrame) -> DataFrame:
    """``(file_id, position, name, column_name, type)``: the narrowest type that fits all values of each header column.

    ``column_name`` is ``name``, with the position added where names collide.
    """
    value = T.strip_ws("value")
    known = ~F.lower(value).isin(MISSING_TEXTS)
    whole = value.rlike("^-?[0-9]+$") & value.try_cast("bigint").isNotNull()
    seen = U.cells(csv_lines).groupBy("file_id", "position").agg(
        F.count_if(known).alias("n"), F.count_if(known & whole).alias("whole"), F.count_if(known & T.is_number(value)).alias("numbers"),
        F.count_if(F.lower(value).isin("true", "false")).alias("flags"))
    n = F.col("n")
    kind = (F.when(F.coalesce(n, F.lit(0)) == 0, "double").when(F.col("whole") == n, "bigint").when(F.col("numbers") == n, "double")
            .when(F.col("flags") == n, "boolean").otherwise("string"))
    headers = U.header_names(csv_lines)
    names = headers.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "name", "collides"))).alias("h")).select(
        "file_id", F.posexplode(U.unique_names(F.col("h"))).alias("position", "column_name"))
    return headers.join(seen, ["file_id", "position"], "left").join(names, ["file_id", "position"]).select(
        "file_id", "position", "name", "column_name", kind.alias("type"))


def typed_cells(csv_lines: DataFrame, types: DataFrame) -> DataFrame:
    """One row per record and header column, with the value in the column of its type."""
    layouts = types.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "name", "type"))).alias("columns"))
    rows = per_file(U.split_records(csv_lines.where("line_no >= 1")), layouts, ["file_id"])
    cells = rows.select("file_id", "line_no", F.explode(F.arrays_zip("columns", "fields")).alias("c")).where("c.columns IS NOT NULL")
    cells = cells.select("file_id", "line_no", "c.columns.*", F.col("c.fields").alias("value"))
    return cells.select("file_id", "line_no", "position", "name", "type", *[
        F.when(F.col("type") == kind, typed_value(F.col("value"), kind)).alias(f"{kind}_value")
        for kind in ("bigint", "double", "boolean", "string")])


def write_typed_tables(csv_lines: DataFrame, types: DataFrame, folder: str) -> None:
    """Write each file as a table ``<folder>/file_id=<id>`` with typed columns, in one job for all files of the same layout.

    Records are first stored by layout, so each job reads only its own.
    """
    columns = F.array_sort(F.collect_list(F.struct("position", "column_name", "type")))
    files = types.groupBy("file_id").agg(columns.alias("columns")).withColumn("layout", F.sha2(F.to_json("columns"), 256))
    records = per_file(csv_lines.where("line_no >= 1"), files.select("file_id", "layout"), ["file_id"])
    records = cut_lineage(records.select("layout", "file_id", "line_no", "line").hint("rebalance", "layout"), "layouts", partition_by=["layout"])
    layouts = files.groupBy("layout").agg(F.first("columns").alias("columns"), F.collect_list("file_id").alias("files"))
    for layout in layouts.toLocalIterator():
        names = table_names([c["column_name"] for c in layout["columns"]])
        key = "_" * (1 + max(map(len, names))) + "file"
        rows = U.split_records(records.where(F.col("layout") == layout["layout"])).select(F.col("file_id").alias(key), *[
            typed_value(F.get("fields", F.lit(c["position"])), c["type"]).alias(name) for name, c in zip(names, layout["columns"])])
        written = write_runs(rows, key, folder, "file_id")
        for file_id in layout["files"]:
            if str(file_id) not in written:
                # A file without records is an empty table.
                write_run(rows.drop(key).limit(0), f"{folder}/file_id={file_id}")


def table_names(headers: Sequence[str]) -> list[str]:
    """Column names of a table: a blank header becomes ``column_<position>``, with more underscores where a header has that name."""
    names = list(headers)
    for position, name in enumerate(names):
        if not name:
            underscores = 1
            while (name := f"column{'_' * underscores}{position}") in names:
                underscores += 1
            names[position] = name
    return names


def json_columns(docs: DataFrame) -> DataFrame:
    """``(file_id, field, position)`` with fields in order of first appearance."""
    # A variant sorts its fields, so their order comes from the text.
    records = docs.select("file_id", F.posexplode(F.from_json("doc", "array<string>")).alias("row", "record"))
    keys = records.unionByName(docs.where(F.col("doc").rlike(r"^\s*\{")).select("file_id", F.lit(0).alias("row"), F.col("doc").alias("record")))
    first = keys.select("file_id", "row", F.posexplode(F.json_object_keys("record")).alias("at", "field")).groupBy("file_id", "field").agg(
        F.min(F.struct("row", "at")).alias("first"))
    ordered = first.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("first", "field"))).alias("fields"))
    return ordered.select("file_id", F.posexplode("fields").alias("position", "f")).select("file_id", "f.field", "position")


def daily_summary(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Orders, revenue, order value, rating and cancellation rate per file and day.

    Rows without a valid date are left out. Measures whose column a file lacks
    are null, but a file without order ids counts all its rows as orders.
    """
    csv = U.column_profiles(csv_lines).select("file_id", "position", "name", "parsed", "n_rows")
    csv_cells = U.cells(csv_lines).select("file_id", F.col("line_no").cast("bigint").alias("row"), "position",
                                          F.col("value").alias("text"), T.parse_double("value").alias("number"))
    docs = U.json_documents(json_lines)
    values = U.json_long(docs).join(json_columns(docs), ["file_id", "field"])
    json_rows = values.groupBy("file_id").agg(F.count_distinct("row_index").alias("n_rows"))
    json = values.groupBy("file_id", "position", T.normalize_name("field").alias("name")).agg(
        F.count_if(T.parses_as_date("value_string")).alias("parsed")).join(json_rows, "file_id")
    json_cells = values.select("file_id", F.col("row_index").alias("row"), "position",
                               F.coalesce("value_string", F.col("value_number").cast("string")).alias("text"),
                               F.coalesce("value_number", T.parse_double("value_string")).alias("number"))

    profiles = csv.unionByName(json.select(csv.columns))
    dates = U.datetime_columns(profiles).where("date_position IS NOT NULL").select(
        "file_id", F.col("date_position").alias("position"), F.lit("day").alias("role"))
    roles = dates.unionByName(profiles.where(F.col("name").isin(MEASURES)).groupBy("file_id", F.col("name").alias("role")).agg(
        F.min("position").alias("position")).select("file_id", "position", "role"))
    present = roles.groupBy("file_id").agg(*[F.bool_or(F.col("role") == m).alias(f"has_{m}") for m in MEASURES])

    def of(role: str, value: Column) -> Column:
        return F.max(F.when(F.col("role") == role, value))

    day = F.when(T.parses_as_date("text"), F.to_date(F.substring(T.strip_ws("text"), 1, 10)))
    rows = per_file(csv_cells.unionByName(json_cells), roles, ["file_id", "position"]).groupBy("file_id", "row").agg(
        of("day", day).alias("date"), of("order_id", F.col("text") != "").alias("order_id"),
        *[of(m, F.col("number")).alias(m) for m in MEASURES[1:]]).where("date IS NOT NULL")
    return per_file(rows, present, ["file_id"]).groupBy("file_id", "date").agg(
        F.count_if(~F.col("has_order_id") | F.col("order_id")).alias("daily_orders"),
        F.when(F.first("has_total_amount"), F.coalesce(F.sum("total_amount"), F.lit(0.0))).alias("daily_revenue"),
        F.avg("total_amount").alias("avg_order_value"), F.avg("rating").alias("avg_rating"),
        F.avg("cancellation_flag").alias("cancel_rate"))
