"""Cleaning and encoding jobs over the order feed.

Each job fits its parameters on the orders (each order once) and applies
them. Fitted parameter tables are written as Parquet under the output root
so that new rows can be transformed with the same values.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import prepare as P
from orderlens.plans.upload_jobs import sales_export_ingest
from orderlens.session import cut_lineage, output_path
from orderlens.sources.publish import is_reusable, latest_run, save_table
from orderlens.sources.tables import distinct_orders, order_lines, orders

O = "WITH o AS (SELECT DISTINCT * FROM order_lines)"


def _save(df: DataFrame, *parts: str) -> DataFrame:
    """Write a new run of a fitted parameter table and continue from the stored copy."""
    return save_table(df, output_path(df.sparkSession, "params", *parts))


def impute_group_median(spark: SparkSession, base_dir: str, approx: bool = False) -> DataFrame:
    """Fill five measures with their city-and-category median, else the overall median."""
    o = orders(spark, base_dir, ["city", "category", *P.MEDIAN_COLUMNS])
    med, fallback = P.fit_group_medians(o, approx=approx)
    name = "group_medians_approx" if approx else "group_medians"
    med, fallback = _save(med, name, "groups"), _save(fallback, name, "fallback")
    return P.apply_group_medians(o, med, fallback, materialized=True).select("order_id", *P.MEDIAN_COLUMNS)


def impute_group_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute_group_median(spark, base_dir, approx=True)


IMPUTE_GROUP_MEDIAN_SQL = O + """,
g AS (SELECT city, category, MEDIAN(rating) AS m_rating, MEDIAN(temperature) AS m_temperature,
        MEDIAN(preparation_time) AS m_prep, MEDIAN(competitor_price_index) AS m_cpi, MEDIAN(discount_pct) AS m_disc
      FROM o GROUP BY 1, 2),
f AS (SELECT o.order_id, COALESCE(o.rating, g.m_rating) AS rating, COALESCE(o.temperature, g.m_temperature) AS temperature,
        COALESCE(o.preparation_time, g.m_prep) AS preparation_time,
        COALESCE(o.competitor_price_index, g.m_cpi) AS competitor_price_index,
        COALESCE(o.discount_pct, g.m_disc) AS discount_pct
      FROM o LEFT JOIN g ON g.city = o.city AND g.category = o.category),
fb AS (SELECT MEDIAN(rating) AS rating, MEDIAN(temperature) AS temperature, MEDIAN(preparation_time) AS preparation_time,
        MEDIAN(competitor_price_index) AS competitor_price_index, MEDIAN(discount_pct) AS discount_pct FROM f)
SELECT f.order_id, COALESCE(f.rating, fb.rating) AS rating, COALESCE(f.temperature, fb.temperature) AS temperature,
  COALESCE(f.preparation_time, fb.preparation_time) AS preparation_time,
  COALESCE(f.competitor_price_index, fb.competitor_price_index) AS competitor_price_index,
  COALESCE(f.discount_pct, fb.discount_pct) AS discount_pct
FROM f, fb
"""


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill weather, delivery partner and inventory status with each column's mode."""
    o = orders(spark, base_dir, P.MODE_COLUMNS)
    modes = _save(P.fit_modes(o), "modes")
    return P.apply_modes(o, modes)


IMPUTE_MODE_SQL = O + """,
m AS (SELECT c, v FROM (
        SELECT c, v, ROW_NUMBER() OVER (PARTITION BY c ORDER BY n DESC, v) AS r FROM (
          SELECT 'weather' AS c, weather AS v, COUNT(*) AS n FROM o WHERE weather IS NOT NULL GROUP BY 2
          UNION ALL SELECT 'delivery_partner', delivery_partner, COUNT(*) FROM o WHERE delivery_partner IS NOT NULL GROUP BY 2
          UNION ALL SELECT 'inventory_status', inventory_status, COUNT(*) FROM o WHERE inventory_status IS NOT NULL GROUP BY 2))
      WHERE r = 1)
SELECT order_id, COALESCE(weather, (SELECT v FROM m WHERE c = 'weather')) AS weather,
  COALESCE(delivery_partner, (SELECT v FROM m WHERE c = 'delivery_partner')) AS delivery_partner,
  COALESCE(inventory_status, (SELECT v FROM m WHERE c = 'inventory_status')) AS inventory_status
FROM o
"""


def cap_outliers(spark: SparkSession, base_dir: str, approx: bool = False) -> DataFrame:
    """Clip four columns to their interquartile fences over all orders."""
    o = orders(spark, base_dir, P.CAP_COLUMNS)
    fences = _save(P.fit_fences(o, approx=approx), "fences_approx" if approx else "fences")
    return P.apply_fences(o, fences).select("order_id", *P.CAP_COLUMNS)


def cap_outliers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return cap_outliers(spark, base_dir, approx=True)


def _fence_cte() -> str:
    parts = []
    for c in P.CAP_COLUMNS:
        parts.append(f"""SELECT '{c}' AS column_name, QUANTILE_CONT({c}, 0.25) AS q1, QUANTILE_CONT({c}, 0.75) AS q3,
          COUNT({c}) AS n_values FROM o""")
    return "q AS (" + " UNION ALL ".join(parts) + """),
fe AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, n_values FROM q)"""


def _clip(c: str) -> str:
    return (f"CASE WHEN {c} < (SELECT lower FROM fe WHERE column_name = '{c}') THEN (SELECT lower FROM fe WHERE column_name = '{c}') "
            f"WHEN {c} > (SELECT upper FROM fe WHERE column_name = '{c}') THEN (SELECT upper FROM fe WHERE column_name = '{c}') "
            f"ELSE CAST({c} AS DOUBLE) END AS {c}")


CAP_OUTLIERS_SQL = O + ",\n" + _fence_cte() + "\nSELECT order_id, " + ", ".join(
    _clip(c) for c in P.CAP_COLUMNS) + " FROM o"

OUTLIER_REPORT_SQL = O + ",\n" + _fence_cte() + "\nSELECT fe.column_name, q1, q3, lower, upper, " + """
  (CASE fe.column_name """ + " ".join(
    f"WHEN '{c}' THEN (SELECT COUNT(*) FROM o WHERE {c} < fe.lower)" for c in P.CAP_COLUMNS) + """ END) AS n_below,
  (CASE fe.column_name """ + " ".join(
    f"WHEN '{c}' THEN (SELECT COUNT(*) FROM o WHERE {c} > fe.upper)" for c in P.CAP_COLUMNS) + """ END) AS n_above,
  n_values FROM fe
"""


def outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.outlier_report(orders(spark, base_dir, P.CAP_COLUMNS).select(*P.CAP_COLUMNS))


def target_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed mean order amount per restaurant, product and customer."""
    o = orders(spark, base_dir, ["total_amount", *P.TARGET_ENCODED]).select("total_amount", *P.TARGET_ENCODED)
    return _save(P.fit_target_encoding(o), "target_encoding")


TARGET_ENCODE_SQL = O + """,
g AS (SELECT CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(total_amount) AS g FROM o),
l AS (SELECT 'restaurant' AS column_name, restaurant AS value, total_amount FROM o
      UNION ALL SELECT 'product', product, total_amount FROM o
      UNION ALL SELECT 'customer_id', customer_id, total_amount FROM o)
SELECT column_name, value, COUNT(total_amount) AS n,
  (COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), 0) + 10 * g) / (COUNT(total_amount) + 10) AS encoded
FROM l, g WHERE value IS NOT NULL GROUP BY column_name, value, g
"""


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary codes of seven low-cardinality columns (null coded as the text nan)."""
    return _save(P.fit_label_codes(order_lines(spark, base_dir)), "label_codes")


LABEL_ENCODE_SQL = """
WITH v AS (SELECT DISTINCT column_name, value FROM (UNPIVOT (
    SELECT COALESCE(city, 'nan') AS city, COALESCE(category, 'nan') AS category,
      COALESCE(payment_method, 'nan') AS payment_method, COALESCE(order_type, 'nan') AS order_type,
      COALESCE(delivery_partner, 'nan') AS delivery_partner, COALESCE(weather, 'nan') AS weather,
      COALESCE(inventory_status, 'nan') AS inventory_status FROM order_lines)
  ON city, category, payment_method, order_type, delivery_partner, weather, inventory_status
  INTO NAME column_name VALUE value))
SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code FROM v
"""


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale ten measures to [0, 1]; the fitted min and max are stored for reuse."""
    o = orders(spark, base_dir, P.SCALED_MEASURES)
    params = _save(P.fit_minmax(o), "minmax")
    return P.apply_minmax(o, params).select("order_id", *P.SCALED_MEASURES)


MINMAX_SCALE_SQL = O + ",\nmm AS (SELECT " + ", ".join(
    f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in P.SCALED_MEASURES) + " FROM o)\nSELECT order_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
    for c in P.SCALED_MEASURES) + " FROM o, mm"


def null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.null_report(order_lines(spark, base_dir), id_col="order_id")


def preprocess_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impute, cap, encode and scale the orders for modelling.

    Steps in order: group-median imputation of five measures, mode
    imputation of three dimensions, IQR capping of four measures, target
    encoding (``*_encoded``) of restaurant, product and customer, label
    encoding (``*_le``) of seven dimensions, then min-max scaling of the ten
    measures and the ten encoded columns.
    """
    return fit_preprocessing(spark, base_dir)[0]


PARAMETERS = ["medians", "fallback", "modes", "fences", "overall_mean", "target_encoding", "label_codes", "minmax"]
"""Tables that the preprocessing stores, in the order of fitting."""


def _parameter_table(spark: SparkSession, base_dir: str, name: str) -> str:
    feed = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, "params", f"preprocess-{feed}", name)


def stored_preprocessing(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The parameter tables of the last fit, or of a new one if the order feed has changed since."""
    runs = {name: latest_run(spark, _parameter_table(spark, base_dir, name)) for name in PARAMETERS}
    if all(is_reusable(spark, run, [f"{base_dir.rstrip('/')}/order_lines.parquet"]) for run in runs.values()):
        return {name: spark.read.parquet(run) for name, run in runs.items()}
    return fit_preprocessing(spark, base_dir)[1]


def fit_preprocessing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The preprocessed orders, and the stored parameter tables by name, each fitted on the result of the steps before it."""
    stored: dict[str, DataFrame] = {}

    def save(name: str, params: DataFrame) -> DataFrame:
        stored[name] = save_table(params, _parameter_table(spark, base_dir, name))
        return stored[name]

    # Customers grow with the orders. Their encoding depends on the amounts alone, so it is there when whole orders are shuffled, once.
    lines = order_lines(spark, base_dir)
    amounts = cut_lineage(distinct_orders(lines, ["customer_id", "total_amount"]), "order_amounts")
    capped = P.apply_fences(amounts, P.fit_fences(amounts, ["total_amount"]), ["total_amount"])
    customers = cut_lineage(P.fit_target_encoding(capped, ["customer_id"]), "customer_encoding")
    o = cut_lineage(P.distinct_encoded(lines, customers, "customer_id", "order_id"), "orders")
    med, fallback = P.fit_group_medians(o)
    o = P.apply_group_medians(o, save("medians", med), save("fallback", fallback), materialized=True)
    o = P.apply_modes(o, save("modes", P.fit_modes(o)))
    o = P.apply_fences(o, save("fences", P.fit_fences(o)))
    save("overall_mean", P.fit_overall_mean(o))
    others = [c for c in P.TARGET_ENCODED if c != "customer_id"]
    targets = save("target_encoding", P.fit_target_encoding(o, others).unionByName(customers))
    labels = save("label_codes", P.fit_label_codes(o))
    save("minmax", P.fit_minmax(o).unionByName(P.dictionary_minmax(targets, "encoded", "_encoded")).unionByName(
        P.dictionary_minmax(labels, "code", "_le")))
    columns = [c for c in o.columns if c not in P.ENCODED]
    o = P.apply_dictionary(o, targets, others, "encoded", "_encoded", materialized=True)
    o = P.apply_dictionary(o, labels, P.LABEL_COLUMNS, "code", "_le", null_key="nan", materialized=True)
    return P.apply_minmax(o.select(*columns, *P.ENCODED), stored["minmax"], [*P.SCALED_MEASURES, *P.ENCODED]), stored


def preprocess_uploaded_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded sales exports, cleaned, encoded and scaled by the parameters fitted on the order feed."""
    return P.apply_stored(sales_export_ingest(spark, base_dir), stored_preprocessing(spark, base_dir)).select(
        "file_id", "line_no", "order_id", *P.SCALED_MEASURES, *P.ENCODED)
