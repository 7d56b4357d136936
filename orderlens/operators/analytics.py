"""Business analyses over de-duplicated orders.

Each function takes an orders DataFrame (one row per order) and returns the
table behind a dashboard view. Order lines are scanned once per view where
possible; table-wide figures (totals, the latest day, overall means) come
from windows or scalar subqueries over the small aggregates (one row per
month, weather, product or day), never from a join of every order line to a
total or from a single-partition window over order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_of, month_start, week_start, weekday0
from orderlens.functions.money import cents, money_sum

# ---------------------------------------------------------------- headline figures


def monthly_kpis(orders: DataFrame) -> DataFrame:
    """Revenue, orders, mean order value and distinct customers per month,
    with percent change from the immediately preceding calendar month.

    The change compares with the previous row only when that row is the
    previous calendar month; the ordered window runs over the monthly
    aggregate, one row per month.
    """
    m = (orders.select(month_start(day_of("datetime")).alias("month"), "total_amount", "customer_id")
         .groupBy("month")
         .agg(F.sum(cents("total_amount")).alias("_cents"),
              F.count(F.lit(1)).alias("orders"),
              F.count_distinct("customer_id").alias("customers")))
    w = Window.orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months("month", -1)
    revenue = F.col("_cents").cast("double") / 100.0

    def change(col):
        prev = F.when(adjacent, F.lag(col).over(w)).cast("double")
        return F.when(prev.isNotNull() & (prev != 0), F.lit(100.0) * (F.col(col).cast("double") - prev) / prev)

    return m.select("month", revenue.alias("revenue"), "orders",
                    (revenue / F.col("orders")).alias("avg_order_value"), "customers",
                    change("_cents").alias("revenue_change_pct"), change("orders").alias("orders_change_pct"))


def weekly_revenue_trend(orders: DataFrame, ma_weeks: int = 4) -> DataFrame:
    """Weekly revenue with a moving average over this and the preceding weeks' rows.

    The window runs on the weekly aggregate (one row per week), so a single
    ordered partition holds only as many rows as there are weeks.
    """
    wk = (orders.select(week_start(day_of("datetime")).alias("week_start"), "total_amount")
          .groupBy("week_start")
          .agg(money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    w = Window.orderBy("week_start").rowsBetween(1 - ma_weeks, 0)
    return wk.withColumn(f"moving_avg_{ma_weeks}", F.avg("revenue").over(w))


def revenue_breakdown(orders: DataFrame, dims: Sequence[str] = ("category", "city")) -> DataFrame:
    """Revenue, orders and share of total revenue per value of each dimension.

    One grouping-sets aggregate computes all dimensions in a single pass.
    """
    dims = list(dims)
    agg = (orders.select(*dims, "total_amount")
           .groupingSets([[d] for d in dims], *dims)
           .agg(F.sum(cents("total_amount")).alias("_cents"), F.count(F.lit(1)).alias("orders"),
                *[F.grouping(d).alias(f"_g_{d}") for d in dims]))
    dimension = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.lit(d)) for d in dims])
    value = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.col(d)) for d in dims])
    total = F.sum("_cents").over(Window.partitionBy("dimension"))
    return (agg.select(dimension.alias("dimension"), value.alias("value"), "_cents", "orders")
            .select("dimension", "value", (F.col("_cents").cast("double") / 100.0).alias("revenue"),
                    "orders", F.try_divide(F.col("_cents").cast("double"), total.cast("double")).alias("share")))


def revenue_drill_down(orders: DataFrame, levels: Sequence[str] = ("city", "restaurant", "product")) -> DataFrame:
    """Rollup subtotals with each node's share of its parent.

    ``level`` is the number of hierarchy columns that are set; a parent's
    revenue is the sum of its children, taken with a window over the
    rolled-up rows (one row per node).
    """
    levels = list(levels)
    r = (orders.select(*levels, "total_amount")
         .rollup(*levels)
         .agg(F.sum(cents("total_amount")).alias("_cents"), F.count(F.lit(1)).alias("orders"),
              F.grouping_id().alias("_gid")))
    depth = len(levels)
    level = F.lit(depth) - sum(F.col(f"_b{i}") for i in range(depth))
    r = r.withColumns({f"_b{i}": F.shiftright("_gid", depth - 1 - i).bitwiseAND(1) for i in range(depth)})
    r = r.withColumn("level", level.cast("int"))
    parent_keys = [F.when(F.col("level") > i + 1, F.col(c)) for i, c in enumerate(levels)]
    r = r.withColumns({f"_p{i}": k for i, k in enumerate(parent_keys)})
    parent_total = F.sum("_cents").over(Window.partitionBy("level", *[f"_p{i}" for i in range(depth)]))
    share = F.when(F.col("level") == 0, F.lit(1.0)).otherwise(
        F.try_divide(F.col("_cents").cast("double"), parent_total.cast("double")))
    return r.select("level", *levels, (F.col("_cents").cast("double") / 100.0).alias("revenue"),
                    "orders", share.alias("share_of_parent"))


def weekday_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Order counts in a weekday (rows, Monday 0) by hour (columns h00…h23) matrix.

    ``pivot`` with the fixed list of hours keeps the aggregation in one pass;
    weekdays without orders are added from a 7-row calendar scaffold.
    """
    spark = orders.sparkSession
    counts = (orders.select(weekday0(day_of("datetime")).alias("weekday"),
                            F.hour("datetime").alias("hour"))
              .groupBy("weekday").pivot("hour", list(range(24))).count())
    counts = counts.select("weekday", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])
    days = spark.range(7).select(F.col("id").cast("int").alias("weekday"))
    out = days.join(counts, "weekday", "left")
    return out.select("weekday", *[F.coalesce(F.col(f"h{h:02d}"), F.lit(0)).cast("long").alias(f"h{h:02d}")
                                   for h in range(24)])


def city_hours(orders: DataFrame) -> DataFrame:
    """One row per city and order hour: order count, amount in cents and the
    hour's weather (most frequent non-null value, ties to the smallest)."""
    return (orders.groupBy("city", "datetime")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(cents("total_amount")).alias("_cents"),
                 F.mode("weather", deterministic=True).alias("weather")))


def weather_impact(orders: DataFrame) -> DataFrame:
    """Orders per city-hour and mean order value under each weather, with lift
    over the mean across all city-hours that have a weather.

    The overall mean comes from the per-weather totals (one row per weather
    value), so the order lines are scanned once.
    """
    h = city_hours(orders).where(F.col("weather").isNotNull())
    per = (h.groupBy("weather")
           .agg(F.count(F.lit(1)).alias("n_hours"), F.sum("orders").alias("_orders"),
                F.sum("_cents").alias("_cents")))
    everything = Window.partitionBy()
    overall = F.sum("_orders").over(everything) / F.sum("n_hours").over(everything)
    oph = F.col("_orders") / F.col("n_hours")
    return per.select("weather", "n_hours", oph.alias("orders_per_hour"),
                      (F.col("_cents").cast("double") / 100.0 / F.col("_orders")).alias("avg_order_value"),
                      (oph / overall - 1).alias("lift"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-purchase month and months since.

    Orders first collapse to one row per customer and month (map-side
    combined, so a customer with a huge share of orders costs one row per
    month); the cohort is the minimum month over those rows.
    """
    cm = (orders.where(F.col("customer_id").isNotNull())
          .select("customer_id", month_start(day_of("datetime")).alias("month"))
          .distinct())
    cm = cm.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cm = cm.withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
    active = cm.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where(F.col("months_since") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .withColumn("retention", F.col("active") / F.col("cohort_size")))


def top_bottom(orders: DataFrame, group: str = "city", item: str = "product", k: int = 3) -> DataFrame:
    """Best and worst ``k`` items by revenue per group; ties by item name."""
    rev = (orders.groupBy(group, item).agg(F.sum(cents("total_amount")).alias("_cents")))
    top = Window.partitionBy(group).orderBy(F.desc("_cents"), F.asc(item))
    bottom = Window.partitionBy(group).orderBy(F.asc("_cents"), F.asc(item))
    ranked = rev.select(group, item, "_cents", F.row_number().over(top).alias("_top"),
                        F.row_number().over(bottom).alias("_bottom"))
    both = ranked.select(group, item, "_cents",
                         F.explode(F.array(F.struct(F.lit("top").alias("kind"), F.col("_top").alias("rank")),
                                           F.struct(F.lit("bottom").alias("kind"), F.col("_bottom").alias("rank")))
                                   ).alias("_r"))
    return (both.where(F.col("_r.rank") <= k)
            .select(group, F.col("_r.kind").alias("kind"), F.col("_r.rank").cast("int").alias("rank"), item,
                    (F.col("_cents").cast("double") / 100.0).alias("revenue")))


def demand_patterns(orders: DataFrame) -> DataFrame:
    """Units per product by weekday and by month relative to the product's own average.

    One aggregation per product sums the units of every weekday and month
    (conditional sums, so missing periods are 0) in a single pass; the
    periods are then unpivoted with ``explode``.
    """
    wd = weekday0(day_of("datetime"))
    mo = F.month("datetime")
    q = F.col("quantity").cast("long")
    sums = ([F.coalesce(F.sum(F.when(wd == d, q)), F.lit(0)).alias(f"w{d}") for d in range(7)]
            + [F.coalesce(F.sum(F.when(mo == m, q)), F.lit(0)).alias(f"m{m}") for m in range(1, 13)])
    per = orders.groupBy("product").agg(F.coalesce(F.sum(q), F.lit(0)).alias("_total"), *sums)

    def periods(kind, prefix, values, n):
        return [F.struct(F.lit(kind).alias("period_kind"), F.lit(v).alias("period"),
                         F.col(f"{prefix}{v}").alias("units"),
                         F.try_divide(F.col(f"{prefix}{v}"), F.col("_total") / F.lit(float(n))).alias("relative_demand"))
                for v in values]

    arr = F.array(*periods("weekday", "w", range(7), 7), *periods("month", "m", range(1, 13), 12))
    return per.select("product", F.explode(arr).alias("_p")).select(
        "product", "_p.period_kind", F.col("_p.period").cast("int").alias("period"), "_p.units",
        "_p.relative_demand")


def product_insights(orders: DataFrame, recent_days: int = 90) -> DataFrame:
    """Revenue share, recent growth and a rule-based label per product.

    growth compares the last ``recent_days`` days (ending on the latest
    order day) with the same span before; share_rank is the percent rank of
    the product's share. Labels: star (top quarter and growing), declining
    (growth below −10%), niche (bottom quarter), else steady.

    Orders are first rolled up per product and day (one scan); the latest
    day, the period sums and the total come from that rollup, which is
    materialised once.
    """
    from orderlens.operators.quantiles import with_percent_rank
    from orderlens.session import cut_lineage
    pd_ = cut_lineage(orders.select("product", day_of("datetime").alias("day"), "total_amount")
                      .groupBy("product", "day").agg(F.sum(cents("total_amount")).alias("_c")), "product_days")
    last_day = pd_.agg(F.max("day")).scalar()
    age = F.datediff(last_day, F.col("day"))
    per = (pd_.groupBy("product")
           .agg(F.sum("_c").alias("_cents"),
                F.sum(F.when(age < recent_days, F.col("_c")).otherwise(0)).alias("_recent"),
                F.sum(F.when((age >= recent_days) & (age < 2 * recent_days), F.col("_c"))
                      .otherwise(0)).alias("_prior")))
    total = pd_.agg(F.sum("_c")).scalar()
    share = F.try_divide(F.col("_cents").cast("double"), total.cast("double"))
    growth = F.when(F.col("_prior") != 0,
                    F.col("_recent").cast("double") / F.col("_prior").cast("double") - 1)
    out = per.select("product", (F.col("_cents").cast("double") / 100.0).alias("revenue"),
                     share.alias("share"), growth.alias("growth"))
    out = with_percent_rank(out, "share", "share_rank")
    label = (F.when((F.col("share_rank") >= 0.75) & (F.col("growth") > 0), "star")
             .when(F.col("growth") < -0.1, "declining")
             .when(F.col("share_rank") < 0.25, "niche")
             .otherwise("steady"))
    return out.withColumn("label", label)


def holiday_lift(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean day revenue on each calendar holiday against ordinary days.

    Day revenue is aggregated first (one row per day); the holiday calendar
    is a small fixed lookup joined on (month, day).
    """
    from orderlens.session import cut_lineage
    days = cut_lineage(orders.select(day_of("datetime").alias("day"), "total_amount")
                       .groupBy("day").agg(F.sum(cents("total_amount")).alias("_cents")), "day_revenue")
    cal = calendar.select("holiday_id", "holiday_name", "multiplier",
                          F.col("month").alias("_m"), F.col("day").alias("_d"))
    keyed = days.select("day", "_cents", F.month("day").alias("_m"), F.dayofmonth("day").alias("_d"))
    ordinary = keyed.join(cal.select("_m", "_d"), ["_m", "_d"], "left_anti")
    baseline = ordinary.agg(F.avg(F.col("_cents").cast("double") / 100.0)).scalar()
    per = (cal.join(keyed, ["_m", "_d"], "left")
           .groupBy("holiday_id", "holiday_name", "multiplier")
           .agg(F.count("day").alias("n_days"),
                F.avg(F.col("_cents").cast("double") / 100.0).alias("mean_revenue")))
    lift = F.when(F.col("mean_revenue").isNotNull() & baseline.isNotNull() & (baseline != 0),
                  F.col("mean_revenue") / baseline - 1)
    return per.select("holiday_id", "holiday_name", "multiplier", "n_days", "mean_revenue",
                      lift.alias("lift"))


def first_order_flags(orders: DataFrame) -> DataFrame:
    """Mark each customer's earliest order (by datetime, ties to the smallest order_id).

    The first order per customer is found with a map-side combined ``min``
    per customer, then matched back on ``order_id``: the join key is unique,
    so a customer with a large share of all orders does not skew it.
    """
    o = orders.where(F.col("customer_id").isNotNull())
    firsts = (o.groupBy("customer_id")
              .agg(F.min(F.struct("datetime", "order_id")).alias("_f"))
              .select(F.col("_f.order_id").alias("order_id"), F.lit(True).alias("is_first")))
    return (o.join(firsts, "order_id", "left")
            .withColumn("is_first", F.coalesce("is_first", F.lit(False))))


def new_customer_flag_check(orders: DataFrame) -> DataFrame:
    return (first_order_flags(orders)
            .groupBy(F.col("is_new_customer").cast("int").alias("is_new_customer"), "is_first")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def name_key(col):
    """Name with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def restaurant_name_variants(orders: DataFrame, column: str = "restaurant") -> DataFrame:
    """Map every spelling of a name to its most used spelling with the same key."""
    per = (orders.where(F.col(column).isNotNull())
           .groupBy(column).agg(F.count(F.lit(1)).alias("n_orders"))
           .withColumn("name_key", name_key(F.col(column))))
    w = Window.partitionBy("name_key").orderBy(F.desc("n_orders"), F.asc(column))
    canonical = F.first(column).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (per.withColumn("canonical", canonical)
            .select(column, "name_key", "canonical", "n_orders",
                    (F.col(column) == F.col("canonical")).alias("is_canonical")))


def canonical_restaurant_revenue(orders: DataFrame, column: str = "restaurant") -> DataFrame:
    """Revenue and orders per city and canonical restaurant name, merging spelling variants.

    The spelling map has one row per distinct stored name; it is broadcast
    after a row-count check, so the order lines are not shuffled by the
    skewed restaurant key before the (map-side combined) aggregation.
    """
    from orderlens.operators.enrich import small_lookup
    names = restaurant_name_variants(orders, column).select(F.col(column).alias("_raw"), "canonical")
    o = orders.where(F.col(column).isNotNull()).join(small_lookup(names, 1_000_000),
                                                     F.col(column) == F.col("_raw"))
    return (o.groupBy("city", F.col("canonical").alias(column))
            .agg(F.sum(cents("total_amount")).alias("_cents"), F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("_raw").alias("n_variants"))
            .select("city", column, (F.col("_cents").cast("double") / 100.0).alias("revenue"), "orders",
                    "n_variants"))


def partner_summary(orders: DataFrame, partner: str = "delivery_partner") -> DataFrame:
    """Per delivery partner value (the text N/A included, nulls left out): orders, exact revenue,
    mean preparation time, mean rating and cancellation rate."""
    return (orders.where(F.col(partner).isNotNull())
            .groupBy(partner)
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue"),
                 F.avg("preparation_time").alias("avg_prep_time"), F.avg("rating").alias("avg_rating"),
                 F.avg(F.col("cancellation_flag").cast("double")).alias("cancel_rate")))


def payment_mix(orders: DataFrame) -> DataFrame:
    """Orders and revenue per month and payment method, with the method's share of the month's revenue.

    The share is a window over the monthly aggregate (methods × months rows).
    """
    m = (orders.select(month_start(day_of("datetime")).alias("month"), "payment_method", "total_amount")
         .groupBy("month", "payment_method")
         .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents("total_amount")).alias("_cents")))
    month_total = F.sum("_cents").over(Window.partitionBy("month"))
    return m.select("month", "payment_method", "orders", (F.col("_cents").cast("double") / 100.0).alias("revenue"),
                    F.when(month_total != 0, F.col("_cents").cast("double") / month_total.cast("double"))
                    .alias("share"))


def restaurant_weekly_trend(orders: DataFrame, column: str = "restaurant", ma_weeks: int = 4) -> DataFrame:
    """Weekly revenue per city and canonical restaurant with a moving average over the series' rows.

    Spelling variants are merged through the broadcast name map first; the
    moving-average window runs on the weekly rollup (series × weeks rows).
    """
    from orderlens.operators.enrich import small_lookup
    names = restaurant_name_variants(orders, column).select(F.col(column).alias("_raw"), "canonical")
    o = orders.where(F.col(column).isNotNull()).join(small_lookup(names, 1_000_000),
                                                     F.col(column) == F.col("_raw"))
    wk = (o.select("city", F.col("canonical").alias(column), week_start(day_of("datetime")).alias("week_start"),
                   "total_amount")
          .groupBy("city", column, "week_start")
          .agg(money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    w = Window.partitionBy("city", column).orderBy("week_start").rowsBetween(1 - ma_weeks, 0)
    return wk.withColumn(f"moving_avg_{ma_weeks}", F.avg("revenue").over(w))


SEGMENT_CUTS = (0.5, 0.8, 0.95)
"""Revenue quantiles separating the low, mid, high and top customer segments."""


def customer_value_segments(orders: DataFrame, lapsed_after_days: int = 90, approx: bool = False) -> DataFrame:
    """Orders, revenue and recency per customer, with a segment from revenue quantiles.

    Customers are rolled up first (map-side combined, so a customer with a
    huge share of orders costs one row). The segment cut points are exact
    quantiles of customer revenue computed from value counts; recency is
    counted from the latest order day of the feed. ``lapsed`` marks
    customers without an order in the last ``lapsed_after_days`` days.

    The exact cut points sort the distinct revenue values in one task; with
    ``approx=True`` they come from mergeable ``percentile_approx`` sketches
    instead, for customer bases too large for that.
    """
    from orderlens.operators.quantiles import approx_quantiles, exact_quantiles
    from orderlens.session import cut_lineage
    per = cut_lineage(
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", day_of("datetime").alias("day"), "total_amount")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents("total_amount")).alias("_cents"),
             F.min("day").alias("first_order_date"), F.max("day").alias("last_order_date")), "customer_rollup")
    quantiles = approx_quantiles if approx else exact_quantiles
    cuts = quantiles(per.select((F.col("_cents").cast("double") / 100.0).alias("revenue")), ["revenue"],
                     list(SEGMENT_CUTS)).first()
    last_day = per.agg(F.max("last_order_date")).scalar()
    revenue = F.col("_cents").cast("double") / 100.0
    q = [F.lit(cuts[f"q_{i}"] if cuts else None).cast("double") for i in range(len(SEGMENT_CUTS))]
    segment = (F.when(revenue >= q[2], "top").when(revenue >= q[1], "high").when(revenue >= q[0], "mid")
               .otherwise("low"))
    recency = F.datediff(last_day, F.col("last_order_date"))
    return per.select("customer_id", "orders", revenue.alias("revenue"), "first_order_date", "last_order_date",
                      recency.alias("recency_days"), segment.alias("segment"),
                      (recency >= lapsed_after_days).alias("lapsed"))
