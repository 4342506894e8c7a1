"""Reports over the published mart: attribution, arrival lag, reconciliation, audits.

Each report takes published tables (DataFrames) and returns a DataFrame; all are
grouped aggregates or joins of aggregates, so they scale with the facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import clean_upper, date_boundaries, ts_literal
from starmart.functions.dates import END_OF_TIME
from starmart.operators.scd import point_in_time_join
from starmart.operators.state import landing_spans, latest_batch
from starmart.plans.staging import line_gross_revenue


def _zero():
    return F.lit(0).cast("decimal(38,2)")


def _m38(c):
    return F.col(c).cast("decimal(38,2)") if isinstance(c, str) else c.cast("decimal(38,2)")


def _per_customer(lines: DataFrame, *by) -> DataFrame:
    """Lines and revenue per current customer key and the given sale-time columns.

    Reports that meet ``dim_customer`` aggregate the lines first: partial
    aggregation combines them map-side, so the join sees about one row per
    customer and attribute instead of every line, and walk-up lines (which all
    share one customer key) cannot pile into one join task.
    """
    return lines.groupBy("customer_key", *by).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_gross_revenue").alias("_rev"))


def _with_current_customer(lines: DataFrame, dim_customer: DataFrame, *cols) -> DataFrame:
    dc = dim_customer.select(F.col("customer_key").alias("_ck"), *cols)
    return lines.join(dc, F.col("customer_key") == F.col("_ck"), "inner").drop("_ck")


def attribution_comparison(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue per city as customers are now and as they were at each sale.

    The lines are summed per (customer key, city at sale) and only that result
    meets the customers; it is then grouped once by (matched today, city today,
    city at sale) and both sides are rolled up from that small result, so the fact
    is read once and never joined row by row.
    """
    dc = dim_customer.select(F.col("customer_key").alias("_ck"), F.col("city").alias("_cur"),
                             F.lit(True).alias("_matched"))
    per = _per_customer(lines, F.col("customer_city_at_order").alias("_pit"))
    g = (per.join(dc, F.col("customer_key") == F.col("_ck"), "left")
         .groupBy(F.coalesce(F.col("_matched"), F.lit(False)).alias("_matched"), "_cur", "_pit")
         .agg(F.sum("_rev").alias("_rev")))
    current = (g.filter("_matched").groupBy(F.col("_cur").alias("_cs_city"))
               .agg(_m38(F.sum("_rev")).alias("revenue_current_state")))
    pit = g.groupBy(F.col("_pit").alias("_pit_city")).agg(
        _m38(F.sum("_rev")).alias("revenue_point_in_time"))
    both = current.join(pit, F.col("_cs_city") == F.col("_pit_city"), "full")
    diff = (F.coalesce(F.col("revenue_point_in_time"), _zero())
            - F.coalesce(F.col("revenue_current_state"), _zero()))
    return both.select(F.coalesce(F.col("_cs_city"), F.col("_pit_city")).alias("city"),
                       "revenue_current_state", "revenue_point_in_time",
                       F.round(diff, 2).cast("decimal(38,2)").alias("difference"))


def city_attribution_matrix(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lines and revenue by city today against city at the sale, flagging disagreement."""
    per = _per_customer(lines, F.col("customer_city_at_order").alias("city_at_time_of_sale"))
    j = _with_current_customer(per, dim_customer, F.col("city").alias("city_today"))
    g = j.groupBy("city_today", "city_at_time_of_sale").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("line_count"), _m38(F.sum("_rev")).alias("revenue"))
    agree = F.coalesce(F.col("city_today") == F.col("city_at_time_of_sale"), F.lit(False))
    return g.select("city_today", "city_at_time_of_sale",
                    F.when(agree, F.lit("")).otherwise(F.lit(" <-- DISAGREES")).alias("flag"),
                    "line_count", "revenue")


def tier_attribution_matrix(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lines and revenue by loyalty tier at the sale against tier today."""
    per = _per_customer(lines, F.col("customer_tier_at_order").alias("tier_at_time_of_sale"))
    j = _with_current_customer(per, dim_customer, F.col("loyalty_tier").alias("tier_today"))
    return j.groupBy("tier_at_time_of_sale", "tier_today").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("line_count"), _m38(F.sum("_rev")).alias("revenue"))


def changed_customer_impact(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lines and revenue sold under a superseded customer version, largest first."""
    per = _per_customer(lines.filter(F.col("customer_has_changed_since")), "customer_id",
                        F.col("customer_city_at_order").alias("city_then"),
                        F.col("customer_tier_at_order").alias("tier_then"))
    j = _with_current_customer(per, dim_customer, "full_name", F.col("city").alias("city_now"),
                               F.col("loyalty_tier").alias("tier_now"))
    g = j.groupBy("customer_id", "full_name", "city_then", "city_now", "tier_then", "tier_now").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("affected_lines"),
        _m38(F.sum("_rev")).alias("affected_revenue"))
    return g.orderBy(F.col("affected_revenue").desc_nulls_last(), "customer_id")


def erased_customer_revenue(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per erased customer and day: orders, lines, revenue and sale-time city."""
    erased = dim_customer.filter(F.col("is_deleted_in_source")).select(
        F.col("customer_id").alias("_cid"))
    j = lines.join(erased, F.col("customer_id") == F.col("_cid"), "left_semi")
    return j.groupBy("customer_id", "order_date").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        _m38(F.sum("line_gross_revenue")).alias("revenue"),
        F.max("customer_city_at_order").alias("city_at_time_of_sale"))


def customer_status_counts(dim_customer: DataFrame) -> DataFrame:
    """All customers ever seen, those still active at the source and those erased."""
    return dim_customer.agg(
        F.count(F.lit(1)).alias("all_customers"),
        F.count_if(~F.col("is_deleted_in_source")).alias("active_customers"),
        F.count_if(F.col("is_deleted_in_source")).alias("erased_customers"))


def ingestion_lag_distribution(orders: DataFrame) -> DataFrame:
    """Orders, revenue and business-date range per days of ingestion lag."""
    return orders.groupBy("ingestion_lag_days").agg(
        F.count(F.lit(1)).alias("order_count"), _m38(F.sum("gross_revenue")).alias("revenue"),
        F.min("order_date").alias("earliest_business_date"),
        F.max("order_date").alias("latest_business_date"))


def late_revenue(orders: DataFrame, threshold_days: int = 1) -> DataFrame:
    """Per business day: totals beside the revenue and orders that arrived late."""
    late = F.coalesce(F.col("ingestion_lag_days") > threshold_days, F.lit(False))
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), _m38(F.sum("gross_revenue")).alias("gross_revenue"),
        _m38(F.coalesce(F.sum(F.when(late, F.col("gross_revenue"))), _zero())).alias("revenue_arriving_late"),
        F.count_if(late).alias("orders_arriving_late"))


def revenue_by_date(orders: DataFrame) -> DataFrame:
    """Per business day: orders, gross and net revenue and the worst ingestion lag."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), _m38(F.sum("gross_revenue")).alias("gross_revenue"),
        _m38(F.sum("net_revenue")).alias("net_revenue"),
        F.max("ingestion_lag_days").alias("max_ingestion_lag_days"))


def load_profile(headers: DataFrame) -> DataFrame:
    """Per business date of current headers: orders, first/last load and load dates."""
    return headers.groupBy(F.to_date("order_ts").alias("business_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
        F.count_distinct(F.to_date("_loaded_at")).alias("load_dates"))


def order_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order with lines: order revenue against summed line revenue, with load times."""
    per_order = lines.groupBy(F.col("order_id").alias("_oid")).agg(
        _m38(F.sum("line_gross_revenue")).alias("sum_of_line_revenue"))
    j = orders.join(per_order, F.col("order_id") == F.col("_oid"), "inner")
    return j.select("order_id", "order_date", F.col("gross_revenue").alias("order_level_revenue"),
                    "sum_of_line_revenue",
                    (F.col("gross_revenue") - F.col("sum_of_line_revenue")).cast("decimal(38,2)")
                    .alias("difference"),
                    "order_loaded_at", "lines_last_loaded_at", "effective_loaded_at")


def restated_lines(lines: DataFrame) -> DataFrame:
    """Sold lines loaded after their header, newest first, with days between."""
    r = lines.filter(F.col("line_loaded_at") > F.col("order_loaded_at"))
    return r.select("order_line_id", "order_id", "order_date", "item_name", "quantity",
                    "line_gross_revenue", "order_loaded_at", "line_loaded_at",
                    date_boundaries("order_loaded_at", "line_loaded_at").cast("int")
                    .alias("days_between_order_and_correction")
                    ).orderBy(F.col("line_loaded_at").desc(), "order_line_id")


def merge_integrity(lines: DataFrame) -> DataFrame:
    """Rows against distinct line ids of a merged line fact, and its total revenue."""
    return lines.agg(F.count(F.lit(1)).alias("total_line_count"),
                     F.count_distinct("order_line_id").alias("distinct_line_ids"),
                     _m38(F.sum("line_gross_revenue")).alias("total_revenue"))


def source_summary(raw_customer: DataFrame, raw_truck: DataFrame, headers: DataFrame,
                   lines: DataFrame, customer_id=None) -> DataFrame:
    """Metric/value text pairs: source sizes and whether a customer is still present.

    ``customer_id`` defaults to the smallest id ever landed.  Every figure is a
    global aggregate; the five one-row results are combined without a shuffle.
    """
    cust = latest_batch(raw_customer, "extract_ts")
    if customer_id is None:
        probe = raw_customer.agg(F.min("customer_id").alias("_probe"))
    else:
        probe = raw_customer.sparkSession.range(1).select(
            F.lit(customer_id).cast("bigint").alias("_probe"))
    present = (cust.join(F.broadcast(probe), F.col("customer_id") == F.col("_probe"), "left_semi")
               .agg(F.count(F.lit(1)).alias("_hits")))
    one = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
    counts = (one(cust, "customers").crossJoin(one(latest_batch(raw_truck, "extract_ts"), "trucks"))
              .crossJoin(one(headers, "orders")).crossJoin(one(lines, "order_lines"))
              .crossJoin(present))
    pairs = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("string").alias("value"))
             for n in ("customers", "trucks", "orders", "order_lines")]
    pairs.append(F.struct(F.lit("customer_present").alias("metric"),
                          F.when(F.col("_hits") > 0, "yes").otherwise("no").alias("value")))
    return counts.select(F.explode(F.array(*pairs)).alias("r")).select("r.metric", "r.value")


def layer_row_counts(raw: dict[str, DataFrame], marts: dict[str, DataFrame]) -> DataFrame:
    """Row counts per layer and table; each count is one global aggregate."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for layer, tables in (("raw", raw), ("mart", marts)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_drift(incremental: DataFrame, full: DataFrame, key: str, measure: str) -> DataFrame:
    """Keys present in only one of two versions of a fact, or differing in any column.

    One full outer join on the key; columns compare null-safely.
    """
    cols = [c for c in incremental.columns if c != key]
    i = incremental.select(F.col(key).alias("_ik"), *[F.col(c).alias(f"_i_{c}") for c in cols])
    f = full.select(F.col(key).alias("_fk"), *[F.col(c).alias(f"_f_{c}") for c in cols])
    j = i.join(f, F.col("_ik") == F.col("_fk"), "full")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"_i_{c}").eqNullSafe(F.col(f"_f_{c}")) for c in cols])
    in_i, in_f = F.col("_ik").isNotNull(), F.col("_fk").isNotNull()
    kind = (F.when(in_i & ~in_f, "only_incremental").when(~in_i & in_f, "only_full")
            .when(~same, "values_differ"))
    return (j.withColumn("drift_type", kind).filter(F.col("drift_type").isNotNull())
            .select(F.coalesce("_ik", "_fk").alias(key), "drift_type",
                    in_i.alias("in_incremental"), in_f.alias("in_full"),
                    F.col(f"_i_{measure}").alias(f"{measure}_incremental"),
                    F.col(f"_f_{measure}").alias(f"{measure}_full")))


def truck_performance_report(agg: DataFrame) -> DataFrame:
    """The daily truck aggregate as a report: one row per day and truck, by date and name."""
    return agg.select(
        "business_date", "truck_name", "truck_status", "primary_location_city", "order_count",
        "line_count", "units_sold", "distinct_customers", "gross_revenue", "total_discount",
        "net_revenue", "cogs", "gross_margin").orderBy(
            F.col("business_date").asc_nulls_last(), F.col("truck_name").asc_nulls_last())


def order_arrival(orders: DataFrame, order_ids=None) -> DataFrame:
    """Business date, arrival date and lag of orders (all, or the given ids)."""
    if order_ids is not None:
        orders = orders.filter(F.col("order_id").isin(*list(order_ids)))
    return orders.select(
        "order_id", F.col("order_date").alias("business_date"),
        F.to_date("order_loaded_at").alias("arrived_in_warehouse"), "ingestion_lag_days",
        "gross_revenue", "truck_id", "customer_id")


def order_line_detail(lines: DataFrame, order_ids=None) -> DataFrame:
    """The sold lines of all or the given orders, in line order, with when each line landed."""
    if order_ids is not None:
        lines = lines.filter(F.col("order_id").isin(*list(order_ids)))
    return lines.orderBy("order_id", "line_number").select(
        "order_line_id", "order_id", "item_name", "quantity", "unit_price_usd", "line_gross_revenue", "line_loaded_at")


def version_history(dim_history: DataFrame, key: str, keys=None) -> DataFrame:
    """Versions of a history dimension (of all keys, or the given ones) in order."""
    if keys is not None:
        dim_history = dim_history.filter(F.col(key).isin(*list(keys)))
    return dim_history.orderBy(key, "version_number")


def closed_day_restatement(header_log: DataFrame, line_log: DataFrame, closing_hour: int = 6) -> DataFrame:
    """Per business day, the revenue reported the next morning and what has changed it since.

    A day is first reported at ``closing_hour`` on the day after it; an order belongs to the
    day of its newest landing.  Revenue first reported plus late orders plus restatements
    less cancellations is today's revenue.
    """
    spans = landing_spans(header_log, "order_id")
    newest = F.max(F.when(F.col("_until").isNull(), F.struct("order_ts"))).over(Window.partitionBy("order_id"))
    report_at = F.to_date("order_ts").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(closing_hour))
    status = clean_upper("order_status")
    kept = status.isNotNull() & (status != "CANCELLED")
    at_close = (F.col("_loaded_at") <= F.col("_close")) & F.coalesce(F.col("_close") < F.col("_until"), F.lit(True))
    orders = (spans.withColumn("_kept", kept).withColumn("order_ts", newest["order_ts"])
              .filter(F.col("order_ts").isNotNull()).withColumn("_close", report_at)
              .groupBy("order_id", F.to_date("order_ts").alias("order_date"), "_close")
              .agg(F.max(at_close & F.col("_kept")).alias("_kept_first"),
                   F.max(F.col("_until").isNull() & F.col("_kept")).alias("_kept_now"),
                   F.max(F.col("_loaded_at") <= F.col("_close")).alias("_landed")))
    revenue = lambda when: F.sum(F.when(when, line_gross_revenue()))
    sold = (landing_spans(line_log, "order_line_id").join(orders.select("order_id", "_close"), "order_id")
            .groupBy("order_id").agg(revenue(at_close).alias("_first"), revenue(F.col("_until").isNull()).alias("_now")))
    zero = F.lit(0).cast("decimal(38,2)")
    amount = lambda kept, value: F.when(F.col(kept), F.coalesce(F.col(value), zero)).otherwise(zero)
    total = lambda c, when=F.lit(True): F.sum(F.when(when, c).otherwise(zero)).cast("decimal(38,2)")
    first, now, on_time = F.col("first"), F.col("now"), F.col("_landed")
    return (orders.join(sold, "order_id", "left")
            .withColumns({"first": amount("_kept_first", "_first"), "now": amount("_kept_now", "_now")})
            .groupBy("order_date").agg(
                total(first).alias("first_reported_revenue"), total(now, ~on_time).alias("late_revenue"),
                total(now - first, on_time & F.col("_kept_now")).alias("restated_revenue"),
                total(first, on_time & ~F.col("_kept_now")).alias("cancelled_revenue"),
                total(now).alias("final_revenue")))


def weekly_sales_review(truck_days: DataFrame, lines: DataFrame) -> DataFrame:
    """Each truck's trading week, its change on the week before and its strongest customer city at the sale.

    Weeks start on Monday.  ``truck_days`` is the daily truck aggregate, ``lines`` the line fact.
    """
    week = lambda day: F.to_date(F.date_trunc("week", day)).alias("week_start")
    weeks = (truck_days.filter(F.col("business_date").isNotNull()).groupBy(week("business_date"), "truck_key").agg(
        F.max("truck_name").alias("truck_name"), F.count("*").alias("trading_days"),
        F.sum("order_count").alias("order_count"),
        *[_m38(F.sum(c)).alias(c) for c in ("gross_revenue", "net_revenue", "gross_margin")]))
    w = Window.partitionBy("truck_key").orderBy("week_start")
    before = F.when(F.date_add(F.lag("week_start").over(w), 7) == F.col("week_start"), F.lag("gross_revenue").over(w))
    # Revenue per city first; the greatest then wins, of equals the first by name.
    cities = (lines.filter(F.col("customer_city_at_order").isNotNull())
              .groupBy(week("order_date"), "truck_key", "customer_city_at_order")
              .agg(_m38(F.sum("line_gross_revenue")).alias("revenue")).filter(F.col("revenue").isNotNull())
              .groupBy("week_start", "truck_key")
              .agg(F.min(F.struct((-F.col("revenue")).alias("rank"), "customer_city_at_order", "revenue")).alias("top")))
    return (weeks.withColumn("previous_week_revenue", before)
            .join(cities, ["week_start", "truck_key"], "left")
            .select("week_start", "truck_key", "truck_name", "trading_days", "order_count", "gross_revenue",
                    "net_revenue", "gross_margin", "previous_week_revenue",
                    _m38(F.col("gross_revenue") - F.col("previous_week_revenue")).alias("revenue_change"),
                    F.col("top.customer_city_at_order").alias("top_customer_city"),
                    F.col("top.revenue").alias("top_city_revenue")))


def scrubbed_customer_history(history: DataFrame) -> DataFrame:
    """Every stored customer version, without the personal attributes of customers erased at the source."""
    erased = ~F.max(F.col("valid_to") == ts_literal(END_OF_TIME)).over(Window.partitionBy("customer_id"))
    personal = ("first_name", "last_name", "email", "phone", "postal_code")
    return (history.withColumn("is_erased", erased)
            .select("customer_id", "valid_from", "valid_to",
                    *[F.when(~F.col("is_erased"), F.col(c)).alias(c) for c in personal],
                    "city", "country", "loyalty_tier", "is_erased"))


def franchisee_monthly_settlement(orders: DataFrame, truck_history: DataFrame) -> DataFrame:
    """Monthly orders and revenue of whoever ran the truck when it sold them."""
    sold = point_in_time_join(orders, truck_history, "truck_id", "order_ts", "valid_from", "valid_to", ["franchisee_name"])
    return sold.groupBy(F.trunc("order_date", "month").alias("month_start"), "franchisee_name").agg(
        F.count_distinct("truck_id").alias("truck_count"), F.count("*").alias("order_count"),
        *[_m38(F.sum(c)).alias(c) for c in ("gross_revenue", "discount_amount", "net_revenue")])


def unattributed_sales_by_reason(lines: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Lines without a customer city at the sale, by the first cause that applies.

    Customer and time belong to the order, so lines are summed per order, which needs no
    shuffle after they met their order, then per customer, and only those sums meet the history.
    """
    known = customer_history.select(F.col("customer_id").alias("_known")).distinct()
    reason = (F.when(F.col("customer_id").isNull(), "walk-up").when(F.col("_known").isNull(), "unknown customer")
              .when(F.col("_no_time"), "no order time")
              .when(F.col("_no_version"), "customer deleted").otherwise("no city"))
    per_order = (lines.filter(F.col("customer_city_at_order").isNull())
                 .groupBy("order_id", "customer_id", "order_ts", F.isnull("customer_history_key").alias("_no_version"))
                 .agg(F.count("*").alias("_lines"), F.sum("line_gross_revenue").alias("_revenue")))
    per_customer = per_order.groupBy("customer_id", F.isnull("order_ts").alias("_no_time"), "_no_version").agg(
        F.sum("_lines").alias("_lines"), F.count("order_id").alias("_orders"), F.sum("_revenue").alias("_revenue"),
        F.min("order_ts").alias("_first"), F.max("order_ts").alias("_last"))
    return (per_customer.join(known, F.col("customer_id") == F.col("_known"), "left")
            .groupBy(reason.alias("reason")).agg(
                F.sum("_lines").alias("line_count"), F.sum("_orders").alias("order_count"),
                F.count_distinct("customer_id").alias("customer_count"),
                _m38(F.coalesce(F.sum("_revenue"), _zero())).alias("revenue"),
                F.to_date(F.min("_first")).alias("first_order_date"), F.to_date(F.max("_last")).alias("last_order_date")))
