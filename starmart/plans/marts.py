"""Dimensions, facts and the daily truck aggregate of the sales mart.

Facts carry hashed current-state keys (customer, truck, location, item, date), so
they never look a dimension up to find a key.  Small lookups (tiers, countries,
channels: validated, fixed-size tables) are broadcast; the menu is broadcast only
behind a row-count check, because one item sells on a tenth of all lines and a
shuffled join would send that tenth to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (clean, clean_lower, clean_upper, date_boundaries,
                                date_key, full_name, hash_key, ts_literal)
from starmart.operators.joins import broadcast_if_small
from starmart.operators.scd import point_in_time_join, scd_versions
from starmart.plans.staging import current_locations, current_menu

DEFAULT_AS_OF = dt.datetime(2026, 8, 1, 0, 0, 0)


def _zero_money():
    return F.lit(0).cast("decimal(38,2)")


def _as_ts(value):
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


# ---------------------------------------------------------------- customers

def customer_versions(history: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every stored customer version with version flags, cleaned text and tier rank."""
    v = scd_versions(history, "customer_id")
    tier = F.broadcast(tiers.select(F.col("loyalty_tier").alias("_tier"), "tier_rank",
                                    "discount_pct"))
    return (v.withColumn("_clean_tier", clean_upper("loyalty_tier"))
            .join(tier, F.col("_clean_tier") == F.col("_tier"), "left"))


def dim_customer_history(history: DataFrame, tiers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every customer version; version 1 is published as valid from 1900-01-01."""
    v = customer_versions(history, tiers)
    return v.select(
        hash_key("customer_id", "valid_from").alias("customer_history_key"),
        hash_key("customer_id").alias("customer_key"), "customer_id",
        full_name("first_name", "last_name").alias("full_name"),
        clean_lower("email").alias("email"), clean("city").alias("city"), "postal_code",
        clean_upper("country").alias("country"), F.col("_clean_tier").alias("loyalty_tier"),
        F.col("tier_rank").alias("loyalty_tier_rank"), "marketing_opt_in",
        "version_number", F.col("effective_valid_from").alias("valid_from"), "valid_to",
        "is_current", "is_latest_version", "is_deleted_in_source",
        date_boundaries(F.col("effective_valid_from"),
                        F.least(F.col("valid_to"), ts_literal(_as_ts(as_of))))
        .cast("int").alias("version_duration_days"))


def dim_customer(history: DataFrame, tiers: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per customer ever seen, from its latest version (erased ones included)."""
    v = customer_versions(history, tiers).filter("is_latest_version")
    region = F.broadcast(countries.select(F.col("country").alias("_country"), "region"))
    return (v.withColumn("_clean_country", clean_upper("country"))
            .join(region, F.col("_clean_country") == F.col("_country"), "left")
            .select(hash_key("customer_id").alias("customer_key"), "customer_id",
                    "first_name", "last_name", full_name("first_name", "last_name").alias("full_name"),
                    clean_lower("email").alias("email"), "phone", clean("city").alias("city"),
                    "postal_code", F.col("_clean_country").alias("country"), "region",
                    "sign_up_date", "marketing_opt_in", F.col("_clean_tier").alias("loyalty_tier"),
                    F.col("tier_rank").alias("loyalty_tier_rank"),
                    F.col("discount_pct").alias("loyalty_discount_pct"),
                    F.col("version_number").alias("current_version_number"),
                    F.col("valid_from").alias("current_version_from"), "is_deleted_in_source"))


# ---------------------------------------------------------------- trucks and places

def dim_location(raw_location: DataFrame, countries: DataFrame) -> DataFrame:
    """Current trading locations with reporting region and currency."""
    loc = current_locations(raw_location).withColumn("_clean_country", clean_upper("country"))
    cr = F.broadcast(countries.select(F.col("country").alias("_country"),
                                      F.col("region").alias("reporting_region"),
                                      F.col("currency_code").alias("reporting_currency")))
    return (loc.join(cr, F.col("_clean_country") == F.col("_country"), "left")
            .select(hash_key("location_id").alias("location_key"), "location_id",
                    clean("location_name").alias("location_name"), clean("street").alias("street"),
                    clean("city").alias("city"), clean("region").alias("region"),
                    F.col("_clean_country").alias("country"), "reporting_region",
                    "reporting_currency", "latitude", "longitude"))


def _truck_versions_with_location(history: DataFrame, raw_location: DataFrame) -> DataFrame:
    v = scd_versions(history, "truck_id")
    loc = current_locations(raw_location).select(
        F.col("location_id").alias("_loc_id"),
        clean("location_name").alias("primary_location_name"),
        clean("city").alias("primary_location_city"),
        clean("region").alias("primary_location_region"))
    return v.join(loc, F.col("primary_location_id") == F.col("_loc_id"), "left")


def dim_truck(history: DataFrame, raw_location: DataFrame) -> DataFrame:
    """The open version of every truck with its home location."""
    v = _truck_versions_with_location(history, raw_location).filter("is_current")
    status = clean_upper("truck_status")
    return v.select(
        hash_key("truck_id").alias("truck_key"), "truck_id", clean("truck_name").alias("truck_name"),
        clean("make").alias("make"), clean("model").alias("model"), F.col("year").alias("model_year"),
        clean("franchisee_name").alias("franchisee_name"), "menu_type_id",
        status.alias("truck_status"), (status == "ACTIVE").alias("is_active"),
        "primary_location_id", "primary_location_name", "primary_location_city",
        "primary_location_region", F.col("version_number").alias("current_version_number"),
        F.col("valid_from").alias("current_version_from"),
        F.col("updated_at").alias("source_updated_at"))


def dim_truck_history(history: DataFrame, raw_location: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every truck version, with today's location names."""
    v = _truck_versions_with_location(history, raw_location)
    return v.select(
        hash_key("truck_id", "valid_from").alias("truck_history_key"),
        hash_key("truck_id").alias("truck_key"), "truck_id", clean("truck_name").alias("truck_name"),
        clean("franchisee_name").alias("franchisee_name"), "menu_type_id",
        clean_upper("truck_status").alias("truck_status"), "primary_location_id",
        "primary_location_name", "primary_location_city", "version_number",
        F.col("effective_valid_from").alias("valid_from"), "valid_to", "is_current",
        F.col("updated_at").alias("source_updated_at"),
        date_boundaries(F.col("effective_valid_from"),
                        F.least(F.col("valid_to"), ts_literal(_as_ts(as_of))))
        .cast("int").alias("version_duration_days"))


def dim_menu_item(raw_menu_item: DataFrame) -> DataFrame:
    """Current menu with unit margin (2 places) and margin fraction (4 places)."""
    m = current_menu(raw_menu_item)
    price, cost = F.col("sale_price_usd"), F.col("cost_of_goods_usd")
    margin = price - cost
    pct = F.when(price != 0, F.round(margin.cast("decimal(20,2)") / price.cast("decimal(20,2)"), 4))
    return m.select(
        hash_key("menu_item_id").alias("menu_item_key"), "menu_item_id", "menu_type_id",
        clean("item_name").alias("item_name"), clean("item_category").alias("item_category"),
        F.col("is_healthy_flag").alias("is_healthy"),
        price.alias("current_sale_price_usd"), cost.alias("current_cost_of_goods_usd"),
        F.round(margin, 2).cast("decimal(12,2)").alias("current_unit_margin_usd"),
        pct.cast("decimal(10,4)").alias("current_margin_pct"))


# ---------------------------------------------------------------- facts

def kept_orders(headers: DataFrame) -> DataFrame:
    """Current headers with cleaned codes, minus cancelled or status-less orders."""
    return (headers
            .withColumn("order_status", clean_upper("order_status"))
            .filter(F.col("order_status").isNotNull() & (F.col("order_status") != "CANCELLED"))
            .withColumn("order_channel_code", clean_upper("order_channel"))
            .withColumn("order_currency", clean_upper("order_currency")))


def menu_fits_broadcast(menu: DataFrame) -> bool:
    """Whether the menu is within the broadcast bound (counts at most bound + 1 rows)."""
    return broadcast_if_small(menu) is not menu


def priced_lines(lines: DataFrame, menu: DataFrame, broadcast_menu: bool | None = None) -> DataFrame:
    """Lines with revenue at the sale-time price and cost at today's menu cost.

    ``menu`` is dim_menu_item.  Revenue and cost are rounded to cents per line;
    an unknown item or null cost counts 0.  ``broadcast_menu`` is the outcome of
    ``menu_fits_broadcast`` when the caller already knows it.
    """
    items = menu.select(
        F.col("menu_item_id").alias("_item_id"), "menu_item_key", "item_name", "item_category",
        "is_healthy", F.col("current_cost_of_goods_usd").alias("_cost"))
    if broadcast_menu is None:
        broadcast_menu = menu_fits_broadcast(menu)
    if broadcast_menu:
        items = F.broadcast(items)
    qty = F.col("quantity").cast("decimal(10,0)")
    revenue = F.round(qty * F.col("unit_price_usd"), 2).cast("decimal(21,2)")
    cogs = F.round(qty * F.coalesce(F.col("_cost"), F.lit(0).cast("decimal(10,2)")), 2).cast("decimal(21,2)")
    return (lines.join(items, F.col("menu_item_id") == F.col("_item_id"), "left")
            .withColumn("line_gross_revenue", revenue)
            .withColumn("line_cogs", cogs)
            .withColumn("line_gross_margin", (revenue - cogs).cast("decimal(22,2)"))
            .drop("_item_id", "_cost"))


def order_rollup(priced: DataFrame) -> DataFrame:
    """Per order: line count, units, revenue, cost, margin and latest line arrival.

    Lines are rolled up before meeting their header, so an order discount is
    never repeated per line; the partial aggregate runs map-side.
    """
    return priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("total_units"),
        F.sum("line_gross_revenue").alias("gross_revenue"), F.sum("line_cogs").alias("cogs"),
        F.max("_loaded_at").alias("lines_last_loaded_at"))


def fct_orders(headers: DataFrame, lines: DataFrame, menu: DataFrame,
               channels: DataFrame, broadcast_menu: bool | None = None) -> DataFrame:
    """One row per non-cancelled current order, from header and line state."""
    orders = kept_orders(headers)
    roll = order_rollup(priced_lines(lines, menu, broadcast_menu))
    ch = F.broadcast(channels.select(F.col("channel_code").alias("_code"),
                                     F.col("channel_name").alias("order_channel_name"),
                                     F.col("channel_group").alias("order_channel_group"),
                                     F.col("is_digital").alias("is_digital_channel")))
    money = lambda c: F.coalesce(F.col(c), _zero_money()).cast("decimal(38,2)")
    gross, cogs = money("gross_revenue"), money("cogs")
    discount = F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(10,2)"))
    return (orders.join(roll, "order_id", "left")
            .join(ch, F.col("order_channel_code") == F.col("_code"), "left")
            .select(
                hash_key("order_id").alias("order_key"), "order_id",
                hash_key("customer_id").alias("customer_key"), hash_key("truck_id").alias("truck_key"),
                hash_key("location_id").alias("location_key"), date_key("order_ts").alias("date_key"),
                "customer_id", "truck_id", "location_id", "order_ts",
                F.to_date("order_ts").alias("order_date"), "order_channel_code", "order_channel_name",
                "order_channel_group", "is_digital_channel", "order_status", "order_currency",
                F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
                F.coalesce(F.col("total_units"), F.lit(0)).cast("bigint").alias("total_units"),
                gross.alias("gross_revenue"), cogs.alias("cogs"),
                (gross - cogs).cast("decimal(38,2)").alias("gross_margin"),
                discount.alias("discount_amount"),
                (gross - discount).cast("decimal(38,2)").alias("net_revenue"),
                F.col("_loaded_at").alias("order_loaded_at"), "lines_last_loaded_at",
                F.greatest(F.col("_loaded_at"), F.col("lines_last_loaded_at")).alias("effective_loaded_at"),
                F.datediff(F.to_date("_loaded_at"), F.to_date("order_ts")).cast("int")
                .alias("ingestion_lag_days")))


FCT_ORDERS_COLUMNS = [
    "order_key", "order_id", "customer_key", "truck_key", "location_key", "date_key", "customer_id",
    "truck_id", "location_id", "order_ts", "order_date", "order_channel_code", "order_channel_name",
    "order_channel_group", "is_digital_channel", "order_status", "order_currency", "line_count",
    "total_units", "gross_revenue", "cogs", "gross_margin", "discount_amount", "net_revenue",
    "order_loaded_at", "lines_last_loaded_at", "effective_loaded_at", "ingestion_lag_days"]


LINE_ATTRIBUTION_COLUMNS = [
    "customer_history_key", "customer_city_at_order", "customer_tier_at_order",
    "customer_postal_code_at_order", "customer_country_at_order", "customer_version_at_order",
    "customer_has_changed_since"]


def _orders_with_channel(headers: DataFrame, channels: DataFrame | None) -> DataFrame:
    """What the sold lines take from the header of a kept order."""
    orders = kept_orders(headers).select(
        F.col("order_id").alias("_order_id"), "customer_id", "truck_id", "location_id", "order_ts",
        "order_channel_code", F.col("_loaded_at").alias("order_loaded_at"))
    if channels is None:
        return orders.withColumn("order_channel_name", F.lit(None).cast("string"))
    ch = F.broadcast(channels.select(F.col("channel_code").alias("_code"),
                                     F.col("channel_name").alias("order_channel_name")))
    return orders.join(ch, F.col("order_channel_code") == F.col("_code"), "left").drop("_code")


def _lines_of_orders(orders: DataFrame, lines: DataFrame, menu: DataFrame,
                     broadcast_menu: bool | None, attribution=()) -> DataFrame:
    # Prices, item texts and hashed keys come after the join by order, so that no shuffle carries them.
    joined = priced_lines(lines.join(orders, F.col("order_id") == F.col("_order_id"), "inner").drop("_order_id"),
                          menu, broadcast_menu)
    return joined.select(
        hash_key("order_line_id").alias("order_line_key"), hash_key("order_id").alias("order_key"),
        "order_line_id", "order_id", "line_number",
        hash_key("customer_id").alias("customer_key"), hash_key("truck_id").alias("truck_key"),
        hash_key("location_id").alias("location_key"), hash_key("menu_item_id").alias("menu_item_key"),
        "customer_id", "truck_id", "location_id", "menu_item_id", "order_ts",
        F.to_date("order_ts").alias("order_date"), date_key("order_ts").alias("date_key"),
        "order_channel_code", "order_channel_name", "item_name", "item_category", "is_healthy",
        "quantity", "unit_price_usd", "line_gross_revenue", "line_cogs", "line_gross_margin", *attribution,
        F.col("_loaded_at").alias("line_loaded_at"), "order_loaded_at",
        F.greatest(F.col("_loaded_at"), F.col("order_loaded_at")).alias("effective_loaded_at"))


def sold_lines(headers: DataFrame, lines: DataFrame, menu: DataFrame,
               channels: DataFrame | None = None, broadcast_menu: bool | None = None) -> DataFrame:
    """One row per line of a kept order with prices, costs, header fields and every
    current-state key: the line fact without sale-time customer attribution.

    Orphan lines are dropped by the inner join to the kept headers.  Metrics over
    today's dimensions read this directly, so they never pay for the history.
    """
    return _lines_of_orders(_orders_with_channel(headers, channels), lines, menu, broadcast_menu)


def fct_order_lines(headers: DataFrame, lines: DataFrame, menu: DataFrame,
                    customer_history: DataFrame, channels: DataFrame | None = None,
                    broadcast_menu: bool | None = None) -> DataFrame:
    """One row per line of a kept order, with the customer's attributes at the sale.

    ``customer_history`` is dim_customer_history.  Customer and time of sale belong to
    the order, so orders meet the published windows in a point-in-time left join before
    they meet their lines; the result carries every current-state key.
    """
    versions = customer_history.select(
        "customer_id", "valid_from", "valid_to", "customer_history_key",
        F.col("city").alias("customer_city_at_order"),
        F.col("loyalty_tier").alias("customer_tier_at_order"),
        F.col("postal_code").alias("customer_postal_code_at_order"),
        F.col("country").alias("customer_country_at_order"),
        F.col("version_number").alias("customer_version_at_order"),
        (~F.col("is_current")).alias("customer_has_changed_since"))
    orders = point_in_time_join(_orders_with_channel(headers, channels), versions, "customer_id", "order_ts",
                                "valid_from", "valid_to", LINE_ATTRIBUTION_COLUMNS, spread_by=["_order_id"])
    return _lines_of_orders(orders, lines, menu, broadcast_menu, LINE_ATTRIBUTION_COLUMNS)


FCT_ORDER_LINES_COLUMNS = [
    "order_line_key", "order_line_id", "order_id", "line_number", "customer_id", "truck_id",
    "menu_item_id", "order_ts", "order_date", "date_key", "item_name", "item_category", "quantity",
    "unit_price_usd", "line_gross_revenue", "line_cogs", "line_gross_margin", "customer_history_key",
    "customer_city_at_order", "customer_tier_at_order", "customer_version_at_order",
    "customer_has_changed_since", "effective_loaded_at"]


# ---------------------------------------------------------------- aggregate

def _ratio(num, den, places, out_type, num_type="decimal(20,2)", den_type="decimal(20,2)"):
    # Casting both sides to a narrower decimal first keeps 18 digits of scale in the
    # quotient, so rounding once gives the exact half-away-from-zero result.
    return F.when(den != 0, F.round(num.cast(num_type) / den.cast(den_type), places)).cast(out_type)


def agg_daily_truck_performance(orders: DataFrame, lines: DataFrame, trucks: DataFrame,
                                calendar: DataFrame) -> DataFrame:
    """Each fact aggregated to (day, truck) first, then the two joined; current trucks.

    This is the table's definition over the published facts (used when the facts
    are already stored).  Both aggregates are partial-then-final hash aggregates;
    the join runs on rows that are already one per truck-day, and a null day forms
    its own group.
    """
    o = orders.groupBy("date_key", "truck_key").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("discount_amount").alias("total_discount"),
        F.sum("net_revenue").alias("net_revenue"))
    ln = lines.groupBy(F.col("date_key").alias("_dk"), F.col("truck_key").alias("_tk")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units_sold"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.sum("line_gross_revenue").alias("gross_revenue"), F.sum("line_cogs").alias("cogs"),
        F.sum("line_gross_margin").alias("gross_margin"))
    both = (o.join(ln, F.col("date_key").eqNullSafe(F.col("_dk")) & (F.col("truck_key") == F.col("_tk")),
                   "inner").drop("_dk", "_tk"))
    return _truck_day_table(both, trucks, calendar)


def agg_daily_truck_performance_from_state(headers: DataFrame, lines: DataFrame, menu: DataFrame,
                                           trucks: DataFrame, calendar: DataFrame,
                                           broadcast_menu: bool | None = None) -> DataFrame:
    """The same table computed from current order state without building either fact.

    No measure depends on customer attribution, and every line measure is a sum
    (or a count of customers, which are per order), so lines are rolled up per
    order, the rollups meet the kept headers, and one aggregate per truck-day
    gives both sides: no customer history, no line-grain join, one pass over the
    lines.  A truck-day is kept when it holds a kept order with at least one line,
    which is exactly when both facts have it; sums skip nulls as the line fact's do.
    """
    roll = priced_lines(lines, menu, broadcast_menu).groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
        F.sum("line_gross_revenue").alias("_rev"), F.sum("line_cogs").alias("_cogs"),
        F.sum("line_gross_margin").alias("_margin"))
    orders = kept_orders(headers)
    discount = F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(10,2)"))
    net = (F.coalesce(F.col("_rev"), _zero_money()).cast("decimal(38,2)") - discount)
    both = (orders.join(roll, F.col("order_id") == F.col("_oid"), "left")
            .groupBy(date_key("order_ts").alias("date_key"), hash_key("truck_id").alias("truck_key"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum(discount).alias("total_discount"),
                 F.sum(net.cast("decimal(38,2)")).alias("net_revenue"),
                 F.sum("_lines").alias("line_count"), F.sum("_units").alias("units_sold"),
                 F.count_distinct(F.when(F.col("_lines") > 0, F.col("customer_id")))
                 .alias("distinct_customers"),
                 F.sum("_rev").alias("gross_revenue"), F.sum("_cogs").alias("cogs"),
                 F.sum("_margin").alias("gross_margin"))
            .filter(F.col("line_count") > 0))
    return _truck_day_table(both, trucks, calendar)


def _truck_day_table(both: DataFrame, trucks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Truck-day measures with calendar parts, the current truck and per-order averages."""
    cal = F.broadcast(calendar.select(F.col("date_key").alias("_cal_key"),
                                      F.col("date_day").alias("business_date"), "year_month",
                                      "day_of_week_name", "is_weekend"))
    tr = trucks.select(F.col("truck_key").alias("_truck_key"), "truck_id", "truck_name",
                       "franchisee_name", "truck_status", "primary_location_city")
    out = (both.join(cal, F.col("date_key") == F.col("_cal_key"), "left")
           .join(tr, F.col("truck_key") == F.col("_truck_key"), "left"))
    m38 = lambda c: F.col(c).cast("decimal(38,2)")
    return out.select(
        "date_key", "truck_key", "business_date", "year_month", "day_of_week_name", "is_weekend",
        "truck_id", "truck_name", "franchisee_name", "truck_status", "primary_location_city",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("distinct_customers").cast("bigint").alias("distinct_customers"),
        m38("gross_revenue").alias("gross_revenue"), m38("total_discount").alias("total_discount"),
        m38("net_revenue").alias("net_revenue"), m38("cogs").alias("cogs"),
        m38("gross_margin").alias("gross_margin"),
        _ratio(F.col("gross_margin"), F.col("gross_revenue"), 4, "decimal(10,4)").alias("gross_margin_pct"),
        _ratio(F.col("gross_revenue"), F.col("order_count"), 2, "decimal(20,2)",
               den_type="decimal(20,0)").alias("avg_order_value"),
        _ratio(F.col("units_sold"), F.col("order_count"), 2, "decimal(20,2)",
               num_type="decimal(20,0)", den_type="decimal(20,0)").alias("avg_units_per_order"))
