"""Declared data-quality checks of the sales mart and the publication gate.

Row-reporting checks return failing rows with the published columns; suites
return one row per check with its failure count and pass/warn/error status.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clean_upper
from starmart.operators import quality as q
from starmart.operators.state import latest_batch
from starmart.sources.tables import Landing

# Values the sources may hold, compared exactly.
ORDER_STATUSES = ("COMPLETED", "CANCELLED")
LOYALTY_TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")
TRUCK_STATUSES = ("ACTIVE", "MAINTENANCE", "RETIRED")
CHANNEL_GROUPS = ("In Person", "Remote")

# Freshness limits in hours (warn, error) per landed source.
FRESHNESS_LIMITS = {
    "customer": (36, 72), "truck": (36, 72), "location": (36, 72), "menu_item": (36, 72),
    "order_header": (30, 48), "order_line": (36, 72),
}
DEFAULT_FRESHNESS_AS_OF = dt.datetime(2026, 5, 5, 8, 0, 0)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


class SourceView:
    """The source rows the checks read: newest extracts and current order state."""

    def __init__(self, landing: Landing, headers: DataFrame, lines: DataFrame):
        self.landing = landing
        self.customers = latest_batch(landing.raw_customer, "extract_ts")
        self.trucks = latest_batch(landing.raw_truck, "extract_ts")
        self.locations = landing.raw_location
        self.menu = landing.raw_menu_item
        self.headers = headers
        self.lines = lines


# ---------------------------------------------------------------- source checks

def check_unique_source_keys(src: SourceView) -> DataFrame:
    """Source keys on more than one row of the newest extracts, locations and menu."""
    parts = [q.check_unique(df, key).select(F.lit(name).alias("table_name"),
                                            F.col(key).alias("key_value"), "occurrences")
             for name, df, key in (("customer", src.customers, "customer_id"),
                                   ("truck", src.trucks, "truck_id"),
                                   ("location", src.locations, "location_id"),
                                   ("menu_item", src.menu, "menu_item_id"))]
    return _union(parts)


def check_not_null_columns(src: SourceView) -> DataFrame:
    """Rows whose declared non-null source columns are null (repeats stay)."""
    t = q.check_not_null(src.trucks, "updated_at").select(
        F.lit("truck").alias("table_name"), F.lit("updated_at").alias("column_name"),
        F.col("truck_id").alias("row_id"))
    ln = q.check_not_null(src.lines, "order_id").select(
        F.lit("order_line").alias("table_name"), F.lit("order_id").alias("column_name"),
        F.col("order_line_id").alias("row_id"))
    return t.unionByName(ln)


def check_accepted_values(src: SourceView, stg_customers: DataFrame,
                          stg_trucks: DataFrame) -> DataFrame:
    """Values outside the allowed lists for order status, loyalty tier, truck status."""
    parts = [q.check_accepted_values(df, col, values).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")
        for table, df, col, values in (
            ("order_header", src.headers, "order_status", ORDER_STATUSES),
            ("stg_customers", stg_customers, "loyalty_tier", LOYALTY_TIERS),
            ("stg_trucks", stg_trucks, "truck_status", TRUCK_STATUSES))]
    return _union(parts)


def check_relationships(src: SourceView) -> DataFrame:
    """Child keys with no parent: line orders, line items (errors), order customers (warn)."""
    rels = (("line_order", "error", src.lines, "order_id", src.headers, "order_id"),
            ("line_menu_item", "error", src.lines, "menu_item_id", src.menu, "menu_item_id"),
            ("order_customer", "warn", src.headers, "customer_id", src.customers, "customer_id"))
    return _union([q.check_relationships(child, col, parent, pcol).select(
        F.lit(name).alias("relationship"), F.lit(sev).alias("severity"), "missing_id", "child_rows")
        for name, sev, child, col, parent, pcol in rels])


def check_not_negative(src: SourceView, menu_dim: DataFrame) -> DataFrame:
    """Negative quantities, prices, costs and discounts with occurrence counts."""
    cols = (("order_line", src.lines, "quantity", "quantity"),
            ("order_line", src.lines, "unit_price_usd", "unit_price_usd"),
            ("order_header", src.headers, "discount_amount", "discount_amount"),
            ("menu_item", menu_dim, "current_sale_price_usd", "sale_price_usd"),
            ("menu_item", menu_dim, "current_cost_of_goods_usd", "cost_of_goods_usd"))
    return _union([q.check_not_negative(df, col).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
        F.col("failing_value").cast("decimal(38,2)").alias("failing_value"), "occurrences")
        for table, df, col, name in cols])


def check_line_grain(lines: DataFrame) -> DataFrame:
    """(order_id, line_number) pairs held by more than one current line."""
    return q.check_unique_combination(lines, ["order_id", "line_number"]).select(
        "order_id", "line_number", "duplicate_row_count")


def check_no_orphans(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose order never arrived, and completed orders without lines."""
    h = headers.select(F.col("order_id").alias("_hid"))
    orphan_lines = lines.join(h, F.col("order_id") == F.col("_hid"), "left_anti").select(
        F.lit("order line with no header").alias("failure_type"),
        F.col("order_line_id").alias("failing_id"), F.col("order_id").alias("related_order_id"))
    with_lines = lines.select(F.col("order_id").alias("_lid"))
    empty_orders = (headers.filter(clean_upper("order_status") == "COMPLETED")
                    .join(with_lines, F.col("order_id") == F.col("_lid"), "left_anti")
                    .select(F.lit("completed order with no lines").alias("failure_type"),
                            F.col("order_id").alias("failing_id"),
                            F.col("order_id").alias("related_order_id")))
    return orphan_lines.unionByName(empty_orders)


# ---------------------------------------------------------------- mart checks

def check_negative_margin_items(menu_dim: DataFrame) -> DataFrame:
    """Menu items whose unit margin is negative or cannot be computed (warn)."""
    return q.check_expression(menu_dim, "current_unit_margin_usd >= 0").select(
        "menu_item_id", "current_sale_price_usd", "current_cost_of_goods_usd",
        "current_unit_margin_usd")


def check_scd2_no_overlap(customer_history: DataFrame) -> DataFrame:
    """Overlapping published windows between versions of one customer."""
    return q.check_scd2_no_overlap(customer_history, "customer_id")


def check_scd2_one_current(customer_history: DataFrame, truck_history: DataFrame) -> DataFrame:
    """Active customers and trucks without exactly one current version."""
    c = q.check_scd2_one_current(customer_history.filter(~F.col("is_deleted_in_source")),
                                 "customer_id").select(
        F.lit("customer").alias("entity"), F.col("customer_id").alias("entity_id"),
        "current_version_count", "total_version_count", "failure_reason")
    t = q.check_scd2_one_current(truck_history, "truck_id").select(
        F.lit("truck").alias("entity"), F.col("truck_id").alias("entity_id"),
        "current_version_count", "total_version_count", "failure_reason")
    return c.unionByName(t)


def check_line_attribution(fact_lines: DataFrame) -> DataFrame:
    """Sold lines that found no customer version at the time of sale."""
    return (fact_lines.filter(F.col("customer_history_key").isNull()
                              | F.col("customer_city_at_order").isNull())
            .select("order_line_id", "order_id", "customer_id"))


def check_order_count_reconciles(fact_orders: DataFrame, headers: DataFrame) -> DataFrame:
    """One row when the order fact's count differs from the source's completed count."""
    mart = fact_orders.agg(F.count(F.lit(1)).alias("mart_orders"))
    source = headers.agg(F.count_if(F.col("order_status") == "COMPLETED").alias("source_orders"))
    return (mart.crossJoin(source)
            .withColumn("difference", F.col("mart_orders") - F.col("source_orders"))
            .filter(F.col("difference") != 0))


def check_revenue_ties(fact_lines: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """One row when line and order revenue totals differ by more than a cent."""
    ln = fact_lines.agg(F.round(F.sum("line_gross_revenue"), 2).cast("decimal(38,2)")
                        .alias("order_lines_revenue"))
    o = fact_orders.agg(F.round(F.sum("gross_revenue"), 2).cast("decimal(38,2)")
                        .alias("orders_revenue"))
    diff = F.round(F.abs(F.col("order_lines_revenue") - F.col("orders_revenue")), 2)
    return (ln.crossJoin(o).withColumn("absolute_difference", diff.cast("decimal(38,2)"))
            .filter(F.col("absolute_difference") > F.lit(0.01).cast("decimal(38,2)")))


def source_freshness(landing: Landing, as_of=DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest landed row of each source at ``as_of``, graded pass/warn/error."""
    tables = {"customer": landing.raw_customer, "truck": landing.raw_truck,
              "location": landing.raw_location, "menu_item": landing.raw_menu_item,
              "order_header": landing.raw_order_header, "order_line": landing.raw_order_line}
    return _union([q.source_freshness(df, "_loaded_at", as_of, *FRESHNESS_LIMITS[name])
                   .select(F.lit(name).alias("source_table"), "*")
                   for name, df in tables.items()])


# ---------------------------------------------------------------- suites

def source_checks(src: SourceView) -> list[q.Check]:
    """The 18 checks declared on the six sources."""
    keyed = (("customer", src.customers, "customer_id"), ("truck", src.trucks, "truck_id"),
             ("location", src.locations, "location_id"), ("menu_item", src.menu, "menu_item_id"),
             ("order_header", src.headers, "order_id"), ("order_line", src.lines, "order_line_id"))
    checks: list[q.Check] = []
    for name, df, key in keyed:
        checks.append(q.Check.unique(f"{name}.{key}.unique", df, key))
        checks.append(q.Check.rows(f"{name}.{key}.not_null", df, F.col(key).isNull()))
    checks.append(q.Check.rows("truck.updated_at.not_null", src.trucks,
                               F.col("updated_at").isNull()))
    checks.append(q.Check.rows("order_line.order_id.not_null", src.lines,
                               F.col("order_id").isNull()))
    checks.append(q.Check.rows("order_header.order_status.accepted_values", src.headers,
                               F.col("order_status").isNotNull()
                               & ~F.col("order_status").isin(*ORDER_STATUSES)))
    rels = (("order_header.customer_id.relationships", "warn", src.headers, "customer_id",
             src.customers, "customer_id"),
            ("order_line.order_id.relationships", "error", src.lines, "order_id",
             src.headers, "order_id"),
            ("order_line.menu_item_id.relationships", "error", src.lines, "menu_item_id",
             src.menu, "menu_item_id"))
    for name, sev, child, col, parent, pcol in rels:
        checks.append(q.Check.relationships(name, child, col, parent, pcol, sev))
    return checks


def source_check_suite(src: SourceView) -> DataFrame:
    """Every source check in one fused pass per table, one row per check."""
    return q.run_checks(source_checks(src))
