"""Orders whose source rows break an error-level rule, set aside as wholes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clean_upper
from starmart.operators.joins import broadcast_if_small
from starmart.plans.checks import ORDER_STATUSES
from starmart.plans.mart import SalesMart
from starmart.plans.staging import line_gross_revenue
from starmart.session import scratch_path
from starmart.sources.releases import Releases


def bad_orders(headers: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """``order_id``, ``reasons``, ``lines_held`` and ``revenue_held`` of every order with a fault.

    Takes the current order state and the landed menu.  Lines without an order count as one
    order that has no header.  Nulls are no fault, but missing line numbers equal
    each other.
    """
    items = broadcast_if_small(menu.select(F.col("menu_item_id").alias("_item")).dropna().distinct())
    negative = (F.col("quantity") < 0) | (F.col("unit_price_usd") < 0)
    # Counted per line number first: lines without an order, however many, combine before the shuffle.
    per_number = (lines.join(items, F.col("menu_item_id") == F.col("_item"), "left")
                  .groupBy("order_id", "line_number").agg(
                      F.count("*").alias("n"), F.sum(line_gross_revenue()).alias("revenue"),
                      F.max(F.col("menu_item_id").isNotNull() & F.col("_item").isNull()).alias("unknown_item"),
                      F.max(negative).alias("negative")))
    sold = per_number.groupBy("order_id").agg(
        F.sum("n").alias("lines_held"), F.sum("revenue").alias("revenue_held"), F.max(F.col("n") > 1).alias("repeated"),
        F.max("unknown_item").alias("unknown_item"), F.max("negative").alias("negative"))
    heads = headers.select("order_id", F.lit(True).alias("has_header"), "order_status",
                           (F.col("discount_amount") < 0).alias("negative_discount"))
    faults = {
        "missing header": F.col("has_header").isNull(),
        "negative value": F.coalesce("negative", F.lit(False)) | F.coalesce("negative_discount", F.lit(False)),
        "no lines": F.col("lines_held").isNull() & (clean_upper("order_status") == "COMPLETED"),
        "repeated line number": F.col("repeated"),
        "unknown item": F.col("unknown_item"),
        "unknown status": ~F.col("order_status").isin(*ORDER_STATUSES),
    }
    reasons = F.array_compact(F.array(*(F.when(fault, reason) for reason, fault in faults.items())))
    return (heads.join(sold, "order_id", "full").withColumn("reasons", reasons).filter(F.size("reasons") > 0)
            .select("order_id", "reasons", F.coalesce("lines_held", F.lit(0)).alias("lines_held"),
                    F.coalesce("revenue_held", F.lit(0)).cast("decimal(38,2)").alias("revenue_held")))


def quarantine(mart: SalesMart, root: str) -> DataFrame:
    """Set bad orders aside and build both facts from the rest; returns the bad orders.

    One release under ``root`` holds ``bad_orders``, their header and line rows with the reasons,
    and the two facts.  The sources stay as they are.
    """
    mart.materialize(("headers", "lines"))
    found, path = bad_orders(mart.headers, mart.lines, mart.landing.raw_menu_item), scratch_path(mart.spark, "bad-orders")
    found.write.parquet(path)
    bad = mart.spark.read.schema(found.schema).parquet(path)
    why = bad.select(F.col("order_id").alias("_bad"), "reasons")
    held = {f"held_{name}": getattr(mart, name).join(why, F.col("order_id").eqNullSafe(F.col("_bad"))).drop("_bad")
            for name in ("headers", "lines")}
    rest = SalesMart(mart.landing, as_of=mart.as_of)
    for name in ("headers", "lines"):
        # Lines without an order are never part of the rest.
        rest.__dict__[name] = getattr(mart, name).dropna(subset=["order_id"]).join(bad, "order_id", "left_anti")
    releases = Releases(mart.spark, root)
    releases.publish({"bad_orders": bad, **held, "fct_orders": rest.fct_orders, "fct_order_lines": rest.fct_order_lines})
    return releases.read("bad_orders")
