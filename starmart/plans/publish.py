"""Publication gate: rebuilt facts replace the published ones only when no
error-severity check fails; otherwise the published tables stay untouched.

Checks run before any write.  Only check counts come back to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import quality as q
from starmart.plans import checks as rc
from starmart.plans import marts, staging
from starmart.plans.mart import SalesMart
from starmart.sources.releases import Releases

FACT_TABLES = ("fct_orders", "fct_order_lines")


def gate_checks(m: SalesMart) -> list[q.Check]:
    """Error checks that block publication, each counting one when it fails."""
    land = m.landing
    src = rc.SourceView(land, m.headers, m.lines)
    suite = [c for c in rc.source_checks(src) if c.severity == "error"]
    queries = {
        "check_unique_source_keys": rc.check_unique_source_keys(src),
        "check_accepted_values": rc.check_accepted_values(
            src, staging.stg_customers(land.raw_customer), staging.stg_trucks(land.raw_truck)),
        "check_not_negative": rc.check_not_negative(src, m.dim_menu_item),
        "check_line_grain": rc.check_line_grain(m.lines),
        "check_no_orphans": rc.check_no_orphans(m.headers, m.lines),
        "check_order_count_reconciles": rc.check_order_count_reconciles(m.fct_orders, m.headers),
        "check_revenue_ties": rc.check_revenue_ties(m.fct_order_lines, m.fct_orders),
    }
    rels = rc.check_relationships(src).filter(F.col("severity") == "error")
    out = suite + [q.Check.query(n, rows) for n, rows in queries.items()]
    for rel in ("line_order", "line_menu_item"):
        out.append(q.Check.query(f"check_relationships.{rel}",
                                 rels.filter(F.col("relationship") == rel)))
    return out


def publish_if_clean(m: SalesMart, target_root: str, run_log: str | None = None) -> DataFrame:
    """Check, then release both facts together under ``target_root`` only if clean.

    Returns one row per fact table: table_name, blocking_checks, published.  The
    check results are appended to ``run_log`` when given.
    """
    results = q.run_checks(gate_checks(m))
    results = results.cache()
    blocking = results.agg(F.count_if(F.col("status") == "error").alias("n")).first().n
    if run_log:
        (results.withColumn("checked_at", F.lit(dt.datetime.now()))
         .coalesce(1).write.mode("append").parquet(run_log))
    results.unpersist()
    published = blocking == 0
    if published:
        Releases(m.spark, target_root).publish({name: getattr(m, name) for name in FACT_TABLES})
    spark = m.spark
    return spark.createDataFrame([(t, int(blocking), published) for t in FACT_TABLES],
                                 "table_name string, blocking_checks bigint, published boolean")
