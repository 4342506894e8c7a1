"""Facts as a sequence of daily incremental runs would leave them, in one pass.

A daily run at cutoff ``c`` reads the order logs and customer extracts landed by
``c``, keeps candidates past the target's watermark (greatest effective load
time minus the lookback) and merges them by key.  Replaying hundreds of runs
one after another is what a data team does once a day, not how a backfill or an
audit should recompute the result.  The functions here compute the target after
the last run directly, with joins and windows over the logs:

* A candidate's values change only when one of its rows lands, and such a row
  always lands after the previous cutoff, so it is later than the watermark
  (which never exceeds the previous cutoff).  Every change is therefore merged,
  and an order's final values are its candidate at the last cutoff at which it was
  a candidate (non-cancelled header visible) and still within the lookback.
* A line that lands again for another order leaves the first one without a landing
  there; the first order notices only if a later run still merges it.
* Line attribution also depends on the customer history known at the run.  A
  line is re-merged while the watermark stays below its effective load time plus
  the lookback; the watermark before run ``k`` is the running maximum of the
  candidates' greatest effective load time over earlier runs, a table with one row
  per run.  The line keeps the attribution of the last run that merged it.

``daily_refresh_runs`` performs the real runs with ``IncrementalTable``; tests
compare both on small data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import END_OF_TIME, START_OF_TIME, clean, clean_upper, ts_literal
from starmart.operators.incremental import DailySchedule, IncrementalTable
from starmart.operators.joins import left_join_spreading_nulls
from starmart.plans import marts
from starmart.plans.history import customer_snapshot
from starmart.plans.mart import SalesMart
from starmart.sources.tables import Landing

# Daily runs at 06:00 over the business span and the late landings after it.
DEFAULT_SCHEDULE = DailySchedule(dt.datetime(2026, 1, 6, 6, 0, 0), dt.datetime(2026, 8, 1, 6, 0, 0))
DEFAULT_LOOKBACK_DAYS = 3

ORDERS_INCREMENTAL_COLUMNS = [
    "order_id", "order_status", "line_count", "total_units", "gross_revenue", "cogs",
    "discount_amount", "net_revenue", "order_loaded_at", "effective_loaded_at", "ingestion_lag_days"]
LINES_INCREMENTAL_COLUMNS = [
    "order_line_id", "order_id", "quantity", "line_gross_revenue", "line_cogs",
    "customer_city_at_order", "customer_tier_at_order", "customer_version_at_order",
    "customer_has_changed_since", "effective_loaded_at"]


def _landings(log: DataFrame, key: str, schedule: DailySchedule) -> DataFrame:
    """Distinct landings of ``key`` with the first and last run at which each is the newest."""
    others = [c for c in log.columns if c not in (key, "_loaded_at")]
    # Both windows go by the key alone, so the log is shuffled and sorted once.
    w = Window.partitionBy(key).orderBy("_loaded_at", *[F.col(c).asc_nulls_first() for c in others])
    v = (log.filter(F.col(key).isNotNull()).withColumn("_before", F.lag("_loaded_at").over(w))
         .filter("_before IS NULL OR _before < _loaded_at").drop("_before"))
    nxt = F.lead("_loaded_at").over(Window.partitionBy(key).orderBy("_loaded_at"))
    return (v.withColumn("_first_run", schedule.ceil_index(F.col("_loaded_at")))
            .withColumn("_last_run", F.when(nxt.isNull(), F.lit(schedule.count - 1))
                        .otherwise(schedule.floor_index(F.timestamp_add("MICROSECOND", F.lit(-1), nxt))))
            .filter("_first_run <= _last_run"))


def _with_last_merge(rows: DataFrame, runs: DataFrame, schedule: DailySchedule, lookback_days: int) -> DataFrame:
    """Add ``_merge``: the last run up to ``_run`` whose watermark lets a row's ``effective_loaded_at`` pass.

    What a run finds new landed after the cutoff before it.  So the first run whose greatest load
    time reaches a moment is the first one due at that moment, or else the next that found anything.
    """
    later = Window.orderBy("_due").rowsBetween(1, Window.unboundedFollowing)
    # One row per run.
    table = (runs.sparkSession.range(schedule.count).select(F.col("id").cast("int").alias("_due"))
             .join(runs.select(F.col("_run").alias("_found"), "_run_max"), F.col("_due") == F.col("_found"), "left")
             .withColumn("_next_found", F.first("_found", ignorenulls=True).over(later)))
    reach = F.col("effective_loaded_at") + F.make_dt_interval(F.lit(lookback_days))
    first_block = F.when(F.col("_run_max") >= reach, F.col("_due")).otherwise(F.col("_next_found"))
    return (rows.join(F.broadcast(table), schedule.ceil_index(reach) == F.col("_due"), "left")
            .withColumn("_merge", F.least("_run", F.coalesce(first_block, F.lit(schedule.count - 1))))
            .drop("_due", "_found", "_run_max", "_next_found"))


def orders_after_daily_runs(landing: Landing, schedule: DailySchedule = DEFAULT_SCHEDULE,
                            lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The order fact as the daily merges leave it after the last run (all columns).

    An order keeps the lines it had at its last merge, also those that landed again
    for another order afterwards.
    """
    headers = _landings(landing.raw_order_header, "order_id", schedule)
    lines = _landings(landing.raw_order_line, "order_line_id", schedule)
    last = marts.kept_orders(headers).groupBy("order_id").agg(F.max("_last_run").alias("_run"))
    arrivals = headers.select("order_id", "_loaded_at").union(lines.select("order_id", "_loaded_at"))
    newest = (arrivals.join(last, "order_id").filter(F.col("_loaded_at") <= schedule.cutoff(F.col("_run")))
              .groupBy("order_id", "_run").agg(F.max("_loaded_at").alias("effective_loaded_at")))
    merges = _with_last_merge(newest, _run_watermarks(landing, schedule, with_lines=False), schedule,
                              lookback_days).select("order_id", "_merge")
    at_merge = lambda log: (log.join(merges, "order_id").filter("_merge between _first_run and _last_run")
                            .drop("_merge", "_first_run", "_last_run"))
    return marts.fct_orders(at_merge(headers), at_merge(lines), marts.dim_menu_item(landing.raw_menu_item),
                            landing.order_channel_map)


def _run_watermarks(landing: Landing, schedule: DailySchedule, with_lines: bool = True) -> DataFrame:
    """One row per run with a candidate order, one that has lines if so asked: its greatest effective load time."""
    landed = lambda log: (log.withColumn("_run", schedule.ceil_index(F.col("_loaded_at")))
                          .filter(F.col("order_id").isNotNull() & F.col("_run").isNotNull()))
    headers = landed(landing.raw_order_header).select(
        "order_id", "_run", "_loaded_at", F.struct("_loaded_at", clean_upper("order_status").alias("status")).alias("_header"))
    lines = landed(landing.raw_order_line).groupBy("order_id", "_run").agg(
        F.max("_loaded_at").alias("_loaded_at"), F.lit(True).alias("_has_lines"))
    # All that had landed for the order by each run at which something did.
    w = Window.partitionBy("order_id").orderBy("_run")
    seen = headers.unionByName(lines, allowMissingColumns=True).select(
        "_run", F.max("_loaded_at").over(w).alias("_newest"), F.max("_header").over(w)["status"].alias("_status"),
        F.max("_has_lines").over(w).alias("_has_lines"))
    candidate = F.col("_status") != "CANCELLED"
    if with_lines:
        candidate &= F.col("_has_lines")
    return seen.filter(candidate).groupBy("_run").agg(F.max("_newest").alias("_run_max"))


def lines_after_daily_runs(landing: Landing, schedule: DailySchedule = DEFAULT_SCHEDULE,
                           lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The line fact as the daily merges leave it after the last run.

    A line was a candidate while one of its landings was the newest and the order named
    there was kept; it ends as it was at the last such run.
    """
    orders = marts.kept_orders(_landings(landing.raw_order_header, "order_id", schedule)).select(
        F.col("order_id").alias("_order_id"), "customer_id", "order_ts",
        F.col("_loaded_at").alias("_header_loaded_at"),
        F.col("_first_run").alias("_order_from"), F.col("_last_run").alias("_order_to"))
    latest = Window.partitionBy("order_line_id").orderBy(F.desc("_run"))
    lines = (_landings(landing.raw_order_line, "order_line_id", schedule)
             .join(orders, F.col("order_id") == F.col("_order_id"), "inner")
             .withColumn("_run", F.least("_last_run", "_order_to"))
             .filter(F.greatest("_first_run", "_order_from") <= F.col("_run"))
             .withColumn("_r", F.row_number().over(latest)).filter("_r = 1")
             .withColumn("effective_loaded_at", F.greatest("_loaded_at", "_header_loaded_at")))
    cand = (_with_last_merge(marts.priced_lines(lines, marts.dim_menu_item(landing.raw_menu_item)),
                             _run_watermarks(landing, schedule), schedule, lookback_days)
            .withColumn("_merge_cutoff", schedule.cutoff(F.col("_merge"))))
    # History as known at each line's last merge, read off the full replay.
    hist = customer_snapshot(landing.raw_customer, with_batches=True).history
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = (hist.withColumn("_vn", F.row_number().over(w).cast("int"))
                .select(F.col("customer_id").alias("_cid"), "opened_in_batch", "closed_in_batch",
                        F.when(F.col("_vn") == 1, ts_literal(START_OF_TIME))
                        .otherwise(F.col("valid_from")).alias("_vf"), "valid_to",
                        clean("city").alias("customer_city_at_order"),
                        clean_upper("loyalty_tier").alias("customer_tier_at_order"),
                        F.col("_vn").alias("customer_version_at_order")))
    known_to = F.when(F.col("closed_in_batch") <= F.col("_merge_cutoff"), F.col("valid_to")) \
        .otherwise(ts_literal(END_OF_TIME))
    attributed = left_join_spreading_nulls(
        cand, versions, "customer_id", "_cid",
        (F.col("opened_in_batch") <= F.col("_merge_cutoff"))
        & (F.col("order_ts") >= F.col("_vf")) & (F.col("order_ts") < known_to), spread_by=["order_line_id"])
    attributed = attributed.withColumn(
        "customer_has_changed_since",
        F.when(F.col("_cid").isNotNull(), known_to != ts_literal(END_OF_TIME)))
    return attributed.select(*LINES_INCREMENTAL_COLUMNS)


def daily_refresh_runs(landing: Landing, table: IncrementalTable, fact: str,
                       cutoffs, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Run the daily merges for real, one run per cutoff, and return the target.

    ``fact`` is ``"orders"`` or ``"lines"``.  Each run sees the logs and extracts
    landed by its cutoff and uses the cutoff as run time.
    """
    for c in cutoffs:
        mart = SalesMart(landing, as_of=c, cutoff=c)
        candidates = mart.fct_orders if fact == "orders" else mart.fct_order_lines
        table.refresh(candidates, lookback_days)
    return table.read()
