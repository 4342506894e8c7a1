"""Published tables and reports computed straight from a landing area.

Every function takes a session and the folder holding the landing tables and
returns a lazy DataFrame with the published columns.  Optional parameters
(run time, cutoffs, thresholds) default to the values the daily run uses.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import ts_literal
from starmart.operators.scd import SnapshotStore
from starmart.plans import history as hist
from starmart.plans import marts, reports, staging
from starmart.plans.mart import STATE, SalesMart
from starmart.session import home_path, scratch_path
from starmart.sources.sinks import write_table
from starmart.sources.tables import Landing


def _mart(spark: SparkSession, path: str, **kw) -> SalesMart:
    return SalesMart.from_path(spark, path, **kw)


# -- current state and staging

def order_line_state_as_of(spark: SparkSession, path: str, cutoff=None) -> DataFrame:
    return staging.order_lines(Landing.from_path(spark, path).raw_order_line, cutoff)


def order_header_state_as_of(spark: SparkSession, path: str, cutoff=None) -> DataFrame:
    return staging.order_headers(Landing.from_path(spark, path).raw_order_header, cutoff)


def stg_customers(spark: SparkSession, path: str) -> DataFrame:
    return staging.stg_customers(Landing.from_path(spark, path).raw_customer)


def stg_trucks(spark: SparkSession, path: str) -> DataFrame:
    return staging.stg_trucks(Landing.from_path(spark, path).raw_truck)


# -- history

def _customer_store(spark: SparkSession, path: str) -> SnapshotStore:
    """The stored customer history of a landing folder, brought up to its newest extract."""
    store = SnapshotStore(spark, home_path(spark, "customer_history", path), hist.customer_snapshot)
    store.apply(Landing.from_path(spark, path).raw_customer)
    return store


def _truck_store(spark: SparkSession, path: str) -> SnapshotStore:
    store = SnapshotStore(spark, home_path(spark, "truck_history", path), hist.truck_snapshot)
    store.apply(Landing.from_path(spark, path).raw_truck)
    return store


def snapshot_customer_history(spark: SparkSession, path: str) -> DataFrame:
    return _customer_store(spark, path).current()[0]


def snapshot_truck_history(spark: SparkSession, path: str) -> DataFrame:
    return _truck_store(spark, path).current()[0]


def snapshot_run_summary(spark: SparkSession, path: str) -> DataFrame:
    """What each extract changed, from the run logs of both stored histories."""
    logs = {"customer": _customer_store(spark, path).run_log(), "truck": _truck_store(spark, path).run_log()}
    return reduce(DataFrame.union, [log.select(F.lit(entity).alias("entity"), *hist.SUMMARY_COLUMNS)
                                    for entity, log in logs.items()])


def snapshot_truck_run_log(spark: SparkSession, path: str, split=dt.datetime(2026, 3, 6, 6),
                           root: str | None = None) -> DataFrame:
    """The run log after two runs over overlapping extracts: up to ``split``, then all of them."""
    trucks = Landing.from_path(spark, path).raw_truck
    store = SnapshotStore(spark, root or scratch_path(spark, "truck-runs"), hist.truck_snapshot)
    for extracts in (hist.extracts_until(trucks, split), trucks):
        store.apply(extracts)
    return store.run_log().select(F.col("run_seq").alias("run_number"), "extract_ts", "accepted", "source_rows",
                                  "new_keys", "changed_keys")


def customer_state_as_of(spark: SparkSession, path: str,
                         moment=dt.datetime(2026, 3, 1, 0, 0, 0)) -> DataFrame:
    """Each customer's attributes as they stood at ``moment``, from published history."""
    h = _mart(spark, path).dim_customer_history
    t = ts_literal(moment)
    return (h.filter((F.col("valid_from") <= t) & (t < F.col("valid_to")))
            .select("customer_id", "version_number", "city", "postal_code", "country",
                    "loyalty_tier", "email", "marketing_opt_in"))


# -- dimensions

def dim_customer(spark: SparkSession, path: str) -> DataFrame:
    return _mart(spark, path).dim_customer


def dim_customer_history(spark: SparkSession, path: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return _mart(spark, path, as_of=as_of).dim_customer_history


def dim_truck(spark: SparkSession, path: str) -> DataFrame:
    return _mart(spark, path).dim_truck


def dim_truck_history(spark: SparkSession, path: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    return _mart(spark, path, as_of=as_of).dim_truck_history


def dim_location(spark: SparkSession, path: str) -> DataFrame:
    return _mart(spark, path).dim_location


def dim_menu_item(spark: SparkSession, path: str) -> DataFrame:
    return _mart(spark, path).dim_menu_item


# -- facts

def fct_orders_build(spark: SparkSession, path: str) -> DataFrame:
    return _mart(spark, path).fct_orders.select(*marts.FCT_ORDERS_COLUMNS)


def fct_order_lines_build(spark: SparkSession, path: str) -> DataFrame:
    return _mart(spark, path).fct_order_lines.select(*marts.FCT_ORDER_LINES_COLUMNS)


def agg_daily_truck_performance(spark: SparkSession, path: str) -> DataFrame:
    return _mart(spark, path).agg_daily_truck_performance


# -- reports

def attribution_comparison(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.attribution_comparison(m.fct_order_lines, m.dim_customer)


def city_attribution_matrix(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.city_attribution_matrix(m.fct_order_lines, m.dim_customer)


def tier_attribution_matrix(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.tier_attribution_matrix(m.fct_order_lines, m.dim_customer)


def changed_customer_impact(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.changed_customer_impact(m.fct_order_lines, m.dim_customer)


def erased_customer_revenue(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.erased_customer_revenue(m.fct_order_lines, m.dim_customer)


def customer_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_status_counts(_mart(spark, path).dim_customer)


def ingestion_lag_distribution(spark: SparkSession, path: str) -> DataFrame:
    return reports.ingestion_lag_distribution(_mart(spark, path).fct_orders)


def late_revenue(spark: SparkSession, path: str, threshold_days: int = 1) -> DataFrame:
    return reports.late_revenue(_mart(spark, path).fct_orders, threshold_days)


def revenue_by_date(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by_date(_mart(spark, path).fct_orders)


def load_profile(spark: SparkSession, path: str) -> DataFrame:
    return reports.load_profile(_mart(spark, path).headers)


def order_line_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.order_line_reconciliation(m.fct_orders, m.fct_order_lines)


def restated_lines(spark: SparkSession, path: str) -> DataFrame:
    return reports.restated_lines(_mart(spark, path).fct_order_lines)


def truck_performance_report(spark: SparkSession, path: str) -> DataFrame:
    """Every truck-day of the daily aggregate, by business date and truck name."""
    return reports.truck_performance_report(_mart(spark, path).agg_daily_truck_performance)


def order_arrival(spark: SparkSession, path: str, order_ids=None) -> DataFrame:
    """When each order happened against when it reached the landing area."""
    return reports.order_arrival(_mart(spark, path).fct_orders, order_ids)


def customer_version_history(spark: SparkSession, path: str) -> DataFrame:
    """Every customer version in customer and version order."""
    return reports.version_history(_mart(spark, path).dim_customer_history, "customer_id")


def truck_version_history(spark: SparkSession, path: str) -> DataFrame:
    """Every truck version in truck and version order."""
    return reports.version_history(_mart(spark, path).dim_truck_history, "truck_id")


def closed_day_restatement(spark: SparkSession, path: str) -> DataFrame:
    """Revenue of each business day as first reported and as it is now, with what changed it."""
    land = Landing.from_path(spark, path)
    return reports.closed_day_restatement(land.raw_order_header, land.raw_order_line)


def weekly_sales_review(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.weekly_sales_review(m.agg_daily_truck_performance, m.fct_order_lines)


def franchisee_monthly_settlement(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.franchisee_monthly_settlement(m.fct_orders, m.dim_truck_history)


def unattributed_sales_by_reason(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path)
    return reports.unattributed_sales_by_reason(m.fct_order_lines, m.dim_customer_history)


def scrubbed_customer_history(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """The stored history without erased customers' personal data, written as a table of its own."""
    scrubbed = reports.scrubbed_customer_history(snapshot_customer_history(spark, path))
    location = location or home_path(spark, "scrubbed_history", path)
    write_table(scrubbed, location)
    return spark.read.schema(scrubbed.schema).parquet(location)


def source_summary(spark: SparkSession, path: str, customer_id=None) -> DataFrame:
    m = _mart(spark, path)
    return reports.source_summary(m.landing.raw_customer, m.landing.raw_truck, m.headers, m.lines,
                                  customer_id)


def layer_row_counts(spark: SparkSession, path: str) -> DataFrame:
    m = _mart(spark, path).materialize(STATE)
    land = m.landing
    raw = {n: land.table(n) for n in ("raw_customer", "raw_truck", "raw_location", "raw_menu_item",
                                      "raw_order_header", "raw_order_line")}
    published = {
        "dim_customer": m.dim_customer, "dim_customer_history": m.dim_customer_history,
        "dim_truck": m.dim_truck, "dim_truck_history": m.dim_truck_history,
        "dim_location": m.dim_location, "dim_menu_item": m.dim_menu_item, "dim_date": m.dim_date,
        "fct_orders": m.fct_orders, "fct_order_lines": m.fct_order_lines,
        "agg_daily_truck_performance": m.agg_daily_truck_performance}
    return reports.layer_row_counts(raw, published)


# -- checks
def _source_view(spark: SparkSession, path: str):
    from starmart.plans.checks import SourceView
    m = _mart(spark, path)
    return m, SourceView(m.landing, m.headers, m.lines)


def check_unique_source_keys(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    return checks.check_unique_source_keys(_source_view(spark, path)[1])


def check_not_null_columns(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    return checks.check_not_null_columns(_source_view(spark, path)[1])


def check_accepted_values(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    m, src = _source_view(spark, path)
    return checks.check_accepted_values(src, staging.stg_customers(m.landing.raw_customer),
                                        staging.stg_trucks(m.landing.raw_truck))


def check_relationships(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    return checks.check_relationships(_source_view(spark, path)[1])


def check_not_negative(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    m, src = _source_view(spark, path)
    return checks.check_not_negative(src, m.dim_menu_item)


def check_negative_margin_items(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    return checks.check_negative_margin_items(_mart(spark, path).dim_menu_item)


def check_line_grain(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    return checks.check_line_grain(_mart(spark, path).lines)


def check_no_orphans(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    m = _mart(spark, path)
    return checks.check_no_orphans(m.headers, m.lines)


def check_scd2_no_overlap(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    return checks.check_scd2_no_overlap(_mart(spark, path).dim_customer_history)


def check_scd2_one_current(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    m = _mart(spark, path)
    return checks.check_scd2_one_current(m.dim_customer_history, m.dim_truck_history)


def check_line_attribution(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    return checks.check_line_attribution(_mart(spark, path).fct_order_lines)


def check_order_count_reconciles(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    m = _mart(spark, path)
    return checks.check_order_count_reconciles(m.fct_orders, m.headers)


def check_revenue_ties(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    m = _mart(spark, path)
    return checks.check_revenue_ties(m.fct_order_lines, m.fct_orders)


def source_freshness(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    from starmart.plans import checks
    land = Landing.from_path(spark, path)
    return checks.source_freshness(land, as_of or checks.DEFAULT_FRESHNESS_AS_OF)


def source_check_suite(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import checks
    return checks.source_check_suite(_source_view(spark, path)[1])


# -- metrics
def metrics_totals(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import semantic
    return semantic.metrics_totals(_mart(spark, path).sales_model)


def metrics_by_truck(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import semantic
    return semantic.metrics_by_truck(_mart(spark, path).sales_model)


def metrics_by_category_weekday(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import semantic
    return semantic.metrics_by_category_weekday(_mart(spark, path).sales_model)


def metrics_by_city_tier(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import semantic
    return semantic.metrics_by_city_tier(_mart(spark, path).sales_model)


def metrics_daily_trend(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import semantic
    return semantic.metrics_daily_trend(_mart(spark, path).sales_model)


def gold_customer_spend(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import semantic
    return semantic.gold_customer_spend(_mart(spark, path).sales_model)


def revenue_by_region_and_channel(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import semantic
    return semantic.revenue_by_region_and_channel(_mart(spark, path).sales_model).toDF(
        "region", "order_channel", "total_revenue", "order_count", "avg_order_value", "gross_margin_pct")


def metric_query(spark: SparkSession, path: str, metrics=None, by=None) -> DataFrame:
    """A named-metric request; by default revenue, orders, order value and margin
    fraction per customer region and order channel."""
    from starmart.operators.metrics import metric_query as run
    from starmart.plans import semantic
    model = _mart(spark, path).sales_model
    if metrics is None and by is None:
        return semantic.revenue_by_region_and_channel(model)
    return run(model, metrics or ["total_revenue"], by or ())


# -- incremental facts
def fct_orders_incremental_refresh(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import backfill
    out = backfill.orders_after_daily_runs(Landing.from_path(spark, path))
    return out.select(*backfill.ORDERS_INCREMENTAL_COLUMNS)


def fct_order_lines_incremental_refresh(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import backfill
    return backfill.lines_after_daily_runs(Landing.from_path(spark, path))


def merge_integrity(spark: SparkSession, path: str) -> DataFrame:
    return reports.merge_integrity(fct_order_lines_incremental_refresh(spark, path))


def incremental_vs_full_drift(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import backfill, reports as rep
    land = Landing.from_path(spark, path)
    inc = backfill.orders_after_daily_runs(land).select(*backfill.ORDERS_INCREMENTAL_COLUMNS)
    full = SalesMart(land).fct_orders.select(*backfill.ORDERS_INCREMENTAL_COLUMNS)
    return rep.fact_drift(inc, full, "order_id", "gross_revenue")


def declared_check_suite(spark: SparkSession, path: str) -> DataFrame:
    from starmart.plans import declared
    return declared.declared_check_suite(_mart(spark, path).materialize())


# -- runs that write
def load_lookup_tables(spark: SparkSession, path: str) -> DataFrame:
    from starmart.sources.lookups import load_lookup_tables as load
    return load(spark, path)[1]


def store_check_failures(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    from starmart.plans import checks
    from starmart.sources.sinks import store_failures
    failures = checks.check_line_attribution(_mart(spark, path).fct_order_lines)
    return store_failures(failures, location or home_path(spark, "audit_line_attribution", path))


def publish_if_clean(spark: SparkSession, path: str, target_root: str | None = None) -> DataFrame:
    from starmart.plans.publish import publish_if_clean as gate
    root = target_root or home_path(spark, "published", path)
    return gate(_mart(spark, path).materialize(STATE), root, run_log=f"{root}/check_results")


def daily_mart_run(spark: SparkSession, path: str, run_root: str | None = None) -> DataFrame:
    from starmart.plans.daily import daily_mart_run as run
    return run(spark, path, run_root or home_path(spark, "daily_run", path))


def quarantine_bad_orders(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Orders set aside for faults in their source rows; the facts are built from the others."""
    from starmart.plans.quarantine import quarantine
    return quarantine(_mart(spark, path), root or home_path(spark, "quarantine", path))


def daily_run_publish_report(spark: SparkSession, path: str, area: str = "clean", run_root: str | None = None,
                             run_times=tuple(dt.datetime(2026, 3, day, 8) for day in (2, 3, 4))) -> DataFrame:
    """The reports of consecutive daily runs that start from nothing, over a landing area without faults."""
    from starmart.plans.daily import daily_run
    land, root = Landing.from_path(spark, path, area), run_root or scratch_path(spark, "daily-runs")
    reports = [daily_run(spark, land, root, run_ts) for run_ts in run_times]
    return reduce(DataFrame.union, reports)


def order_line_detail(spark: SparkSession, path: str, order_ids=None) -> DataFrame:
    return reports.order_line_detail(_mart(spark, path).sold_lines, order_ids)
