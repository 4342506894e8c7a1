"""Physical plans: keyed joins only, no Python evaluation, no joins a request does not need."""

import tempfile

from starmart.operators.metrics import metric_query
from starmart.plans import from_landing as fl, marts
from starmart.plans.history import customer_snapshot
from starmart.plans.mart import SalesMart
from starmart.sources.tables import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_fact_joins_are_keyed_and_stay_in_the_jvm(spark, small_dir):
    m = SalesMart.from_path(spark, small_dir)
    plan = _plan(m.fct_order_lines)
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert m.fct_order_lines.count() == m.sold_lines.count()


def test_metric_requests_join_only_what_they_name(spark, small_dir):
    model = SalesMart.from_path(spark, small_dir).sales_model
    totals = _plan(metric_query(model, ["total_revenue", "order_count"]))
    for table in ("raw_customer", "raw_truck", "raw_location"):
        assert table not in totals
    by_truck = _plan(metric_query(model, ["total_revenue"], ["truck_name"]))
    assert "raw_truck" in by_truck and "raw_customer" not in by_truck
    by_city = _plan(metric_query(model, ["total_revenue"], ["customer_city"]))
    assert "raw_customer" in by_city and "raw_truck" not in by_city


def _fixed_plan(spark, df_of, capsys) -> str:
    """The plan as it is without re-planning at run time, which shows what exchanges share."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df_of().explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return capsys.readouterr().out


def test_extracts_are_shuffled_once(spark, capsys):
    folder = tempfile.mkdtemp(prefix="extracts-", dir="/tmp")
    spark.createDataFrame([], SCHEMAS["raw_customer"]).write.mode("overwrite").parquet(folder)
    extracts = spark.read.schema(SCHEMAS["raw_customer"]).parquet(folder)
    plan = _fixed_plan(spark, lambda: customer_snapshot(extracts).history, capsys)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_line_keys_are_hashed_after_every_shuffle(spark, capsys):
    empty = lambda name: spark.createDataFrame([], SCHEMAS[name])
    menu, history = (spark.createDataFrame([], schema) for schema in (
        "menu_item_id long, menu_item_key string, item_name string, item_category string, is_healthy boolean, "
        "current_cost_of_goods_usd decimal(10,2)",
        "customer_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, customer_history_key string, city string, "
        "loyalty_tier string, postal_code string, country string, version_number int, is_current boolean"))
    plan = _fixed_plan(spark, lambda: marts.fct_order_lines(
        empty("raw_order_header"), empty("raw_order_line"), menu, history, broadcast_menu=True), capsys)
    top, below = plan.split("Exchange hashpartitioning", 1)
    assert "order_line_key" in top and "order_line_key" not in below


def test_counts_do_not_store_the_facts(spark, small_dir, monkeypatch):
    stored, materialize = [], SalesMart.materialize
    monkeypatch.setattr(SalesMart, "materialize", lambda mart, names=("fct_orders",), **kw: (
        stored.extend(names), materialize(mart, names, **kw))[1])
    fl.layer_row_counts(spark, small_dir)
    fl.publish_if_clean(spark, small_dir, tempfile.mkdtemp(prefix="published-", dir="/tmp"))
    assert stored and not {"fct_orders", "fct_order_lines"} & set(stored)
