"""Laws of the published facts and reports, on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import from_landing as fl
from starmart.plans.mart import SalesMart
from starmart.plans import reports


def test_attribution_totals_and_laws(spark, small_dir):
    m = SalesMart.from_path(spark, small_dir)
    lines = m.fct_order_lines.cache()
    ac = reports.attribution_comparison(lines, m.dim_customer).collect()
    total = lines.agg(F.sum("line_gross_revenue")).first()[0]
    assert sum(r.revenue_point_in_time or 0 for r in ac) == total
    current = lines.join(m.dim_customer.select("customer_key"), "customer_key").agg(
        F.sum("line_gross_revenue")).first()[0]
    assert sum(r.revenue_current_state or 0 for r in ac) == current
    for r in ac:
        assert r.difference == (r.revenue_point_in_time or 0) - (r.revenue_current_state or 0)


def test_line_fact_grain_and_revenue_ties(spark, small_dir):
    m = SalesMart.from_path(spark, small_dir)
    assert m.fct_order_lines.groupBy("order_line_id").count().filter("count > 1").count() == 0
    assert fl.check_revenue_ties(spark, small_dir).count() == 0
    rec = fl.order_line_reconciliation(spark, small_dir)
    assert rec.filter(F.col("sum_of_line_revenue").isNotNull() & (F.col("difference") != 0)).count() == 0


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_point_in_time_matches_brute_force(spark, request, where):
    m = SalesMart.from_path(spark, request.getfixturevalue(where))
    versions = {}
    for v in m.dim_customer_history.collect():
        versions.setdefault(v.customer_id, []).append(v)
    for r in m.fct_order_lines.select("order_line_id", "customer_id", "order_ts",
                                      "customer_history_key").collect():
        hits = [v for v in versions.get(r.customer_id, [])
                if r.order_ts is not None and v.valid_from <= r.order_ts < v.valid_to]
        assert (hits[0].customer_history_key if hits else None) == r.customer_history_key


def test_metrics_agree_with_fact(spark, small_dir):
    lines = SalesMart.from_path(spark, small_dir).fct_order_lines
    tot = fl.metrics_totals(spark, small_dir).first()
    assert tot.total_revenue == lines.agg(F.sum("line_gross_revenue")).first()[0]
    assert tot.order_count == lines.select("order_id").distinct().count()
    by_truck = fl.metrics_by_truck(spark, small_dir).collect()
    assert sum(r.total_revenue for r in by_truck) == tot.total_revenue
    revs = [r.total_revenue for r in by_truck]
    assert revs == sorted(revs, reverse=True)


def test_status_counts_and_customer_state(spark, small_dir):
    c = fl.customer_status_counts(spark, small_dir).first()
    assert c.active_customers + c.erased_customers == c.all_customers
    st = fl.customer_state_as_of(spark, small_dir)
    assert st.groupBy("customer_id").count().filter("count > 1").count() == 0


def test_checks_find_injected_faults(spark, small_dir):
    from starmart.operators import quality as q
    # Made-up rows with one fault of each kind.
    df = spark.createDataFrame([(1, 5, "A"), (1, -2, "B"), (None, 3, "Z")], "k long, n long, s string")
    assert q.check_unique(df, "k").count() == 1
    assert q.check_not_null(df, "k").count() == 1
    assert q.check_not_negative(df, "n").first().failing_value == -2
    assert sorted(r.value for r in q.check_accepted_values(df, "s", ["A"]).collect()) == ["B", "Z"]
    assert q.check_expression(df, "n > 0").count() == 1
    hist = spark.createDataFrame(
        [(1, "2026-01-01", "2026-02-01"), (1, "2026-01-15", "9999-12-31"), (2, "2026-01-01", "2026-01-05"),
         (2, "2026-01-05", "9999-12-31")], "e long, f string, t string").select(
        "e", F.to_timestamp_ntz("f").alias("valid_from"), F.to_timestamp_ntz("t").alias("valid_to"))
    assert [r.e for r in q.check_scd2_no_overlap(hist, "e").collect()] == [1]
    res = q.run_checks([q.Check.rows("n.not_negative", df, F.col("n") < 0),
                        q.Check.rows("k.not_null", df, F.col("k").isNull(), severity="warn"),
                        q.Check.query("k.unique", q.check_unique(df, "k"), count_col="occurrences")])
    assert [(r.check_name, r.failures, r.status) for r in res.collect()] == [
        ("n.not_negative", 1, "error"), ("k.not_null", 1, "warn"), ("k.unique", 2, "error")]


def test_equal_checks_are_counted_once(spark):
    from starmart.operators import quality as q
    ids = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    checks = [q.Check.unique("source.id", ids, "id"), q.Check.rows("id.small", ids, "id > 1"),
              q.Check.unique("staged.id", ids, "id", severity="warn")]
    assert q._counted_as(checks) == [0, 1, 0]
    assert [(r.check_name, r.failures, r.status) for r in q.run_checks(checks).collect()] == [
        ("source.id", 2, "error"), ("id.small", 1, "error"), ("staged.id", 2, "warn")]


def test_truck_report_arrival_and_version_history(spark, small_dir):
    m = SalesMart.from_path(spark, small_dir)
    agg = m.agg_daily_truck_performance
    rep = fl.truck_performance_report(spark, small_dir).collect()
    assert len(rep) == agg.count()
    keys = [(r.business_date, r.truck_name) for r in rep]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0], k[1] is None, k[1] or ""))
    arr = fl.order_arrival(spark, small_dir)
    assert arr.count() == m.fct_orders.count()
    some = [r.order_id for r in m.fct_orders.select("order_id").limit(3).collect()]
    one = reports.order_arrival(m.fct_orders, some).collect()
    assert sorted(r.order_id for r in one) == sorted(some)
    for r in one:
        assert r.arrived_in_warehouse is not None
    detail = reports.order_line_detail(m.fct_order_lines, some[:1]).collect()
    assert len(detail) == m.fct_order_lines.filter(F.col("order_id") == some[0]).count()
    hist = fl.customer_version_history(spark, small_dir).collect()
    pairs = [(r.customer_id, r.version_number) for r in hist]
    assert pairs == sorted(pairs) and len(hist) == m.dim_customer_history.count()
    trucks = fl.truck_version_history(spark, small_dir).collect()
    assert [(r.truck_id, r.version_number) for r in trucks] == sorted(
        (r.truck_id, r.version_number) for r in trucks)


def test_orders_cleaned_keeps_every_order_once(spark, small_dir):
    from starmart.plans import staging
    from starmart.sources.tables import Landing
    land = Landing.from_path(spark, small_dir)
    headers = staging.order_headers(land.raw_order_header)
    cleaned = staging.orders_cleaned(headers, land.order_channel_map, land.raw_location,
                                     land.country_region)
    assert cleaned.count() == headers.count()
    assert cleaned.select("order_id").distinct().count() == headers.count()
    regions = {r.country: r.region for r in land.country_region.collect()}
    for r in cleaned.filter(F.col("location_country").isNotNull()).select(
            "location_country", "reporting_region").distinct().collect():
        assert regions.get(r.location_country) == r.reporting_region
    lines = staging.stg_order_lines(staging.order_lines(land.raw_order_line))
    bad = lines.filter(F.col("line_gross_revenue") != F.round(
        F.col("quantity") * F.col("unit_price_usd"), 2))
    assert bad.count() == 0


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_truck_day_table_from_state_equals_fact_definition(spark, request, where):
    from starmart.plans import marts
    m = SalesMart.from_path(spark, request.getfixturevalue(where))
    by_facts = marts.agg_daily_truck_performance(m.fct_orders, m.fct_order_lines, m.dim_truck,
                                                 m.dim_date)
    by_state = m.agg_daily_truck_performance
    assert [(f.name, f.dataType) for f in by_state.schema] == [
        (f.name, f.dataType) for f in by_facts.schema]
    assert by_state.exceptAll(by_facts).count() == 0
    assert by_facts.exceptAll(by_state).count() == 0
