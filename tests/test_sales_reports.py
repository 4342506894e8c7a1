"""Reports over hand-worked rows, made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from starmart.functions.dates import END_OF_TIME
from starmart.plans import from_landing as fl, reports
from starmart.sources.tables import SCHEMAS

DAY = dt.date(2026, 3, 2)  # a Monday


def at(days, hour=12):
    return dt.datetime.combine(DAY, dt.time(hour)) + dt.timedelta(days=days)


def day(days):
    return DAY + dt.timedelta(days=days)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_weekly_review(spark):
    money = "decimal(38,2)"
    truck_days = spark.createDataFrame(
        [(day(d), t, t.upper(), n, D(r), D(r) - 1, D(1)) for d, t, n, r in
         [(0, "a", 2, 10), (6, "a", 1, 5), (7, "a", 1, 20), (21, "a", 1, 7), (7, "b", 3, 30)]] + [(None, "a", "A", 9, D(99), D(9), D(9))],
        f"business_date date, truck_key string, truck_name string, order_count long, gross_revenue {money}, "
        f"net_revenue {money}, gross_margin {money}")
    lines = spark.createDataFrame(
        [(day(0), "a", "Rome", D(4)), (day(1), "a", "Bonn", D(1)), (day(6), "a", "Bonn", D(3)), (day(2), "a", None, D(50)),
         (day(7), "a", "Oslo", None), (day(8), "b", "rome", D(-2)), (None, "b", "Kiel", D(9))],
        f"order_date date, truck_key string, customer_city_at_order string, line_gross_revenue {money}")
    got = {(r.week_start, r.truck_key): tuple(r)[2:] for r in reports.weekly_sales_review(truck_days, lines).collect()}
    assert got == {
        (day(0), "a"): ("A", 2, 3, D(15), D(13), D(2), None, None, "Bonn", D(4)),
        (day(7), "a"): ("A", 1, 1, D(20), D(19), D(1), D(15), D(5), None, None),
        (day(21), "a"): ("A", 1, 1, D(7), D(6), D(1), None, None, None, None),
        (day(7), "b"): ("B", 1, 3, D(30), D(29), D(1), None, None, "rome", D(-2))}


def test_settlement_credits_the_franchisee_of_the_sale(spark):
    history = spark.createDataFrame(
        [(1, "Ann", dt.datetime(1900, 1, 1), at(10)), (1, "Bob", at(10), END_OF_TIME), (2, "Ann", dt.datetime(1900, 1, 1), END_OF_TIME)],
        "truck_id long, franchisee_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    orders = spark.createDataFrame(
        [(t, ts, ts and ts.date(), D(10), D(1), D(9)) for t, ts in
         [(1, at(0)), (1, at(9)), (1, at(10)), (2, at(40)), (None, at(0)), (3, at(0)), (1, None)]],
        "truck_id long, order_ts timestamp_ntz, order_date date, gross_revenue decimal(38,2), discount_amount decimal(10,2), "
        "net_revenue decimal(38,2)")
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    assert rows(reports.franchisee_monthly_settlement(orders, history)) == sorted([
        (march, "Ann", 1, 2, D(20), D(2), D(18)), (march, "Bob", 1, 1, D(10), D(1), D(9)),
        (april, "Ann", 1, 1, D(10), D(1), D(9)), (march, None, 1, 2, D(20), D(2), D(18)),
        (None, None, 1, 1, D(10), D(1), D(9))], key=str)


def test_unattributed_sales(spark):
    history = spark.createDataFrame([(1,), (1,), (2,)], "customer_id long")
    lines = spark.createDataFrame(
        [(10, None, at(0), None, None, D(1)), (11, 9, at(0), None, None, D(2)), (12, 1, None, None, None, None),
         (13, 1, at(3), None, None, D(4)), (13, 1, at(3), None, None, D(4)), (14, 2, at(1), "k", None, D(5)),
         (15, 2, at(1), "k", "", D(6))],
        "order_id long, customer_id long, order_ts timestamp_ntz, customer_history_key string, customer_city_at_order string, "
        "line_gross_revenue decimal(21,2)").selectExpr("*", "CAST(order_ts AS DATE) AS order_date")
    assert rows(reports.unattributed_sales_by_reason(lines, history)) == [
        ("customer deleted", 2, 1, 1, D(8), day(3), day(3)), ("no city", 1, 1, 1, D(5), day(1), day(1)),
        ("no order time", 1, 1, 1, D(0), None, None), ("unknown customer", 1, 1, 1, D(2), day(0), day(0)),
        ("walk-up", 1, 1, 0, D(1), day(0), day(0))]


def test_reasons_cover_the_attribution_check(spark, small_dir):
    found = fl.unattributed_sales_by_reason(spark, small_dir).collect()
    assert sum(r.line_count for r in found) == fl.check_line_attribution(spark, small_dir).count()


def test_erased_customers_keep_their_windows_only(spark, small_dir):
    history = fl.snapshot_customer_history(spark, small_dir).collect()
    scrubbed = {(r.customer_id, r.valid_from): r for r in fl.scrubbed_customer_history(spark, small_dir).collect()}
    here = {r.customer_id for r in history if r.valid_to == END_OF_TIME}
    assert len(scrubbed) == len(history) and 0 < sum(r.is_erased for r in scrubbed.values()) < len(history)
    for r in history:
        got = scrubbed[r.customer_id, r.valid_from]
        assert got.is_erased == (r.customer_id not in here)
        for c in set(SCHEMAS["raw_customer"].fieldNames()) & set(got.asDict()):
            hidden = got.is_erased and c in ("first_name", "last_name", "email", "phone", "postal_code")
            assert got[c] == (None if hidden else r[c])


def test_order_lines_are_listed_without_customers(spark, small_dir):
    listed = fl.order_line_detail(spark, small_dir)
    assert not any("raw_customer" in file for file in listed.inputFiles())
    assert listed.count() == fl.fct_order_lines_build(spark, small_dir).count()
