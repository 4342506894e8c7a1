import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.metrics import metric_query
from starmart.plans.semantic import sales_model


@pytest.fixture(scope="module")
def model(spark):
    """Five made-up order lines with small dimensions."""
    day = dt.date(2026, 3, 1)
    lines = spark.createDataFrame(
        [(1, "a", "t", 10.0, 1, 1, "Web", day), (1, "a", "t", 5.0, 2, 1, "Web", day), (2, "b", "t", 7.0, 1, 2, "Kiosk", day),
         (3, None, "u", 3.0, 1, 2, None, day), (4, "c", "u", 0.0, 1, 1, "Web", day)],
        "order_id long, customer_key string, truck_key string, line_gross_revenue double, quantity long, date_key int, "
        "order_channel_name string, order_date date").withColumn("line_cogs", F.lit(1)).withColumn(
        "line_gross_margin", F.col("line_gross_revenue") - 1)
    customers = spark.createDataFrame([("a", "Ann", "Oslo", "GOLD", "North"), ("b", "Bo", "Rome", "SILVER", "South"),
                                       ("c", "Cy", "Rome", "GOLD", None)],
                                      "customer_key string, full_name string, city string, loyalty_tier string, region string")
    trucks = spark.createDataFrame([("t", "Taco", "F1", "ACTIVE"), ("u", "Udon", "F2", "RETIRED")],
                                   "truck_key string, truck_name string, franchisee_name string, truck_status string")
    dates = spark.createDataFrame([(1, dt.date(2026, 1, 5), "January", "Monday", False), (2, dt.date(2026, 1, 10), "January", "Saturday", True)],
                                  "date_key int, date_day date, month_name string, day_of_week_name string, is_weekend boolean")
    return sales_model(lines, customers, trucks, trucks, trucks, dates)


def test_filters_take_any_dimension_from_its_table(model):
    total = lambda **where: [tuple(r) for r in metric_query(model, ["Turnover", "transactions"], where=where).collect()]
    assert total(truck_name="Taco") == [(22, 2)]
    assert total(tier="GOLD") == [(15, 2)]
    assert total(order_date=dt.date(2026, 1, 10)) == [(10, 2)]
    assert total(order_date=lambda d: d < dt.date(2026, 1, 10), van="Taco") == [(15, 1)]
    assert total(channel="Web") == [(15, 2)]
    with pytest.raises(KeyError):
        total(colour="red")


def test_synonyms_give_the_same_groups(model):
    plain = metric_query(model, ["total_revenue", "avg_order_value"], by=["loyalty_tier"], where={"customer_name": "Ann"})
    spoken = metric_query(model, ["SALES", "average basket"], by=["membership level"], where={"Customer": "Ann"})
    assert [tuple(r) for r in plain.collect()] == [tuple(r) for r in spoken.collect()] == [("GOLD", 15, 15.0)]
