"""The sales model: named metrics over the line fact and five current-state dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.metrics import DimensionTable, Metric, SemanticModel, metric_query


def _ratio(num: str, den: str):
    return lambda r: F.when(r[den] != 0, r[num].cast("double") / r[den].cast("double"))


# Other names that business users give to metrics and dimensions.
SYNONYMS = {
    "revenue": "total_revenue", "sales": "total_revenue", "turnover": "total_revenue",
    "margin": "total_margin", "profit": "total_margin", "gross profit": "total_margin",
    "margin percent": "gross_margin_pct", "profitability": "gross_margin_pct",
    "units": "total_units", "units sold": "total_units", "items sold": "total_units",
    "orders": "order_count", "number of orders": "order_count", "transactions": "order_count",
    "aov": "avg_order_value", "average basket": "avg_order_value", "average spend": "avg_order_value",
    "customer": "customer_name",
    "city": "customer_city", "customer city": "customer_city", "where the customer lives": "customer_city",
    "tier": "loyalty_tier", "membership level": "loyalty_tier",
    "truck": "truck_name", "van": "truck_name",
    "operator": "franchisee", "owner": "franchisee",
    "product": "item_name", "dish": "item_name",
    "category": "item_category", "food type": "item_category",
    "pitch": "location_name", "site": "location_name",
    "trading city": "trading_city", "location city": "trading_city",
    "date": "order_date", "day": "order_date", "weekday": "day_of_week_name",
    "channel": "order_channel", "how it was ordered": "order_channel",
}


def sales_model(lines: DataFrame, dim_customer: DataFrame, dim_truck: DataFrame,
                dim_menu_item: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> SemanticModel:
    """Revenue, cost, margin and units of sold lines; revenue is before order discounts."""
    tables = {
        "dim_customer": DimensionTable(dim_customer, "customer_key", "customer_key"),
        "dim_truck": DimensionTable(dim_truck, "truck_key", "truck_key"),
        "dim_menu_item": DimensionTable(dim_menu_item, "menu_item_key", "menu_item_key"),
        "dim_location": DimensionTable(dim_location, "location_key", "location_key"),
        "dim_date": DimensionTable(dim_date, "date_key", "date_key"),
    }
    dimensions = {
        "customer_name": ("dim_customer", "full_name"), "customer_city": ("dim_customer", "city"),
        "loyalty_tier": ("dim_customer", "loyalty_tier"), "region": ("dim_customer", "region"),
        "truck_name": ("dim_truck", "truck_name"), "franchisee": ("dim_truck", "franchisee_name"),
        "truck_status": ("dim_truck", "truck_status"),
        "item_name": ("dim_menu_item", "item_name"), "item_category": ("dim_menu_item", "item_category"),
        "is_healthy": ("dim_menu_item", "is_healthy"),
        "location_name": ("dim_location", "location_name"), "trading_city": ("dim_location", "city"),
        "order_date": ("dim_date", "date_day"), "month_name": ("dim_date", "month_name"),
        "day_of_week_name": ("dim_date", "day_of_week_name"), "is_weekend": ("dim_date", "is_weekend"),
        "order_channel": (None, "order_channel_name"),
    }
    money = lambda c: (lambda: F.sum(c).cast("decimal(38,2)"))
    metrics = {
        "total_revenue": Metric(agg=money("line_gross_revenue")),
        "total_cogs": Metric(agg=money("line_cogs")),
        "total_margin": Metric(agg=money("line_gross_margin")),
        "total_units": Metric(agg=lambda: F.sum("quantity").cast("bigint")),
        "order_count": Metric(agg=lambda: F.count_distinct("order_id").cast("bigint")),
        "gross_margin_pct": Metric(derive=_ratio("total_margin", "total_revenue"),
                                   needs=("total_margin", "total_revenue")),
        "avg_order_value": Metric(derive=_ratio("total_revenue", "order_count"),
                                  needs=("total_revenue", "order_count")),
    }
    return SemanticModel(lines, tables, dimensions, metrics, SYNONYMS)


def metrics_totals(model: SemanticModel) -> DataFrame:
    return metric_query(model, ["total_revenue", "order_count", "avg_order_value"])


def metrics_by_truck(model: SemanticModel) -> DataFrame:
    return (metric_query(model, ["total_revenue", "total_units", "order_count"], by=["truck_name"])
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("truck_name").asc_nulls_last()))


def metrics_by_category_weekday(model: SemanticModel) -> DataFrame:
    return (metric_query(model, ["total_revenue", "total_margin", "gross_margin_pct"],
                         by=["item_category", "day_of_week_name"])
            .orderBy(F.col("item_category").asc_nulls_last(), F.col("day_of_week_name").asc_nulls_last()))


def metrics_by_city_tier(model: SemanticModel) -> DataFrame:
    return (metric_query(model, ["total_revenue", "order_count"], by=["customer_city", "loyalty_tier"])
            .orderBy(F.col("customer_city").asc_nulls_last(), F.col("loyalty_tier").asc_nulls_last()))


def metrics_daily_trend(model: SemanticModel) -> DataFrame:
    return (metric_query(model, ["total_revenue", "order_count", "total_units"], by=["order_date"])
            .orderBy(F.col("order_date").asc_nulls_last()))


def revenue_by_region_and_channel(model: SemanticModel) -> DataFrame:
    """A typical named-metric request: revenue, orders and order value by region and channel."""
    return (metric_query(model, ["revenue", "orders", "aov", "gross_margin_pct"],
                         by=["region", "channel"])
            .orderBy(F.col("region").asc_nulls_last(), F.col("channel").asc_nulls_last()))


def gold_customer_spend(model: SemanticModel) -> DataFrame:
    """What customers of the gold tier spend, one row per name."""
    found = metric_query(model, ["turnover", "number of orders", "AOV"], by=["customer"],
                         where={"membership level": "GOLD"})
    return found.toDF("customer_name", "total_revenue", "order_count", "avg_order_value")
