"""Staging: one cleaned projection per landing table (rename, trim, cast; no joins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clean, clean_lower, clean_upper, full_name
from starmart.operators.state import latest_batch, latest_state


def stg_customers(raw_customer: DataFrame) -> DataFrame:
    """The newest customer extract in staging shape; repeated rows stay."""
    latest = latest_batch(raw_customer, "extract_ts")
    return latest.select(
        "customer_id", clean("first_name").alias("first_name"), clean("last_name").alias("last_name"),
        full_name("first_name", "last_name").alias("full_name"),
        clean_lower("email").alias("email"), clean("phone").alias("phone"),
        clean("city").alias("city"), clean_upper("country").alias("country"),
        clean("postal_code").alias("postal_code"), clean_upper("loyalty_tier").alias("loyalty_tier"),
        "sign_up_date", "marketing_opt_in", F.col("_loaded_at").alias("loaded_at"))


def stg_trucks(raw_truck: DataFrame) -> DataFrame:
    """The newest truck extract in staging shape; repeated rows stay."""
    latest = latest_batch(raw_truck, "extract_ts")
    return latest.select(
        "truck_id", clean("truck_name").alias("truck_name"), clean("make").alias("make"),
        clean("model").alias("model"), F.col("year").alias("model_year"), "primary_location_id",
        clean("franchisee_name").alias("franchisee_name"), "menu_type_id",
        clean_upper("truck_status").alias("truck_status"), "updated_at",
        F.col("_loaded_at").alias("loaded_at"))


def current_locations(raw_location: DataFrame) -> DataFrame:
    """Per location, the landed row with the greatest load time (raw columns)."""
    return latest_state(raw_location, "location_id")


def current_menu(raw_menu_item: DataFrame) -> DataFrame:
    """Per menu item, the landed row with the greatest load time (raw columns)."""
    return latest_state(raw_menu_item, "menu_item_id")


def order_headers(raw_order_header: DataFrame, cutoff=None) -> DataFrame:
    """Current order headers: the newest landing of each order at ``cutoff``."""
    return latest_state(raw_order_header, "order_id", cutoff=cutoff)


def order_lines(raw_order_line: DataFrame, cutoff=None) -> DataFrame:
    """Current order lines: the newest landing of each line at ``cutoff``."""
    return latest_state(raw_order_line, "order_line_id", cutoff=cutoff)


def stg_order_headers(headers: DataFrame) -> DataFrame:
    """Cleaned codes and the business date of current headers; a null discount is 0."""
    return headers.select(
        "order_id", "truck_id", "customer_id", "location_id", "order_ts",
        F.to_date("order_ts").alias("order_date"),
        clean_upper("order_channel").alias("order_channel_code"),
        clean_upper("order_status").alias("order_status"),
        clean_upper("order_currency").alias("order_currency"),
        F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(10,2)")).alias("discount_amount"),
        F.col("_loaded_at").alias("loaded_at"))


def stg_locations(raw_location: DataFrame) -> DataFrame:
    """Landed locations with trimmed text and an upper-case country; coordinates kept."""
    return raw_location.select(
        "location_id", clean("location_name").alias("location_name"), clean("street").alias("street"),
        clean("city").alias("city"), clean("region").alias("region"),
        clean_upper("country").alias("country"), "latitude", "longitude",
        F.col("_loaded_at").alias("loaded_at"))


def stg_menu_items(raw_menu_item: DataFrame) -> DataFrame:
    """Landed menu rows with trimmed text; price and cost are today's, named as such."""
    return raw_menu_item.select(
        "menu_item_id", "menu_type_id", clean("item_name").alias("item_name"),
        clean("item_category").alias("item_category"), F.col("is_healthy_flag").alias("is_healthy"),
        F.col("cost_of_goods_usd").alias("current_cost_of_goods_usd"),
        F.col("sale_price_usd").alias("current_sale_price_usd"),
        F.col("_loaded_at").alias("loaded_at"))


def line_gross_revenue(quantity: str = "quantity", unit_price: str = "unit_price_usd"):
    """Quantity times unit price, rounded half away from zero to cents."""
    return (F.round(F.col(quantity).cast("decimal(10,0)") * F.col(unit_price), 2)
            .cast("decimal(21,2)"))


def stg_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with their gross revenue at the price they were sold for."""
    return lines.select(
        "order_line_id", "order_id", "menu_item_id", "line_number", "quantity", "unit_price_usd",
        line_gross_revenue().alias("line_gross_revenue"), F.col("_loaded_at").alias("loaded_at"))


def orders_cleaned(headers: DataFrame, channels: DataFrame, raw_location: DataFrame,
                   countries: DataFrame) -> DataFrame:
    """Cleaned current headers with the channel decoded and the location resolved to its
    city, region, country, reporting region and currency; a cancellation flag; no row dropped.

    Locations are taken at their current state (one row per id), so a location
    landed twice cannot repeat an order.  Channels and countries are validated
    lookups of fixed size; the location table is broadcast only behind a row-count
    check, otherwise joined by key.
    """
    from starmart.operators.joins import broadcast_if_small
    ch = F.broadcast(channels.select(
        F.col("channel_code").alias("_code"), F.col("channel_name").alias("order_channel_name"),
        F.col("is_digital").alias("is_digital_channel"),
        F.col("channel_group").alias("order_channel_group")))
    loc = broadcast_if_small(current_locations(raw_location).select(
        F.col("location_id").alias("_loc_id"), clean("city").alias("location_city"),
        clean("region").alias("location_region"), clean_upper("country").alias("location_country")))
    cr = F.broadcast(countries.select(F.col("country").alias("_country"),
                                      F.col("region").alias("reporting_region"),
                                      F.col("currency_code").alias("reporting_currency")))
    return (stg_order_headers(headers)
            .join(ch, F.col("order_channel_code") == F.col("_code"), "left")
            .join(loc, F.col("location_id") == F.col("_loc_id"), "left")
            .join(cr, F.col("location_country") == F.col("_country"), "left")
            .select("order_id", "truck_id", "customer_id", "location_id", "order_ts", "order_date",
                    "order_channel_code", "order_channel_name", "is_digital_channel",
                    "order_channel_group", "location_city", "location_region", "location_country",
                    "reporting_region", "reporting_currency", "order_status",
                    F.coalesce(F.col("order_status") == "CANCELLED", F.lit(False)).alias("is_cancelled"),
                    "order_currency", "discount_amount", "loaded_at"))
