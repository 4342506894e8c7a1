"""Declared schemas of the landing and lookup tables, and a typed reader.

Reading with an explicit schema (never inferred) keeps every job's types stable:
ids are 64-bit, money is ``decimal(10,2)`` and timestamps are zone-less.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import ts_literal

_L, _I, _S, _B, _D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "raw_customer": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("phone", _S),
        ("city", _S), ("country", _S), ("postal_code", _S), ("loyalty_tier", _S),
        ("sign_up_date", _D), ("marketing_opt_in", _B), ("_loaded_at", _TS), ("extract_ts", _TS)),
    "raw_truck": _schema(
        ("truck_id", _L), ("truck_name", _S), ("make", _S), ("model", _S), ("year", _I),
        ("primary_location_id", _L), ("franchisee_name", _S), ("menu_type_id", _L),
        ("truck_status", _S), ("updated_at", _TS), ("_loaded_at", _TS), ("extract_ts", _TS)),
    "raw_location": _schema(
        ("location_id", _L), ("location_name", _S), ("street", _S), ("city", _S), ("region", _S),
        ("country", _S), ("latitude", T.DecimalType(9, 4)), ("longitude", T.DecimalType(9, 4)),
        ("_loaded_at", _TS)),
    "raw_menu_item": _schema(
        ("menu_item_id", _L), ("menu_type_id", _L), ("item_name", _S), ("item_category", _S),
        ("cost_of_goods_usd", _MONEY), ("sale_price_usd", _MONEY), ("is_healthy_flag", _B),
        ("_loaded_at", _TS)),
    "raw_order_header": _schema(
        ("order_id", _L), ("truck_id", _L), ("customer_id", _L), ("location_id", _L),
        ("order_ts", _TS), ("order_channel", _S), ("order_status", _S), ("order_currency", _S),
        ("discount_amount", _MONEY), ("_loaded_at", _TS)),
    "raw_order_line": _schema(
        ("order_line_id", _L), ("order_id", _L), ("menu_item_id", _L), ("line_number", _I),
        ("quantity", _L), ("unit_price_usd", _MONEY), ("_loaded_at", _TS)),
    "country_region": _schema(("country", _S), ("region", _S), ("currency_code", _S)),
    "loyalty_tier_benefit": _schema(
        ("loyalty_tier", _S), ("tier_rank", _I), ("discount_pct", T.DecimalType(4, 2)),
        ("free_delivery", _B)),
    "order_channel_map": _schema(
        ("channel_code", _S), ("channel_name", _S), ("is_digital", _B), ("channel_group", _S)),
}

RAW_TABLES = ("raw_customer", "raw_truck", "raw_location", "raw_menu_item",
              "raw_order_header", "raw_order_line")
LOOKUP_TABLES = ("country_region", "loyalty_tier_benefit", "order_channel_map")


def read_table(spark: SparkSession, base_path: str, name: str, area: str = "raw") -> DataFrame:
    """Scan one landing or lookup table stored as Parquet under ``base_path``.

    ``area`` is the prefix of the landing tables' files, where a folder holds several areas.
    """
    file = name.replace("raw_", f"{area}_", 1) if name in RAW_TABLES else name
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path.rstrip('/')}/{file}.parquet")


@dataclass
class Landing:
    """The six landing tables and three lookups of one environment, as lazy DataFrames."""

    raw_customer: DataFrame
    raw_truck: DataFrame
    raw_location: DataFrame
    raw_menu_item: DataFrame
    raw_order_header: DataFrame
    raw_order_line: DataFrame
    country_region: DataFrame
    loyalty_tier_benefit: DataFrame
    order_channel_map: DataFrame

    @classmethod
    def from_path(cls, spark: SparkSession, base_path: str, area: str = "raw") -> "Landing":
        return cls(**{n: read_table(spark, base_path, n, area) for n in RAW_TABLES + LOOKUP_TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def until(self, moment) -> "Landing":
        """What had landed at ``moment``."""
        seen = {}
        for name in RAW_TABLES:
            rows = self.table(name)
            for stamp in {"_loaded_at", "extract_ts"} & set(rows.columns):
                rows = rows.filter(F.col(stamp) <= ts_literal(moment))
            seen[name] = rows
        return replace(self, **seen)

    def orders_since(self, moment) -> "Landing":
        """Only orders with a header or line landed after ``moment``, with all of their landings.

        A line counts with every order it ever named, so its newest landing is always there.
        """
        late = lambda log: log.filter(F.col("_loaded_at") > ts_literal(moment)).select("order_id")
        orders = late(self.raw_order_header).union(late(self.raw_order_line)).distinct()
        lines = self.raw_order_line.join(orders, "order_id", "left_semi").select("order_line_id").distinct()
        return replace(self, raw_order_header=self.raw_order_header.join(orders, "order_id", "left_semi"),
                       raw_order_line=self.raw_order_line.join(lines, "order_line_id", "left_semi"))
