"""The whole sales mart over one landing area, built lazily table by table.

Every attribute is a lazy DataFrame; nothing runs until an action.  Tables that
feed several others (history, current state, dimensions) are built once per
``SalesMart`` and Spark reuses identical exchanges inside one plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.calendar import dim_date
from starmart.plans import marts
from starmart.plans.history import customer_snapshot, extracts_until, truck_snapshot
from starmart.plans.staging import order_headers, order_lines
from starmart.sources.tables import Landing

# Calendar of the mart: three years from the first day of business.
CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_DAYS = 1096

# What the published tables are made from.  Jobs that only count or sum a fact, or publish it,
# store these: a stored fact takes more room than building it again from them.
STATE = ("customer_history", "truck_history", "headers", "lines", "dim_menu_item")


class SalesMart:
    """Staging, history, dimensions and facts of the food-truck sales mart.

    ``as_of`` is the run time used for durations and today's flags; ``cutoff``
    (optional) limits order state and customer history to what had landed then,
    which is how a past daily run saw the sources.  Stored history (from a
    ``SnapshotStore``) can be passed in instead of replaying the extracts.
    """

    def __init__(self, landing: Landing, as_of=marts.DEFAULT_AS_OF, cutoff=None,
                 customer_history: DataFrame | None = None,
                 truck_history: DataFrame | None = None):
        self.landing = landing
        if customer_history is not None:
            self.__dict__["customer_history"] = customer_history
        if truck_history is not None:
            self.__dict__["truck_history"] = truck_history
        self.as_of = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        self.cutoff = cutoff

    @classmethod
    def from_path(cls, spark: SparkSession, base_path: str, area: str = "raw", **kw) -> "SalesMart":
        return cls(Landing.from_path(spark, base_path, area), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.landing.raw_customer.sparkSession

    # -- history
    @cached_property
    def customer_history(self) -> DataFrame:
        raw = self.landing.raw_customer
        if self.cutoff is not None:
            raw = extracts_until(raw, self.cutoff)
        return customer_snapshot(raw).history

    @cached_property
    def truck_history(self) -> DataFrame:
        raw = self.landing.raw_truck
        if self.cutoff is not None:
            raw = extracts_until(raw, self.cutoff)
        return truck_snapshot(raw).history

    # -- current state of the order logs
    @cached_property
    def headers(self) -> DataFrame:
        return order_headers(self.landing.raw_order_header, self.cutoff)

    @cached_property
    def lines(self) -> DataFrame:
        return order_lines(self.landing.raw_order_line, self.cutoff)

    # -- dimensions
    @cached_property
    def dim_customer_history(self) -> DataFrame:
        return marts.dim_customer_history(self.customer_history, self.landing.loyalty_tier_benefit,
                                          self.as_of)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.customer_history, self.landing.loyalty_tier_benefit,
                                  self.landing.country_region)

    @cached_property
    def dim_truck(self) -> DataFrame:
        return marts.dim_truck(self.truck_history, self.landing.raw_location)

    @cached_property
    def dim_truck_history(self) -> DataFrame:
        return marts.dim_truck_history(self.truck_history, self.landing.raw_location, self.as_of)

    @cached_property
    def dim_location(self) -> DataFrame:
        return marts.dim_location(self.landing.raw_location, self.landing.country_region)

    @cached_property
    def dim_menu_item(self) -> DataFrame:
        return marts.dim_menu_item(self.landing.raw_menu_item)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, CALENDAR_START, CALENDAR_DAYS, self.as_of)

    @cached_property
    def broadcast_menu(self) -> bool:
        """The menu's size check, done once per mart."""
        return marts.menu_fits_broadcast(self.dim_menu_item)

    # -- facts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.headers, self.lines, self.dim_menu_item,
                                self.landing.order_channel_map, self.broadcast_menu)

    @cached_property
    def fct_order_lines(self) -> DataFrame:
        return marts.fct_order_lines(self.headers, self.lines, self.dim_menu_item,
                                     self.dim_customer_history, self.landing.order_channel_map,
                                     self.broadcast_menu)

    @cached_property
    def sold_lines(self) -> DataFrame:
        """The line fact without sale-time attribution (what today's metrics read)."""
        return marts.sold_lines(self.headers, self.lines, self.dim_menu_item,
                                self.landing.order_channel_map, self.broadcast_menu)

    def materialize(self, names=("customer_history", "truck_history", "headers", "lines",
                                 "dim_customer_history", "dim_customer", "dim_truck",
                                 "dim_truck_history", "dim_location", "dim_menu_item",
                                 "fct_orders", "fct_order_lines"),
                    root: str | None = None) -> "SalesMart":
        """Write the named tables once, in order, as Parquet under ``root`` and read them back.

        ``root`` defaults to a fresh folder under the session's shared checkpoint
        folder.  Later tables are then built from the stored earlier ones, and every
        job that reads several of them (check suites, row counts) scans stored data
        instead of re-deriving each layer; a lost executor costs a re-read, not a
        recomputation of the lineage.  Each table is computed exactly once (an eager
        RDD checkpoint would compute it twice), and the stored files give the
        optimizer real sizes for its join choices.
        """
        from starmart.session import scratch_path
        root = (root or scratch_path(self.spark, "mart")).rstrip("/")
        for name in names:
            path = f"{root}/{name}"
            getattr(self, name).write.mode("errorifexists").option("compression", "zstd").parquet(path)
            self.__dict__[name] = self.spark.read.parquet(path)
        return self

    @cached_property
    def sales_model(self):
        from starmart.plans.semantic import sales_model
        return sales_model(self.sold_lines, self.dim_customer, self.dim_truck,
                           self.dim_menu_item, self.dim_location, self.dim_date)

    @cached_property
    def agg_daily_truck_performance(self) -> DataFrame:
        return marts.agg_daily_truck_performance_from_state(
            self.headers, self.lines, self.dim_menu_item, self.dim_truck, self.dim_date,
            self.broadcast_menu)
