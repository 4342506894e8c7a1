"""Customer and truck history captured from the stacked full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import ts_literal
from starmart.operators.scd import SnapshotResult, snapshot_check, snapshot_timestamp

# Customer columns whose change opens a new version; others (names, phone) are
# carried as they were when the version opened.
CUSTOMER_TRACKED = ("city", "postal_code", "loyalty_tier", "email", "marketing_opt_in")

SUMMARY_COLUMNS = ("extract_ts", "accepted", "source_rows", "new_keys", "changed_keys", "returned_keys",
                   "closed_missing")


def customer_snapshot(raw_customer: DataFrame, history: DataFrame | None = None,
                      last_batch=None, with_batches: bool = False) -> SnapshotResult:
    """Customer history: versions open on tracked changes and close on deletion."""
    return snapshot_check(raw_customer, "customer_id", CUSTOMER_TRACKED, stamp_col="_loaded_at",
                          batch_col="extract_ts", history=history, last_batch=last_batch,
                          hard_deletes="invalidate", with_batches=with_batches)


def truck_snapshot(raw_truck: DataFrame, history: DataFrame | None = None,
                   last_batch=None) -> SnapshotResult:
    """Truck history: a version opens whenever the source's updated_at advances."""
    return snapshot_timestamp(raw_truck, "truck_id", updated_at="updated_at",
                              batch_col="extract_ts", history=history, last_batch=last_batch)


def extracts_until(stacked: DataFrame, cutoff) -> DataFrame:
    """The extracts landed at or before ``cutoff`` (history known at that time)."""
    return stacked.filter(F.col("extract_ts") <= ts_literal(cutoff))
