"""Type 2 history (slowly changing dimensions) captured from full extracts.

A source that overwrites and deletes rows in place is landed as a stack of full
extracts, one batch per extract time.  Replaying the batches in time order turns
them into versions with validity windows ``[valid_from, valid_to)``.

The replay is not a loop over batches.  Once the accepted batches are numbered,
every decision depends only on a key's previous row, so all batches are resolved
together with window functions over one shuffle on the entity key:

* check strategy: a version opens when the key was absent from the previous
  accepted batch (new or returning key) or a tracked column differs from its
  previous row (compared raw, null-safe).  A change closes the old version where the
  new one starts; absence from an accepted batch closes it at that batch's time.
  A version starts at its row's stamp, or at the batch's time where the stamp would
  lie after the batch, before the key's last close or not after the version it ends.
* timestamp strategy: a version opens when the row's stamp is later than every
  earlier stamp of the key; absence never closes anything.

A batch holding one key on differing rows is rejected whole; identical repeated
rows count once.  Existing history joins the replay as one row per open version,
so the same code extends stored history with new batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import path_exists
from starmart.functions.dates import END_OF_TIME, START_OF_TIME, ts_literal
from starmart.functions.keys import hash_key
from starmart.operators.joins import left_join_spreading_nulls

VERSION_COLS = ("version_id", "valid_from", "valid_to", "version_updated_at")


@dataclass
class SnapshotResult:
    """Lazy outputs of one snapshot replay.

    ``history``: every version (stored source columns plus window columns).
    ``summary``: one row per batch: accepted, source_rows, new_keys, changed_keys,
    returned_keys, closed_missing.  ``events``, the rows that open or close a version, is
    what both are made from.
    """

    history: DataFrame
    summary: DataFrame
    events: DataFrame


def batch_calendar(rows: DataFrame, key: str, batch_col: str, after=None) -> DataFrame:
    """One row per batch: distinct row count, accepted flag, previous and next accepted batch.

    ``rows`` must already hold distinct rows.  The result has one row per extract
    time, a count that grows with the number of extracts, not with their size, so
    it is safe to broadcast back onto the rows.
    """
    per_key = rows.groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = (per_key.groupBy(batch_col)
                 .agg(F.sum("_n").alias("source_rows"),
                      F.max(F.col("_n") > 1).alias("_conflict")))
    cal = per_batch.withColumn("accepted", ~F.col("_conflict")).drop("_conflict")
    if after is not None:
        # The batch the stored history was built up to opens the calendar.
        anchor = rows.sparkSession.createDataFrame(
            [(after,)], f"{batch_col} timestamp_ntz").select(
            F.col(batch_col), F.lit(0).cast("bigint").alias("source_rows"),
            F.lit(True).alias("accepted"))
        cal = cal.filter(F.col(batch_col) > ts_literal(after)).unionByName(anchor)
    # Previous and next accepted batch from one window over the small calendar.
    ordered = Window.orderBy(batch_col)
    acc = F.when(F.col("accepted"), F.col(batch_col))
    return (cal
            .withColumn("_prev_batch", F.last(acc, ignorenulls=True).over(
                ordered.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_next_batch", F.first(acc, ignorenulls=True).over(
                ordered.rowsBetween(1, Window.unboundedFollowing))))


def _distinct_rows(extracts: DataFrame, key: str) -> DataFrame:
    # One hash partitioning on the entity key serves the de-duplication, the
    # conflict count and the replay window, so the replay shuffles its input once.
    return extracts.filter(F.col(key).isNotNull()).repartition(key).distinct()


def _replay_frame(extracts: DataFrame, key: str, batch_col: str, stamp_col: str,
                  history: DataFrame | None, last_batch, stamp_filter: bool):
    source_cols = [c for c in extracts.columns if c != batch_col]
    rows = _distinct_rows(extracts, key)
    if last_batch is not None:
        rows = rows.filter(F.col(batch_col) > ts_literal(last_batch))
    cal = batch_calendar(rows, key, batch_col, after=last_batch)
    # Null-safe, though null batches are left out: a plain equality would filter the extracts
    # below their shuffle, which then could not be shared with the calendar's.
    accepted = F.broadcast(cal.filter(F.col("accepted") & F.col(batch_col).isNotNull())
                           .select(F.col(batch_col).alias("_batch"), "_prev_batch", "_next_batch"))
    live = rows.join(accepted, F.col(batch_col).eqNullSafe(F.col("_batch")), "inner")
    if stamp_filter:
        live = live.filter(F.col(stamp_col).isNotNull())
    live = live.select(*source_cols, batch_col, "_prev_batch", "_next_batch",
                       F.lit(False).alias("_pseudo"),
                       F.col(stamp_col).alias("_valid_from"),
                       F.lit(None).cast("string").alias("_version_id"),
                       F.col(stamp_col).alias("_version_updated_at"))
    closed = None
    if history is not None:
        anchor_next = cal.filter(F.col(batch_col) == ts_literal(last_batch)).select("_next_batch")
        open_v = history.filter(F.col("valid_to") == ts_literal(END_OF_TIME))
        pseudo = open_v.crossJoin(F.broadcast(anchor_next)).select(
            *source_cols, ts_literal(last_batch).alias(batch_col),
            F.lit(None).cast("timestamp_ntz").alias("_prev_batch"), "_next_batch",
            F.lit(True).alias("_pseudo"), F.col("valid_from").alias("_valid_from"),
            F.col("version_id").alias("_version_id"),
            F.col("version_updated_at").alias("_version_updated_at"))
        known = history.groupBy(key).agg(
            F.lit(True).alias("_seen_before"),
            F.max(F.when(F.col("valid_to") != ts_literal(END_OF_TIME), F.col("valid_to"))).alias("_closed_before"))
        live = live.unionByName(pseudo).join(known, key, "left").fillna(
            {"_seen_before": False})
        closed = history.filter(F.col("valid_to") != ts_literal(END_OF_TIME))
    else:
        live = live.withColumns({"_seen_before": F.lit(False),
                                 "_closed_before": F.lit(None).cast("timestamp_ntz")})
    return live, cal, source_cols, closed


def _finish(events: DataFrame, key: str, batch_col: str, source_cols, cal: DataFrame,
            closed: DataFrame | None, end_of_time, with_batches: bool = False) -> SnapshotResult:
    # Most rows of an extract repeat the one before and matter no more.
    events = events.filter(F.col("_opens") | F.col("_run_end_close").isNotNull())
    versions = events.filter("_opens")
    w = Window.partitionBy(key).orderBy(batch_col)
    end = ts_literal(end_of_time)
    versions = (versions
                .withColumn("_next_is_change", F.lead("_is_change").over(w))
                .withColumn("_next_stamp", F.lead("_valid_from").over(w))
                .withColumn("_next_batch_row", F.lead(batch_col).over(w))
                .withColumn("valid_to", F.when(F.col("_next_is_change"), F.col("_next_stamp"))
                            .otherwise(F.coalesce(F.col("_run_close"), end))))
    history = versions.select(
        *source_cols,
        F.coalesce(F.col("_version_id"), hash_key(key, "_valid_from")).alias("version_id"),
        F.col("_valid_from").alias("valid_from"), "valid_to",
        F.col("_version_updated_at").alias("version_updated_at"),
        *([F.col(batch_col).alias("opened_in_batch"),
           F.when(F.col("_next_is_change"), F.col("_next_batch_row"))
           .otherwise(F.col("_run_close")).alias("closed_in_batch")] if with_batches else []))
    if closed is not None:
        history = history.unionByName(closed.select(*history.columns))
    fresh = events.filter(~F.col("_pseudo"))
    opened = (fresh.filter("_opens").groupBy(batch_col).agg(
        F.count_if(F.col("_kind") == "new").alias("new_keys"),
        F.count_if(F.col("_kind") == "changed").alias("changed_keys"),
        F.count_if(F.col("_kind") == "returned").alias("returned_keys")))
    closes = (events.filter(F.col("_run_end_close").isNotNull())
              .groupBy(F.col("_run_end_close").alias(batch_col))
              .agg(F.count(F.lit(1)).alias("closed_missing")))
    zero = F.lit(0).cast("bigint")
    summary = (cal.filter(F.col("source_rows") > 0).select(batch_col, "accepted", "source_rows")
               .join(opened, batch_col, "left").join(closes, batch_col, "left")
               .select(batch_col, "accepted", F.col("source_rows").cast("bigint").alias("source_rows"),
                       *[F.when(F.col("accepted"), F.coalesce(F.col(c).cast("bigint"), zero))
                         .otherwise(zero).alias(c)
                         for c in ("new_keys", "changed_keys", "returned_keys", "closed_missing")]))
    return SnapshotResult(history=history, summary=summary, events=events)


def _start_times(events: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Set ``_valid_from`` of every opened version, so that no two versions of a key overlap.

    Whether a change may start at its stamp depends on where the version before it
    started: at its own stamp or at its batch.  A stamp after the previous version's
    batch is always late enough and one not after the previous stamp never is; in
    between, it is if the previous version started at its stamp.  So each start follows
    from the last one that is certain, and one ordered window finds them all.
    """
    w = Window.partitionBy(key).orderBy(batch_col)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    opened = F.when(F.col("_opens"), F.struct(F.col("_valid_from").alias("stamp"), F.col(batch_col).alias("batch")))
    stamp, before = F.col("_valid_from"), F.col("_before")
    last_close = F.coalesce(F.lag("_run_end_close").over(w), "_closed_before")
    certain = (F.when(~F.col("_opens"), F.lit(None))
               .when(F.col("_pseudo"), True)
               .when(stamp.isNull() | (stamp > F.col(batch_col)), False)
               .when(~F.col("_is_change"), F.coalesce(stamp >= F.col("_last_close"), F.lit(True)))
               .when(stamp > before["batch"], True)
               .when(F.coalesce(stamp <= before["stamp"], F.lit(False)), False))
    at_stamp = F.last("_certain", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    start = F.when(at_stamp, stamp).otherwise(F.col(batch_col))
    return (events.withColumns({"_before": F.last(opened, ignorenulls=True).over(earlier), "_last_close": last_close})
            .withColumn("_certain", certain)
            .withColumn("_valid_from", start)
            .withColumn("_version_updated_at", F.when(F.col("_pseudo"), F.col("_version_updated_at"))
                        .otherwise(F.col("_valid_from"))))


def snapshot_check(extracts: DataFrame, key: str, check_cols, stamp_col: str = "_loaded_at",
                   batch_col: str = "extract_ts", history: DataFrame | None = None,
                   last_batch=None, hard_deletes: str = "invalidate",
                   end_of_time=END_OF_TIME, with_batches: bool = False) -> SnapshotResult:
    """Check strategy: open a version when any tracked column changes.

    ``history``/``last_batch`` continue stored history with batches later than
    ``last_batch``.  ``with_batches`` adds ``opened_in_batch`` and
    ``closed_in_batch`` (the batch that opened or closed each version), from which
    the history as known at any earlier time can be read off without a replay.  ``hard_deletes`` is ``invalidate`` (close versions of keys
    missing from an accepted batch at that batch's time) or ``ignore``.
    """
    if hard_deletes not in ("invalidate", "ignore"):
        raise ValueError(f"unsupported hard_deletes mode: {hard_deletes}")
    live, cal, source_cols, closed = _replay_frame(
        extracts, key, batch_col, stamp_col, history, last_batch, stamp_filter=False)
    w = Window.partitionBy(key).orderBy(batch_col)
    prev_batch_row = F.lag(batch_col).over(w)
    differs = reduce(lambda a, b: a | b,
                     [~F.lag(c).over(w).eqNullSafe(F.col(c)) for c in check_cols])
    invalidate = hard_deletes == "invalidate"
    lead_batch = F.lead(batch_col).over(w)
    events = (live
              .withColumn("_prev_row_batch", prev_batch_row)
              .withColumn("_gap", F.col("_prev_row_batch").isNull() | (
                  F.lit(invalidate) & (F.col("_prev_row_batch") != F.col("_prev_batch"))))
              .withColumn("_differs", F.coalesce(differs, F.lit(True)))
              .withColumn("_opens", F.col("_pseudo") | F.col("_gap") | F.col("_differs"))
              .withColumn("_is_change", ~F.col("_pseudo") & ~F.col("_gap") & F.col("_differs"))
              .withColumn("_kind",
                          F.when(F.col("_pseudo") | ~F.col("_opens"), F.lit(None))
                          .when(F.col("_is_change"), "changed")
                          .when(F.col("_prev_row_batch").isNull() & ~F.col("_seen_before"), "new")
                          .otherwise("returned"))
              .withColumn("_run_end_close",
                          F.when(F.lit(invalidate) & (lead_batch.isNull()
                                                      | (lead_batch != F.col("_next_batch"))),
                                 F.col("_next_batch")))
              .withColumn("_run_close", F.first("_run_end_close", ignorenulls=True).over(
                  w.rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    return _finish(_start_times(events, key, batch_col), key, batch_col, source_cols, cal, closed, end_of_time,
                   with_batches)


def snapshot_timestamp(extracts: DataFrame, key: str, updated_at: str = "updated_at",
                       batch_col: str = "extract_ts", history: DataFrame | None = None,
                       last_batch=None, end_of_time=END_OF_TIME) -> SnapshotResult:
    """Timestamp strategy: open a version when ``updated_at`` moves past the open one.

    Rows with a null ``updated_at`` are ignored, a stamp that does not advance
    changes nothing even when values differ, and keys missing from a batch keep
    their open version.
    """
    live, cal, source_cols, closed = _replay_frame(
        extracts, key, batch_col, updated_at, history, last_batch, stamp_filter=True)
    w = Window.partitionBy(key).orderBy(batch_col)
    prev_max = F.max("_valid_from").over(w.rowsBetween(Window.unboundedPreceding, -1))
    events = (live
              .withColumn("_prev_max", prev_max)
              .withColumn("_opens", F.col("_pseudo") | F.col("_prev_max").isNull()
                          | (F.col("_valid_from") > F.col("_prev_max")))
              .withColumn("_is_change", ~F.col("_pseudo") & F.col("_prev_max").isNotNull()
                          & (F.col("_valid_from") > F.col("_prev_max")))
              .withColumn("_kind",
                          F.when(F.col("_pseudo") | ~F.col("_opens"), F.lit(None))
                          .when(F.col("_is_change"), "changed")
                          .when(~F.col("_seen_before"), "new")
                          .otherwise("returned"))
              .withColumn("_run_end_close", F.lit(None).cast("timestamp_ntz"))
              .withColumn("_run_close", F.lit(None).cast("timestamp_ntz")))
    return _finish(events, key, batch_col, source_cols, cal, closed, end_of_time)


def scd_versions(history: DataFrame, key: str, valid_from: str = "valid_from",
                 valid_to: str = "valid_to", start_of_time=START_OF_TIME,
                 end_of_time=END_OF_TIME) -> DataFrame:
    """Adds version_number, is_current, is_latest_version, is_deleted_in_source and
    effective_valid_from (version 1 backdated to ``start_of_time``).

    All flags come from one window specification on the key, so Spark sorts once.
    """
    w = Window.partitionBy(key).orderBy(valid_from)
    whole = Window.partitionBy(key)
    is_current = F.col(valid_to) == ts_literal(end_of_time)
    return (history
            .withColumn("version_number", F.row_number().over(w).cast("int"))
            .withColumn("is_current", is_current)
            .withColumn("is_latest_version", F.lead(valid_from).over(w).isNull())
            .withColumn("is_deleted_in_source", ~F.max(is_current).over(whole))
            .withColumn("effective_valid_from",
                        F.when(F.col("version_number") == 1, ts_literal(start_of_time))
                        .otherwise(F.col(valid_from))))


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, ts: str,
                       valid_from: str, valid_to: str, columns, spread_by=None) -> DataFrame:
    """Left-join each fact to the version of its key whose window holds ``ts``.

    The key equality stays in the join so Spark plans a keyed (sort-merge, or
    broadcast once adaptive execution has measured the versions) join with the
    window as a residual condition, never a nested loop.  Facts with a null key
    (walk-up sales can be a large share) cannot match; instead of all hashing to
    one partition they join on a per-row hash of ``spread_by`` (else of all columns), flagged so
    it never meets a version.  It is one join over one pass of the facts, and
    adaptive execution splits hot non-null keys.
    """
    cols = list(columns)
    v = versions.select(F.col(key).alias("_pit_key"), F.col(valid_from).alias("_pit_from"),
                        F.col(valid_to).alias("_pit_to"), *cols)
    window = (F.col(ts) >= F.col("_pit_from")) & (F.col(ts) < F.col("_pit_to"))
    return (left_join_spreading_nulls(facts, v, key, "_pit_key", window, spread_by)
            .drop("_pit_key", "_pit_from", "_pit_to"))


class SnapshotStore:
    """Persisted history that grows one snapshot run at a time.

    History is the one table that cannot be rebuilt from the sources, so every run
    writes the new history beside the old one and records it in a run log only
    after the write succeeded; a failed run leaves the previous history current.
    Batches at or before the last applied one are skipped, so rerunning an applied
    extract changes nothing.  The run log also holds the per-batch summary.

    ``apply`` is a function ``(extracts, history, last_batch) -> SnapshotResult``.
    ``root`` must be on storage every executor can reach.
    """

    def __init__(self, spark, root: str, apply, batch_col: str = "extract_ts"):
        self.spark = spark
        self.root = root.rstrip("/")
        self._apply = apply
        self.batch_col = batch_col

    @property
    def log_path(self) -> str:
        return f"{self.root}/runlog"

    def run_log(self) -> DataFrame | None:
        return self.spark.read.parquet(self.log_path) if path_exists(self.spark, self.log_path) else None

    def current(self):
        """(history DataFrame or None, last applied batch or None)."""
        log = self.run_log()
        if log is None:
            return None, None
        last = log.orderBy(F.col("run_seq").desc()).select("history_path", "last_batch").first()
        if last is None:
            return None, None
        return self.spark.read.parquet(last.history_path), last.last_batch

    def apply(self, extracts: DataFrame) -> DataFrame | None:
        """Apply the batches newer than the last applied one; returns their summary."""
        import uuid
        history, last_batch = self.current()
        new = extracts if last_batch is None else extracts.filter(
            F.col(self.batch_col) > ts_literal(last_batch))
        newest = new.agg(F.max(self.batch_col).alias("m")).first().m
        if newest is None:
            return None
        result = self._apply(new, history, last_batch)
        run_id = uuid.uuid4().hex[:16]
        path = f"{self.root}/history/{run_id}"
        # Kept between the two writes, so that the extracts are replayed once.
        events = result.events.persist()
        result.history.write.mode("errorifexists").parquet(path)
        log = self.run_log()
        seq = 1 if log is None else (log.agg(F.max("run_seq")).first()[0] or 0) + 1
        summary = (result.summary
                   .withColumn("run_id", F.lit(run_id)).withColumn("run_seq", F.lit(seq))
                   .withColumn("history_path", F.lit(path))
                   .withColumn("last_batch", ts_literal(newest)))
        summary.coalesce(1).write.mode("append").parquet(self.log_path)
        events.unpersist()
        return self.spark.read.parquet(self.log_path).filter(F.col("run_id") == run_id)
