"""Data-quality checks: each check is a query whose rows are the failures.

Generic checks take column names and return the failing rows.  ``run_checks``
evaluates many checks together: each table yields the keys and failing rows of all of its
checks in one pass, and one aggregation counts them, so a suite costs one read per table and
one shuffle instead of a job per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = ("error", "warn")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- failing-row checks

def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values that occur more than once, with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1"))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is null."""
    return df.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col, values) -> DataFrame:
    """Non-null values outside ``values`` (compared exactly), with occurrence counts."""
    c = _c(col)
    return (df.filter(c.isNotNull() & ~c.isin(list(values))).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Non-null child keys with no parent, with the number of child rows holding each.

    Child rows are counted per key first (combined map-side), so a key held by a
    large share of the rows reaches the anti-join as one row, not as a hot partition.
    """
    parents = parent.select(F.col(field_).alias("_parent_key"))
    per_key = (child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id"))
               .agg(F.count(F.lit(1)).alias("child_rows")))
    return per_key.join(parents, F.col("missing_id") == F.col("_parent_key"), "left_anti")


def check_not_negative(df: DataFrame, col: str) -> DataFrame:
    """Negative values as (failing_value, occurrences); zero and null pass."""
    return (df.filter(F.col(col) < 0).groupBy(F.col(col).alias("failing_value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_expression(df: DataFrame, expression, where=None) -> DataFrame:
    """Rows where ``expression`` is false or null (optionally within ``where``)."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    rows = df if where is None else df.filter(F.expr(where) if isinstance(where, str) else where)
    return rows.filter(~F.coalesce(e, F.lit(False)))


def check_unique_combination(df: DataFrame, cols) -> DataFrame:
    """Groups of ``cols`` (nulls grouping together) holding more than one row."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("duplicate_row_count"))
            .filter("duplicate_row_count > 1"))


def check_scd2_no_overlap(df: DataFrame, entity: str, valid_from: str = "valid_from",
                          valid_to: str = "valid_to") -> DataFrame:
    """Ordered version pairs (a, b) of one entity with a.from < b.from < a.to.

    A window first flags the versions that start inside an earlier window (the
    running maximum of earlier ends exceeds their start); only flagged versions are
    joined back to their entity's versions to list the pairs, so correct history
    costs one sort and never enumerates pairs.
    """
    start_us = F.unix_micros(F.col(valid_from).cast("timestamp"))
    w = (Window.partitionBy(entity).orderBy(start_us)
         .rangeBetween(Window.unboundedPreceding, -1))
    flagged = (df.select(entity, valid_from, valid_to)
               .withColumn("_max_prev_end", F.max(valid_to).over(w))
               .filter(F.col("_max_prev_end") > F.col(valid_from)))
    a = df.select(F.col(entity).alias("_a_entity"), F.col(valid_from).alias("a_valid_from"),
                  F.col(valid_to).alias("a_valid_to"))
    b = flagged.select(F.col(entity), F.col(valid_from).alias("b_valid_from"),
                       F.col(valid_to).alias("b_valid_to"))
    pairs = b.join(a, (F.col(entity) == F.col("_a_entity"))
                   & (F.col("a_valid_from") < F.col("b_valid_from"))
                   & (F.col("a_valid_to") > F.col("b_valid_from")), "inner")
    return pairs.select(entity, "a_valid_from", "a_valid_to", "b_valid_from", "b_valid_to")


def check_scd2_one_current(df: DataFrame, entity: str, is_current: str = "is_current") -> DataFrame:
    """Entities without exactly one current version, with counts and a reason."""
    g = df.groupBy(entity).agg(F.count_if(F.col(is_current)).alias("current_version_count"),
                               F.count(F.lit(1)).alias("total_version_count"))
    return (g.filter(F.col("current_version_count") != 1)
            .withColumn("failure_reason",
                        F.when(F.col("current_version_count") == 0, "NO current version")
                        .otherwise("MULTIPLE current versions")))


def source_freshness(df: DataFrame, loaded_at: str, as_of, warn_hours: float,
                     error_hours: float) -> DataFrame:
    """Grade the newest row loaded at or before ``as_of``: pass, warn or error."""
    from starmart.functions.dates import ts_literal
    t = ts_literal(as_of)
    newest = df.filter(F.col(loaded_at) <= t).agg(F.max(loaded_at).alias("newest_loaded_at"))
    age = (F.timestamp_diff("MICROSECOND", F.col("newest_loaded_at"), t).cast("double") / 3.6e9)
    return newest.select(
        "newest_loaded_at", age.alias("age_hours"),
        F.when(F.col("newest_loaded_at").isNull() | (age > error_hours), "error")
        .when(age > warn_hours, "warn").otherwise("pass").alias("status"))


# ---------------------------------------------------------------- suites

@dataclass
class Check:
    """One declared check, as entries of keys or as a query.

    ``entries`` are (frame, key, found): a row with a key fails by itself where ``found`` is false,
    unless another entry holds the same key as found, and fails if its key repeats where
    ``found`` is null.  All entries of a suite share one aggregation.  A check without entries
    aggregates ``frame`` by ``measure`` on its own.
    """

    name: str
    frame: DataFrame | None = None
    measure: Column | None = None
    severity: str = "error"
    meta: dict = field(default_factory=dict)
    entries: list[tuple[DataFrame, Column | str, bool | None]] = field(default_factory=list)

    @classmethod
    def rows(cls, name: str, frame: DataFrame, failing, severity: str = "error",
             where=None, **meta) -> "Check":
        """Counts the rows where ``failing``, a column or SQL text, holds."""
        if isinstance(failing, str) and where is None:
            key = f"CASE WHEN {failing} THEN '' END"
        else:
            key = F.when(_c(failing) if where is None else _c(failing) & _c(where), "")
        return cls(name, severity=severity, meta=meta, entries=[(frame, key, False)])

    @classmethod
    def unique(cls, name: str, frame: DataFrame, col, severity: str = "error", **meta) -> "Check":
        """Counts the rows that share a value of ``col``, nulls aside, or of several columns, nulls included."""
        key = _text(col) if isinstance(col, str) else F.to_json(F.struct(*col), {"ignoreNullFields": "false"})
        return cls(name, severity=severity, meta=meta, entries=[(frame, key, None)])

    @classmethod
    def relationships(cls, name: str, child: DataFrame, col: str, parent: DataFrame, field_: str,
                      severity: str = "error", **meta) -> "Check":
        """Counts the child rows whose key, if not null, no parent row has."""
        return cls(name, severity=severity, meta=meta,
                   entries=[(child, _text(col), False), (parent, _text(field_), True)])

    @classmethod
    def query(cls, name: str, failing_rows: DataFrame, severity: str = "error",
              count_col: str | None = None, **meta) -> "Check":
        m = F.count(F.lit(1)) if count_col is None else F.coalesce(F.sum(count_col), F.lit(0))
        return cls(name, failing_rows, m, severity, meta)


def _text(column: str) -> str:
    return f"CAST(`{column}` AS STRING)"


def _counted_as(checks: list[Check]) -> list[int]:
    """For each check the number of the first one that counts the same keys of the same tables."""
    first: dict[tuple, int] = {}
    entries = lambda c: tuple((id(frame), key if isinstance(key, str) else id(key), found) for frame, key, found in c.entries)
    return [first.setdefault(entries(c) or (i,), i) for i, c in enumerate(checks)]


def _failures_by_key(checks: dict[int, Check]) -> DataFrame:
    """``_found`` (the check's number) and ``failures`` of checks with entries that have any.

    Each table is read once and yields the keys of all of its checks, which are counted
    together; a key held by many rows is combined before the shuffle.
    """
    tables: dict[int, tuple[DataFrame, list[str], list[Column]]] = {}
    for i, c in checks.items():
        for frame, key, found in c.entries:
            _, entries, columns = tables.setdefault(id(frame), (frame, [], []))
            if not isinstance(key, str):
                columns.append(key.alias(f"_key{i}"))
                key = f"_key{i}"
            # As text, since hundreds of column objects would take longer than the count.
            found = "NULL" if found is None else str(found)
            entries.append(f"struct({i} AS check, {key} AS key, CAST({found} AS BOOLEAN) AS found)")
    keys = reduce(DataFrame.union, [
        (frame.select("*", *columns) if columns else frame)
        .selectExpr(f"inline(array({', '.join(entries)}))").where("key IS NOT NULL")
        for frame, entries, columns in tables.values()])
    per_key = keys.groupBy("check", "key").agg(
        F.max("found").alias("found"), F.count_if(~F.coalesce("found", F.lit(False))).alias("rows"))
    failing = F.when(F.col("found").isNull(), F.col("rows") > 1).otherwise(~F.col("found"))
    return per_key.where(failing).groupBy(F.col("check").alias("_found")).agg(F.sum("rows").alias("failures"))


def run_checks(checks: list[Check], extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per check: check_name, severity, failures, status (pass or severity).

    Checks on keys and rows share one aggregation over all tables, and checks that would count
    the same keys of one table are counted once; of the others,
    those on the same frame share one pass.
    """
    for c in checks:
        if c.severity not in SEVERITIES:
            raise ValueError(f"unknown severity {c.severity!r} for {c.name}")
    queries: dict[int, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        if not c.entries:
            queries.setdefault(id(c.frame), []).append((i, c))
    parts = []
    for members in queries.values():
        agg = members[0][1].frame.agg(*[c.measure.cast("bigint").alias(f"_m{i}") for i, c in members])
        parts.append(agg.selectExpr("inline(array({}))".format(
            ", ".join(f"struct({i} AS _found, _m{i} AS failures)" for i, _ in members))))
    counted_as = _counted_as(checks)
    if any(c.entries for c in checks):
        parts.append(_failures_by_key({i: checks[i] for i in sorted(set(counted_as)) if checks[i].entries}))
    found = reduce(DataFrame.union, parts)
    listed = found.sparkSession.createDataFrame(
        [(i, counted_as[i], c.name, c.severity, *(c.meta.get(k) for k in extra_cols)) for i, c in enumerate(checks)],
        ", ".join(["_order int, _counted_as int, check_name string, severity string", *(f"{k} string" for k in extra_cols)]))
    failures = F.coalesce("failures", F.lit(0).cast("bigint"))
    return (listed.join(found, F.col("_counted_as") == F.col("_found"), "left")
            .select("_order", "check_name", "severity", failures.alias("failures"), *extra_cols,
                    F.when(failures == 0, "pass").otherwise(F.col("severity")).alias("status"))
            .orderBy("_order").drop("_order"))


def blocking_count(results: DataFrame) -> Column:
    """Aggregate over ``run_checks`` output: number of failing error-severity checks."""
    return F.count_if(F.col("status") == "error")
