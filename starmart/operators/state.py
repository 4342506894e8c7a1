"""Current state of an append log: the newest landing of each key.

Landing logs only ever grow; a correction or late cancellation is a new row with a
later load time.  The state at a cutoff keeps, per key, the row with the greatest
load time not after the cutoff.  Identical repeats collapse, and rows that tie on
the load time are ordered by all their columns so the pick never depends on the
order rows were read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import ts_literal


def latest_state(log: DataFrame, key: str, loaded_col: str = "_loaded_at",
                 cutoff=None) -> DataFrame:
    """Per ``key``, the row with the greatest ``loaded_col`` at or before ``cutoff``.

    One shuffle on the key and one sort after it.  Few keys land again, so it would not pay to
    sort the log before the shuffle as well, which is how Spark plans a filter on a row number.
    """
    rows = log
    if cutoff is not None:
        rows = rows.filter(F.col(loaded_col) <= ts_literal(cutoff))
    others = [c for c in log.columns if c not in (key, loaded_col)]
    order = [F.col(loaded_col).desc()] + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy(key).orderBy(*order)
    return (rows.filter(F.col(key).isNotNull())
            .withColumn("_newer", F.lag(F.lit(True)).over(w))
            .filter(F.col("_newer").isNull())
            .drop("_newer")
            .select(*log.columns))


def landing_spans(log: DataFrame, key: str, loaded_col: str = "_loaded_at") -> DataFrame:
    """Every landing with ``_until``: when the next landing of its key took its place, null if none did.

    At any moment a key's state is the landing with ``loaded_col <= moment < _until``, the same
    row that ``latest_state`` picks, so states at moments that differ from row to row
    take one pass.
    """
    others = [c for c in log.columns if c not in (key, loaded_col)]
    w = Window.partitionBy(key).orderBy(F.col(loaded_col), *[F.col(c).desc_nulls_last() for c in others])
    return log.filter(F.col(key).isNotNull()).withColumn("_until", F.lead(loaded_col).over(w))


def latest_batch(stacked: DataFrame, batch_col: str = "extract_ts") -> DataFrame:
    """Rows of the newest batch in a table of stacked full extracts (repeats kept).

    The newest batch id comes from a global max, which Spark computes with a
    partial aggregate per task, then filters the scan with it.
    """
    newest = stacked.agg(F.max(batch_col).alias("_newest"))
    return (stacked.join(F.broadcast(newest), F.col(batch_col) == F.col("_newest"), "inner")
            .drop("_newest"))
