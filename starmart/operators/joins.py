"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Largest dimension, in rows, that is shipped whole to every executor: at the
# ~100 bytes a row of the slim menu and location projections, about 50 MB.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting at most ``max_rows + 1`` rows of ``df``.

    Beyond the bound the plain DataFrame is returned and Spark plans a shuffled
    join, with adaptive execution splitting skewed keys.  Meant for dimensions
    whose size does not grow with the facts (menus, locations, calendars).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                              condition=None, spread_by=None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key`` (and ``condition``).

    A null key matches nothing, but in a shuffled join every null-key row would
    hash to one partition; a large share of them (walk-up sales) makes that task
    the whole job.  Null-key rows therefore join on a hash of their own columns,
    flagged so they never meet a right row.  ``spread_by`` names columns that tell the rows
    apart; without it the hash needs every column, also those nobody reads later.  It stays one keyed join over a single
    pass of ``left`` (no second branch recomputing its lineage), and adaptive
    execution still splits hot non-null keys or broadcasts a right side it has
    measured as small.
    """
    ktype = "bigint" if isinstance(left.schema[left_key].dataType, IntegralType) else "string"
    no_key = F.col(left_key).isNull()
    spread = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])
    lf = left.select("*", no_key.alias("_lj_lnull"),
                     F.when(no_key, spread.cast(ktype)).otherwise(F.col(left_key).cast(ktype))
                     .alias("_lj_lkey"))
    rt = right.select("*", F.lit(False).alias("_lj_rnull"),
                      F.col(right_key).cast(ktype).alias("_lj_rkey"))
    cond = (F.col("_lj_lnull") == F.col("_lj_rnull")) & (F.col("_lj_lkey") == F.col("_lj_rkey"))
    if condition is not None:
        cond = cond & condition
    return lf.join(rt, cond, "left").drop("_lj_lnull", "_lj_lkey", "_lj_rnull", "_lj_rkey")
