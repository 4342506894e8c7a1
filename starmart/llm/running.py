"""Running totals over groups of any size, without giving a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def running_total(rows: DataFrame, group: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same group.

    Rows are dealt into ranges of (group, order), so a group with a third of all
    rows spreads over a third of the ranges; each range is summed on its own and
    only one total per range and group is accumulated across ranges.  ``group``
    columns must not be null, ``order`` must tell all rows apart and ``value``
    must be a whole number, which makes the totals exact and repeatable.
    """
    ranges = stored(rows.repartitionByRange(*group, *order)
                    .withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = (ranges.groupBy("range", *group).agg(F.sum(value).alias("total"))
             .select("range", *group, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    inside = Window.partitionBy("range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(bases, ["range", *group])
            .withColumn("before", F.col("base") + F.col("within"))
            .drop("range", "base", "within"))
