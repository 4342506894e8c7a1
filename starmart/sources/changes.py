"""Row changes a landing table receives from its source: appends, in-place updates
(a type 1 change or a restatement, which moves ``_loaded_at``) and hard deletes.

Each is a lazy transformation of the table's rows; ``append_rows`` can also add
the batch to a stored table without rewriting what is there.  The mart jobs never
change a landing table themselves; these functions describe, and in tests
reproduce, what the source does to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cond(condition) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def append_rows(table: DataFrame, rows: DataFrame, location: str | None = None) -> DataFrame:
    """``table`` with ``rows`` added as they are (no de-duplication), matched by column name.

    With ``location`` the batch is appended to the stored table there and the
    stored table is returned; existing files are left untouched.
    """
    batch = rows.select(*[F.col(f.name).cast(f.dataType) for f in table.schema])
    if location is None:
        return table.unionByName(batch)
    batch.write.mode("append").parquet(location)
    return table.sparkSession.read.schema(table.schema).parquet(location)


def update_where(table: DataFrame, condition, assignments: dict) -> DataFrame:
    """Rows matching ``condition`` take the assigned values; a null condition changes nothing.

    ``assignments`` maps column names to values or Columns (evaluated on the old row).
    """
    hit = F.coalesce(_cond(condition), F.lit(False))
    new = {}
    for name, value in assignments.items():
        dtype = table.schema[name].dataType
        v = value if isinstance(value, Column) else F.lit(value)
        new[name] = F.when(hit, v.cast(dtype)).otherwise(F.col(name))
    return table.withColumns(new)


def delete_where(table: DataFrame, condition) -> DataFrame:
    """Rows matching ``condition`` removed; rows where it is null survive."""
    return table.filter(~F.coalesce(_cond(condition), F.lit(False)))
