"""Surrogate and calendar keys.

Surrogate keys are hashes of the natural key, so a fact can compute the foreign
key of any dimension without looking the dimension up (no join, no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null field before hashing, and the separator placed
# between the fields of a multi-column key.
NULL_TOKEN = "_DBT_NULL_"
KEY_SEPARATOR = "-"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*cols) -> Column:
    """Lower-case hex MD5 of the fields' text, joined by a separator; never null.

    A null field hashes as ``NULL_TOKEN``; a single-field key is the MD5 of that
    field's text, so ``hash_key("customer_id")`` is the MD5 of the id's decimal text.
    """
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws(KEY_SEPARATOR, *parts)
    return F.md5(text)


def date_key(c) -> Column:
    """Integer calendar key such as 20260227 for a date or timestamp (null stays null)."""
    d = F.to_date(_as_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
