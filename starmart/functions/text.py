"""Text cleaning used by staging and dimensions.

``trim`` removes leading and trailing space characters only (tabs survive), and
case folding is the plain Unicode upper or lower case.  Nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    return F.trim(_as_col(c))


def clean_upper(c) -> Column:
    return F.upper(F.trim(_as_col(c)))


def clean_lower(c) -> Column:
    return F.lower(F.trim(_as_col(c)))


def full_name(first, last) -> Column:
    """Trimmed first name, one space, trimmed last name; null if either part is null."""
    return F.concat(clean(first), F.lit(" "), clean(last))
