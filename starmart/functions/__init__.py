"""Column expressions shared by every mart job."""

from starmart.functions.keys import date_key, hash_key, NULL_TOKEN
from starmart.functions.text import clean, clean_lower, clean_upper, full_name
from starmart.functions.dates import (END_OF_TIME, START_OF_TIME, date_boundaries,
                                      ts_literal)

__all__ = ["date_key", "hash_key", "NULL_TOKEN", "clean", "clean_lower", "clean_upper",
           "full_name", "END_OF_TIME", "START_OF_TIME", "date_boundaries", "ts_literal"]
