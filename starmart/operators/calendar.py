"""Calendar dimension built from a date spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import date_key


def date_spine(spark: SparkSession, start, n_days: int) -> DataFrame:
    """One row per day from ``start``: ``n_days`` rows, generated in parallel by range."""
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    return spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start="2026-01-01", n_days: int = 1096, as_of=None) -> DataFrame:
    """Calendar parts, period bounds and weekend/today flags; Sunday is day 0."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    today = F.lit(as_of.date() if isinstance(as_of, dt.datetime) else as_of)
    d = F.col("date_day")
    dow = (F.dayofweek(d) - 1).cast("int")
    return date_spine(spark, start, n_days).select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year_number"), F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"), F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"), dow.alias("day_of_week_number"),
        F.date_format(d, "EEE").alias("day_of_week_name"),
        F.weekofyear(d).alias("week_of_year"), F.date_format(d, "yyyy-MM").alias("year_month"),
        F.trunc(d, "month").alias("month_start_date"), F.last_day(d).alias("month_end_date"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        dow.isin(0, 6).alias("is_weekend"),
        (d == today).alias("is_today") if as_of is not None else F.lit(None).cast("boolean").alias("is_today"))
