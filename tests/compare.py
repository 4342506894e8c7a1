"""Helpers: run a DuckDB statement over landing tables and compare with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("raw_customer", "raw_truck", "raw_location", "raw_menu_item", "raw_order_header",
          "raw_order_line", "country_region", "loyalty_tier_benefit", "order_channel_map")


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def same_rows(df, base: str, sql: str) -> tuple[bool, str]:
    cols, drows = duck_rows(base, sql)
    srows = [tuple(r) for r in df.collect()]
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {cols} vs {df.columns}"
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return True, ""
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, f"spark={len(srows)} duckdb={len(drows)} only spark={only_s} only duckdb={only_d}"
