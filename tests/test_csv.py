"""Landed CSV loading: typing, null tokens, quotes, padding and rejects."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from starmart.sources.csv import parse_landed_csv
from starmart.sources.tables import SCHEMAS


def test_made_up_lines(spark):
    # Made-up landed file with quoted, padded, null-token and broken lines.
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    text = "\n".join([
        "order_line_id,order_id,menu_item_id,line_number,quantity,unit_price_usd,_loaded_at",
        '1,10,100,1,2,"3.50",2026-01-06 05:00:00',
        "  2 , 10 ,NULL, 2 ,null,,2026-01-06 05:00:00.250000",
        "2 , 10 ,NULL, 2 ,null,,2026-01-06 05:00:00.250000",
        ",10,100,3,1,1.00,2026-01-06 05:00:00",
        "4,10,100,4,many,1.00,2026-01-06 05:00:00",
        "5,10,100,5,1,1.00,not a time",
    ])
    with open(f"{folder}/part-0.csv", "w") as fh:
        fh.write(text + "\n")
    rows, rejects = parse_landed_csv(spark, folder, SCHEMAS["raw_order_line"], "order_line_id")
    got = sorted(tuple(r) for r in rows.collect())
    t = dt.datetime(2026, 1, 6, 5)
    assert got == [(1, 10, 100, 1, 2, decimal.Decimal("3.50"), t),
                   (2, 10, None, 2, None, None, t + dt.timedelta(microseconds=250000)),
                   (2, 10, None, 2, None, None, t + dt.timedelta(microseconds=250000))]
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["null key order_line_id", "unreadable _loaded_at", "unreadable quantity"]


def test_a_line_is_parsed_once(spark, capsys):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    for rows in parse_landed_csv(spark, folder, SCHEMAS["raw_order_line"], "order_line_id"):
        rows.explain()
        assert capsys.readouterr().out.count("from_csv(") == 1
