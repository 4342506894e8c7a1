"""Snapshot history against a row-by-row replay of the extract rules in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from starmart.functions.dates import END_OF_TIME
from starmart.plans.history import CUSTOMER_TRACKED, customer_snapshot, truck_snapshot
from starmart.sources.tables import SCHEMAS, read_table


def _extracts(rows, key):
    by_batch = defaultdict(set)
    for r in rows:
        if r[key] is not None:
            by_batch[r["extract_ts"]].add(tuple(sorted(r.items())))
    out = []
    for ts in sorted(by_batch):
        distinct = [dict(t) for t in by_batch[ts]]
        ids = [d[key] for d in distinct]
        out.append((ts, len(ids) == len(set(ids)), distinct))
    return out


def replay_customers(rows):
    """Sequential replay: open on tracked change, close at extract time when missing."""
    versions, open_v, last_close = [], {}, {}
    for ts, accepted, distinct in _extracts(rows, "customer_id"):
        if not accepted:
            continue
        present = set()
        for r in distinct:
            k = r["customer_id"]
            present.add(k)
            cur = open_v.get(k)
            if cur is not None and all(cur[c] == r[c] for c in CUSTOMER_TRACKED):
                continue
            start = r["_loaded_at"]
            if start > ts or start < last_close.get(k, start) or cur is not None and start <= cur["valid_from"]:
                start = ts
            if cur is not None:
                cur["valid_to"] = last_close[k] = start
            v = {c: r[c] for c in r if c != "extract_ts"}
            v.update(valid_from=start, valid_to=END_OF_TIME)
            versions.append(v)
            open_v[k] = v
        for k in list(open_v):
            if k not in present:
                open_v.pop(k)["valid_to"] = last_close[k] = ts
    return versions


def replay_trucks(rows):
    """Sequential replay: open when updated_at passes the open version; never close on absence."""
    versions, open_v = [], {}
    for ts, accepted, distinct in _extracts(rows, "truck_id"):
        if not accepted:
            continue
        for r in distinct:
            if r["updated_at"] is None:
                continue
            k = r["truck_id"]
            cur = open_v.get(k)
            if cur is not None and not r["updated_at"] > cur["valid_from"]:
                continue
            if cur is not None:
                cur["valid_to"] = r["updated_at"]
            v = {c: r[c] for c in r if c != "extract_ts"}
            v.update(valid_from=r["updated_at"], valid_to=END_OF_TIME)
            versions.append(v)
            open_v[k] = v
    return versions


def _as_set(dicts, cols):
    return sorted(tuple(d[c] for c in cols) for d in dicts)


def _check(spark, base, table, key, replay, snap):
    raw = read_table(spark, base, table)
    rows = [r.asDict() for r in raw.collect()]
    expected = replay(rows)
    got = snap(raw).history
    cols = [c for c in SCHEMAS[table].fieldNames() if c != "extract_ts"] + ["valid_from", "valid_to"]
    assert _as_set([r.asDict() for r in got.collect()], cols) == _as_set(expected, cols)
    # laws: one row per (key, valid_from), at most one open version per key
    assert got.groupBy(key, "valid_from").count().filter("count > 1").count() == 0
    opened = got.filter(F.col("valid_to") == F.lit(END_OF_TIME)).groupBy(key).count()
    assert opened.filter("count > 1").count() == 0


def test_customer_history_matches_replay(spark, small_dir):
    _check(spark, small_dir, "raw_customer", "customer_id", replay_customers, customer_snapshot)


def test_customer_history_odd_rows(spark, odd_dir):
    _check(spark, odd_dir, "raw_customer", "customer_id", replay_customers, customer_snapshot)


def test_truck_history_matches_replay(spark, odd_dir):
    _check(spark, odd_dir, "raw_truck", "truck_id", replay_trucks, truck_snapshot)


def test_incremental_application_equals_full_replay(spark, small_dir):
    """Applying extracts in two runs over stored history gives the one-pass history."""
    raw = read_table(spark, small_dir, "raw_customer")
    cut = dt.datetime(2026, 3, 1)
    first = customer_snapshot(raw.filter(F.col("extract_ts") < cut)).history
    first = spark.createDataFrame(first.collect(), first.schema)
    last = raw.filter(F.col("extract_ts") < cut).agg(F.max("extract_ts")).first()[0]
    rest = raw.filter(F.col("extract_ts") >= cut)
    both = customer_snapshot(rest, history=first, last_batch=last).history
    full = customer_snapshot(raw).history
    assert both.exceptAll(full).count() == 0 and full.exceptAll(both).count() == 0
    # rerunning an applied extract changes nothing
    again = customer_snapshot(raw, history=full, last_batch=raw.agg(F.max("extract_ts")).first()[0])
    assert again.history.exceptAll(full).count() == 0 and full.exceptAll(again.history).count() == 0


def t(day, hour=6):
    return dt.datetime(2026, 1, day, hour)


def row(cid, city, phone, loaded, extract):
    """A made-up customer row."""
    base = dict.fromkeys(SCHEMAS["raw_customer"].fieldNames())
    base.update(customer_id=cid, city=city, phone=phone, _loaded_at=loaded, extract_ts=extract,
                email="a@x", loyalty_tier="GOLD", postal_code="1", marketing_opt_in=True)
    return tuple(base.values())


def test_stamps_that_would_overlap_give_way_to_the_extract(spark):
    """Made-up extracts: a return with its old load time, changes without a new one, a load after its extract."""
    rows = [
        row(1, "Oslo", "1", t(1), t(2)), row(9, "Rome", "1", t(1), t(4)), row(1, "Oslo", "1", t(1), t(6)),   # 1 returns
        row(2, "Oslo", "1", t(1), t(2)), row(2, "Bonn", "1", t(1), t(4)), row(2, "Kiel", "1", t(3), t(6)),
        row(3, "Oslo", "1", t(3), t(2)), row(3, "Bonn", "1", t(3), t(4)), row(3, "Kiel", "1", t(5), t(6)),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["raw_customer"])
    full = customer_snapshot(raw)
    got = sorted((r.customer_id, r.valid_from, r.valid_to) for r in full.history.collect())
    assert got == [(1, t(1), t(4)), (1, t(6), END_OF_TIME),
                   (2, t(1), t(4)), (2, t(4), t(6)), (2, t(6), END_OF_TIME),
                   (3, t(2), t(3)), (3, t(3), t(5)), (3, t(5), END_OF_TIME), (9, t(1), t(6))]
    for cut in (t(2), t(4)):  # the same in two runs over stored history
        first = customer_snapshot(raw.filter(F.col("extract_ts") <= F.lit(cut))).history
        stored = spark.createDataFrame(first.collect(), first.schema)
        both = customer_snapshot(raw.filter(F.col("extract_ts") > F.lit(cut)), history=stored, last_batch=cut).history
        assert sorted((r.customer_id, r.valid_from, r.valid_to) for r in both.collect()) == got


def test_made_up_extracts(spark):
    """Made-up extracts: change, untracked change, deletion, return, rejected batch."""
    rows = [
        row(1, "Oslo", "1", t(1, 1), t(2)), row(2, "Rome", "1", t(1, 1), t(2)),
        row(1, "Oslo", "2", t(3, 1), t(4)), row(2, "Rome", "1", t(1, 1), t(4)),  # phone only
        row(1, "oslo", "2", t(5, 1), t(6)), row(2, "Rome", "1", t(1, 1), t(6)),  # case counts
        row(1, "oslo", "2", t(5, 1), t(8)),                     # 2 deleted by 8
        row(1, "Bergen", "2", t(9, 1), t(10)), row(1, "Lima", "2", t(9, 2), t(10)),  # rejected
        row(1, "oslo", "2", t(5, 1), t(12)), row(2, "Rome", "1", t(11, 1), t(12)),   # 2 returns
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["raw_customer"])
    res = customer_snapshot(raw)
    got = sorted((r.customer_id, r.city, r.valid_from, r.valid_to) for r in res.history.collect())
    assert got == [(1, "Oslo", t(1, 1), t(5, 1)), (1, "oslo", t(5, 1), END_OF_TIME),
                   (2, "Rome", t(1, 1), t(8)), (2, "Rome", t(11, 1), END_OF_TIME)]
    summary = {r.extract_ts: r for r in res.summary.collect()}
    assert summary[t(10)].accepted is False and summary[t(10)].source_rows == 2
    assert summary[t(8)].closed_missing == 1 and summary[t(12)].returned_keys == 1
    assert summary[t(6)].changed_keys == 1 and summary[t(2)].new_keys == 2
