"""Restatements and quarantined orders against plain Python over the landed rows."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starmart.plans import from_landing as fl
from starmart.sources.tables import Landing


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, small_dir):
    return f"{small_dir.rsplit('/', 1)[0]}/{request.param}"


def state(rows, key, cutoff=None):
    """Newest landing per key; of several at one time, the first by the other columns, nulls first."""
    best = {}
    for r in rows:
        if r[key] is not None and (cutoff is None or r["_loaded_at"] <= cutoff):
            others = [(r[c] is not None, r[c]) for c in r if c not in (key, "_loaded_at")]
            old = best.get(r[key])
            if old is None or r["_loaded_at"] > old[0]["_loaded_at"] or (
                    r["_loaded_at"] == old[0]["_loaded_at"] and others < old[1]):
                best[r[key]] = r, others
    return [r for r, _ in best.values()]


def revenue(line):
    if line["quantity"] is None or line["unit_price_usd"] is None:
        return Decimal(0)
    return (line["quantity"] * line["unit_price_usd"]).quantize(Decimal("0.01"), ROUND_HALF_UP)


def landed(spark, folder):
    land = Landing.from_path(spark, folder)
    return [[r.asDict() for r in getattr(land, t).collect()] for t in ("raw_order_header", "raw_order_line")]


def fact(headers, lines, cutoff=None):
    """Revenue of every kept order at ``cutoff``."""
    sold = defaultdict(Decimal)
    for line in state(lines, "order_line_id", cutoff):
        sold[line["order_id"]] += revenue(line)
    status = lambda h: (h["order_status"] or "").strip().upper()
    return {h["order_id"]: sold[h["order_id"]] for h in state(headers, "order_id", cutoff)
            if status(h) not in ("", "CANCELLED")}


def test_restatement(spark, folder):
    headers, lines = landed(spark, folder)
    now, days = fact(headers, lines), defaultdict(list)
    for h in state(headers, "order_id"):
        if h["order_ts"] is not None:
            days[h["order_ts"].date()].append(h["order_id"])
    got = {r.order_date: tuple(r)[1:] for r in fl.closed_day_restatement(spark, folder).collect()}
    assert got.keys() == days.keys()
    for day, orders in days.items():
        close = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1)
        seen = {h["order_id"] for h in headers if h["_loaded_at"] <= close}
        first = fact([h for h in headers if h["order_id"] in set(orders)], lines, close) if seen else {}
        want = Counter({k: Decimal(0) for k in ("first", "late", "restated", "cancelled", "final")})
        for o in orders:
            before, after = first.get(o, Decimal(0)), now.get(o, Decimal(0))
            want["first"] += before
            want["final"] += after
            kind = "late" if o not in seen else "cancelled" if o not in now else "restated"
            want[kind] += {"late": after, "cancelled": before, "restated": after - before}[kind]
        assert got[day] == tuple(want[k] for k in ("first", "late", "restated", "cancelled", "final"))
        assert got[day][0] + got[day][1] + got[day][2] - got[day][3] == got[day][4]


def test_truck_extracts_are_logged_once(spark, folder):
    root = tempfile.mkdtemp(prefix="trucks-", dir="/tmp")
    log = fl.snapshot_truck_run_log(spark, folder, root=root).collect()
    extracts = {r.extract_ts for r in Landing.from_path(spark, folder).raw_truck.select("extract_ts").distinct().collect()}
    assert len(log) == len(extracts) and {r.extract_ts for r in log} == extracts
    assert all(r.run_number == 1 + (r.extract_ts > dt.datetime(2026, 3, 6, 6)) for r in log)
    assert sum(r.new_keys + r.changed_keys for r in log) == fl.snapshot_truck_history(spark, folder).count()
    # A third and fourth run over the same extracts add nothing.
    assert sorted(fl.snapshot_truck_run_log(spark, folder, root=root).collect()) == sorted(log)


def test_a_log_is_sorted_once(spark, small_dir, capsys):
    fl.order_line_state_as_of(spark, small_dir).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
