"""Property: the window-based snapshot equals a row-by-row replay on random extracts.

The extracts are made up for the test: up to five full extracts of three
customers, with repeated identical rows, a key landed twice on differing rows
(which rejects the extract), deletions, returns, case-only and null changes, and
load times that stand still, go back or lie after the extract.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions.dates import END_OF_TIME
from starmart.plans.history import customer_snapshot
from starmart.sources.tables import SCHEMAS
from tests.test_snapshots import replay_customers

COLS = SCHEMAS["raw_customer"].fieldNames()
ENTRY = st.tuples(st.integers(1, 3), st.sampled_from(["Oslo", "oslo", None]),
                  st.sampled_from(["1", "2"]), st.booleans(), st.integers(-5, 2))
EXTRACTS = st.lists(st.lists(ENTRY, max_size=5), min_size=1, max_size=6)


def _rows(extracts):
    out = []
    for n, entries in enumerate(extracts):
        extract_ts = dt.datetime(2026, 1, 2 + 2 * n, 6)
        for key, city, phone, twice, moved in entries:
            row = dict.fromkeys(COLS)
            row.update(customer_id=key, city=city, phone=phone, email="a@x", loyalty_tier="GOLD",
                       postal_code="1", marketing_opt_in=True, extract_ts=extract_ts,
                       _loaded_at=extract_ts + dt.timedelta(days=moved))
            out += [row] * (2 if twice else 1)
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(EXTRACTS)
def test_snapshot_equals_replay(spark, extracts):
    rows = _rows(extracts)
    raw = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], SCHEMAS["raw_customer"])
    got = customer_snapshot(raw).history.collect()
    cols = [c for c in COLS if c != "extract_ts"] + ["valid_from", "valid_to"]
    want = replay_customers(rows)
    order = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted((tuple(r[c] for c in cols) for r in got), key=order) == sorted(
        (tuple(v[c] for c in cols) for v in want), key=order)
    open_keys = [r.customer_id for r in got if r.valid_to == END_OF_TIME]
    assert len(open_keys) == len(set(open_keys))
