"""Conversations here are made up and damaged on purpose."""

import random
import re
from itertools import product

from starmart.llm.repair import cheapest_edits, repair_conversations, row_codes

TURNS = "conv_id long, turn long, role string, text string, cost string"


def every_repair(rows):
    """The cheapest edits by trying all ways to treat every row, with up to two insertions anywhere."""
    best = None
    gaps = [""] * (len(rows) + 1)
    spots = [()] + [(i,) for i in range(len(gaps))] + [(i, j) for i in range(len(gaps)) for j in range(i, len(gaps))]
    for inserted in spots:
        for what in product("DKR", repeat=len(rows)):
            cost, tokens = 5 * len(inserted), []
            for i in range(len(rows) + 1):
                tokens += [("I", "ua")] * inserted.count(i)
                if i < len(rows):
                    initial, fault = rows[i]
                    if fault in ("blank", "duplicate") and what[i] != "D":
                        break
                    cost += {"D": 2, "K": 0, "R": 1}[what[i]] + (5 if fault == "truncated" and what[i] != "D" else 0)
                    tokens.append((what[i], {"D": "", "K": initial, "R": "ua"}[what[i]]))
            else:
                audit = "".join(t for t, _ in tokens)
                if (best is None or (cost, audit) < best) and any(
                        re.fullmatch("(s?(ua)+)?", "".join(o)) for o in product(*(c or [""] for _, c in tokens))):
                    best = cost, audit
    return best


def test_edits_equal_trying_everything():
    rng = random.Random(3)
    letters = {(i, f): "-" if f in ("blank", "duplicate") else
               {"x": ".", None: i}.get(i, i) if not f else ":" if i == "x" else i.upper()
               for i in "suax" for f in ("blank", "duplicate", "truncated", None)}
    for _ in range(250):
        rows = [(rng.choice("suuaaax"), rng.choice(["blank", "truncated", None, None, None, "duplicate"]))
                for _ in range(rng.randrange(6))]
        assert cheapest_edits("".join(letters[r] for r in rows)) == every_repair(rows), rows


def test_long_conversations_take_little_time():
    rng = random.Random(8)
    codes = "".join(rng.choice("ua" if rng.random() < .9 else "UA-s.:") for _ in range(20_000))
    cost, audit = cheapest_edits(codes)
    assert len(audit) - audit.count("I") == len(codes)
    assert cost == 2 * audit.count("D") + 5 * audit.count("I") + audit.count("R") + 5 * sum(
        c.isupper() or c == ":" for c, e in zip(codes, audit.replace("I", "")) if e != "D")


def test_first_fault_counts():
    rows = [("user", "Hi."), ("user", "Hi."), ("user", " \n"), ("user", " \n"), ("assistant", "Hi. \t"), ("assistant", "and"),
            ("tool", "so"), ("user", " ")]
    assert row_codes(*zip(*rows)) == ("u---aA:U", 2, 1, 3)


def test_conversations_come_out_repaired(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Where?"), (1, 4, "assistant", "Here!"),
            (2, 0, "assistant", "Lost."), (3, None, None, None), (None, 0, "system", "Be kind."), (None, 1, "user", "Ok?"),
            (None, 2, "assistant", "Yes.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, "") for r in rows], TURNS)).collect()}
    assert got.keys() == {1, 2, 3, None}
    assert got[1][1:8] == (2, 0, 0, 0, 1, 2, "DKK")
    assert [tuple(t) for t in got[1].turns] == [("user", "Where?"), ("assistant", "Here!")]
    assert got[2][1:8] == (0, 0, 0, 0, 0, 2, "D") and got[2].turns == []
    assert got[3][1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert got[None].audit == "KKK" and len(got[None].turns) == 3
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
