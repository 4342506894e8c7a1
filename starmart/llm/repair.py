"""Repair of the turn order of conversations by iterative-deepening A*.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in alternation.  Its rows are kept, given another role, deleted, or joined by inserted
ones, at the least total cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# States of a repaired conversation: nothing yet, a system turn, open user turn, answered.
START, OPENED, ASKED, ANSWERED = range(4)
WANTED = "uuau"
AFTER = {"s": OPENED, "u": ASKED, "a": ANSWERED}

# Per row one letter for the search: its role's initial, upper case if the text is cut off,
# "-" if it has to go and "." or ":" (cut off) if it has no role to keep.


def row_codes(roles: list[str], texts: list[str]) -> tuple[str, int, int, int]:
    """The letter of every row, and how many are blank, duplicates and truncated.

    A row counts for its first fault: no text, the same role and text seen earlier, or
    a text that does not end in a full stop, exclamation or question mark.
    """
    seen, codes, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        end = text.rstrip(SPACE)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else
                 "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in AFTER else "."
        codes.append("-" if fault in ("blank", "duplicate") else
                     initial if not fault else ":" if initial == "." else initial.upper())
    return "".join(codes), *faults.values()


def _edits(code: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a row (or at the end, ""), in ASCII order: letter, cost, rows used, next state."""
    if code:
        yield "D", DELETE, 1, state
    wanted = WANTED[state]
    yield "I", INSERT, 0, AFTER[wanted]
    if code and code != "-":
        extra, role = (TRUNCATED, code.lower()) if code.isupper() or code == ":" else (0, code)
        if role == wanted or role == "s" and state == START:
            yield "K", KEEP + extra, 1, AFTER[role]
        yield "R", REROLE + extra, 1, AFTER[wanted]


def least_costs(codes: str) -> list[list[int]]:
    """For every state, what the rows from each on cost at least.

    The cost of an easier task, where a conversation may stop anywhere, also after a
    question; so it is never above the true one, and rarely far below it.
    """
    start, user, answer = ([0] * (len(codes) + 1) for _ in range(3))
    for i in range(len(codes) - 1, -1, -1):
        after = {START: start[i + 1], OPENED: user[i + 1], ASKED: answer[i + 1], ANSWERED: user[i + 1]}
        start[i], user[i], answer[i] = (
            min(cost + after[to] for _, cost, used, to in _edits(codes[i], state) if used)
            for state in (START, ANSWERED, ASKED))
        start[i] = min(start[i], INSERT + answer[i])
        user[i], answer[i] = min(user[i], INSERT + answer[i]), min(answer[i], INSERT + user[i])
    return [start, user, answer, user]


@lru_cache(1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest repair, the ASCII-least of equals.

    Depth-first search in ASCII order under a bound on the cost, which rises by one until
    a path is accepted.  A table holds, for each state that failed, how much it had left
    to spend, so that it is tried again only with more.
    """
    if not codes:
        return 0, ""
    ahead = least_costs(codes)
    n, bound = len(codes), ahead[START][0]
    failed: dict[tuple[int, int], int] = {}
    while True:
        # Each level of the path: row, state, cost so far, edits still to try.
        path, letters = [(0, START, 0, _edits(codes[:1], START))], []
        while path:
            row, state, cost, edits = path[-1]
            edit = next(edits, None)
            if edit is None:
                failed[row, state] = bound - cost
                path.pop()
                if letters:
                    letters.pop()
                continue
            letter, price, used, state = edit
            row, cost = row + used, cost + price
            if cost + ahead[state][row] > bound:
                continue
            if row == n and state in (START, ANSWERED):
                return cost, "".join(letters) + letter
            if failed.get((row, state), -1) < bound - cost:
                letters.append(letter)
                path.append((row, state, cost, _edits(codes[row:row + 1], state)))
        bound += 1


def repaired(roles: list[str], texts: list[str], edits: str) -> list[dict[str, str]]:
    """The turns that ``edits`` leave."""
    turns, at, state = [], 0, START
    for edit in edits:
        if edit != "D":
            role = roles[at] if edit == "K" else ROLES[WANTED[state]]
            turns.append({"role": role, "text": "" if edit == "I" else texts[at]})
            state = AFTER[role[0]]
        at += edit != "I"
    return turns


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` rows, ``illegal`` neighbours, ``cost``, ``audit`` (the edits) and ``turns``, the
    repaired conversation.  Rows go by turn, nulls first, then by role and text.  Null roles
    and texts count as a single space, which is no role and no text; rows without a
    conversation form one of their own; an empty table gives none.  Only one conversation
    at a time is held in memory.
    """
    result = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "turns array<struct<role: string, text: string>>")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                rows = batch.column("rows")[at].values
                numbers, roles, texts = (rows.field(f).to_pylist() for f in ("turn", "role", "text"))
                known = {t for t in numbers if t is not None}
                codes, *faults = row_codes(roles, texts)
                cost, audit = cheapest_edits(codes)
                values = [max(known) - min(known) + 1 - len(known) if known else 0, *faults,
                          sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
                          repaired(roles, texts, audit)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").slice(at, 1), *(pa.array([v], t) for v, t in zip(values, types))],
                    ["conv_id", *names])

    schema = to_arrow_schema(StructType.fromDDL(result))
    names, types = schema.names, schema.types
    blank = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("rows"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(repair, f"conv_id {kind}, {result}")
