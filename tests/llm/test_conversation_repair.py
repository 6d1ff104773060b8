from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

import pytest

from chainweave.llm import edit_search
from chainweave.llm.conversation_repair import repair_report
from chainweave.llm.edit_search import cheapest_edits, edited_roles

START, AFTER = "^", {"^s": "s", "^u": "u", "su": "u", "ua": "a", "au": "u"}


def _every_way(initials, faults):
    """Cheapest edits by keeping the best way to each state, insertions included."""

    def insert(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                for new in "ua":
                    to = AFTER.get(state + new)
                    if to:
                        best[to] = min(best.get(to, (10**9, "")), (cost + 5, edits + "I"))
        return best

    best = insert({START: (0, "")})
    for initial, fault in zip(initials, faults):
        ways = [(state, (cost + 2, edits + "D")) for state, (cost, edits) in best.items()]
        if fault not in "bd":
            for state, (cost, edits) in best.items():
                extra = 5 * (fault == "t")
                ways += [(AFTER.get(state + initial), (cost + extra, edits + "K"))]
                ways += [(AFTER.get(state + new), (cost + extra + 1, edits + "R")) for new in "ua"]
        best = {}
        for to, way in ways:
            if to:
                best[to] = min(best.get(to, way), way)
        best = insert(best)
    cost, edits = min(best[s] for s in (START, "a") if s in best)
    return edits, cost


@pytest.mark.parametrize("whole, segment", [(96, 6), (3, 2)])
def test_edits_are_the_cheapest_and_alphabetically_first(monkeypatch, whole, segment):
    monkeypatch.setattr(edit_search, "WHOLE", whole)
    monkeypatch.setattr(edit_search, "SEGMENT", segment)
    for n in range(5):
        for initials in product("sua?", repeat=n):
            for faults in product(".bt", repeat=n):
                assert cheapest_edits("".join(initials), "".join(faults)) == _every_way(initials, faults)


def test_long_conversations():
    draw = random.Random(3)
    for n in (97, 1500):
        initials = "".join(draw.choice("sua?") if draw.random() < 0.2 else "ua"[k % 2] for k in range(n))
        faults = "".join(draw.choice("bdt") if draw.random() < 0.2 else "." for _ in range(n))
        assert cheapest_edits(initials, faults) == _every_way(initials, faults)


def _plainly(rows):
    """One conversation's report, written out."""
    rows = sorted(((turn is not None, turn or 0), role or "", text or "") for turn, role, text in rows)
    faults, seen = "", set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults += "b" if not body else "d" if (role, text) in seen else "." if body[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(role[0] if role[:1] in ("s", "u", "a") else "?" for _, role, _ in rows)
    edits, cost = _every_way(initials, faults)
    turns = [t for (known, t), _, _ in rows if known]
    names = {"-": None, "=": None, "u": "user", "a": "assistant"}
    lines = [f"{names[new] or role}:{text}" for (_, role, text), new in zip(rows, edited_roles(initials, edits)) if new != "-"]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in "bdt"),
        sum(initials[k : k + 2] not in ("su", "ua", "au") for k in range(len(initials) - 1)), cost, edits, sha256("\n".join(lines).encode()).hexdigest())


# Chats made up for the tests.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello!")],
    2: [(0, "user", "One."), (0, "user", "One."), (None, "assistant", "First of all."), (5, "user", "cut of"), (7, "assistant", " \n")],
    3: [(None, None, None), (None, "tool", "17.")],
    4: [(k, ("user", "assistant")[k % 2], f"Message {k}{'.' if k % 7 else ''}") for k in range(300)],
    5: [(1, "user", "Do you hear me?"), (2, "user", "Do you hear me?"), (3, "user", "Yes?\t"), (4, "system", "No. ")],
}


def test_reports_equal_plain_ones(spark):
    schema = "conv_id long, turn long, role string, text string, audit string"
    rows = spark.createDataFrame([(k, *m, "extra") for k, chat in CHATS.items() for m in chat] + [(None, 1, "user", "Lost.", "")], schema)
    every = spark.createDataFrame([(k,) for k in [*CHATS, 1, 9, None]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(rows.repartition(4), every).collect()}
    assert got == {**{k: _plainly(chat) for k, chat in CHATS.items()}, 9: _plainly([])}
    assert {r.audit for r in repair_report(rows.where("false"), every).collect()} == {""}
