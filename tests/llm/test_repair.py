"""Repair of conversations against a search through all edits. All turns are
made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from quarry.llm import repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cost, edits and result of the best repair, by trying all of them with
    up to two inserted turns in a place."""
    best = None
    gaps = ["", "u", "a", "ua", "au"]

    def go(i, cost, audit, out):
        nonlocal best
        if best and cost > best[0]:
            return
        for gap in gaps:
            now = cost + 3 * len(gap), audit + "I" * len(gap), out + [(repair.ROLES[g], "") for g in gap]
            if i == len(turns):
                if SOUND.fullmatch("".join(role[:1] for role, _ in now[2])) and (best is None or now[:2] < best[:2]):
                    best = now
                continue
            role, text, fault = turns[i]
            go(i + 1, now[0] + 4, now[1] + "D", now[2])
            if fault not in ("blank", "duplicate"):
                more = now[0] + 3 * (fault == "truncated")
                go(i + 1, more, now[1] + "K", now[2] + [(role, text)])
                for new in repair.ROLES.values():
                    go(i + 1, more + 3, now[1] + "R", now[2] + [(new, text)])

    go(0, 0, "", [])
    return best


def run(turns, settle_every=256):
    *edits, cost = repair.repair(turns, settle_every)
    return cost, "".join(e.kind for e in edits), [(e.role, e.text) for e in edits if e.role is not None]


def test_cheapest_repair_of_all_short_conversations():
    for n in range(4):
        for roles in product("sua ", repeat=n):
            turns = [(role, str(i), "") for i, role in enumerate(roles)]
            assert run(turns, 1) == cheapest(turns), roles


def test_cheapest_repair_with_faults():
    rnd = random.Random(12)
    for _ in range(60):
        turns = [(rnd.choice(("system", "user", "assistant", "tool")), str(i), rnd.choice(("", "", *repair.FAULTS))) for i in range(4)]
        assert run(turns, rnd.choice((1, 2, 256))) == cheapest(turns), turns


def test_long_conversations_settle_early():
    rnd = random.Random(13)
    turns = [(rnd.choice(("user", "assistant", "assistant")), str(i), rnd.choice(repair.FAULTS)) for i in range(5000)]
    assert run(turns, 1) == run(turns, 64) == run(turns, 10_000)
    edits = repair.repair(iter(turns[:600]), 256)
    assert next(edits) is not None


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([
        (1, 1, "user", "Hi there."), (1, 3, "user", "Hi there."), (1, 3, "assistant", "Hello, I"), (1, 9, "assistant", " \n"),
        (2, None, None, None), (2, None, "system", "Be kind."),
        (3, 5, "user", "w " * 50_000 + "."), (3, 6, "assistant", "Long."), (None, 1, "user", "Who?"),
    ], "conv_id long, turn int, role string, text string").selectExpr("*", "1 as fault", "2 as copy", "3 as cost")


def test_report(spark, turns):
    digest = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns).collect()}
    # in conversation 1 the assistant's turn 3 comes before the user's, which repeats turn 1
    assert found[1] == (6, 1, 1, 1, 0, 11, "KKDD", digest("user:Hi there.", "assistant:Hello, I"))
    assert found[2] == (0, 1, 0, 0, 1, 8, "DD", digest())
    assert found[3][:7] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Who?", "assistant:"))
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_repaired_turns_agree_with_the_report(turns):
    audits = {r.conv_id: r.audit for r in repair.repair_report(turns).collect()}
    rows = repair.repaired_turns(turns).orderBy("conv_id", "position").collect()
    for conv_id, audit in audits.items():
        own = [r for r in rows if r.conv_id == conv_id]
        assert "".join(r.edit for r in own) == audit
        assert SOUND.fullmatch("".join(r.role[0] for r in own if r.role))
