"""Conversation repair against all possible edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from clickpulse.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, edit string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, initials and repaired text of the best of all edits."""
    found, seen, ways = [], set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        must_go, cut = not last or (role, text) in seen, last not in (".", "!", "?")
        seen.add((role, text))
        ways.append([("D", 4, None)] + [] if must_go else [("D", 4, None), ("K", 3 * cut, role)] + [("R", 3 + 3 * cut, r) for r in ("user", "assistant")])
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for gaps in itertools.product(inserts, repeat=len(turns) + 1):
        for edits in itertools.product(*ways):
            audit, out, cost = "", [], 0
            for gap, step in itertools.zip_longest(gaps, zip(edits, turns)):
                audit += "I" * len(gap)
                out += [(role, "") for role in gap]
                cost += 3 * len(gap)
                if step:
                    (edit, price, role), (_, text) = step
                    audit, cost = audit + edit, cost + price
                    out += [] if edit == "D" else [(role, text)]
            if SOUND.fullmatch("".join(role[:1] for role, _ in out)):
                found.append((cost, audit, "\n".join(f"{role}:{text}" for role, text in out)))
    return min(found)


def made_up(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["One.", "Two?", "cut", "", " \n"])) for _ in range(seed % 4)]


def test_repairs_are_the_cheapest_of_all(spark):
    wanted = {i: made_up(i) for i in range(90)}
    rows = [(i, 2 * at, role, text, "x") for i, turns in wanted.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in conversations.conversation_report(spark.createDataFrame(rows, TURNS).repartition(5)).collect()}
    assert set(got) == {i for i, turns in wanted.items() if turns}
    for i, r in got.items():
        cost, audit, text = cheapest(wanted[i])
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), wanted[i]
        assert r.gaps == len(wanted[i]) - 1
        initials = [role[:1] for role, _ in wanted[i]]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_edits_rebuild_the_conversation(spark):
    rows = [(7, 1, "user", "How are you?", "x"), (7, 2, "assistant", "Fine.", "x"), (7, 2, "assistant", "Fine.", "x"), (7, 5, "assistant", "And you?", "x")]
    edits = sorted(conversations.repair_conversations(spark.createDataFrame(rows, TURNS)).collect(), key=lambda e: e.step)
    assert [(e.edit, e.role, e.text, e.turn, e.fault) for e in edits] == [
        ("K", "user", "How are you?", 1, None), ("K", "assistant", "Fine.", 2, None), ("D", None, None, 2, "duplicate"),
        ("I", "user", "", None, None), ("K", "assistant", "And you?", 5, None),
    ]


def test_odd_rows_have_a_defined_repair(spark):
    rows = [(None, None, None, None, "x"), (None, 3, "user", "Hello.", "x"), (2**60 + 1, None, "user", "A. " * 100_000, "x"), (2**60 + 1, 4, "assistant", "B.", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit) for r in conversations.conversation_report(turns).collect()}
    assert got == {None: (0, 1, 1, 7, "DKI"), 2**60 + 1: (0, 0, 0, 0, "KK")}
    assert conversations.conversation_report(turns.limit(0)).count() == 0
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [100, 3000, 1 << 30])
def test_a_giant_conversation_is_spilled_and_read_back(monkeypatch, limit):
    monkeypatch.setattr(conversations, "SPILL_BYTES", limit)
    rng = random.Random(4)
    one = conversations.Conversation(1)
    for turn in range(400):
        one.add(turn, rng.choice(["user", "assistant"]), f"Turn {turn}.", False)
    edits = list(one.edits())
    assert [e.turn for e in edits if e.edit != "I"] == list(range(400)) and [e.step for e in edits] == list(range(len(edits)))
    assert SOUND.fullmatch("".join(e.role[0] for e in edits if e.edit != "D"))
    assert bool(one.spilled) == (limit < 1 << 30)
    assert "".join(e.edit for e in edits) == "".join(e.edit for e in _unspilled(monkeypatch))


def _unspilled(monkeypatch):
    monkeypatch.setattr(conversations, "SPILL_BYTES", 1 << 30)
    rng, one = random.Random(4), conversations.Conversation(1)
    for turn in range(400):
        one.add(turn, rng.choice(["user", "assistant"]), f"Turn {turn}.", False)
    return one.edits()
