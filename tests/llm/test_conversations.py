"""Conversation repair against all edit sequences tried one by one, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools

import pytest

from crawlkit.llm import conversations
from crawlkit.llm.conversations import Repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place long"
COSTS = {"K": 0, "R": 1, "D": 2}


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        words = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def _sound(roles):
    letters = "".join((r or " ")[0] for r in roles)
    letters = letters[letters[:1] == "s" :]
    return letters == "ua" * (len(letters) // 2) and (bool(letters) or not roles)


def brute(turns, most_inserts=3):
    """(cost, audit, lines) of the cheapest repair: every edit for every turn, inserts anywhere."""
    faults, best = _faults(turns), None
    ways = [[("D", None)] if f in ("blank", "duplicate") else [("D", None), ("K", r), ("R", "user"), ("R", "assistant")] for f, (r, _) in zip(faults, turns, strict=True)]
    for edits in itertools.product(*ways):
        for n in range(most_inserts + 1):
            for spots in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                for roles in itertools.product(("user", "assistant"), repeat=n):
                    cost, audit, lines = 5 * n, "", []
                    for i in range(len(turns) + 1):
                        for spot, role in zip(spots, roles, strict=True):
                            if spot == i:
                                audit += "I"
                                lines.append((role, ""))
                        if i < len(turns):
                            edit, role = edits[i]
                            cost += COSTS[edit] + 5 * (edit != "D" and faults[i] == "truncated")
                            audit += edit
                            lines += [] if edit == "D" else [(role, turns[i][1])]
                    if _sound([r for r, _ in lines]):
                        best = min(best or (cost, audit, lines), (cost, audit, lines))
    return best


CONVERSATIONS = {
    1: [("user", "Hi."), ("assistant", "Hello!")],
    2: [("system", "Be brief."), ("user", "Hi."), ("user", "Anyone?"), ("assistant", "Yes.")],
    3: [("assistant", "Hello!"), ("user", "Hi"), ("assistant", "So?")],
    4: [("user", "Hi."), ("user", "Hi."), ("assistant", " \t"), ("assistant", "Yes.")],
    5: [("system", "Only this.")],
    6: [("tool", "42."), (None, "What?"), ("assistant", None)],
    7: [("user", "Cut off")],
    8: [("user", "One."), ("assistant", "Two."), ("assistant", "Three."), ("user", "Four.")],
    9: [("user", ""), ("user", None)],
}


@pytest.mark.parametrize("piece", [1 << 16, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    # Turn numbers start at null and leave a gap of one before the last turn.
    rows = [(c, None if i == 0 else i + (i == len(t) - 1), r, x, "z", 1) for c, t in CONVERSATIONS.items() for i, (r, x) in enumerate(t)]
    repair = Repair(spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "z", 1)], SCHEMA).coalesce(1))
    report = {r.conv_id: r for r in repair.report().collect()}
    lines: dict[int, list] = {}
    for r in repair.edits().where("edit != 'D'").orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert report.keys() == CONVERSATIONS.keys()
    for c, turns in CONVERSATIONS.items():
        cost, audit, repaired = brute(turns)
        found, faults = report[c], _faults(turns)
        assert (found.cost, found.audit, lines.get(c, [])) == (cost, audit, repaired)
        assert (found.blank, found.duplicate, found.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [(r or " ")[0] for r, _ in turns]
        assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert found.gaps == (len(turns) > 2)
        assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_very_long_conversation_and_none(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 100)
    turns = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.", None, 0) for i in range(1001)]
    row = Repair(spark.createDataFrame(turns, SCHEMA).repartition(4)).report().collect()[0]
    assert (row.cost, row.illegal, row.gaps) == (2, 0, 0)
    assert row.audit == "K" * 1000 + "D"
    assert Repair(spark.createDataFrame([], SCHEMA)).report().count() == 0
