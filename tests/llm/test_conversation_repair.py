"""All turns in this file are made up."""
import hashlib
import itertools
import random

import pytest

from matchguard.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string"


def brute(turns):
    """The cheapest repair among all, as (cost, edits, repaired lines)."""
    nexts = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def paths(i, last, inserts):
        if i == len(turns) and last in ("", "a"):
            yield 0, "", ()
        for role in nexts[last]:
            if inserts < 4 and role != "s":
                for cost, edits, lines in paths(i, role, inserts + 1):
                    yield cost + 3, "I" + edits, (f"{names[role]}:", *lines)
        if i == len(turns):
            return
        t = turns[i]
        for cost, edits, lines in paths(i + 1, last, inserts):
            yield cost + 4, "D" + edits, lines
        if t.fault in ("blank", "duplicate"):
            return
        cut = 3 if t.fault == "truncated" else 0
        for role in nexts[last]:
            for cost, edits, lines in paths(i + 1, role, inserts):
                if t.role[:1] == role:
                    yield cost + cut, "K" + edits, (f"{t.role}:{t.text}", *lines)
                if role != "s":
                    yield cost + cut + 3, "R" + edits, (f"{names[role]}:{t.text}", *lines)

    return min(paths(0, "", 0))


def repaired(turns):
    repair = cr.Repair()
    edits = [e for t in turns for e in repair.take(t)]
    cost, rest = repair.end()
    edits += rest
    return cost, "".join(e.kind for e in edits), tuple(f"{e.role}:{e.turn.text if e.turn else ''}" for e in edits if e.kind != "D")


def test_repairs_are_the_cheapest_of_all():
    kinds = [(role, fault) for role in ("system", "user", "assistant", "tool") for fault in (None, "truncated", "blank")]
    rng = random.Random(5)
    cases = [[c] for c in kinds] + list(itertools.product(kinds, kinds)) + [rng.choices(kinds[:10], k=rng.randint(3, 5)) for _ in range(150)]
    for case in cases:
        turns = [cr.Turn(i, role, f"text {i}", fault) for i, (role, fault) in enumerate(case)]
        assert repaired(turns) == brute(turns), case


def test_only_undecided_turns_stay_in_memory():
    repair, held = cr.Repair(), 0
    for i in range(20_000):
        list(repair.take(cr.Turn(i, ("user", "assistant", "assistant")[i % 3], "x.", None)))
        held = max(held, *(len(cr._undecided(e)) for _, e in repair.best.values()))
    assert held < 20
