"""Conversation repair against plain dynamic programming, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from winback.llm import conversation_repair as repair


def best_edits(turns: str) -> tuple[int, str]:
    """Least (cost, edits) over all edit sequences, by recursion."""
    n = len(turns) // 2

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == n and last in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]

        def take(cost, letter, *ahead):
            more, edits = rest(*ahead)
            found.append((cost + more, letter + edits))

        for role in follows.replace("s", ""):
            if inserted < 3:
                take(3, "I", i, role, inserted + 1)
        if i < n:
            initial, fault = turns[2 * i:2 * i + 2]
            take(4, "D", i + 1, last, 0)
            if fault in "-t":
                more = 3 * (fault == "t")
                if initial in follows:
                    take(more, "K", i + 1, initial, 0)
                for role in follows.replace("s", ""):
                    take(3 + more, "R", i + 1, role, 0)
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(3)
    for _ in range(3000):
        turns = "".join(rng.choice("suuaa?") + rng.choice("----tbd") for _ in range(rng.randint(0, 9)))
        assert repair.cheapest_edits(turns) == best_edits(turns), turns


def test_long_conversations():
    cost, edits = repair.cheapest_edits("u-a-" * 20_000 + "u-")
    assert (cost, len(edits)) == (3, 40_002)


def made_up_conversations():
    """(conv_id, turn, role, text) with faults of every kind."""
    return [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
        (2, 5, "user", "What?"), (2, 9, "user", "And why"), (2, 9, "assistant", "So."), (2, None, "tool", "x."),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", " \t"),
        (4, None, None, None), (5, 1, None, "No role."), (5, 2, "assistant", None), (None, 1, "user", "Hm."),
        *((6, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}. {'long ' * 2000}.") for i in range(400)),
    ]


def test_faults_and_repairs(spark):
    rows = [(*r, "clash") for r in made_up_conversations()]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, gap string")
    found = {r["conv_id"]: r for r in repair.audit_conversations(table).collect()}
    repaired: dict = {}
    for r in repair.repair_conversations(table).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert set(found) == {1, 2, 3, 4, 5, 6, None}
    counts = lambda i: tuple(found[i])[1:8]
    assert counts(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(2) == (3, 0, 0, 1, 1, 8, "DKKD")
    assert counts(3) == (0, 1, 1, 0, 1, 11, "KDDI")
    assert counts(4) == (0, 0, 0, 0, 0, 0, "")
    assert counts(5) == (0, 1, 0, 0, 1, 8, "DD")
    assert counts(None) == (0, 0, 0, 0, 0, 3, "KI")
    assert counts(6) == (0, 0, 0, 0, 0, 0, "K" * 400)
    for i, row in found.items():
        text = "\n".join(repaired.get(i, []))
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        roles = "".join(t[0] for t in repaired.get(i, []))
        assert roles.removeprefix("s").replace("ua", "") == ""
    assert repair.audit_conversations(table.limit(0)).count() == 0
