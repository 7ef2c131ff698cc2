"""Conversation repair against a plain search over all edits, and on odd rows."""

from __future__ import annotations

import random
import re

import pytest

from redress.llm.conversation_repair import SEGMENT_TURNS, apply_edits, cheapest_edits, repair_conversations


def plain_repair(turns):
    """Cheapest, then least, audit by states row by row, with up to two insertions between turns."""
    legal = re.compile(r"(s?(ua)+)?")
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def inserted(ways):
        for _ in range(2):
            for state, (cost, audit) in list(ways.items()):
                for role in "ua":
                    if (state, role) in follows:
                        new = follows[state, role]
                        ways[new] = min(ways.get(new, (10**9, "")), (cost + 3, audit + "I"))
        return ways

    ways = inserted({"": (0, "")})
    for initial, fault in turns:
        after = {}
        for state, (cost, audit) in ways.items():
            options = [(state, 4, "D")]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                options += [(follows[state, role], extra, "K") for role in initial if (state, role) in follows]
                options += [(follows[state, role], 3 + extra, "R") for role in "ua" if (state, role) in follows]
            for new, price, edit in options:
                after[new] = min(after.get(new, (10**9, "")), (cost + price, audit + edit))
        ways = inserted(after)
    best = min(ways[state] for state in ("", "a") if state in ways)
    roles, _ = apply_edits([{"u": "user", "a": "assistant", "s": "system"}.get(i, i) for i, _ in turns], [""] * len(turns), best[1])
    assert legal.fullmatch("".join(r[0] for r in roles))
    return best


@pytest.mark.parametrize("longest", [6, 12, 4 * SEGMENT_TURNS])
def test_edits_equal_a_plain_search(longest):
    rng = random.Random(longest)
    for _ in range(1500 if longest < 20 else 60):
        n = rng.randint(0, longest)
        turns = tuple((rng.choice("uuuaaas "), rng.choice("----tbd")) for _ in range(n))
        assert cheapest_edits(turns) == plain_repair(turns), turns


def test_conversations_with_every_fault(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 3, "user", "One."), (2, 4, "assistant", "cut off"), (2, 5, "assistant", " \n"),
        (3, None, None, None), (3, None, "user", "Late."),
        (4, 7, "assistant", "Alone!"),
        (None, 0, "user", "Nobody's."),
    ]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 11, "KDKD"),
        3: (0, 1, 0, 0, 1, 7, "DKI"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert [tuple(t) for t in found[2].repaired] == [("user", "One."), ("assistant", "cut off")]
    assert [tuple(t) for t in found[4].repaired] == [("user", ""), ("assistant", "Alone!")]


def test_long_conversation_and_empty_table(spark):
    table = spark.range(30_001).selectExpr(
        "7L AS conv_id", "CAST(id AS INT) AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text"
    )
    (row,) = repair_conversations(table).collect()
    assert (row.cost, row.audit) == (3, "K" * 30_001 + "I") and len(row.repaired) == 30_002
    assert repair_conversations(table.limit(0)).collect() == []
