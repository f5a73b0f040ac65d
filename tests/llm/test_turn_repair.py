"""Conversation repair against every possible repair, on made-up turns."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import pytest

from sitesift.llm.turn_repair import conversations_repaired, edits, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def cheapest(turns):
    """The smallest (cost, audit) over all edits with at most three inserted turns in a row."""
    best = None
    options = []
    for initial, fault in turns:
        own = [("D", 3, "")]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            own += [("K", extra, initial), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        options.append(own)
    gaps = [[("I" * n, 2 * n, "".join(roles)) for n in range(4) for roles in product("ua", repeat=n)]] * (len(turns) + 1)
    choices = [gaps[0], *(x for pair in zip(options, gaps[1:]) for x in pair)]
    partial = {"": (0, "")}
    for choice in choices:
        after = {}
        for roles, (cost, audit) in partial.items():
            for letters, price, new in choice:
                if re.fullmatch("s?(ua)*u?", roles + new):
                    end = cost + price, audit + letters
                    after[roles + new] = min(after.get(roles + new, end), end)
        partial = after
    for roles, end in partial.items():
        if re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or end, end)
    return best


@pytest.mark.parametrize("length", range(4))
def test_edits_equal_the_best_of_all_repairs(length):
    kinds = [("s", None), ("u", None), ("a", None), ("u", "truncated"), ("s", "truncated"), ("a", "blank"), ("t", None)]
    price = {"K": 0, "R": 2, "D": 3, "I": 2}
    for turns in product(kinds, repeat=length):
        audit = "".join(edits(iter(turns)))
        kept = [fault for (_, fault), e in zip(turns, audit.replace("I", "")) if e != "D"]
        assert (sum(price[e] for e in audit) + kept.count("truncated"), audit) == cheapest(turns), turns


def test_long_conversations_settle_as_they_are_read():
    turns = [("s", None), *[("u", None), ("a", None)] * 20_000, ("a", None)]
    audit = "".join(edits(iter(turns)))
    assert audit == "K" * 40_001 + "IK"


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi there.", 1), (1, 1, "assistant", "Hello!", 1), (1, 1, "assistant", "Hello!", 1),
        (1, 4, "user", " \n", 1), (1, 5, "assistant", "cut of", 1),
        (2, None, "system", "Be kind.", 1), (2, 7, "user", "Why?", 1), (2, 8, "user", None, 1), (2, 9, None, "So.", 1),
        (3, None, "user", "", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: r for r in conversations_repaired(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == 4
    assert got[1][1:] == (2, 1, 1, 1, 1, 9, "KKDDD", sha("user:Hi there.\nassistant:Hello!"))
    assert got[2][1:] == (0, 1, 0, 0, 2, 5, "KKDR", sha("system:Be kind.\nuser:Why?\nassistant:So."))
    assert got[3][1:] == (0, 1, 0, 0, 0, 3, "D", sha(""))
    assert got[4][1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    repaired = repaired_turns(turns).where("conv_id = 2 and new_role is not null").select("new_role", "text").collect()
    assert [tuple(r) for r in repaired] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]
    assert repaired_turns(turns.limit(0)).count() == 0
