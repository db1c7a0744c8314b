"""Conversation repairs against trying all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import conversation_repair as cr

TURN = st.builds(str.__add__, st.sampled_from("suax"), st.sampled_from("-tbr"))


def _all_repairs(turns: list[str]):
    """Cost and letters of every repair with at most two new turns at a place."""
    new = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    own = []
    for initial, fault in turns:
        options = [("D", 3, "")]
        if fault not in "br":
            extra = fault == "t"
            options += [("K", extra, initial), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        own.append(options)
    for choice in itertools.product(*own):
        for added in itertools.product(new, repeat=len(turns) + 1):
            roles = letters = ""
            cost = 2 * sum(map(len, added))
            for before, (letter, price, role) in zip(added, [*choice, ("", 0, "")]):
                roles += "".join(before) + role
                letters += "I" * len(before) + letter
                cost += price
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, letters


@settings(max_examples=60, deadline=None)
@given(turns=st.lists(TURN, max_size=3))
def test_repairs_are_the_best_of_all(turns):
    assert cr.cheapest_edits(turns) == min(_all_repairs(turns))


@settings(max_examples=300, deadline=None)
@given(turns=st.lists(TURN, min_size=1, max_size=14), block=st.integers(1, 6))
def test_blocks_together_give_the_repair_of_the_whole(turns, block):
    codes = ["".join(turns[i : i + block]) for i in range(0, len(turns), block)]
    chain = cr._chain([cr._routes(c, i == 0, i == len(codes) - 1) for i, c in enumerate(codes)])
    assert (sum(r["cost"] for r in chain), "".join(r["letters"] for r in chain)) == cr.cheapest_edits(turns)


def test_long_conversations_take_one_look_at_each_turn():
    turns = ["u-", "ut", "xr", "a-", "st"] * 400
    cost, letters = cr.cheapest_edits(turns)
    assert len(letters.replace("I", "")) == len(turns) and cost > 0


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Where is it?"), (1, 2, "assistant", "There."),
    (2, 0, "user", "Hello."), (2, 3, "user", "Are you there?"), (2, 4, "assistant", "Yes, what"), (2, 5, "assistant", " \n"),
    (3, None, "user", "First."), (3, 7, "assistant", "Reply."), (3, 7, "assistant", "Reply."), (3, 9, None, None),
    (4, 0, "user", ""),
    (None, 0, "user", "Nowhere."),
]


@pytest.mark.parametrize("block", [2, 200])
def test_tables_of_repaired_conversations(spark, block):
    df = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "conv_id long, turn long, role string, text string, n int, conv string").repartition(4)
    found = cr.repair(df, block=block)
    assert {r["conv"]: tuple(r)[1:] for r in found.conversations.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 0, 1, 2, 6, "KIKKD"),
        3: (1, 1, 1, 0, 2, 6, "KKDD"),
        4: (0, 1, 0, 0, 0, 3, "D"),
    }
    turns: dict[int, list[str]] = {}
    for r in sorted(found.turns.collect(), key=lambda r: (r["conv"], r["place"])):
        turns.setdefault(r["conv"], []).append(f"{r['role']}:{r['text']}")
    assert turns == {
        1: ["system:Be brief.", "user:Where is it?", "assistant:There."],
        2: ["user:Hello.", "assistant:", "user:Are you there?", "assistant:Yes, what"],
        3: ["user:First.", "assistant:Reply."],
    }
    digests = {r["conv"]: r["sha256"] for r in cr.digests(found.turns).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(lines).encode()).hexdigest() for conv, lines in turns.items()}


def test_one_conversation_may_hold_all_turns(spark):
    rows = [(5, i, ["user", "assistant"][i % 2], f"Turn {i // 3 if i % 7 == 0 else i}.") for i in range(3_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = cr.repair(df, block=100)
    got = found.conversations.first()
    seen: set = set()
    codes = [role[0] + ("r" if (role, text) in seen or seen.add((role, text)) else "-") for _, _, role, text in rows]
    assert (got["cost"], got["audit"]) == cr.cheapest_edits(codes)
    assert [r["role"] for r in found.turns.orderBy("place").collect()] == ["user", "assistant"] * (found.turns.count() // 2)


def test_no_turns_give_no_conversations(spark):
    found = cr.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == 0 and found.turns.count() == 0 and cr.digests(found.turns).count() == 0
