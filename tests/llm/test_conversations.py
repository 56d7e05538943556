"""Conversation repair against all possible edits, on short conversations made up for the tests."""

import itertools
import random
import re

import pytest

from wordtide.llm import conversations
from wordtide.llm.conversations import ROLES, TRUNCATED, UNUSABLE, cheapest_edits

PROPER = re.compile("(s?(ua)+)?")


def all_edits(codes):
    """Cost and letters of every way to repair, with up to two insertions in each place."""
    gaps = ["", "u", "a", "ua", "au"]
    for edits in itertools.product("KuaD", repeat=len(codes)):  # u and a: give that role
        cost, turns = 0, []
        for code, edit in zip(codes, edits):
            if edit != "D" and code & UNUSABLE:
                break
            cost += {"K": 0, "D": 4}.get(edit, 3) + 3 * (edit != "D" and bool(code & TRUNCATED))
            turns.append(("D", "") if edit == "D" else ("K", ROLES[code & 3]) if edit == "K" else ("R", edit))
        else:
            for inserted in itertools.product(gaps, repeat=len(codes) + 1):
                roles = inserted[0] + "".join(role + more for (_, role), more in zip(turns, inserted[1:]))
                if PROPER.fullmatch(roles):
                    letters = "I" * len(inserted[0]) + "".join(letter + "I" * len(more) for (letter, _), more in zip(turns, inserted[1:]))
                    yield cost + 3 * sum(map(len, inserted)), letters


def test_every_short_conversation_gets_the_first_of_the_cheapest_repairs():
    for n in range(4):
        for codes in itertools.product([0, 1, 2, 3, 2 | TRUNCATED, 3 | TRUNCATED, 2 | UNUSABLE], repeat=n):
            assert cheapest_edits(bytes(codes)) == min(all_edits(codes)), codes


@pytest.mark.parametrize("n", [63, 64, 65, 128, 129, 400])
def test_long_conversations_do_not_depend_on_the_digits_kept(n, monkeypatch):
    rnd = random.Random(n)
    made = [bytes(rnd.choice([0, 1, 2, 3, 2, 3, 2 | TRUNCATED, 3 | TRUNCATED, 3 | UNUSABLE]) for _ in range(n)) for _ in range(10)]
    short = [cheapest_edits(codes) for codes in made]
    low = 3 * (3 * n + 3)
    for name, value in (("_SPAN", n), ("_LOW", low), ("_MASK", (1 << low) - 1)):  # one integer holds all letters
        monkeypatch.setattr(conversations, name, value)
    assert short == [cheapest_edits(codes) for codes in made]


def test_repaired_turns(spark):
    # turns made up for the test
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 3, "user", "Bye."),
        (2, 0, "system", "Rules."), (2, 1, "user", "One"), (2, 2, "user", "One"), (2, 3, "assistant", " "),
        (3, None, None, None), (3, 4, "user", ""),
        (None, 7, "assistant", "Late.\n"), (None, 5, "user", "Early?"),
    ]
    rows += [(4, k, ("user", "assistant")[k % 2], f"{k}{'!' * 30_000}") for k in range(700)]
    turns = spark.createDataFrame([(*r, "clash", 0) for r in rows], "conv_id long, turn long, role string, text string, audit string, position int").repartition(3)
    plans = conversations.plan_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (1, 0, 0, 0, 0, 3, "KKKI"),
        2: (0, 1, 1, 1, 1, 14, "KKDDI"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 0, "K" * 700),
        None: (1, 0, 0, 0, 0, 0, "KK"),
    }
    left = {}
    for r in conversations.repaired_turns(turns, plans).collect():
        left.setdefault(r.conv_id, []).append((r.position, r.role, r.text))
    assert left.pop(4) == [(k, role, text) for _, k, role, text in rows[11:]]
    assert left == {
        1: [(0, "user", "Hello."), (1, "assistant", "Hi."), (2, "user", "Bye."), (3, "assistant", "")],
        2: [(0, "system", "Rules."), (1, "user", "One"), (2, "assistant", "")],
        None: [(0, "user", "Early?"), (1, "assistant", "Late.\n")],
    }


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    plans = conversations.plan_repairs(turns)
    assert plans.count() == 0 and conversations.repaired_turns(turns, plans).count() == 0
