"""Repairs against trying every edit. All conversations are made up."""

from __future__ import annotations

import random
import re
from functools import cache

import pytest

from ledgerline.llm.conversation_repair import apply_edits, cheapest_edits, repair_conversations

SCHEMA = "conv_id string, turn int, role string, text string, cost string"


def plain_repair(turns):
    """Cost and edits by trying all; a repair never needs more than two insertions in a row."""

    @cache
    def best(at, last, inserted):
        found = [(0, "")] if at * 2 == len(turns) and last in ("", "a") else []
        follows = "a" if last == "u" else "u"

        def add(cost, edit, *state):
            if rest := best(*state):
                found.append((cost + rest[0], edit + rest[1]))

        if inserted < 2:
            add(3, "I", at, follows, inserted + 1)
        if at * 2 < len(turns):
            role, fault = turns[2 * at : 2 * at + 2]
            add(4, "D", at + 1, last, 0)
            if fault != "d":
                more = 3 * (fault == "t")
                if role == follows or (role == "s" and not last):
                    add(more, "K", at + 1, role, 0)
                add(3 + more, "R", at + 1, follows, 0)
        return min(found, default=None)

    return best(0, "", 0)


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits(seed):
    random_ = random.Random(seed)
    for _ in range(400):
        turns = "".join(random_.choice("suuuaaat") + random_.choice("---td") for _ in range(random_.randrange(14)))
        assert cheapest_edits(turns) == plain_repair(turns), turns


def test_a_very_long_conversation():
    random_ = random.Random(9)
    turns = "".join(random_.choice("suuaa") + random_.choice("---td") for _ in range(20_000))
    cost, audit = cheapest_edits(turns)
    rows = [({"s": "system", "u": "user", "a": "assistant"}[x], ".") for x in turns[::2]]
    roles = "".join(turn["role"][0] for turn in apply_edits(audit, rows))
    assert re.fullmatch("s?(ua)+", roles)
    start = turns[:300]
    assert cheapest_edits(start) == plain_repair(start) and cost > cheapest_edits(start)[0]


def test_repair_conversations(spark):
    ask, reply = ("user", "What is it?"), ("assistant", "A test.")
    conversations = {
        "sound": [(0, "system", "Be kind."), (1, *ask), (2, *reply)],
        "gap": [(0, *ask), (5, *reply)],
        "faults": [(0, *ask), (1, *reply), (1, *reply), (2, "user", " \n"), (3, "user", "And then"), (None, "tool", None)],
        "missing": [(None, None, "No role."), (None, None, None)],
        None: [(3, *ask)],
    }
    rows = [(conv, *row, "kept") for conv, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}

    def told(conv):
        row = got[conv]
        return tuple(row[1:8]), [tuple(turn) for turn in row.repaired]

    assert len(got) == len(conversations)
    assert told("sound") == ((0, 0, 0, 0, 0, 0, "KKK"), [("system", "Be kind."), ask, reply])
    assert told("gap") == ((4, 0, 0, 0, 0, 0, "KK"), [ask, reply])
    # Blank, question, answer, its copy, blank, cut off: the last one may go or get an answer.
    assert told("faults") == ((0, 2, 1, 1, 3, 16, "DKKDDD"), [ask, reply])
    assert told("missing") == ((0, 1, 0, 0, 1, 8, "DD"), [])
    assert told(None) == ((0, 0, 0, 0, 0, 3, "KI"), [ask, ("assistant", "")])


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
