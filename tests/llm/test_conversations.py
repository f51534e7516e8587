"""Conversation repair against plain search. All turns are made up for the test."""

import hashlib
import random

from smogflow.llm import conversations
from smogflow.llm.conversations import repair_reports, repaired_turns
from tests.llm.plain_repair import cheapest_repair

TURNS = "conv_id long, turn long, role string, text string, position string"


def _made_up(rng, size):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "cut off", " \t", "", None, "é. \n", "So… it goes."]
    return [(rng.choice([None, *range(size + 2)]), rng.choice(roles), rng.choice(texts) or None) for _ in range(size)]


def test_reports_match_plain_search(spark):
    rng = random.Random(3)
    given = {conv: _made_up(rng, rng.randint(1, 12)) for conv in [*range(150), None]}
    given[500] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(8)]
    rows = spark.createDataFrame([(conv, *turn, "x") for conv, turns in given.items() for turn in turns], TURNS)
    found = {r.conv_id: tuple(r)[1:] for r in repair_reports(rows).collect()}
    assert found == {conv: cheapest_repair(turns) for conv, turns in given.items()}
    assert found[500][5:7] == (0, "KKKKKKKK")
    lines = {}
    for r in sorted(repaired_turns(rows).collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(lines.get(c, [])).encode()).hexdigest() for c in given} == {c: r[-1] for c, r in found.items()}


def test_no_turns_give_no_reports(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_reports(none).count() == repaired_turns(none).count() == 0


def test_blocks_change_nothing_and_let_turns_go(monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(conversations, "_BLOCK", 3)
    for size in (0, 1, 3, 10, 60, 400):
        turns = sorted(((i, *turn[1:]) for i, turn in enumerate(_made_up(rng, size))), key=lambda t: t[0])
        conversation, seen, waiting = conversations._Conversation(1), {}, 0
        for number, role, text in turns:
            role, text = " " if role is None else role, " " if text is None else text
            seen[role, text] = seen.get((role, text), 0) + 1
            list(conversation.put(number, role, text, seen[role, text]))
            waiting = max(waiting, sum(bool(t.text) for t in conversation.repair.waiting))
        list(conversation.finish())
        assert conversation.report()[1:] == cheapest_repair(turns)
        assert waiting < 30
