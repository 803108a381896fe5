"""Repairs equal the best of all possible edits; the conversations are made up for the tests."""

import random
import re

from patronage.llm.repair import apply_edits, cheapest_edits, faults, repair, repair_conversations


def every_repair(turns, found, roles="", cost=0, audit="", inserted=0):
    """All edits with at most two insertions in a row that lead to a sound order of roles."""
    if not turns and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    if inserted < 2:
        for role in "ua":
            yield from every_repair(turns, found, roles + role, cost + 2, audit + "I", inserted + 1)
    if turns:
        rest = turns[1:], found[1:]
        yield from every_repair(*rest, roles, cost + 3, audit + "D")
        if found[0] in ("", "truncated"):
            left = found[0] == "truncated"
            yield from every_repair(*rest, roles + turns[0], cost + left, audit + "K")
            for role in "ua":
                yield from every_repair(*rest, roles + role, cost + 2 + left, audit + "R")


def test_equals_trying_all_edits():
    draw = random.Random(5)
    for _ in range(150):
        n = draw.randrange(5)
        turns = [draw.choice("suax") for _ in range(n)]
        found = [draw.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(list(zip(turns, found))) == min(every_repair(turns, found)), (turns, found)


def test_long_conversations_are_searched_quickly():
    draw = random.Random(6)
    turns = [(draw.choice("suaa"), draw.choice(["", "", "truncated", "blank"])) for _ in range(20_000)]
    cost, audit = cheapest_edits(turns)
    roles = "".join(r[:1] for r, _ in apply_edits([(r, "") for r, _ in turns], audit))
    assert re.fullmatch("(s?(ua)+)?", roles) and cost > 0 and len(audit) >= 20_000


def test_faults_and_repaired_turns():
    turns = [("user", "Hello?"), ("user", "Hello?"), ("assistant", "Well\n"), ("assistant", " \t"), ("user", "Thanks. ")]
    assert faults(turns) == ["", "duplicate", "truncated", "blank", ""]
    gaps, blank, duplicate, truncated, illegal, cost, audit, done = repair([0, 0, 1, 4, None], turns)
    assert (gaps, blank, duplicate, truncated, illegal) == (2, 1, 1, 1, 2)
    assert (cost, audit) == (9, "KDKDKI")
    assert [(t["role"], t["text"]) for t in done] == [("user", "Hello?"), ("assistant", "Well\n"), ("user", "Thanks. "), ("assistant", "")]


def test_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "Yes.", 0), (1, 0, "user", "Is it?", 0), (2, None, None, None, 0), (None, 0, "user", "Hi.", 0),
        (3, 2, "assistant", "B.", 0), (3, None, "user", "A.", 0), (5, 0, "user", "word " * 200_000, 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = {r["conv_id"]: r for r in repair_conversations(table, ids=spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id long")).collect()}
    assert {k: (r["cost"], r["audit"], len(r["turns"])) for k, r in found.items()} == {
        1: (0, "KK", 2), 2: (3, "D", 0), 3: (0, "KK", 2), 4: (0, "", 0), 5: (3, "D", 0)}
    assert repair_conversations(table).count() == 4
    assert repair_conversations(table.limit(0)).count() == 0
