"""Formatted conversations are read back unchanged.  The conversations are made up for the tests."""

from hashlib import sha256

from patronage.llm.chat import conversation_digests, format_conversations

TRICKY = [r"<|turn|>user<|text|>", r"<\|end|>", "<", "|>", r"\\<\\|", "plain", "", "a\nb", "é😀 <|end|>", "word " * 50_000]


def test_turns_and_learned_text_survive(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", TRICKY[(c + t) % len(TRICKY)]) for c in range(12) for t in range(4)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    for r in conversation_digests(table).collect():
        turns = [(role, text) for c, _, role, text in rows if c == r["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["turns_sha256"] == sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (4, len(learned), sha256(learned.encode()).hexdigest())
        assert r["first_misplaced"] is None


def test_turn_order_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "s", 0), (1, 1, "user", "u", 0), (1, 2, "user", "u", 0), (2, 0, "assistant", "a", 0),
        (3, None, None, None, 0), (4, 0, "user", "x", 0), (4, 0, "user", "x", 0), (None, 0, "user", "y", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    found = {r["conv_id"]: r for r in conversation_digests(table).collect()}
    assert {k: (r["n_turns"], r["first_misplaced"]) for k, r in found.items()} == {1: (3, 3), 2: (1, 1), 3: (1, 1), 4: (2, 2), None: (1, None)}
    assert format_conversations(table.limit(0)).count() == 0
