"""Round trips of chat formatting. The turns are made up for the test."""

from tillroll.llm import chat

TURNS = [
    (1, 0, "system", "Be <|brief|> <\\|x"),
    (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nhé 😀"),
    (1, 1, "user", None),
    (2, None, "tool\nbox\\n", ""),
    (2, 0, "assistant", "a"),
    (2, 0, "assistant", "a"),
    (3, 0, None, "<" * 5 + "|"),
    (None, 0, "assistant", "x" * 300_000),
]


def test_round_trip(spark, monkeypatch):
    turns = spark.createDataFrame([(*t, 9) for t in TURNS], "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    for key, row in got.items():
        rows = sorted((t for t in TURNS if t[0] == key), key=lambda t: (t[1] is not None, t[1]))
        assert chat.read_turns(row.formatted) == [(t[2] or "", t[3] or "") for t in rows]
        assert [chat.unescape(row.formatted[s.start : s.end]) for s in row.loss] == [t[3] or "" for t in rows if t[2] == "assistant"]
        assert row.formatted.count("<|im_start|>") == len(rows)
    assert len(got) == 4
    assert chat.digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_long_conversation_in_parts(spark):
    turns = spark.range(60_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "repeat(cast(id AS string), 300) AS text")
    whole = chat.format_conversations(turns)
    assert [r.part for r in whole.select("part").collect()] == [0, 1]
    row = chat.digests(whole).collect()
    assert len(row) == 1 and row[0].n_turns == 60_000
    assert row[0].loss_chars == sum(300 * len(str(k)) for k in range(1, 60_000, 2))
