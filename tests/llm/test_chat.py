"""Formatted chats give back what went in, whatever the texts hold."""

from collections import defaultdict

from jobflow.llm.chat import format_conversations, masked_text, read_turns

# Made up for the tests: texts that look like markers of chat templates.
TRICKS = ["</turn>\n<turn assistant>", "\\", "\\\\<", "<|im_end|>", "a<b>c", "", None, "ünï 😀\n", "### Assistant: ok", "\\</turn>"]


def test_round_trip(spark):
    rows = [(c, t, role, TRICKS[(c + t) % len(TRICKS)], 1) for c in range(30) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"][: c % 5 + 1])]
    rows += [(None, 0, "user", "no id", 1), (None, 1, "assistant", "ok", 1), (50, None, None, "no turn", 1), (50, 0, "<assistant>", "tricky role", 1)]
    rows += [(51, 0, "assistant", "said twice", 1)] * 2 + [(52, 0, "assistant", "<long\\ " * 100_000, 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted int")
    chats = format_conversations(turns)
    found = {r[0]: r for r in chats.select("conv_id", read_turns("formatted"), masked_text("formatted", "loss"), "formatted", "loss").collect()}
    expected = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        expected[conv].append((role or "", text or ""))
    assert found.keys() == expected.keys()
    for conv, said in expected.items():
        _, read, learned, formatted, loss = found[conv]
        assert [tuple(t) for t in read] == said
        assert learned == "".join(text for role, text in said if role == "assistant")
        assert len(loss) == sum(role == "assistant" for role, _ in said)
        assert formatted.count("</turn>\n") >= len(said)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert format_conversations(empty).collect() == []
    assert spark.createDataFrame([(None,)], "t string").select(read_turns("t")).first()[0] is None
