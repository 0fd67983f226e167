"""Repairs against a search through all edits; all turns are made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from jobflow.llm.conversation_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]")


def faults(turns):
    seen = set()
    for _, role, text in turns:
        said = WORD.findall(text)
        yield "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))


def cheapest(turns):
    """Tries edits in the order of their cost and letters until roles fit."""
    marks = list(faults(turns))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (at, roles[-1:], roles == "s") in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:], roles == "s"))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*lines, role + ":")))
        if at < len(turns):
            _, role, text = turns[at]
            heappush(queue, (cost + 4, audit + "D", at + 1, roles, lines))
            if marks[at] not in ("blank", "duplicate"):
                extra = 3 * (marks[at] == "truncated")
                heappush(queue, (cost + extra, audit + "K", at + 1, roles + role[:1], (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heappush(queue, (cost + 3 + extra, audit + "R", at + 1, roles + other[0], (*lines, f"{other}:{text}")))


def expected(turns):
    marks, numbers = list(faults(turns)), {t for t, *_ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    cost, audit, lines = cheapest(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [marks.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def made_up(seed, n):
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "More. ", "é\v", "end.\x85"]
    turns = [(pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "system", "tool", " "]), pick.choice(texts)) for _ in range(n)]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))


@pytest.fixture(scope="module")
def conversations():
    return {i: made_up(i, 1 + i % 9) for i in range(400)}


def test_cheapest_edits_equal_those_of_a_full_search(spark, conversations):
    rows = [(name, *turn) for name, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    found = {r[0]: tuple(r[1:]) for r in report_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {name: expected(turns) for name, turns in conversations.items()}


def test_repaired_turns_are_sound_and_carry_the_state_over_batches(spark):
    rows = [(5, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(5000)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
        cost = report_repairs(spark.createDataFrame(rows, SCHEMA)).first()["cost"]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [r["turn"] for r in edits if r["edit"] != "I"] == list(range(5000))
    assert re.fullmatch("(ua)+", "".join(r["role"][0] for r in edits if r["edit"] != "D"))
    assert cost == sum({"K": 0, "R": 3, "D": 4, "I": 3}[r["edit"]] for r in edits)


def test_nulls_and_no_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hello."), (None, 2, None, "Hi."), (7, 3, "user", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: (r["blank"], r["cost"], r["audit"]) for r in report_repairs(turns).collect()}
    assert found == {None: (1, 7, "DKR"), 7: (1, 4, "D")}
    assert repair_conversations(turns.limit(0)).collect() == report_repairs(turns.limit(0)).collect() == []
