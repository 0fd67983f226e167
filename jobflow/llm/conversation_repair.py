"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, the last one the assistant's. Turns may be deleted, given
another role or inserted with an empty text; each edit has a cost. The cheapest
edits are found by dynamic programming over the states a sound conversation
passes through, in two sweeps over turns sorted within their conversation. The
first goes backwards and notes on each turn, in one letter a state, which edit
is best from there on. The second follows the letters forwards and applies them.
Between them Spark sorts the noted turns, spilling to disk what memory can't
hold, so a conversation may be far larger than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Edits by their letters: keep, change the role, delete, insert.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
# For each state, the state after a turn whose role begins with this letter.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
ENDS = (START, ASSISTANT)
# The role that a turn inserted or changed in each state gets.
OFFERED = ["user", "user", "assistant", "user"]
SOUND_PAIRS = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\v\f\r"

EDITS = {"conversation": "string", "position": "long", "turn": "string", "fault": "string", "old_role": "string", "edit": "string", "role": "string", "text": "string"}
REPORT = {"conversation": "string", "gaps": "long", BLANK: "long", DUPLICATE: "long", TRUNCATED: "long", "illegal": "long", "cost": "long", "audit": "string", "repaired_sha256": "string"}


def _insertions(after: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Adds the choice of inserting a turn first to (cost, letter) of each state."""
    best = list(after)
    for _ in STEPS:  # inserted turns may follow each other
        for state, offered in enumerate(OFFERED):
            best[state] = min(best[state], (best[STEPS[state][offered[0]]][0] + COSTS["I"], "I"))
    return best


AT_END = _insertions([(0 if state in ENDS else 1 << 60, "") for state in range(len(STEPS))])


def best_edits(role: str, fault: str | None, after: list[int]) -> tuple[list[int], str]:
    """Least cost from a turn on and the first edit of it, for each state before
    the turn; ``after`` has the least costs after it. Of equally cheap edits the
    first in the alphabet counts."""
    best = []
    for state, steps in enumerate(STEPS):
        choices = [(after[state] + COSTS["D"], "D")]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if role[:1] in steps:
                choices.append((after[steps[role[:1]]] + COSTS["K"] + extra, "K"))
            choices.append((after[steps[OFFERED[state][0]]] + COSTS["R"] + extra, "R"))
        best.append(min(choices))
    best = _insertions(best)
    return [cost for cost, _ in best], "".join(letter for _, letter in best)


def _backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Notes the best edits on turns that arrive from last to first."""
    conversation, after = None, []
    for batch in batches:
        edits = []
        for name, role, fault in zip(batch["conversation"], batch["old_role"], batch["fault"]):
            if name != conversation:
                conversation, after = name, [cost for cost, _ in AT_END]
            after, letters = best_edits(role, fault, after)
            edits.append(letters)
        yield batch.assign(edits=edits)


def _forwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Applies the noted edits to turns that arrive from first to last."""
    conversation, state, position, out = None, START, 0, []

    def add(edit: str, old: tuple, role: str | None, text: str | None) -> None:
        nonlocal state, position
        out.append((conversation, position, *old, edit, role, text))
        position += 1
        state = STEPS[state][role[0]] if role else state

    for batch in batches:
        for name, turn, fault, old_role, text, edits in zip(*(batch[c] for c in ("conversation", "turn", "fault", "old_role", "text", "edits"))):
            if name != conversation:
                while state not in ENDS:
                    add("I", ("", "", ""), OFFERED[state], "")
                conversation, state, position = name, START, 0
            while edits[state] == "I":
                add("I", ("", "", ""), OFFERED[state], "")
            edit = edits[state]
            role = {"K": old_role, "R": OFFERED[state], "D": None}[edit]
            add(edit, (turn, fault, old_role), role, text if role else None)
        yield pd.DataFrame(out, columns=list(EDITS))
        out.clear()
    while state not in ENDS:
        add("I", ("", "", ""), OFFERED[state], "")
    yield pd.DataFrame(out, columns=list(EDITS))


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums up the edits of each conversation, which arrive in order."""
    now, out = None, []

    def finish() -> None:
        if now:
            turns = now["last_turn"] - now["first_turn"] + 1 - now["turns"] if now["turns"] else 0
            counts = [now[fault] for fault in (BLANK, DUPLICATE, TRUNCATED)]
            out.append((now["name"], turns, *counts, now["illegal"], now["cost"], now["audit"].decode(), now["repaired"].hexdigest()))

    for batch in batches:
        for name, _, turn, fault, old_role, edit, role, text in batch.itertuples(index=False, name=None):
            if now is None or name != now["name"]:
                finish()
                now = {"name": name, "turns": 0, "last_turn": None, BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, "illegal": 0, "cost": 0, "audit": bytearray(), "initial": None, "repaired": hashlib.sha256(), "start": ""}
            if edit != "I":
                if turn and int(turn) != now["last_turn"]:
                    now["first_turn"] = int(turn) if not now["turns"] else now["first_turn"]
                    now["last_turn"], now["turns"] = int(turn), now["turns"] + 1
                now["illegal"] += now["initial"] is not None and now["initial"] + old_role[:1] not in SOUND_PAIRS
                now["initial"] = old_role[:1]
            if fault:
                now[fault] += 1
            now["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0)
            now["audit"] += edit.encode()
            if edit != "D":
                now["repaired"].update(f"{now['start']}{role}:{text}".encode())
                now["start"] = "\n"
        yield pd.DataFrame(out, columns=list(REPORT))
        out.clear()
    finish()
    yield pd.DataFrame(out, columns=list(REPORT))


def _noted(turns: DataFrame, id_col: str) -> DataFrame:
    """The turns with their faults and best edits, in order within each conversation."""
    text = F.coalesce("text", F.lit(""))
    said = F.rtrim(text, F.lit(WHITE_SPACE))
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{id_col}`").cast("string")), F.lit("")).alias("conversation"),
        F.col("turn").alias("place"),
        F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn"),
        F.coalesce("role", F.lit("")).alias("old_role"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        F.when(said == "", BLANK).when(~F.right(said, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise("").alias("fault"),
    ).repartition("conversation")
    # Each of these sorts happens within the partitions made above.
    copy = F.row_number().over(Window.partitionBy("conversation", "old_role", "content").orderBy("place"))
    rows = rows.withColumn("copy", copy).drop("content")
    rows = rows.withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    order = ["place", "old_role", "text", "copy"]
    last_first = rows.sortWithinPartitions("conversation", *[F.desc(c) for c in order])
    noted = last_first.mapInPandas(_backwards, T.StructType([*last_first.schema.fields, T.StructField("edits", T.StringType())]))
    return noted.sortWithinPartitions("conversation", *order)


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _id(turns: DataFrame, id_col: str) -> Column:
    return F.when(F.col("conversation") != "", F.substr("conversation", F.lit(2))).cast(turns.schema[id_col].dataType).alias(id_col)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every turn (``id_col``, ``turn``, ``role``, ``text``) with the cheapest edit of it.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted);
    ``role`` and ``text`` are those after the repair, null for deleted turns, and
    ``position`` gives the order. Blank turns and those whose role and text came
    earlier in their conversation (``fault``) are always deleted; keeping a
    truncated one, which doesn't end with a full stop, question or exclamation
    mark, costs extra.

    Turns stand in the order of their number, nulls first, those with equal
    numbers by role and text. Null texts count as blank, null roles as none,
    and null ids as one conversation. Other columns are not read.
    """
    edits = _noted(turns, id_col).mapInPandas(_forwards, _ddl(EDITS))
    kind = turns.schema["turn"].dataType
    number, fault = F.nullif("turn", F.lit("")).cast(kind).alias("turn"), F.nullif("fault", F.lit("")).alias("fault")
    return edits.select(_id(turns, id_col), "position", number, fault, "edit", "role", "text")


def report_repairs(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation that ``repair_conversations`` repairs: missing
    turn numbers, faults, neighbouring roles that may not follow each other, the
    edits' cost and letters, and a digest of the repaired ``role:text`` lines."""
    found = _noted(turns, id_col).mapInPandas(lambda batches: _reports(_forwards(batches)), _ddl(REPORT))
    return found.select(_id(turns, id_col), *list(REPORT)[1:])
