"""Chat formatting: repairing the order of roles in conversations at the least cost.

A legal conversation is an optional system turn, then user and assistant turns in alternation,
ending with the assistant.  Each stored turn is kept, relabelled or merged into the one before, and
empty turns may be inserted; dynamic programming over the role of the last turn finds the cheapest way.

Conversations are read in stretches of bounded length.  A stretch is summed up by its least cost from
each role to each role; these tables are chained by conversation, which fixes the roles at each
stretch's ends, and then every stretch is repaired by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
START, OTHER = 3, 3  # the state before the first turn; the code of any other role
#: The roles that may follow each state.
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, RELABEL_OTHER, INSERT = 1, 2, 1, 3
#: Turn numbers that one stretch covers.
STRETCH_TURNS = 512
NEVER = 1 << 40

TURNS = "conv_id bigint, turn int, step bigint, role string, action string, text string, rendered string"
#: The beginning of a mark in a text, with the backslashes that set it apart.
MARK = re.compile(r"<(\\*)\|")


@cache
def moves(role: int) -> dict[tuple[int, int], tuple[int, tuple[int, ...], bool]]:
    """For a turn of ``role``, by state before and after: the least cost, the roles of empty turns put
    before it, and whether it is merged into the turn before.  No other turn becomes a system turn."""
    found: dict[tuple[int, int], tuple[int, tuple[int, ...], bool]] = {}
    for state in range(4):
        for to in range(0 if role == 0 else 1, 3):
            change = 0 if to == role else RELABEL_OTHER if role == OTHER else RELABEL
            options = [(change, (), False)] if to in NEXT[state] else []
            options += [(change + INSERT, (x,), False) for x in NEXT[state] if x and to in NEXT[x]]
            options += [(change + MERGE, (), True)] if state == to else []
            if options:
                found[state, to] = min(options, key=lambda o: (o[0], o[1]))
    return found


def stretch_costs(roles: list[int], enter: int) -> tuple[list[int], list[list[int]]]:
    """The least cost to end in each state after all turns, and for each turn and state the state before."""
    costs, back = [0 if s == enter else NEVER for s in range(4)], []
    for role in roles:
        step = moves(role)
        best = [min(((costs[s] + step[s, to][0], s) for s in range(4) if (s, to) in step), default=(NEVER, 0)) for to in range(3)]
        costs, before = [b[0] for b in best] + [NEVER], [b[1] for b in best]
        back.append(before)
    return costs, back


def _cost_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = [[c for enter in range(4) for c in stretch_costs(roles, enter)[0]] for roles in batch.column("roles").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("stretch"), pa.array(tables, pa.list_(pa.int64()))], ["conv_id", "stretch", "costs"])


def _end_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stretch of each conversation, the states before and after it; the last one is marked."""
    for batch in batches:
        rows = []
        for conv, stretches in zip(batch.column("conv_id").to_pylist(), batch.column("stretches").to_pylist()):
            costs, back = [NEVER] * 3 + [0], []
            for s in stretches:
                best = [min((costs[a] + s["costs"][4 * a + b], a) for a in range(4)) for b in range(4)]
                costs = [min(b[0], NEVER) for b in best]
                back.append([b[1] for b in best])
            # A conversation that ends with the user gets an empty answer.
            state = min((0, 1, 2), key=lambda s: costs[s] + {2: 0, 1: INSERT, 0: 2 * INSERT}[s])
            for s, before in zip(reversed(stretches), reversed(back)):
                rows.append((conv, s["stretch"], before[state], state, s is stretches[-1]))
                state = before[state]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=_STATES)


_STATES = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int32()), ("enter", pa.int32()), ("leave", pa.int32()), ("last", pa.bool_())])


def repair_turns(turns: list[tuple[int, str]], enter: int, leave: int, last: bool) -> list[tuple[int, str, str, str, str]]:
    """(index in ``turns``, role, action, text, rendered) for a stretch of (role, text) between two states."""
    states, (_, back) = [leave], stretch_costs([r for r, _ in turns], enter)
    for before in reversed(back):
        states.append(before[states[-1]])
    states.reverse()
    out = []

    def add(i: int, role: int, action: str, text: str) -> None:
        close = "" if enter == START and not out else "<|end|>\n"
        shown = MARK.sub(r"<\\\1|", text)
        out.append((i, ROLES[role], action, text, f"\n{shown}" if action == "merge" else f"{close}<|{ROLES[role]}|>\n{shown}"))

    for i, (role, text) in enumerate(turns):
        _, inserted, merged = moves(role)[states[i], states[i + 1]]
        for x in inserted:
            add(i, x, "insert", "")
        add(i, states[i + 1], "merge" if merged else "keep" if role == states[i + 1] else "relabel", text)
    if last:
        for x in range(leave + 1, 3):
            add(len(turns) - 1, x, "insert", "")
        out[-1] = (*out[-1][:4], out[-1][4] + "<|end|>\n")
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = []
            for r in batch.slice(at, 256).to_pylist():
                turns = r["turns"]
                fixed = repair_turns([(t["role"], t["text"]) for t in turns], r["enter"], r["leave"], r["last"])
                rows += [(r["conv_id"], turns[i]["turn"], r["stretch"] * STRETCH_TURNS + k, *rest) for k, (i, *rest) in enumerate(fixed)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TURNS.types)], schema=_TURNS)


_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int32()), ("step", pa.int64()), *[(c, pa.string()) for c in ("role", "action", "text", "rendered")]])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired turns of ``conversations`` (conv_id, turn, role, text), in the columns of TURNS.

    Joined by ``turn`` and ``step``, the ``rendered`` texts of a conversation are its chat string.  Marks that
    stand in a text begin no turn there: ``<|`` is rendered with one more backslash between its characters than it has.
    ``action`` says whether a turn was kept, relabelled, merged into the one before, or inserted.
    Repeated rows count once; different rows with the same turn number follow each other by role and
    text.  Roles other than system, user and assistant, and null ones, are relabelled.  A null text is
    empty, a null turn number comes last, and rows without conv_id are left out.
    """
    role = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role"))), F.lit(0)).cast("int")
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.coalesce(F.col("turn").cast("int"), F.lit(2**31 - 1)).alias("turn"),
        F.when(role > 0, role - 1).otherwise(OTHER).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    rows = rows.withColumn("stretch", F.floor(F.col("turn") / STRETCH_TURNS).cast("int"))
    by = ["conv_id", "stretch"]
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    stretches = rows.groupBy(*by).agg(ordered.alias("turns"))
    tables = (stretches.select(*by, F.col("turns.role").alias("roles"))
              .mapInArrow(_cost_tables, "conv_id bigint, stretch int, costs array<bigint>"))
    # Turn numbers are 32-bit, so a conversation has at most a few million stretches.
    states = (tables.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", "costs"))).alias("stretches"))
              .mapInArrow(_end_states, "conv_id bigint, stretch int, enter int, leave int, last boolean"))
    return stretches.join(states, by).mapInArrow(_repair, TURNS)
