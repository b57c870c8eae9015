"""Cheapest repair of damaged conversations, with an audit of every edit.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns
in alternation. Every turn is kept, given another role or deleted, and empty turns may be inserted.
Each edit has a cost, and the cheapest sequence of edits is found by dynamic programming over
four states: nothing written yet, or the role written last.

What a turn can do depends only on its role and fault. So equal neighbours are collapsed into
runs, and a run of n turns is passed with the min-plus powers 1, 2, 4, .. of its transition, which
are cached. Choices are then unrolled from the front through the same powers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkpatterns.llm.arrow_rows import batches_of, rows_of

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs. A truncated turn that stays costs TRUNCATED more.
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow each state when its role is free to choose.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Cost of the insertions that complete a conversation in each state.
END = (0, 2 * COST[INSERT], COST[INSERT], 0)

Vector = tuple[float, ...]
#: A turn: the initial of its role, whether it is truncated, and whether it must go.
Turn = tuple[str, bool, bool]


def _edits(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for what can be done with a turn, in the order of the letters."""
    initial, truncated, must_go = turn
    more = TRUNCATED if truncated else 0
    yield DELETE, COST[DELETE], state
    if must_go:
        return
    if initial == "s" and state == START:
        yield KEEP, COST[KEEP] + more, SYSTEM
    elif initial == "u" and NEXT[state] == USER:
        yield KEEP, COST[KEEP] + more, USER
    elif initial == "a" and NEXT[state] == ASSISTANT:
        yield KEEP, COST[KEEP] + more, ASSISTANT
    yield REROLE, COST[REROLE] + more, NEXT[state]


@lru_cache(maxsize=4096)
def _power(turn: Turn, k: int) -> tuple[Vector, ...]:
    """The cheapest cost from each state to each other over 2**k equal turns."""
    if k:
        half = _power(turn, k - 1)
        return tuple(tuple(min(row[m] + half[m][b] for m in range(4)) for b in range(4)) for row in half)
    table = [[float("inf")] * 4 for _ in range(4)]
    for a in range(4):
        state, spent = a, 0
        for _ in range(3):  # more than two insertions before a turn never pay
            for _, cost, b in _edits(turn, state):
                table[a][b] = min(table[a][b], spent + cost)
            state, spent = NEXT[state], spent + COST[INSERT]
    return tuple(map(tuple, table))


def _before(turn: Turn, k: int, after: Vector) -> Vector:
    """Costs to the end from each state before 2**k equal turns, given those after them."""
    return tuple(min(c + after[b] for b, c in enumerate(row)) for row in _power(turn, k))


def _pass(turn: Turn, n: int, after: Vector) -> Vector:
    """As :func:`_before`, for a run of ``n`` turns."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = _before(turn, k, after)
    return after


@lru_cache(maxsize=1 << 16)
def _unroll(turn: Turn, k: int, state: int, after: Vector) -> tuple[str, int]:
    """The edits of 2**k equal turns, and the state that they lead to. Of equally cheap edits the
    first letter in the alphabet is taken."""
    if k:
        one, state = _unroll(turn, k - 1, state, _relative(_before(turn, k - 1, after)))
        other, state = _unroll(turn, k - 1, state, after)
        return one + other, state
    costs, edits = _before(turn, 0, after), ""
    while True:
        options = [(edit, cost + after[b], b) for edit, cost, b in _edits(turn, state)]
        options.append((INSERT, COST[INSERT] + costs[NEXT[state]], NEXT[state]))
        edit, _, state = min(o for o in options if o[1] == costs[state])
        edits += edit
        if edit != INSERT:
            return edits, state


def _relative(costs: Vector) -> Vector:
    """Only differences decide between edits, and few of them occur, so unrolled runs are reused."""
    low = min(costs)
    return tuple(c - low for c in costs)


def cheapest_edits(runs: list[tuple[Turn, int]]) -> tuple[int, str]:
    """(cost, edits) for a conversation given as runs of equal turns."""
    after, ends = END, []
    for turn, n in reversed(runs):
        ends.append(after)
        after = _pass(turn, n, after)
    cost, state, edits = after[START], START, []
    for (turn, n), end in zip(runs, reversed(ends)):
        for k in reversed(range(n.bit_length())):
            if n >> k & 1:
                n -= 1 << k
                part, state = _unroll(turn, k, state, _relative(_pass(turn, n, end)))
                edits.append(part)
    edits.append(INSERT * (END[state] // COST[INSERT]))
    return int(cost), "".join(edits)


def _audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The columns of AUDIT after conv_id, for each conversation of (conv_id, turn, initial, fault)
    rows in order."""
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        runs: list[tuple[Turn, int]] = []
        first = last = before = None
        different = illegal = 0
        for _, turn, initial, fault in turns:
            if fault:
                faults[fault] += 1
            if turn is not None and turn != last:
                first, last, different = turn if first is None else first, turn, different + 1
            if before is not None and before + initial not in ("su", "ua", "au"):
                illegal += 1
            before = initial
            kind = ("", False, True) if fault in ("blank", "duplicate") else (initial, fault == "truncated", False)
            if runs and runs[-1][0] == kind:
                runs[-1] = kind, runs[-1][1] + 1
            else:
                runs.append((kind, 1))
        gaps = last - first + 1 - different if different else 0
        yield conv_id, gaps, *faults.values(), illegal, *cheapest_edits(runs)


def _repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) of a repaired conversation."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]] if edit == KEEP else NEXT[state]
        yield (role if edit == KEEP else ROLE[state]), text


def _hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Audits with the hash of the repaired conversation. Rows are an audit and two NULLs, then the
    conversation's turns as NULLs with a role and a text."""
    for _, group in groupby(rows, key=lambda row: row[0]):
        *audit, _, _ = next(group)
        digest, between = hashlib.sha256(), b""
        for role, text in _repaired(audit[-1], (row[-2:] for row in group)):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield *audit, digest.hexdigest()


#: The columns that a conversation's turns decide without their texts.
AUDIT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
_TYPES = [*[pa.int64()] * 6, pa.string()]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Columns: ``gaps``, the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated``, the turns with that fault (the first that applies: no
    visible character, role and text seen before in the conversation, no ``.``, ``!`` or ``?`` at
    the end); ``illegal``, the neighbours whose roles may not follow each other; the least
    ``cost`` of a repair; its edits as ``audit``, the alphabetically first of equally cheap ones;
    and ``repaired_sha256``, the hash of the repaired ``role:text`` lines.

    Blank and duplicate turns are always deleted. Turns are ordered by number, NULL first, then
    by role and text hash, so repeated rows stay neighbours. A NULL role or text counts as one
    space, and NULL ids are one conversation. Other columns are ignored; an empty table gives no
    rows.

    Conversations are decided on roles and faults alone. Their texts are sorted behind the audit
    and hashed as they pass, so a task never holds all texts of a long conversation.
    """
    number = F.col("turn").asc_nulls_first()
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumn("digest", F.unhex(F.md5("text")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(number)) > 1
    judged = rows.select(
        "conv_id", "turn", "role", "digest",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.col("text").rlike(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z").alias("open"),
    ).withColumn("fault", F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("open"), "truncated"))
    judged = judged.repartition("conv_id").sortWithinPartitions("conv_id", number, "role", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {kind}, " + ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in AUDIT)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, id_type = _with_id_type(batches)
        yield from batches_of(_audits(rows_of(batches)), ["conv_id", *AUDIT], [id_type, *_TYPES])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, id_type = _with_id_type(batches)
        names = ["conv_id", *AUDIT, "repaired_sha256"]
        yield from batches_of(_hashed(rows_of(batches)), names, [id_type, *_TYPES, pa.string()])

    audits = judged.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(decide, columns)
    both = audits.withColumn("behind", F.lit(False)).unionByName(rows.withColumn("behind", F.lit(True)), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "behind", number, "role", "digest")
    return both.select("conv_id", *AUDIT, "role", "text").mapInArrow(hashed, f"{columns}, repaired_sha256 string")


def _with_id_type(batches: Iterator[pa.RecordBatch]) -> tuple[Iterator[pa.RecordBatch], pa.DataType]:
    """All batches, and the type of their first column."""
    first = next(batches, None)
    if first is None:
        return iter(()), pa.null()
    return chain([first], batches), first.schema.field(0).type
