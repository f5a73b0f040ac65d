"""Repair of conversations whose turns are out of order, repeated, blank or cut off.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns by turns. A generalised LR parser reads the turns with

    chat  ->           | turns user assistant
    turns ->           | system | turns user assistant

and tries, at each turn, to keep it (no cost), to give it another role (2), to
delete it (3), and to insert an empty turn before it (2). Stacks are linked
nodes that share their lower parts. Equal stacks are merged: the one with the
smallest (cost, audit) stays, where the audit holds the initials of the edits so
far. Stacks that can no longer win are dropped, and edits on which all stacks
agree are final, so memory does not grow with the conversation, unless different
repairs stay equally good all the way through it.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesift.session import ship_package

RETAG, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Any stack can stand in for any other at this cost: insert a turn, delete a system turn.
SWITCH = INSERT + DELETE
#: White space; everything else counts as text.
SPACE = r"\x20\x09-\x0D"

#: The parse table. A reduction pops some symbols and pushes ``turns``; a shift pushes the state that follows.
REDUCE = {("start", "u"): 0, ("system", "u"): 1, ("pair", "u"): 3}
SHIFT = {("start", "s"): "system", ("turns", "u"): "user", ("user", "a"): "pair"}
ACCEPT = ("start", "pair")
START = ("start", None)

EDITS = "conv_id {id}, turn long, fault string, edit string, role string, new_role string, text string"
REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
BATCH = 5_000


@lru_cache(maxsize=None)
def _shifted(stack: tuple, symbol: str) -> tuple | None:
    """The stack after reading a role's initial; None if the grammar has no place for it."""
    pops = REDUCE.get((stack[0], symbol))
    if pops is not None:
        for _ in range(pops):
            stack = stack[1]
        stack = ("turns", stack)
    state = SHIFT.get((stack[0], symbol))
    return state and (state, stack)


def _offer(stacks: dict, stack: tuple | None, cost: int, audit: str) -> bool:
    """Merge a stack with an equal one; True if it is new or better."""
    if stack is None or stacks.get(stack, (cost + 1, "")) <= (cost, audit):
        return False
    stacks[stack] = cost, audit
    return True


def _with_inserts(stacks: dict) -> dict:
    stacks, todo = dict(stacks), list(stacks)
    while todo:
        stack = todo.pop()
        cost, audit = stacks[stack]
        for symbol in "ua":
            after = _shifted(stack, symbol)
            if _offer(stacks, after, cost + INSERT, audit + "I"):
                todo.append(after)
    return stacks


@lru_cache(maxsize=50_000)
def _read(stacks: tuple, initial: str, fault: str | None) -> tuple[str, tuple]:
    """Read one turn: the edits that are now final, and the stacks with their open edits."""
    after: dict = {}
    for stack, (cost, audit) in _with_inserts(dict(stacks)).items():
        _offer(after, stack, cost + DELETE, audit + "D")
        if fault not in ("blank", "duplicate"):
            cost += CUT_OFF * (fault == "truncated")
            _offer(after, _shifted(stack, initial), cost, audit + "K")
            for symbol in "ua":
                _offer(after, _shifted(stack, symbol), cost + RETAG, audit + "R")
    least = min(cost for cost, _ in after.values())
    after = {s: (cost - least, audit) for s, (cost, audit) in after.items() if cost - least <= SWITCH}
    final = commonprefix([audit for _, audit in after.values()])
    return final, tuple((s, (cost, audit[len(final):])) for s, (cost, audit) in after.items())


def edits(turns: Iterator[tuple[str, str | None]]) -> Iterator[str]:
    """The cheapest edits of a conversation, one initial each: Keep, Rerole, Delete, Insert.

    ``turns`` yields the initial of each role and the turn's fault. Of equally
    cheap repairs, the one with the least sequence of initials is taken.
    """
    stacks = ((START, (0, "")),)
    for initial, fault in turns:
        final, stacks = _read(stacks, initial, fault)
        yield from final
    yield from min(end for stack, end in _with_inserts(dict(stacks)).items() if stack[0] in ACCEPT)[1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        waiting: deque = deque()

        def read():
            for turn in turns:
                waiting.append(turn)
                yield (turn[2] or " ")[0], turn[4]

        speaker = "user"
        for edit in edits(read()):
            _, turn, role, text, fault = (conv_id, None, None, "", None) if edit == "I" else waiting.popleft()
            new_role = None
            if edit == "K" and role[0] == "s":
                new_role = role
            elif edit != "D":
                new_role = role if edit == "K" else speaker
                speaker = "assistant" if speaker == "user" else "user"
            yield conv_id, turn, fault, edit, role, new_role, text


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    ``conversations`` has conv_id, turn, role and text; other columns are left
    out. Turns are taken by turn number, null first, then role and text. One row
    per edit: edit is K, R, D or I; role and turn are the original ones (null
    for an inserted turn), new_role is null for a deleted turn. fault is blank
    (no text, or null), duplicate (the conversation had this role and text
    before), truncated (the text does not end with one of ``.!?``) or null.
    Blank and repeated turns are always deleted. A null role fits nowhere; rows
    with a null conv_id form one conversation. An empty table gives no rows.

    One task reads a conversation from start to end, turn by turn.
    """
    ship_package(conversations.sparkSession)
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    text = F.coalesce("text", F.lit(""))
    fault = (F.when(~text.rlike(f"[^{SPACE}]"), "blank").when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~text.rlike(f"[.!?][{SPACE}]*\\z"), "truncated"))
    ordered = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
               .repartition("conv_id").withColumn("fault", fault)
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    kind = ordered.schema["conv_id"].dataType.simpleString()
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema([("conv_id", types[kind]), ("turn", pa.int64()),
                        *((name, pa.string()) for name in ("fault", "edit", "role", "new_role", "text"))])
    return ordered.mapInArrow(lambda batches: _tables(_repaired(_rows(batches)), schema), EDITS.format(id=kind))


def _report(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, its_edits in groupby(rows, key=lambda r: r[0]):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        digest, audit = hashlib.sha256(), []
        illegal = cost = distinct = 0
        first = last = before = None
        joint = ""
        for _, turn, fault, edit, role, new_role, text in its_edits:
            audit.append(edit)
            cost += {"K": 0, "R": RETAG, "D": DELETE, "I": INSERT}[edit]
            if edit != "I":
                initial = (role or " ")[0]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != last:
                    distinct, first, last = distinct + 1, turn if first is None else first, turn
            if fault:
                faults[fault] += 1
                cost += CUT_OFF * (fault == "truncated" and edit != "D")
            if edit != "D":
                digest.update(f"{joint}{new_role}:{text or ''}".encode())
                joint = "\n"
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired_turns``, whose row order it relies on.

    gaps counts missing turn numbers between the first and the last; blank,
    duplicate and truncated count faults, illegal the neighbouring turns whose
    roles may not follow each other; cost and audit describe the repair, and
    repaired_sha256 is the hash of the repaired ``role:text`` lines.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema([("conv_id", types[kind]),
                        *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(lambda batches: _tables(_report(_rows(batches)), schema), REPORT.format(id=kind))


def conversations_repaired(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """``repair_report`` of every conversation in ``ids``; one without turns has zeros and the empty text's hash."""
    report = repair_report(repaired_turns(conversations))
    zero = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (ids.select("conv_id").distinct().join(report, "conv_id", "left")
            .fillna(zero | {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}))
