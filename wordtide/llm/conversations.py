"""Bring conversations back into proper turns with the fewest changes.

A proper conversation is an optional system turn and then user and assistant turns in
pairs.  Each turn is kept, given another role or deleted, and empty turns may be
inserted.  The cheapest edits come from a shortest path over turns and roles whose
lengths are single integers.  The high digits of such an integer carry the cost.  Its
low digits, as many in every integer, spell the letters of the edits from the highest
down, with zeros behind the last.  The plain minimum of the integers thus settles both
the cost and the tie between edits that cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Letters of the edits, and their digits: delete, insert, keep, rerole.  Digits rise as the letters do.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: A turn's code: the place of its role's first letter in ROLES, with these bits for its fault.
ROLES = "?sua"
UNUSABLE, TRUNCATED = 4, 8
#: What may have come before: nothing, the system turn, a user turn, an assistant turn.  The place after a user turn is
#: the assistant's, and any other is the user's.
_NEXT = (2, 2, 3, 2)
#: For each of these states and each role: the state after a turn that is kept there, if it may stand there.
_KEPT = ((None, 1, 2, None), (None, None, 2, None), (None, None, None, 3), (None, None, 2, None))
#: Turns whose letters stand in one integer, and its low bits, 3 a letter: two insertions and an edit a turn, two
#: insertions at the end, and one digit that stands for all later letters.
_SPAN = 16
_LOW = 3 * (3 * _SPAN + 3)
_MASK = (1 << _LOW) - 1


def _put(letter: int, cost: int, rest: int) -> int:
    """The length of a path that begins with one more edit."""
    return ((rest >> _LOW) + cost << _LOW) | letter << _LOW - 3 | (rest & _MASK) >> 3


def _with_insertions(paths: list[int]) -> list[int]:
    for _ in range(2):  # two insertions lead from any state to any that an insertion can reach
        paths = [min(path, _put(INSERT, INSERT_COST, paths[_NEXT[state]])) for state, path in enumerate(paths)]
    return paths


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns with these codes; of several, the first in ASCII order.

    Letters of later turns are replaced by their rank among the states every few
    turns, so the integers stay short in a conversation of any length.  The letters
    before a rank cover the same turns on all paths, so no rank meets a letter.
    """
    never = 1 << _LOW + 40
    paths, spans = _with_insertions([0, never, never, 0]), []
    for at in range(len(codes) - 1, -1, -1):
        role, extra, found = codes[at] & 3, TRUNCATED_COST * bool(codes[at] & TRUNCATED), []
        for state, path in enumerate(paths):
            options = [_put(DELETE, DELETE_COST, path)]
            if not codes[at] & UNUSABLE:
                options.append(_put(REROLE, REROLE_COST + extra, paths[_NEXT[state]]))
                if (kept := _KEPT[state][role]) is not None:
                    options.append(_put(KEEP, extra, paths[kept]))
            found.append(min(options))
        paths = _with_insertions(found)
        if at and (len(codes) - at) % _SPAN == 0:
            spans.append((at, paths))
            ranks = {low: k for k, low in enumerate(sorted({path & _MASK for path in paths}), 1)}
            paths = [path >> _LOW << _LOW | ranks[path & _MASK] << _LOW - 3 for path in paths]
    spans.append((0, paths))
    audit, state = [], 0
    for k in range(len(spans) - 1, -1, -1):
        at, paths = spans[k]
        end, low = spans[k - 1][0] if k else None, paths[state]
        for shift in range(_LOW - 3, -1, -3):
            letter = low >> shift & 7
            if at == end or not letter:
                break
            audit.append(LETTERS[letter])
            state = state if letter == DELETE else _KEPT[state][codes[at] & 3] if letter == KEEP else _NEXT[state]
            at += letter != INSERT
    return spans[-1][1][0] >> _LOW, "".join(audit)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role or text, and with a digest that orders those of one number and role."""
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256))))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns are taken by number, null first, and then by role and by the digest of
    their text.  A null role or text counts as one space, and a null ``conv_id`` as a
    conversation of its own.  Repeated rows are repeated turns.  An empty table gives
    an empty one.

    Returns ``conv_id``; ``gaps``, the missing numbers; the turns that are ``blank``,
    else ``duplicate`` (role and text came before), else ``truncated`` (no closing
    ``.``, ``!`` or ``?``); ``illegal``, the neighbours whose roles may not follow each
    other; the ``cost`` of the repair, and its ``audit``: a letter for each edit.

    Texts stay where they are: a turn sends its digest only, and takes one byte in the
    task that plans its conversation.
    """
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.when(F.col("role") != "", F.instr(F.lit(ROLES[1:]), F.left("role", F.lit(1)))).otherwise(0)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    facts = (_ordered(turns).select("conv_id", "turn", "role", "digest", blank.alias("blank"), cut.alias("cut"), initial.alias("initial"))
             .repartition("conv_id")
             .withColumn("repeated", F.row_number().over(same) > 1)
             .sortWithinPartitions("conv_id", "turn", "role", "digest")
             .select("conv_id", "turn", F.when(F.col("blank"), 1).when(F.col("repeated"), 2).when(F.col("cut"), 3).otherwise(0).alias("fault"), "initial"))
    faults = (0, UNUSABLE, UNUSABLE, TRUNCATED)
    legal = {(1, 2), (2, 3), (3, 2)}
    longs = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, begun, codes, counts, numbers, illegal = None, False, bytearray(), [0] * 4, [], 0

        def planned() -> dict:
            low, high, distinct = numbers or (0, -1, 0)
            cost, audit = cheapest_edits(bytes(codes))
            return {"conv_id": own, "gaps": high - low + 1 - distinct, "blank": counts[1], "duplicate": counts[2], "truncated": counts[3],
                    "illegal": illegal, "cost": cost, "audit": audit}

        for batch in batches:
            out = []
            for conv_id, turn, fault, role in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not begun or conv_id != own:
                    if begun:
                        out.append(planned())
                    own, begun, codes, counts, numbers, illegal = conv_id, True, bytearray(), [0] * 4, [], 0
                elif (codes[-1] & 3, role) not in legal:
                    illegal += 1
                codes.append(role | faults[fault])
                counts[fault] += 1
                if turn is not None and (not numbers or turn != numbers[1]):
                    numbers = [numbers[0], turn, numbers[2] + 1] if numbers else [turn, turn, 1]
            shape = pa.schema([batch.schema.field("conv_id"), *((name, pa.int64()) for name in longs), ("audit", pa.string())])
            yield pa.RecordBatch.from_pylist(out, shape)
        if begun:
            yield pa.RecordBatch.from_pylist([planned()], shape)

    return facts.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{x} long' for x in longs)}, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits that ``plan_repairs`` found: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    ``turns`` must be the same rows, in any order.  Those of one conversation stand
    together and in order, in one partition.  They pass through their task in a stream,
    so a long conversation takes no more memory than a short one.  A conversation of
    which nothing is left has no rows.
    """
    rows = _ordered(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "digest")
    first = plans.select("conv_id", "audit", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")))
    dealt = rows.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").drop("turn", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, audit, at, state, position, out = None, "", 0, 0, 0, []

        def emit(role: str, text: str) -> None:
            nonlocal position
            out.append((own, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                state, at = _NEXT[state], at + 1
                emit("assistant" if state == 3 else "user", "")

        for batch in batches:
            for conv_id, plan, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if plan is not None:
                    insert()
                    own, audit, at, state, position = conv_id, plan, 0, 0, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = _KEPT[state][ROLES.index(role[0])] if edit == "K" else _NEXT[state]
                    emit(role if edit == "K" else "assistant" if state == 3 else "user", text)
            kind = batch.schema.field("conv_id").type
            yield _rows(out, kind)
            out = []
        insert()
        if out:
            yield _rows(out, kind)

    return dealt.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, role string, text string")


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()), strict=True)], ["conv_id", "position", "role", "text"])
