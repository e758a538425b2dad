"""Cheapest repair of damaged conversations.

A sound conversation is an optional system message, then users and assistants in
turn, ending with an assistant; or nothing. Blank and repeated messages must go,
others may stay, change their role or go, and empty messages may be put in.

What the rest of a conversation costs depends on the four places in that pattern
where it can be entered. These four costs, less their least, take few different
values. So the step from the costs after a block of messages to those before it is
worked out once for every block of ``BLOCK`` kinds of messages, and a conversation
is priced from its end by one lookup a block. The edits are then read off from its
start: each block is expanded backward from its known end, and where several
edits are cheapest the one that comes first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

WHITE_SPACE = " \t\n\v\f\r"
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
_INITIALS = "sua"  # any other counts as a fourth

# Places in the pattern: at the start, after the system message, after a user, after an assistant.
# NEXT[place][initial] is where a message leads, or None; one user or assistant fits at each place.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [[_SYSTEM, _USER, None, None], [None, _USER, None, None], [None, None, _ASSISTANT, None], [None, _USER, None, None]]
_TURN = [(_USER, "user"), (_USER, "user"), (_ASSISTANT, "assistant"), (_USER, "user")]
_KINDS = 1 + 2 * (len(_INITIALS) + 1)  # one for all that must go; else the initial, and whether the text is cut short


class Tables(NamedTuple):
    """By number of a cost vector and kind of message: the vector before it and what was
    taken off its costs, also for whole blocks; and by place too, the edits and where they lead."""

    costs: np.ndarray
    before: np.ndarray
    less: np.ndarray
    block_before: np.ndarray
    block_less: np.ndarray
    edits: list[list[list[tuple[str, int]]]]


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[_TURN[place][0]]) for place, c in enumerate(costs)]
    return tuple(costs)


def _options(kind: int, place: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Edits of a message of this kind at this place: letter, total cost and place after."""
    out = [(DELETE, DELETE_COST + after[place], place)]
    if kind:
        initial, cut = divmod(kind - 1, 2)
        own, turn = _NEXT[place][initial], _TURN[place][0]
        if own is not None:
            out.append((KEEP, cut * TRUNCATED_COST + after[own], own))
        out.append((REROLE, REROLE_COST + cut * TRUNCATED_COST + after[turn], turn))
    return out


@cache
def tables() -> Tables:
    """All tables, from the costs at the end of a conversation on."""
    far = 1 << 20
    vectors = [_with_insertions([0, far, far, 0])]
    numbers, before, less, edits = {vectors[0]: 0}, [], [], []
    for after in vectors:  # grows meanwhile
        before.append([]), less.append([]), edits.append([])
        for kind in range(_KINDS):
            full = _with_insertions([min(cost for _, cost, _ in _options(kind, place, after)) for place in range(4)])
            vector = tuple(c - min(full) for c in full)
            if vector not in numbers:
                numbers[vector] = len(vectors)
                vectors.append(vector)
            before[-1].append(numbers[vector]), less[-1].append(min(full))
            edits[-1].append([_first_edits(kind, place, after, full) for place in range(4)])
    step, taken = np.array(before), np.array(less)
    block_before, block_less = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):  # each round puts one more message in front
        block_less = (block_less[:, None] + taken[block_before].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block_before = step[block_before].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables(np.array(vectors), step, taken, block_before, block_less, edits)


def _first_edits(kind: int, place: int, after: tuple[int, ...], full: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits up to and with this message's own, first in the alphabet, and the place after them."""
    options, letters = _options(kind, place, after), ""
    while True:
        here = {letter: to for letter, cost, to in options if cost == full[place]}
        if DELETE not in here and full[place] == INSERT_COST + full[_TURN[place][0]]:
            letters, place = letters + INSERT, _TURN[place][0]
            options = _options(kind, place, after)
            continue
        letter = min(here)
        return letters + letter, here[letter]


def cheapest_edits(kinds: np.ndarray) -> tuple[int, list[str]]:
    """The least cost for messages of these kinds, and for each the edits up to and
    with its own; a last entry has those after all messages."""
    t, n = tables(), len(kinds)
    whole = n // BLOCK * BLOCK
    codes = kinds[:whole].reshape(-1, BLOCK) @ _KINDS ** np.arange(BLOCK - 1, -1, -1)
    # From the end: first what fills no block, which stands last.
    vector, cost = 0, 0
    for kind in kinds[whole:][::-1].tolist():
        vector, cost = t.before[vector, kind], cost + t.less[vector, kind]
    ends = np.zeros(len(codes), int)
    for i in range(len(codes) - 1, -1, -1):
        ends[i] = vector
        vector, cost = t.block_before[vector, codes[i]], cost + t.block_less[vector, codes[i]]
    out, place = [], _START
    total = int(cost + t.costs[vector, place])
    for first in range(0, n, BLOCK):
        own = kinds[first : first + BLOCK].tolist()
        after = [int(ends[first // BLOCK]) if first < whole else 0]
        for kind in own[:0:-1]:
            after.append(int(t.before[after[-1], kind]))
        for kind, vector in zip(own, reversed(after)):
            letters, place = t.edits[vector][kind][place]
            out.append(letters)
    return total, [*out, INSERT * (int(t.costs[0, place]) // INSERT_COST)]


_STEPS = "step long, edit string, fault int, turn long, found_role string, role string, text string"


def repair_conversations(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Every edit of every conversation in order: its id, ``step`` (from 0), ``edit``
    (D, I, K or R for deleted, inserted, kept and given another role), ``fault``
    (0 none, 1 blank, 2 duplicate, 3 truncated), turn, found_role, role and text. The
    repaired conversation is what isn't deleted.

    ``rows`` have a turn, role and text. They are taken by turn, null ones first, then
    role and text. A null text is blank and a null role is no known one. A row's first
    fault counts: no text but white space; role and text as in an earlier row; a text
    that doesn't end in ``.``, ``!`` or ``?``. Rows with a null id are one conversation.

    A conversation is repaired as a whole, so one task does it, but holds a byte and the
    edits of each row only: the rows pass it twice, first as kinds, then with their texts.
    """
    ended = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    known = rows.select(
        F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("turn", "role", "text"))
    placed = known.withColumn("place", place).withColumn("digest", F.md5("text"))
    seen = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("place")) > 1
    fault = (F.when(F.trim("text", F.lit(WHITE_SPACE)) == "", BLANK).when(F.col("seen"), DUPLICATE)
             .when(~ended.isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT))
    faulty = placed.withColumn("seen", seen).withColumn("fault", fault)
    passes = F.explode(F.array(F.lit(None).cast("string"), F.col("text")))
    twice = faulty.select("id", "place", "turn", "role", "fault", passes.alias("text"), F.left("role", F.lit(1)).alias("initial"))
    kind = rows.schema[id_column].dataType.simpleString()
    edits = twice.sortWithinPartitions("id", F.col("text").isNotNull(), "place").mapInArrow(_edited, f"id {kind}, {_STEPS}")
    return edits.withColumnRenamed("id", id_column)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Slices of one conversation each, and whether a new one starts."""
    last: object = object()
    for batch in batches:
        ids = batch[0].to_pylist()
        start = 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or ids[i] != ids[start]:
                yield ids[start] != last, batch.slice(start, i - start)
                last, start = ids[start], i


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", *[c.split()[0] for c in _STEPS.split(", ")]]
    types = [None, pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string()]
    kinds: list[np.ndarray] = []
    edits: list[str] = []
    step = done = 0
    place = _START
    out: list[tuple] = []
    size = 0

    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t or kind) for c, t in zip(zip(*rows), types)], names=names)

    for new, part in _parts(batches):
        id_type = part.schema.field("id").type
        if new:
            kinds, edits, step, done, place = [], [], 0, 0, _START
        first = part["text"].is_null().to_numpy(zero_copy_only=False)
        if first.any():
            fault = part["fault"].to_numpy()[first]
            initial = np.array([_INITIALS.find(x) if x else -1 for x in part["initial"].filter(pa.array(first)).to_pylist()])
            kind = 1 + 2 * np.where(initial < 0, len(_INITIALS), initial) + (fault == TRUNCATED)
            kinds.append(np.where((fault == BLANK) | (fault == DUPLICATE), 0, kind).astype(np.uint8))
        if first.all():
            continue
        if not edits:
            edits = cheapest_edits(np.concatenate(kinds))[1]
        conversation = part["id"][0].as_py()
        rows = part.filter(pa.array(~first))
        for turn, role, text, fault in zip(*(rows[c].to_pylist() for c in ("turn", "role", "text", "fault"))):
            done += 1
            for letter in edits[done - 1] + (edits[-1] if done == len(edits) - 1 else ""):
                own = letter == INSERT
                given = role
                if letter in (INSERT, REROLE):
                    place, given = _TURN[place]
                elif letter == KEEP:
                    place = _NEXT[place][_INITIALS.find(role[0])]
                out.append((conversation, step, letter, None if own else fault, None if own else turn, None if own else role, given, "" if own else text))
                step += 1
            size += len(text) + 50
            if size > 4 << 20:
                yield batch_of(out, id_type)
                out, size = [], 0
    if out:
        yield batch_of(out, id_type)


_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def conversation_reports(edits: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose order it needs:
    gaps (turn numbers missing between the first and the last), rows blank, duplicate and
    truncated, illegal (neighbours as found whose roles can't follow each other), cost,
    audit (all edits in order) and repaired_sha256 (of ``role:text`` lines)."""
    kind = edits.schema[id_column].dataType.simpleString()
    return edits.withColumnRenamed(id_column, "id").mapInArrow(_reported, f"id {kind}, {_REPORT}").withColumnRenamed("id", id_column)


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", *[c.split()[0] for c in _REPORT.split(", ")]]
    out: list[tuple] = []
    report: _Report | None = None
    id_type = None
    for new, part in _parts(batches):
        id_type = part.schema.field("id").type
        if new:
            if report is not None:
                out.append(report.row())
            report = _Report(part["id"][0].as_py())
        for row in zip(*(part[c].to_pylist() for c in ("edit", "fault", "turn", "found_role", "role", "text"))):
            report.add(*row)
    if report is not None:
        out.append(report.row())
        types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


class _Report:
    """Figures of one conversation while its edits pass."""

    def __init__(self, conversation: object):
        self.id, self.faults, self.illegal, self.cost = conversation, [0] * 4, 0, 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns, self.audit, self.digest, self.filled = 0, [], hashlib.sha256(), False

    def add(self, edit: str, fault: int | None, turn: int | None, found: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}[edit]
        if edit != INSERT:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
            initial = found[:1]
            self.illegal += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
            self.last_initial = initial
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.digest.update(("\n" * self.filled + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.filled = True

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.id, gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())
