"""Repair of chat conversations whose turns were lost, cut off, repeated or given a wrong role.

A sound conversation may open with a system turn; user and assistant turns then
alternate, from a user's to an assistant's. The cheapest edits that make one sound
are found by dynamic programming over its turns in order.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from array import array
from collections.abc import Iterator
from functools import cache
from tempfile import TemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"s": "system", "u": "user", "a": "assistant"}
# The initials that may follow each one; nothing yet is ''. The last one is the role of an inserted turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = tuple(FOLLOWS)
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3
START = ((0, 0), None, None, None)
SPILL_BYTES = 32 << 20

_WHITE = " \t\n\v\f\r"
_SENTENCE_END = re.compile(r"[.!?]\Z")


class Choice(NamedTuple):
    """How a state was reached at one turn: the state before it, the initials of
    turns inserted before it, and the turn's own edit."""

    before: str
    inserted: str
    edit: str


#: The best choice for each state, once for every distinct step; a turn keeps only its step's number here.
_STEPS: list[dict[str, Choice]] = []


@cache
def after_turn(best: tuple, initial: str, must_go: bool, truncated: bool) -> tuple[tuple, int]:
    """The best ways to each state after one more turn, and the number of the step taken.

    `best` holds for each state its cost above the cheapest state and its rank in
    the alphabetical order of the edits so far, or None if it can't be reached.
    Edits up to a turn always end with that turn's own, so none is the start of
    another, and ranks settle every tie. There are only a few hundred different
    steps, however long a conversation is.
    """
    found: dict[str, tuple] = {}
    for before, known in zip(STATES, best):
        if known is None:
            continue
        at, inserted = before, ""
        for _ in range(3):  # a third inserted turn in a row leads nowhere new
            ways = [(DELETE_COST, "D", at)]
            if not must_go:
                extra = TRUNCATED_COST * truncated
                ways.append((REROLE_COST + extra, "R", FOLLOWS[at][-1]))
                if initial and initial in FOLLOWS[at]:
                    ways.append((extra, "K", initial))
            for cost, edit, to in ways:
                way = (known[0] + INSERT_COST * len(inserted) + cost, known[1], "I" * len(inserted) + edit, Choice(before, inserted, edit))
                found[to] = min(found.get(to, way), way)
            inserted += FOLLOWS[at][-1]
            at = inserted[-1]
    least = min(way[0] for way in found.values())
    ranks = {to: rank for rank, (_, _, to) in enumerate(sorted((way[1], way[2], to) for to, way in found.items()))}
    _STEPS.append({to: way[3] for to, way in found.items()})
    return tuple((found[s][0] - least, ranks[s]) if s in found else None for s in STATES), len(_STEPS) - 1


def ending(best: tuple) -> tuple[str, str]:
    """The state in which the cheapest edits leave the last turn, and the initials of turns added after it."""
    closing = {"": "", "s": "ua", "u": "a", "a": ""}
    ways = [(known[0] + INSERT_COST * len(closing[s]), known[1], s) for s, known in zip(STATES, best) if known]
    state = min(ways)[2]
    return state, closing[state]


class Edit(NamedTuple):
    """One step of a repair. `role` and `text` are those of the repaired
    conversation, null for a deleted turn; `turn`, `old_role` and `fault` are those of the
    delivered turn, null for an inserted one."""

    conv_id: int | None
    step: int
    edit: str
    role: str | None
    text: str | None
    turn: int | None
    old_role: str | None
    fault: str | None


class Conversation:
    """The turns of a conversation read so far, and the state of its repair.

    Beyond a few megabytes, turns and the numbers of their steps go to temporary
    files of the task, so a giant conversation takes little memory.
    """

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.best = conv_id, START
        self.turns: list[tuple] = []
        self.steps = array("i")
        self.size = 0
        self.files: tuple | None = None
        self.spilled: list[int] = []

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        words = text.rstrip(_WHITE)
        truncated = not _SENTENCE_END.search(words)
        fault = "blank" if not words else "duplicate" if repeated else "truncated" if truncated else None
        self.best, step = after_turn(self.best, role[:1] if role[:1] in ROLES else "", fault in ("blank", "duplicate"), fault == "truncated")
        self.steps.append(step)
        self.turns.append((turn, role, text, fault))
        self.size += len(text) + 200
        if self.size > SPILL_BYTES:
            self.spill()

    def spill(self) -> None:
        self.files = self.files or (TemporaryFile(), TemporaryFile())
        pickle.dump(self.turns, self.files[0])
        self.files[1].write(self.steps.tobytes())
        self.spilled.append(len(self.steps))
        self.turns, self.steps, self.size = [], array("i"), 0

    def walk_back(self, steps: array, state: str) -> str:
        """Follow the choices from the last of some steps to the first. Each step's
        number gives way to the state that it led to."""
        for i in range(len(steps) - 1, -1, -1):
            choice = _STEPS[steps[i]][state]
            steps[i] = _CHOICES.setdefault(choice, len(_CHOICES))
            state = choice.before
        return state

    def parts(self) -> Iterator[tuple[list[tuple], array]]:
        """The turns in order with the numbers of their choices."""
        state, _ = ending(self.best)
        state = self.walk_back(self.steps, state)
        if self.files:
            turns, steps = self.files
            end = sum(self.spilled) * self.steps.itemsize
            for n in reversed(self.spilled):
                end -= n * self.steps.itemsize
                steps.seek(end)
                part = array("i", steps.read(n * self.steps.itemsize))
                state = self.walk_back(part, state)
                steps.seek(end)
                steps.write(part.tobytes())
            turns.seek(0)
            steps.seek(0)
            for n in self.spilled:
                yield pickle.load(turns), array("i", steps.read(n * self.steps.itemsize))
            turns.close()
            steps.close()
        yield self.turns, self.steps

    def edits(self) -> Iterator[Edit]:
        """The cheapest edits in order; of equally cheap ones, those whose initials come first in the alphabet."""
        n, names = 0, {}
        for turns, chosen in self.parts():
            names = names if len(names) == len(_CHOICES) else {number: choice for choice, number in _CHOICES.items()}
            for (turn, role, text, fault), number in zip(turns, chosen):
                choice = names[number]
                for initial in choice.inserted:
                    yield Edit(self.conv_id, n, "I", ROLES[initial], "", None, None, None)
                    n += 1
                at = (choice.before + choice.inserted)[-1:]
                if choice.edit == "D":
                    yield Edit(self.conv_id, n, "D", None, None, turn, role, fault)
                else:
                    yield Edit(self.conv_id, n, choice.edit, role if choice.edit == "K" else ROLES[FOLLOWS[at][-1]], text, turn, role, fault)
                n += 1
        for initial in ending(self.best)[1]:
            yield Edit(self.conv_id, n, "I", ROLES[initial], "", None, None, None)
            n += 1


_CHOICES: dict[Choice, int] = {}


def in_order(turns: DataFrame) -> DataFrame:
    """All turns, those of a conversation together and in order, each with
    `repeated`: whether an earlier one has the same role and text.

    Turns of one number follow the order of role and text. A null role or text is one space.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    """Each conversation of a task, once its last turn is read; batches may end anywhere."""
    current: Conversation | None = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    yield current
                current = Conversation(conv_id)
            current.add(*turn)
    if current:
        yield current


def record_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 5000, most_chars: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches that stay small even where texts are long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == most or size > most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


EDIT_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
    + [("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string())]
)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that makes the conversations of `turns` sound, in order by `step`.

    `edit` is K (keep), R (give another role), D (delete) or I (insert an empty
    turn). The rows that are not deleted are the repaired conversations. Blank
    turns and repeats of an earlier turn are always deleted; a turn that
    doesn't end with `.`, `!` or `?` may be, which costs a little more than
    keeping it. `fault` names the first that holds: blank, duplicate, truncated.

    Turns are read by number, null first. A null role or text is one space, and
    rows without a `conv_id` form a conversation too. Repeated rows are repeated turns, and a very
    long text is passed on whole. Other columns take no part. An empty table gives no rows.

    One task reads each conversation in order with a few megabytes of memory,
    whatever its length.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches((edit for one in conversations(batches) for edit in one.edits()), EDIT_SCHEMA)

    return in_order(turns).mapInArrow(
        repaired, "conv_id long, step long, edit string, role string, text string, turn long, old_role string, fault string"
    )


REPORT_SCHEMA = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def summary(edits: Iterator[Edit]) -> tuple:
    """Counts of a conversation's faults, the cost and initials of its edits, and
    a SHA-256 of the repaired turns (`role:text`, one a line)."""
    conv_id, audit, turns, faults, illegal, cost = None, [], [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
    first = last = before = None
    distinct, digest, lines = 0, hashlib.sha256(), 0
    price = {"I": INSERT_COST, "R": REROLE_COST, "D": DELETE_COST, "K": 0}
    for edit in edits:
        conv_id = edit.conv_id
        audit.append(edit.edit)
        cost += price[edit.edit] + TRUNCATED_COST * (edit.fault == "truncated" and edit.edit != "D")
        if edit.fault:
            faults[edit.fault] += 1
        if edit.edit != "I":
            illegal += before is not None and before[:1] + edit.old_role[:1] not in ("su", "ua", "au")
            before = edit.old_role
            if edit.turn is not None:
                first = edit.turn if first is None else first
                distinct += edit.turn != last
                last = edit.turn
        if edit.edit != "D":
            digest.update(f"{chr(10) * (lines > 0)}{edit.role}:{edit.text}".encode())
            lines += 1
    gaps = 0 if first is None else last - first + 1 - distinct
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it and how it was repaired.

    `gaps` counts turn numbers missing between the first and the last one,
    `blank`, `duplicate` and `truncated` the turns with that fault, `illegal` the
    neighbouring turns whose roles may not follow each other. `cost` and `audit`
    are the price and the initials of the edits of `repair_conversations`, whose
    rules for odd rows hold here too; `repaired_sha256` is a digest of the result.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches((summary(one.edits()) for one in conversations(batches)), REPORT_SCHEMA)

    counts = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in REPORT_SCHEMA)
    return in_order(turns).mapInArrow(reported, counts)
