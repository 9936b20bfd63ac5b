"""Repair of damaged conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns
by turns.  Each turn is kept (free), given the other role (``REROLE``) or deleted
(``DELETE``), and empty turns may be inserted (``INSERT``).  Blank and repeated turns must go,
and a turn cut short that stays costs ``CUT_SHORT`` more.  Of the cheapest repairs, that whose
edits, written D, I, K and R in order, come first in the alphabet is made.

The search is a Viterbi pass over each conversation's turns in order.  The best repair up to a
turn is known for each state, that is for what may come next.  These survivors are branches of
one tree of edits that counts what still hangs on each edit.  Once all survivors descend
from an edit, it is final and leaves the memory.  So a conversation of any length streams
through its task, which holds only the turns that are not decided yet.  Survivors of equal
cost are compared by all of their undecided edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchguard.llm import frames

REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
#: What was written so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {("s", NOTHING): SYSTEM, ("a", USER): ASSISTANT} | {("u", s): USER for s in (NOTHING, SYSTEM, ASSISTANT)}
_ROWS = 4096

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
          " repaired_sha256 string")


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None = None


class _Edit:
    """An edit, the one before it and how many edits or survivors hang on it."""

    __slots__ = ("before", "held", "kind", "turn", "role")

    def __init__(self, before: _Edit | None, kind: str, turn: Turn | None = None, role: str | None = None):
        self.before, self.held, self.kind, self.turn, self.role = before, 0, kind, turn, role
        if before is not None:
            before.held += 1


def _undecided(edit: _Edit) -> list[_Edit]:
    """The edits after the last final one, in order."""
    found = []
    while edit.before is not None:
        found.append(edit)
        edit = edit.before
    return found[::-1]


def _kinds(edit: _Edit) -> str:
    return "".join(e.kind for e in _undecided(edit))


class Repair:
    """The cheapest repair of one conversation, told edit by edit as soon as it is final."""

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, _Edit]] = {}
        self._survive(self._with_inserts({NOTHING: (0, _Edit(None, ""), "", None, None)}))

    def take(self, turn: Turn) -> Iterator[_Edit]:
        """Add the next turn; yields the edits that are final by now."""
        found: dict = {}
        cut = CUT_SHORT if turn.fault == "truncated" else 0
        for state, (cost, edit) in self.best.items():
            self._offer(found, state, cost + DELETE, edit, "D", turn, None)
            if turn.fault not in ("blank", "duplicate"):
                if (kept := _KEPT.get((turn.role[:1], state))) is not None:
                    self._offer(found, kept, cost + cut, edit, "K", turn, turn.role)
                self._offer(found, _NEXT[state], cost + cut + REROLE, edit, "R", turn, _ROLE[_NEXT[state]])
        self._survive(self._with_inserts(found))
        yield from self._final()

    def end(self) -> tuple[int, list[_Edit]]:
        """The whole cost and the remaining edits."""
        ends = [self.best[s] for s in (NOTHING, ASSISTANT) if s in self.best]
        cost = min(c for c, _ in ends)
        return cost, min((_undecided(e) for c, e in ends if c == cost), key=lambda path: [e.kind for e in path])

    @staticmethod
    def _offer(found: dict, state: int, cost: int, before: _Edit, kind: str, turn: Turn | None, role: str | None) -> None:
        """Keep the offer for ``state`` if it is cheaper, or as cheap and earlier in the alphabet."""
        known = found.get(state)
        if known is None or cost < known[0] or (
                cost == known[0] and _kinds(before) + kind < _kinds(known[1]) + known[2]):
            found[state] = (cost, before, kind, turn, role)

    def _with_inserts(self, found: dict) -> dict:
        """The offers as edits, and those that turns inserted after them lead to."""
        made = {s: (cost, _Edit(before, kind, turn, role) if kind else before, kind)
                for s, (cost, before, kind, turn, role) in found.items()}
        for _ in range(3):  # more inserts in a row would lead back to a state
            for state in list(made):
                cost, edit, _ = made[state]
                after = _NEXT[state]
                known = made.get(after)
                if known is None or cost + INSERT < known[0] or (
                        cost + INSERT == known[0] and _kinds(edit) + "I" < _kinds(known[1])):
                    if known is not None:
                        self._drop(known[1])
                    made[after] = (cost + INSERT, _Edit(edit, "I", None, _ROLE[after]), "I")
        return made

    def _survive(self, made: dict) -> None:
        # An assistant turn last allows all that follows the other two, but for a system turn.
        done = made[ASSISTANT][0]
        now = {s: (cost, edit) for s, (cost, edit, _) in made.items()
               if not (s == NOTHING and cost > done + DELETE or s == SYSTEM and cost > done)}
        for _, edit in now.values():
            edit.held += 1
        for edit in [e for _, e in self.best.values()]:
            edit.held -= 1
            self._drop(edit)
        for _, edit, _ in made.values():
            self._drop(edit)
        self.best = now

    @staticmethod
    def _drop(edit: _Edit) -> None:
        """Let go of an edit on which nothing hangs, and of those before it that only it held."""
        while edit.held == 0 and edit.before is not None:
            edit.held = -1
            edit = edit.before
            edit.held -= 1

    def _final(self) -> Iterator[_Edit]:
        """Edits that all survivors share; the last of them becomes the root of the tree."""
        path = _undecided(next(iter(self.best.values()))[1])
        root = path[0].before if path else None
        for edit in path:
            if root.held != 1:
                break
            edit.before, root = None, edit
            yield edit


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, turn) for each sorted turn with its first fault, and (conversation, None) at its end."""
    current, last = None, None
    for batch in batches:
        for conv, number, role, text, seen in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "seen"))):
            if last is not None and conv != current:
                yield current, None
                last = None
            written = text.rstrip(SPACE)
            fault = ("blank" if not written else "duplicate" if seen or last == (number, role, text)
                     else "truncated" if written[-1] not in ".!?" else None)
            current, last = conv, (number, role, text)
            yield conv, Turn(number, role, text, fault)
    if last is not None:
        yield current, None


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _edits(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, repair, step = [], 0, Repair(), 0
        for conv, turn in _conversations(batches):
            for edit in repair.take(turn) if turn else repair.end()[1]:
                text = None if edit.kind == "D" else edit.turn.text if edit.turn else ""
                rows.append((conv, step, edit.kind, edit.turn and edit.turn.number, edit.turn and edit.turn.fault, edit.role, text))
                size, step = size + len(text or ""), step + 1
            if not turn:
                repair, step = Repair(), 0
            if len(rows) >= _ROWS or size > frames.BATCH_BYTES:
                yield _batch(rows, schema)
                rows, size = [], 0
        if rows:
            yield _batch(rows, schema)
    return run


class _Report:
    """Sums over one conversation."""

    def __init__(self) -> None:
        self.repair, self.audit, self.digest = Repair(), [], hashlib.sha256()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.low = self.high = self.initial = None
        self.numbers = self.illegal = self.written = 0

    def add(self, turn: Turn) -> None:
        if turn.fault:
            self.faults[turn.fault] += 1
        if turn.number is not None and turn.number != self.high:
            self.low = turn.number if self.low is None else self.low
            self.high, self.numbers = turn.number, self.numbers + 1
        if self.initial is not None and self.initial + turn.role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = turn.role[:1]
        self.write(self.repair.take(turn))

    def write(self, edits) -> None:
        for edit in edits:
            self.audit.append(edit.kind)
            if edit.kind != "D":
                text = edit.turn.text if edit.turn else ""
                self.digest.update(f"{chr(10) if self.written else ''}{edit.role}:{text}".encode())
                self.written += 1

    def row(self) -> tuple:
        cost, rest = self.repair.end()
        self.write(rest)
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest()


def _reports(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, report = [], _Report()
        for conv, turn in _conversations(batches):
            if turn:
                report.add(turn)
                continue
            rows.append((conv, *report.row()))
            report = _Report()
            if len(rows) >= _ROWS:
                yield _batch(rows, schema)
                rows = []
        if rows:
            yield _batch(rows, schema)
    return run


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together and in order, and whether a turn repeats an earlier one."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    said = F.xxhash64("role", "text")
    repeated = frames.small(rows.groupBy("conv_id", said.alias("said"))
                            .agg(F.count("*").alias("n"), F.min("turn").alias("first"), F.bool_or(F.col("turn").isNull()).alias("first_null"))
                            .where("n > 1").drop("n").withColumnRenamed("conv_id", "of"))
    # Equal rows of one turn lie next to each other, where the pass itself tells them apart.
    later = F.when(F.col("first_null"), F.col("turn").isNotNull()).otherwise(F.col("turn") > F.col("first"))
    return (rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (said == F.col("said")), "left")
            .select("conv_id", "turn", "role", "text", F.coalesce(later, F.lit(False)).alias("seen"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))


def _run(turns: DataFrame, function, columns: str) -> DataFrame:
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, {columns}"
    return frames.map_batches(_in_order(turns), function(to_arrow_schema(StructType.fromDDL(schema))), schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the repair of ``turns`` (conv_id, turn, role, text; other columns are left out).

    Returns conv_id, step (from 0), edit (D, I, K or R), the turn's number and fault (blank,
    duplicate, truncated or null), and the repaired role and text, null for deleted turns.
    Rows without edit D are the repaired conversation.  Turns are taken by number, null first,
    then role, then text; rows that repeat are duplicates.  Null texts are blank, a null role is
    none, and rows with a null conv_id form one conversation.
    """
    return _run(turns, _edits, "step long, edit string, turn long, fault string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults and its repair.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns by their first
    fault; illegal counts neighbours whose roles cannot follow each other.  cost, audit (the
    edits in order) and repaired_sha256 (of the repaired ``role:text`` lines) tell the repair
    that ``repaired_turns`` lists.  Odd rows are treated as there.
    """
    return _run(turns, _reports, REPORT)
