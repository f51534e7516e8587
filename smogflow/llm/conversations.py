"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A well-formed conversation may open with a system turn; after it, user and assistant take
turns, and the assistant has the last word.  The cheapest edits that give such a form are
a lightest derivation.  Its items say: so many turns are treated, and the result ends with
this role.  An agenda pops the item of the least cost, and of the edits that come first in
the alphabet among equals, and derives further ones from it and the next turn.  Costs only
grow and equal ones keep their order, so a popped item is final, and so is the goal.

A conversation comes as a stream of turns in order.  A long one is taken up in blocks: what
passes on is the lightest derivation of each ending, and a turn is let go as soon as all of
them treat it alike.  So memory doesn't grow with the length of the texts.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_BLOCK = 256
_SPACE = " \t\n\v\f\r"
_BEGUN, _SYSTEM, _USER, _ASSISTANT, _GOAL = range(5)  # what the result ends with so far
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
# An ending that costs more than the best one by more than this can't win: the best one can
# delete or insert a turn, and goes on like the other from there.
_MARGIN = DELETE + INSERT


class Turn(NamedTuple):
    """A turn, and whether it must go (it is blank or a duplicate) or was cut off."""

    role: str
    text: str
    unwanted: bool
    truncated: bool


def _after(ending: int) -> int:
    """The role that follows."""
    return _ASSISTANT if ending == _USER else _USER


@functools.lru_cache(maxsize=None)
def _ways(ending: int, role: str, unwanted: bool, truncated: bool) -> list[tuple[int, int, str]]:
    """``new ending, cost, edits`` of each way to treat a turn with this initial: inserts, then keep, relabel or delete."""
    best: dict[int, tuple[int, str]] = {}
    cost, inserts = 0, ""
    while len(inserts) < 3:  # two inserts lead through all endings
        ways = [(ending, DELETE, "D")]
        if not unwanted:
            needed = _after(ending)
            kept = {"u": _USER, "a": _ASSISTANT, "s": _SYSTEM}.get(role)
            if kept == needed or (kept == _SYSTEM and ending == _BEGUN):
                ways.append((kept, TRUNCATED * truncated, "K"))
            ways.append((needed, RELABEL + TRUNCATED * truncated, "R"))
        for new, price, edit in ways:
            best[new] = min(best.get(new, (99, "")), (cost + price, inserts + edit))
        ending, cost, inserts = _after(ending), cost + INSERT, inserts + "I"
    return [(new, *rest) for new, rest in best.items()]


_FINISH = {_BEGUN: (0, ""), _ASSISTANT: (0, ""), _USER: (INSERT, "I"), _SYSTEM: (2 * INSERT, "II")}


def _derive(starts: dict[int, tuple[int, str]], turns: list[Turn], last: bool) -> dict[int, tuple[int, str]]:
    """Lightest ``cost, edits`` of each ending after ``turns``, or of the goal alone if these are the last."""
    agenda = [(cost, edits, 0, ending) for ending, (cost, edits) in starts.items()]
    heapq.heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, edits, at, ending = heapq.heappop(agenda)
        if (at, ending) in final:
            continue
        final.add((at, ending))
        if ending == _GOAL:
            return {ending: (cost, edits)}
        if at < len(turns):
            turn = turns[at]
            for new, price, added in _ways(ending, turn.role[:1], turn.unwanted, turn.truncated):
                if (at + 1, new) not in final:
                    heapq.heappush(agenda, (cost + price, edits + added, at + 1, new))
        elif last:
            price, added = _FINISH[ending]
            heapq.heappush(agenda, (cost + price, edits + added, at, _GOAL))
        else:
            if ends and cost > min(ends.values())[0] + _MARGIN:
                break
            ends[ending] = cost, edits
    return ends


class Repair:
    """Repair of one conversation, whose turns are put in one by one; ``put`` and ``finish`` yield repaired turns."""

    def __init__(self) -> None:
        self.ends = {_BEGUN: (0, "")}
        self.waiting: list[Turn] = []  # turns whose treatment is open; the last ``new`` are not derived yet
        self.new = self.cost = 0
        self.ending, self.audit = _BEGUN, []

    def put(self, turn: Turn) -> Iterator[tuple[str, str, str]]:
        self.waiting.append(turn._replace(text="") if turn.unwanted else turn)
        self.new += 1
        if self.new == _BLOCK:
            yield from self._advance(last=False)

    def finish(self) -> Iterator[tuple[str, str, str]]:
        yield from self._advance(last=True)

    def _advance(self, last: bool) -> Iterator[tuple[str, str, str]]:
        self.ends = _derive(self.ends, self.waiting[len(self.waiting) - self.new :], last)
        self.new = 0
        agreed = os.path.commonprefix([edits for _, edits in self.ends.values()])
        if last:
            self.cost = self.ends[_GOAL][0]
        else:
            agreed = agreed.rstrip("I")  # inserts go with the turn after them
        self.ends = {ending: (cost, edits[len(agreed) :]) for ending, (cost, edits) in self.ends.items()}
        self.audit.append(agreed)
        treated = 0
        for edit in agreed:
            turn = None if edit == "I" else self.waiting[treated]
            treated += edit != "I"
            if edit == "D":
                continue
            if edit == "K":
                self.ending = {"u": _USER, "a": _ASSISTANT, "s": _SYSTEM}[turn.role[:1]]
                yield edit, turn.role, turn.text
            else:
                self.ending = _after(self.ending)
                yield edit, _NAMES[self.ending], "" if turn is None else turn.text
        del self.waiting[:treated]


class _Conversation:
    """One conversation's repair with the counts of its faults."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.repair, self.position = conv_id, Repair(), 0
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = self.before = None
        self.digest = hashlib.sha256()

    def put(self, turn: int | None, role: str, text: str, copy: int) -> Iterator[tuple]:
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        core = text.rstrip(_SPACE)
        blank, duplicate = not core, bool(core) and copy > 1
        truncated = not blank and not duplicate and core[-1] not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        yield from self.take(self.repair.put(Turn(role, text, blank or duplicate, truncated)))

    def take(self, repaired: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        for edit, role, text in repaired:
            self.digest.update((("\n" if self.position else "") + role + ":" + text).encode())
            yield self.conv_id, self.position, edit, role, text
            self.position += 1

    def finish(self) -> Iterator[tuple]:
        yield from self.take(self.repair.finish())

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                self.repair.cost, "".join(self.repair.audit), self.digest.hexdigest())


_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_REPORT = pa.schema(
    [("conv_id", pa.int64())] + [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def _run(turns: DataFrame, reports: bool) -> DataFrame:
    """Stream each conversation's turns in order through its repair; give the repaired turns or the reports."""
    schema = _REPORT if reports else _TURNS

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, size = None, [], 0
        for part in batches:
            for conv_id, *turn in zip(*(part[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "_copy"))):
                repaired = []
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        repaired += current.finish()
                        rows += [current.report()] if reports else []
                    current = _Conversation(conv_id)
                repaired += current.put(*turn)
                if not reports:
                    rows += repaired
                    size += sum(len(r[4]) for r in repaired)
                if len(rows) >= 10_000 or size > 1 << 22:
                    yield batch(rows)
                    rows, size = [], 0
        if current is not None:
            repaired = list(current.finish())
            rows += [current.report()] if reports else repaired
        yield batch(rows)

    given = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # One shuffle: both orders are made within its partitions, and sorting spills to disk.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = given.repartition("conv_id").withColumn("_copy", F.row_number().over(same))
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text", "_copy")
    return ordered.mapInArrow(run, ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation after its cheapest repair: ``conv_id, position, edit, role, text``.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored.  Turns are taken
    in order of ``turn``, null first, and equal ones by role and text.  A null role or text
    counts as one space, and rows without a conv_id are one conversation.  Blank turns and
    repeated ones (same role and text as an earlier one) go.  ``edit`` is K for a turn that
    stays, R for one under a new role and I for an empty one that was inserted.  A conversation
    of which nothing is left has no rows.
    """
    return _run(turns, reports=False)


def repair_reports(turns: DataFrame) -> DataFrame:
    """A row for each conversation: its faults, and the cost, edits and checksum of its cheapest repair.

    Turns are read as by ``repaired_turns``.  ``gaps`` counts the turn numbers missing between
    the first and the last; each turn counts under its first fault, ``blank``, ``duplicate`` or
    ``truncated`` (no closing mark at its end); ``illegal`` counts neighbours whose roles don't
    follow each other.  ``audit`` has a letter for each edit, D for deleted turns too.
    ``repaired_sha256`` is that of the lines ``role:text`` of the repaired turns.
    """
    return _run(turns, reports=True)
