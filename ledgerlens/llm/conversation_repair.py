"""Repairs the structure of conversations: who speaks when, and which turns are unusable.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user turn and an assistant turn.
Damaged ones are parsed by a generalised LR parser whose actions include edits: delete a turn, give it another role, or
insert an empty one. All parses live in one graph-structured stack. Parses whose stacks end in the same state behave alike
from then on, so only the cheapest of them stays; equal costs are decided by the edits' letters. At most one parse per state
is left after each turn, so a conversation costs time in proportion to its length.

A turn's first fault counts:

blank      no character but white space
duplicate  role and text occur at an earlier turn of the conversation
truncated  the last character that is not white space does not end a sentence (. ! ?)

Blank and duplicate turns must be deleted. Truncated ones may stay at an extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import slices

WHITE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
RESULT = ("conv_id {0}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")

# Edits by their letter in the audit, with their costs.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

# The parser of: conversation = nothing | pairs | s pairs;  pairs = u a | pairs u a.
# Shifts lead from a state and a role's initial to the next state; a reduction takes the last states off and leads on to PAIRS.
START, SYSTEM, PAIRS = 0, 1, 4
SHIFTS = {(START, "s"): SYSTEM, (START, "u"): 2, (SYSTEM, "u"): 2, (2, "a"): 3, (PAIRS, "u"): 5, (5, "a"): 6}
REDUCTIONS = {3: 2, 6: 3}
SETTLE_ROWS = 256
TURNS_PER_BATCH = 4096


@lru_cache(maxsize=256)
def shifted(stack: tuple, initial: str) -> tuple | None:
    """The stack (its last state, the stack below) after one more role, or None where the grammar has no such role."""
    state = SHIFTS.get((stack[0], initial))
    if state is None:
        return None
    if state in REDUCTIONS:
        for _ in range(REDUCTIONS[state] - 1):  # the shifted state itself was never pushed
            stack = stack[1]
        state = PAIRS
    return state, stack


class Parses:
    """The cheapest parse for every state that a parse of the turns so far can end in."""

    def __init__(self):
        self.tops = {START: (0, "", (START, None))}

    def offer(self, tops: dict, cost: int, audit: str, stack: tuple | None) -> bool:
        if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
            return False
        tops[stack[0]] = (cost, audit, stack)
        return True

    def insert(self) -> None:
        """Inserted turns, until no parse gets cheaper by one more."""
        changed = True
        while changed:
            changed = False
            for cost, audit, stack in list(self.tops.values()):
                for initial in ROLES:
                    changed |= self.offer(self.tops, cost + INSERT_COST, audit + INSERT, shifted(stack, initial))

    def read(self, initial: str, fault: str | None) -> None:
        self.insert()
        tops: dict = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for cost, audit, stack in self.tops.values():
            self.offer(tops, cost + DELETE_COST, audit + DELETE, stack)
            if fault in (BLANK, DUPLICATE):
                continue
            self.offer(tops, cost + extra, audit + KEEP, shifted(stack, initial))
            for other in ROLES:
                self.offer(tops, cost + extra + REROLE_COST, audit + REROLE, shifted(stack, other))
        self.tops = tops

    def settled(self) -> str:
        """Takes off and returns the edits that all parses share."""
        shared = commonprefix([audit for _, audit, _ in self.tops.values()])
        self.tops = {state: (cost, audit[len(shared):], stack) for state, (cost, audit, stack) in self.tops.items()}
        return shared

    def finish(self) -> tuple[int, str]:
        self.insert()
        return min(self.tops[state][:2] for state in (START, PAIRS) if state in self.tops)


class Conversation:
    """Faults, edits and repaired turns of one conversation, whose turns are added in order."""

    def __init__(self, conv_id):
        self.conv_id, self.parses = conv_id, Parses()
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.before = None
        self.turns = self.illegal = 0
        self.waiting: list[tuple[str, str]] = []
        self.audit: list[str] = []
        self.repaired: list[dict] = []

    def fault(self, turn, role: str, text: str, repeated: bool) -> str | None:
        end = text.rstrip(WHITE)
        if not end:
            return BLANK
        if repeated or self.before == (turn, role, text):  # equal rows of one turn follow each other
            return DUPLICATE
        return None if end[-1] in ".!?" else TRUNCATED

    def add(self, turn, role: str, text: str, repeated: bool) -> None:
        fault = self.fault(turn, role, text, repeated)
        if fault:
            self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before[1][:1] + role[:1] not in LEGAL_PAIRS
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.before = (turn, role, text)
        self.parses.read(role[:1], fault)
        self.waiting.append((role, text))
        if len(self.waiting) % SETTLE_ROWS == 0:
            self.apply(self.parses.settled())

    def apply(self, edits: str) -> None:
        """Carries out edits that are certain; the grammar leaves one role for every changed or inserted turn."""
        done = 0
        for edit in edits:
            role, text = ("", "") if edit == INSERT else self.waiting[done]
            done += edit != INSERT
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = ROLES["a" if self.repaired and self.repaired[-1]["role"][:1] == "u" else "u"]
            self.repaired.append({"role": role, "text": text})
        self.waiting = self.waiting[done:]
        self.audit.append(edits)

    def result(self) -> tuple:
        cost, rest = self.parses.finish()
        self.apply(rest)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.repaired)


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    """The conversations of rows that are sorted by conversation and turn, one at a time."""
    current = None
    for part in slices(batches):
        for conv_id, *turn in zip(*(column.to_pylist() for column in part.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                current = Conversation(conv_id)
            current.add(*turn)
    if current is not None:
        yield current


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, type=f.type) for column, f in zip(zip(*rows), schema)], schema=schema)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: `conv_id`, `gaps` (turn numbers missing between the first and the last), the number of
    `blank`, `duplicate` and `truncated` turns, `illegal` (neighbours whose roles may not follow each other), the `cost` of the
    cheapest repair, its edits as letters in `audit` (K keep, R rerole, D delete, I insert) and the `repaired` turns.

    Turns are taken by number, those without one first; turns of one number by role and text. A null role or text counts as
    empty, and rows without a conversation id form a conversation of their own. A row given twice is a duplicate turn. Only the
    named columns are read, and an empty table gives an empty result.

    Where a role and text first occur is found by a grouped minimum, and each conversation is then read once in order, so no
    conversation is held in memory but for its repaired turns, which become one row.
    """
    names = {"conv_id": F.col(conv_col), "turn": F.col(turn_col).cast("long"),
             "role": F.coalesce(F.col(role_col).cast("string"), F.lit("")),
             "text": F.coalesce(F.col(text_col).cast("string"), F.lit(""))}
    rows = turns.select(*(column.alias(name) for name, column in names.items()))
    rows = rows.withColumn("digest", F.sha2(F.concat_ws("\n", "role", "text"), 256))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = (rows.groupBy(F.col("conv_id").alias("in_conv"), F.col("digest").alias("of_digest"))
             .agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    marked = rows.join(first, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("digest") == F.col("of_digest")), "left")
    marked = marked.select("conv_id", "turn", "role", "text", F.coalesce(place > F.col("first"), F.lit(False)).alias("repeated"))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = RESULT.format(rows.schema["conv_id"].dataType.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, turns_held = [], 0
        for conversation in conversations(batches):
            found.append(conversation.result())
            turns_held += len(conversation.repaired)
            if turns_held >= TURNS_PER_BATCH:
                yield to_batch(found, arrow)
                found, turns_held = [], 0
        if found:
            yield to_batch(found, arrow)

    return ordered.mapInArrow(repair, schema)
