"""Finds and repairs faults in the structure of conversations.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, ending with the assistant.  The cheapest edits that make one
sound are found while its turns stream by in order: for each role that may have
come last, the best edits so far are carried from batch to batch, and each turn
leaves a few bytes that tell how it was reached.  For giant conversations these
bytes go to disk, so no conversation has to fit in memory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What came last among the turns that stay: nothing, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
LAST = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
AFTER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the speaker to come
SOUND = (NOTHING, ASSISTANT)  # a conversation may end here
FOLLOWS = ("su", "ua", "au")

BLANKS = " \t\n\x0b\x0c\r"
HELD_BYTES = 1 << 20  # back pointers of one conversation in memory

REPAIRS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _steps(role: int | None, must_go: bool, truncated: bool) -> list[list[tuple[int, int, str]]]:
    """The ways to treat a turn: for each role it can leave last, the role
    last before it, the cost, and the edits (insertions before it included)."""
    steps: list[list[tuple[int, int, str]]] = [[] for _ in range(4)]
    more = TRUNCATED_COST if truncated else 0
    for before in range(4):
        last = before
        for inserted in range(2):  # two would only go round in a circle
            cost, edits = inserted * INSERT_COST, INSERT * inserted
            steps[last].append((before, cost + DELETE_COST, edits + DELETE))
            if not must_go:
                speaker = AFTER[last]
                steps[speaker].append((before, cost + REROLE_COST + more, edits + REROLE))
                if role == speaker or (role == SYSTEM and last == NOTHING):
                    steps[role].append((before, cost + more, edits + KEEP))
            last = AFTER[last]
    return steps


# By role, whether the turn must go, and whether it is truncated.
STEPS = {(r, g, t): _steps(r, g, t) for r in (None, SYSTEM, USER, ASSISTANT) for g in (False, True) for t in (False, True)}
EDITS = [INSERT * n + letter for n in range(2) for letter in (DELETE, KEEP, REROLE)]
CODES = {edits: code for code, edits in enumerate(EDITS)}


class Path:
    """The best edits that leave one role last."""

    __slots__ = ("cost", "order", "digest")

    def __init__(self, cost: int, order: int, digest):
        self.cost, self.order, self.digest = cost, order, digest


def _say(digest, last: int, edits: str, role: str, text: str) -> None:
    """Add the turns that the edits leave to a digest of the conversation."""
    for edit in edits:
        if edit == DELETE:
            continue
        line = f"{role}:{text}" if edit == KEEP else f"{NAMES[AFTER[last]]}:{text if edit == REROLE else ''}"
        digest.update((("\n" if last != NOTHING else "") + line).encode("utf-8", "surrogatepass"))
        last = LAST[role[0]] if edit == KEEP else AFTER[last]


class Conversation:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = self.turns = 0
        self.first = self.last = self.role = None
        # ``order`` ranks the edits so far as texts.  None begins another one,
        # since each holds one letter for every turn, so later edits keep it.
        self.paths: list[Path | None] = [Path(0, 0, hashlib.sha256()), None, None, None]
        # Beside Spark's own shuffle files: only this task ever reads it.
        scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        self.pointers: BinaryIO = tempfile.SpooledTemporaryFile(HELD_BYTES, dir=scratch or None)

    def add(self, turn: int | None, role: str | None, text: str | None, repeated: bool) -> None:
        role, text = role or "", text or ""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        end = text.rstrip(BLANKS)[-1:]
        blank = not end
        truncated = not blank and not repeated and end not in ".!?"
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += truncated
        self.illegal += self.role is not None and self.role + role[:1] not in FOLLOWS
        self.role, self.turns = role[:1], self.turns + 1

        chosen = []
        for last, ways in enumerate(STEPS[LAST.get(role[:1]), blank or repeated, truncated]):
            open_ways = [(self.paths[b].cost + cost, self.paths[b].order, edits, b) for b, cost, edits in ways if self.paths[b]]
            chosen.append(min(open_ways, default=None))
        order = {way[1:3]: rank for rank, way in enumerate(sorted(filter(None, chosen), key=lambda way: way[1:3]))}
        paths, pointers = [], bytearray(4)
        for last, way in enumerate(chosen):
            if way is None:
                paths.append(None)
                continue
            cost, _, edits, before = way
            digest = self.paths[before].digest.copy()
            _say(digest, before, edits, role, text)
            paths.append(Path(cost, order[way[1:3]], digest))
            pointers[last] = before * len(EDITS) + CODES[edits]
        self.paths = paths
        self.pointers.write(pointers)

    def _audit(self, last: int) -> str:
        """Follow the back pointers from the end, a block at a time."""
        letters = []
        for stop in range(self.turns, 0, -HELD_BYTES):
            start = max(0, stop - HELD_BYTES)
            self.pointers.seek(4 * start)
            block = self.pointers.read(4 * (stop - start))
            part = []
            for at in range(stop - start - 1, -1, -1):
                last, code = divmod(block[4 * at + last], len(EDITS))
                part.append(EDITS[code])
            letters.append("".join(reversed(part)))
        return "".join(reversed(letters))

    def finish(self) -> tuple:
        ends = []
        for last, path in enumerate(self.paths):
            added, now = "", last
            while now not in SOUND:
                added, now = added + INSERT, AFTER[now]
            if path:
                ends.append((path.cost + INSERT_COST * len(added), path.order, added, last))
        cost, _, added, last = min(ends)
        digest = self.paths[last].digest
        _say(digest, last, added, "", "")
        audit = self._audit(last) + added
        self.pointers.close()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest.hexdigest()


def _streamed(rows: DataFrame, *order) -> DataFrame:
    """Each conversation in one task, in order.  Numbers travel as text, as
    pandas rounds large ones where a column has NULLs."""
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return ordered.select(*[F.col(c).cast("string").alias(c) if c in ("conv_id", "turn") else c for c in rows.columns])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row a conversation: its faults, and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  Turns go by ``turn`` (NULL first), equal ones by role and
    text.  ``gaps`` counts the missing turn numbers and ``illegal`` the
    neighbours whose roles may not follow each other.  Each turn counts for its
    first fault: ``blank`` (no visible character, or NULL), ``duplicate`` (role
    and text seen earlier), ``truncated`` (no full stop, exclamation or
    question mark at its end).

    ``audit`` lists the edits in order: K keeps a turn, R gives it the other
    speaker, D deletes it, I inserts an empty one.  Of equally cheap edits the
    first in ASCII order are taken.  ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines.  An empty table gives no rows.
    """

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Conversation | None = None
        for frame in frames:
            done = []
            for conv_id, turn, role, text, repeated in frame.itertuples(index=False, name=None):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.finish())
                    current = Conversation(conv_id)
                current.add(None if turn is None else int(turn), role, text, repeated)
            if done:
                yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([current.finish()], columns=columns)

    columns = ["conv_id", *T._parse_datatype_string(REPAIRS).fieldNames()]
    # Found before conversations meet, so a giant one is spread over tasks here.
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    marked = turns.select("conv_id", "turn", "role", "text").withColumn("repeated", F.row_number().over(same) > 1)
    repaired = _streamed(marked, F.col("turn").asc_nulls_first(), "role", "text", "repeated").mapInPandas(repair, f"conv_id string, {REPAIRS}")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and
    ``text``.  ``repairs`` is what ``plan_repairs`` returned for ``turns``."""

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, last, number, conv_id = "", 0, NOTHING, 0, None
        for frame in frames:
            rows = []

            def insert() -> None:
                nonlocal at, last, number
                while audit[at : at + 1] == INSERT:
                    last = AFTER[last]
                    rows.append((conv_id, number, NAMES[last], ""))
                    at, number = at + 1, number + 1

            for own_id, edits, role, text in frame[["conv_id", "audit", "role", "text"]].itertuples(index=False, name=None):
                if isinstance(edits, str):  # a conversation begins with its edits
                    conv_id, audit, at, last, number = own_id, edits, 0, NOTHING, 0
                    insert()
                    continue
                if audit[at] != DELETE:
                    last = LAST[role[0]] if audit[at] == KEEP else AFTER[last]
                    rows.append((conv_id, number, role if audit[at] == KEEP else NAMES[last], text))
                    number += 1
                at += 1
                insert()
            if rows:
                yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])

    none = F.lit(None)
    edits = repairs.select("conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"), "audit")
    rows = edits.unionByName(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", none.cast("string").alias("audit")))
    ordered = _streamed(rows, F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")
    repaired = ordered.mapInPandas(apply, "conv_id string, turn long, role string, text string")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
