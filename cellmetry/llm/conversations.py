"""Repair of conversations whose turns are missing, empty, repeated or out of order.

A repaired conversation is empty, or it has an optional system turn and then pairs of a user's and an
assistant's turn. The cheapest edits that lead there are found turn by turn: for each role that may
come next, only the best edits so far are kept. These audits differ late and share long beginnings, so
they are linked nodes of one tree. Each node knows its ancestors 1, 2, 4, ... steps up and a rolling
hash of its edits, which finds the first difference of two equally cheap audits in a few steps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: States of a conversation so far: empty, after a system turn, after a user's, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The role of a user or assistant turn that may follow each state, and the state after it.
NEXT = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Edits that are dearer than the cheapest by more than this can't win: any state can be reached from
#: any other by two insertions, and what only an empty conversation allows is worth less than a third.
HOPELESS = 3 * INSERT_COST

#: After so many turns, edits that all remaining audits share are applied and forgotten.
SETTLE_EVERY = 1024

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_PRIME = (1 << 61) - 1


class Edit:
    """The last edit of an audit, linked to those before it."""

    __slots__ = ("up", "edit", "depth", "hash")

    def __init__(self, before: Edit | None, edit: str):
        self.edit = edit
        self.up = []
        self.depth, self.hash = (before.depth + 1, (before.hash * 1_000_003 + ord(edit)) % _PRIME) if before else (0, 0)
        while before:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def at_depth(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node


def _part(a: Edit, b: Edit, same) -> tuple[Edit, Edit]:
    """The first nodes of two different audits of equal length that aren't ``same``."""
    for k in range(len(a.up) - 1, -1, -1):
        if k < len(a.up) and not same(a.up[k], b.up[k]):
            a, b = a.up[k], b.up[k]
    return a, b


def first_difference(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The nodes of two audits at their first different edit; neither may be the beginning of the other.

    The search compares hashes. Audits share the nodes of equal beginnings, so the nodes before the
    difference must be one; if they aren't, hashes have collided, and the search compares nodes.
    """
    depth = min(a.depth, b.depth)
    a, b = a.at_depth(depth), b.at_depth(depth)
    x, y = _part(a, b, lambda p, q: p.hash == q.hash)
    return (x, y) if x.up[0] is y.up[0] and x.edit != y.edit else _part(a, b, lambda p, q: p is q)


class Repair:
    """Finds and applies the cheapest edits of one conversation while its turns pass by."""

    def __init__(self):
        self.best: dict[int, tuple[int, Edit]] = {EMPTY: (0, Edit(None, ""))}
        self.waiting: list[tuple[str, str]] = []
        self.state, self.audit, self.digest, self.lines = EMPTY, [], hashlib.sha256(), 0

    def _offer(self, into: dict, state: int, cost: int, before: Edit, edit: str) -> None:
        known = into.get(state)
        if known and known[0] < cost:
            return
        node = Edit(before, edit)
        if known and known[0] == cost:
            old, new = first_difference(known[1], node)
            if old.edit < new.edit:
                return
        into[state] = (cost, node)

    def _insert(self) -> None:
        for state in (EMPTY, SYSTEM, ASSISTANT, USER):  # a user's turn may be followed by an inserted answer
            if state in self.best:
                cost, node = self.best[state]
                self._offer(self.best, NEXT[state][1], cost + INSERT_COST, node, INSERT)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        self._insert()
        after: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED_COST if truncated else 0
        for state, (cost, node) in self.best.items():
            self._offer(after, state, cost + DELETE_COST, node, DELETE)
            if must_go:
                continue
            needed, then = NEXT[state]
            if role[:1] == needed[0]:
                self._offer(after, then, cost + extra, node, KEEP)
            elif role[:1] == "s" and state == EMPTY:
                self._offer(after, SYSTEM, cost + extra, node, KEEP)
            self._offer(after, then, cost + REROLE_COST + extra, node, REROLE)
        limit = min(cost for cost, _ in after.values()) + HOPELESS
        self.best = {state: found for state, found in after.items() if found[0] <= limit}
        self.waiting.append((role, text))
        if len(self.waiting) % SETTLE_EVERY == 0:
            self._settle()

    def _settle(self) -> None:
        """Apply the edits that all remaining audits begin with, and grow the tree anew from there."""
        ends = [node for _, node in self.best.values()]
        depth = min(node.depth for node in ends)
        level = [node.at_depth(depth) for node in ends]
        shared = level[0]
        for other in level[1:]:
            other = other.at_depth(shared.depth)
            if other is not shared:
                shared = _part(shared, other, lambda p, q: p is q)[0].up[0]
        self._apply(self._edits(shared))
        fresh = {id(shared): Edit(None, "")}
        for state, (cost, node) in self.best.items():
            path = []
            while id(node) not in fresh:
                path.append(node)
                node = node.up[0]
            for old in reversed(path):
                fresh[id(old)] = Edit(fresh[id(old.up[0])], old.edit)
            self.best[state] = (cost, fresh[id(path[0] if path else node)])

    @staticmethod
    def _edits(node: Edit) -> str:
        edits = []
        while node.up:
            edits.append(node.edit)
            node = node.up[0]
        return "".join(reversed(edits))

    def _apply(self, edits: str) -> None:
        turns = iter(self.waiting)
        for edit in edits:
            role, text = ("", "") if edit == INSERT else next(turns)
            if edit == DELETE:
                continue
            if edit == KEEP and role[:1] == "s":
                self.state = SYSTEM
            else:
                needed, self.state = NEXT[self.state]
                role = role if edit == KEEP else needed
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        self.waiting = list(turns)
        self.audit.append(edits)

    def finish(self) -> tuple[int, str, str]:
        """The cost, the initials of all edits, and the SHA-256 of the repaired turns."""
        self._insert()
        ends: dict[int, tuple[int, Edit]] = {}
        for state in (EMPTY, ASSISTANT):
            if state in self.best:
                cost, node = self.best[state]
                if EMPTY not in ends or cost < ends[EMPTY][0]:
                    ends[EMPTY] = (cost, node)
                elif cost == ends[EMPTY][0]:
                    old, new = first_difference(ends[EMPTY][1], node)
                    if new.edit < old.edit:
                        ends[EMPTY] = (cost, node)
        cost, node = ends[EMPTY]
        self._apply(self._edits(node))
        return cost, "".join(self.audit), self.digest.hexdigest()


def _repaired(turns: Iterator[tuple]) -> tuple:
    """The result of one conversation, given its turns (turn, role, text) in order."""
    repair, seen = Repair(), set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    distinct = illegal = 0
    for turn, role, text in turns:
        if turn is None and role is None and text is None:
            continue
        role, text = " " if role is None else role, " " if text is None else text
        if turn is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        visible = _VISIBLE.search(text)
        fault = ("blank" if not visible else "duplicate" if key in seen
                 else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else None)
        seen.add(key)
        if fault:
            faults[fault] += 1
        repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *faults.values(), illegal, *repair.finish()


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has the id, ``turn``, ``role`` and ``text``; rows are taken by turn (nulls first), then role and text.
    A null role or text counts as one space. A row with neither turn, role nor text stands for a conversation without turns.

    Returns one row per conversation. ``gaps`` counts missing turn numbers. A turn is counted as ``blank``, else as a
    ``duplicate`` of an earlier role and text, else as ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``. ``illegal``
    counts neighbours whose roles can't follow each other. ``audit`` has one initial per edit in order: keep (free), rerole to
    user or assistant (1), delete (2; blank and duplicate turns must go) and insert an empty turn (5). Each truncated turn that stays
    adds 5. Among the cheapest audits it is the first by character code. ``cost`` is its price, and ``repaired_sha256``
    the digest of the repaired ``role:text`` lines. Other columns are ignored; null ids are one conversation.

    A conversation passes through one task in order, as its digest needs, but isn't held in memory: Spark sorts on
    disk, and edits are applied as soon as they are settled. What grows with its length is 1 byte per edit and 16 per text.
    """
    kind = turns.schema[id_col].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = ((conversation, *_repaired(row[1:] for row in group)) for conversation, group in groupby(rows, key=itemgetter(0)))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema.names)

    frame = turns.select(id_col, F.col("turn").cast("long").alias("turn"), "role", "text")
    schema = to_arrow_schema(StructType.fromDDL(f"`{id_col}` {kind}, {RESULT}"))
    ordered = frame.repartition(id_col).sortWithinPartitions(id_col, "turn", "role", "text")
    return ordered.mapInArrow(of_batches, f"`{id_col}` {kind}, {RESULT}")
