"""Conversations brought back into a legal order of roles, with the cheapest edits.

A legal conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, at a price each; blank and
repeated turns have to go. The cheapest edits are found turn by turn, for each role that the
repaired conversation may have reached so far.

The result is an audit: one letter per edit. Of equally cheap audits the first in the alphabet
counts, so audits have to be compared at every step. They share their beginnings as linked nodes, and
two of them are compared by a search for the end of their longest common beginning.

A conversation is read as a stream. Edits are given out as soon as all audits that can still
win begin with them, so memory holds only the turns that are not yet decided.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import islice, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Added for every truncated turn that stays.
TRUNCATED_PRICE = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# The last turn of the repaired conversation so far, and what may follow it, by the role's initial.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# From any last turn, two insertions and a deletion are enough to do as well as from any other.
DETOUR = 2 * PRICE[INSERT] + PRICE[DELETE]
# Nodes after which edits are given out, at the earliest.
MANY_NODES = 4096
ROWS = 4096

WHITE_SPACE = " \t\n\x0b\x0c\r"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeated: bool = False

    @property
    def fault(self) -> str | None:
        """The first fault of the turn, if it has any."""
        last = self.text.rstrip(WHITE_SPACE)[-1:]
        if not last:
            return BLANK
        return DUPLICATE if self.repeated else None if last in ".!?" else TRUNCATED


class Edit(NamedTuple):
    """One edit: its letter, the ``before`` turn (None if inserted), and ``role`` and ``text`` after it (None if deleted)."""

    letter: str
    before: Turn | None
    role: str | None
    text: str | None


class Audits:
    """Strings of letters that share their beginnings; a node stands for a whole string, node 0 for the empty one.

    Each node has the nodes 1, 2, 4, ... letters before it, and a hash of its string. Equal
    hashes are a guess only, which is verified letter by letter before it decides anything.
    """

    MODULUS = (1 << 61) - 1

    def __init__(self) -> None:
        self.letters, self.lengths, self.hashes, self.before = [""], [0], [0], [[]]
        self._twins: dict[int, int] = {}

    def add(self, node: int, letter: str) -> int:
        """The node of ``node``'s string with ``letter`` behind it."""
        before = [node]
        while len(further := self.before[before[-1]]) >= len(before):
            before.append(further[len(before) - 1])
        self.letters.append(letter)
        self.lengths.append(self.lengths[node] + 1)
        self.hashes.append((self.hashes[node] * 1_000_003 + ord(letter)) % self.MODULUS)
        self.before.append(before)
        return len(self.letters) - 1

    def spelled(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.before[node][0]
        return "".join(reversed(letters))

    def _shortened(self, node: int, length: int) -> int:
        while (extra := self.lengths[node] - length) > 0:
            node = self.before[node][extra.bit_length() - 1]
        return node

    def _equal(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal; what has been verified once is not read again."""
        read = []
        while a != b and self._twins.get(a) != b:
            if self.letters[a] != self.letters[b]:
                return False
            read.append((a, b))
            a, b = self.before[a][0], self.before[b][0]
        self._twins.update(read)
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        length = min(self.lengths[a], self.lengths[b])
        x, y = self._shortened(a, length), self._shortened(b, length)
        if self.hashes[x] == self.hashes[y]:
            if self._equal(x, y):
                return self.lengths[a] < self.lengths[b]
            return self.spelled(a) < self.spelled(b)
        # Steps of falling size back to the first letter that differs.
        for k in range(len(self.before[x]) - 1, -1, -1):
            if k < len(self.before[x]) and self.hashes[self.before[x][k]] != self.hashes[self.before[y][k]]:
                x, y = self.before[x][k], self.before[y][k]
        if self._equal(self.before[x][0], self.before[y][0]):
            return self.letters[x] < self.letters[y]
        return self.spelled(a) < self.spelled(b)


class Repair:
    """The edits of one conversation, whose turns are given in order."""

    def __init__(self) -> None:
        self.audits = Audits()
        # Per last turn of the repaired conversation: the lowest price and its first audit.
        self.best: dict[str, tuple[int, int]] = {START: (0, 0)}
        self._insert()
        self._open: deque[Turn] = deque()
        self._last = START
        self._many = MANY_NODES

    def _offer(self, best: dict[str, tuple[int, int]], last: str, price: int, node: int, letter: str) -> bool:
        known = best.get(last)
        if known is not None and known[0] < price:
            return False
        made = self.audits.add(node, letter)
        if known is not None and known[0] == price and not self.audits.less(made, known[1]):
            return False
        best[last] = price, made
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for last, (price, node) in list(self.best.items()):
                changed |= self._offer(self.best, FOLLOWS[last][-1], price + PRICE[INSERT], node, INSERT)
        limit = min(price for price, _ in self.best.values()) + DETOUR
        self.best = {last: found for last, found in self.best.items() if found[0] <= limit}

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn in; gives out edits that are decided by now."""
        best: dict[str, tuple[int, int]] = {}
        fault, initial = turn.fault, turn.role[:1]
        stays = PRICE[KEEP] + (TRUNCATED_PRICE if fault == TRUNCATED else 0)
        for last, (price, node) in self.best.items():
            self._offer(best, last, price + PRICE[DELETE], node, DELETE)
            if fault not in (BLANK, DUPLICATE):
                if initial in FOLLOWS[last]:
                    self._offer(best, initial, price + stays, node, KEEP)
                self._offer(best, FOLLOWS[last][-1], price + stays + PRICE[REROLE], node, REROLE)
        self.best = best
        self._insert()
        self._open.append(turn)
        if len(self.audits.letters) > self._many:
            yield from self._decided()

    def _decided(self) -> Iterator[Edit]:
        """Edits that all audits begin with; they are taken off the audits."""
        spelled = {last: self.audits.spelled(node) for last, (_, node) in self.best.items()}
        shared = sum(1 for _ in takewhile(lambda letters: len(set(letters)) == 1, zip(*spelled.values())))
        yield from self._given_out(next(iter(spelled.values()))[:shared])
        self.audits, made = Audits(), {"": 0}
        for last, letters in spelled.items():
            node = 0
            for end in range(shared, len(letters)):
                node = made.get((node, letters[end])) or made.setdefault((node, letters[end]), self.audits.add(node, letters[end]))
            self.best[last] = self.best[last][0], node
        self._many = max(MANY_NODES, 4 * len(self.audits.letters))

    def _given_out(self, letters: str) -> Iterator[Edit]:
        for letter in letters:
            turn = None if letter == INSERT else self._open.popleft()
            if letter == DELETE:
                yield Edit(letter, turn, None, None)
                continue
            self._last = turn.role[:1] if letter == KEEP else FOLLOWS[self._last][-1]
            yield Edit(letter, turn, turn.role if letter == KEEP else ROLES[self._last], turn.text if turn else "")

    def finish(self) -> Iterator[Edit]:
        """All edits that were still open."""
        ends = [self.best[last] for last in (START, ASSISTANT) if last in self.best]
        price, node = ends[0]
        for other_price, other in ends[1:]:
            if other_price < price or (other_price == price and self.audits.less(other, node)):
                price, node = other_price, other
        yield from self._given_out(self.audits.spelled(node))


EDITS = "conv_id long, turn long, role_before string, fault string, edit string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS).columns))


def edited(turns: DataFrame) -> DataFrame:
    """One row per edit that repairs ``turns`` (``conv_id, turn, role, text``), each conversation's in order.

    ``edit`` is ``K`` (kept), ``R`` (given another role), ``D`` (deleted) or ``I`` (inserted); ``role`` and ``text`` are
    those of the repaired conversation, null for deleted turns. ``turn``, ``role_before`` and
    ``fault`` (blank, duplicate, truncated or null) are those of the turn that was there, null for inserted ones.

    Turns are taken in the order of ``turn``, nulls first, then of role and text. A turn is a duplicate if its
    conversation has the same role and text before it. A null role or text is an empty one, a role is
    known by its first letter, and a turn without a role has to get one. Rows without ``conv_id`` are
    one conversation. Each conversation is read in one task, as a stream that Spark sorts.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *((n, pa.string()) for n in ("role_before", "fault", "edit", "role", "text"))])
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    marked = rows.withColumn("copy", F.row_number().over(same))
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            repair, current = None, None
            for conv_id, turn, role, text, copy in _rows(batches):
                if repair is None or conv_id != current:
                    if repair is not None:
                        yield from ((current, e) for e in repair.finish())
                    repair, current = Repair(), conv_id
                yield from ((current, e) for e in repair.add(Turn(turn, role, text, copy > 1)))
            if repair is not None:
                yield from ((current, e) for e in repair.finish())

        rows = (
            (conv_id, e.before and e.before.turn, e.before and e.before.role, e.before and e.before.fault, e.letter, e.role, e.text)
            for conv_id, e in edits()
        )
        yield from _batches(rows, schema)

    return ordered.mapInArrow(repaired, EDITS)


class _Report:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.last_turn, self.turns = conv_id, None, None, 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.cost = 0
        self.role: str | None = None
        self.letters: list[str] = []
        self.digest, self.any = hashlib.sha256(), False

    def add(self, turn: int | None, before: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += PRICE[edit] + (TRUNCATED_PRICE if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if self.role is not None:
                self.illegal += self.role[:1] + before[:1] not in ("su", "ua", "au")
            self.role = before
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last_turn:
                self.first, self.last_turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.any else ''}{role}:{text}".encode())
            self.any = True

    def row(self) -> tuple:
        gaps = self.last_turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())


def reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and how :func:`edited` repairs it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns by their first
    fault; ``illegal`` neighbours whose roles may not follow each other; ``cost`` and ``audit`` are the edits' price
    and letters, and ``repaired_sha256`` is a digest of the lines ``role:text`` of the repaired conversation.
    Conversations named in ``conversations`` (``conv_id``) that have no turns left are reported as empty ones.
    """
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in (f.split()[0] for f in REPORT.split(", "))])

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            report = None
            for conv_id, *edit in _rows(batches):
                if report is None or report.conv_id != conv_id:
                    if report is not None:
                        yield report.row()
                    report = _Report(conv_id)
                report.add(*edit)
            if report is not None:
                yield report.row()

        yield from _batches(rows(), schema)

    # The edits of a conversation lie in one partition, in order.
    found = edited(turns).mapInArrow(reported, REPORT)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").cast("long").alias("_conv_id")).distinct()
    joined = every.join(found, F.col("_conv_id").eqNullSafe(F.col("conv_id")), "left")
    empty = _Report(None).row()
    columns = [F.coalesce(F.col(f.name), F.lit(value)).alias(f.name) for f, value in zip(schema, empty) if f.name != "conv_id"]
    return joined.select(F.col("_conv_id").alias("conv_id"), *columns)
