"""Repair of damaged conversations: the cheapest edits that give a well-formed order of speakers.

A conversation is well formed when its roles follow the grammar ``(s?(ua)+)?``: an optional system turn, then
user and assistant in alternation, ending with the assistant.  Each length has one string of that grammar, so the
turns are aligned to the string of every feasible length (Wagner-Fischer) and the cheapest alignment wins; of equally
cheap ones the audit (one letter an edit) that comes first in ASCII order.

* The strings of different lengths share their endings, so one table holds the costs of all of them.
* The cost of a plain left-to-right repair bounds the best cost.  Cells further from the diagonal than that cost
  allows are never filled (Ukkonen's band).
* A long conversation is aligned in pieces.  A piece only needs to know which role came last; for each such state the
  best audit so far is kept.  Edits that all of them share are final and leave at once, so the turns of a piece or two
  are held at a time, not those of the conversation.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits: delete, insert an empty turn, change the role to user or assistant, leave a cut-off text.
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: Turns that are aligned at once.
PIECE = 48
#: Rows that leave a task at once.
ROWS = 2048

# The last role kept so far, as a state: none, system, user, assistant.
NONE, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
SPACE = " \t\n\v\f\r"
ROLE = {"u": "user", "a": "assistant"}
FAR = 1 << 60

EDITS = "edit string, turn long, fault string, role_before string, role string, text string"


def _take(code: str, symbol: str) -> tuple[int, str]:
    """Cost and letter of using a turn for ``symbol``.

    A code is the turn's role initial, in upper case when the text is cut off, or ``x`` when the turn has to go.
    """
    if code == "x":
        return FAR, "K"
    cut = CUT_OFF if code.isupper() else 0
    return (cut, "K") if code.lower() == symbol else (cut + REROLE, "R")


def _bound(codes: str) -> int:
    """At least the least cost between any two states: that of a left-to-right repair with up to two inserts."""
    costs = []
    for symbol in "ua":
        cost = 2 * INSERT
        for c in codes:
            if c == "x" or c.isupper():
                cost += DELETE
            else:
                cost += REROLE * (c != symbol)
                symbol = "a" if symbol == "u" else "u"
        costs.append(cost)
    return max(costs)


def _table(codes: str, last: str, bound: int) -> list[dict[int, int]]:
    """``[i][r]``: cost of aligning ``codes[i:]`` to the last ``r`` symbols of a string that ends in ``last``."""
    n, other = len(codes), "u" if last == "a" else "a"
    rows: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below = rows[i], rows[i + 1] if i < n else {}
        left = n - i
        for r in range(max(0, left - bound // DELETE), left + bound // INSERT + 1):
            best = 0 if i == n and r == 0 else FAR
            if r:
                best = min(best, row.get(r - 1, FAR) + INSERT)
            if i < n:
                best = min(best, below.get(r, FAR) + DELETE)
                if r:
                    best = min(best, below.get(r - 1, FAR) + _take(codes[i], last if r % 2 else other)[0])
            row[r] = best
    return rows


def _audit(codes: str, last: str, rows: list[dict[int, int]], i: int, r: int) -> str:
    """The letters of the cheapest alignment from cell ``[i][r]`` on, first in ASCII order."""
    other, letters = "u" if last == "a" else "a", []
    while i < len(codes) or r:
        cost = rows[i][r]
        if i < len(codes) and rows[i + 1].get(r, FAR) + DELETE == cost:
            letters.append("D")
            i += 1
        elif r and rows[i].get(r - 1, FAR) + INSERT == cost:
            letters.append("I")
            r -= 1
        else:
            letters.append(_take(codes[i], last if r % 2 else other)[1])
            i, r = i + 1, r - 1
    return "".join(letters)


@lru_cache(maxsize=20_000)
def align_piece(codes: str, state: int) -> dict[int, tuple[int, str]]:
    """For each state after the piece: the least cost to get there from ``state``, and its audit."""
    best: dict[int, tuple[int, str]] = {state: (DELETE * len(codes), "D" * len(codes))}
    bound = _bound(codes)
    for last, after in (("a", AFTER_ASSISTANT), ("u", AFTER_USER)):
        rows = _table(codes, last, bound)
        # The first symbol is the assistant's only after a user turn; the parity of the length decides which it is.
        parity = (last == "u") != (state == AFTER_USER)
        found = [(rows[0][r], 0, r) for r in rows[0] if r and r % 2 == parity]
        if state == NONE:  # a system turn may come first: all before it goes
            for i, code in enumerate(codes):
                if code in "sS":
                    cut = _take(code, "s")[0]
                    found += [(DELETE * i + cut + rows[i + 1][r], i + 1, r) for r in rows[i + 1]
                              if r and r % 2 == (last == "u")]
                    alone = (DELETE * (len(codes) - 1) + cut, "D" * i + "K" + "D" * (len(codes) - i - 1))
                    best[AFTER_SYSTEM] = min(best.get(AFTER_SYSTEM, alone), alone)
        least = min((cost for cost, _, _ in found), default=FAR)
        if least < FAR:
            audits = ("D" * (i - 1) + "K" * (i > 0) + _audit(codes, last, rows, i, r)
                      for cost, i, r in found if cost == least)
            option = (least, min(audits))
            best[after] = min(best.get(after, option), option)
    return best


class Repair:
    """Edits of one conversation, given turn by turn; holds the turns whose edits are still open."""

    def __init__(self) -> None:
        self.paths: dict[int, tuple[int, str]] = {NONE: (0, "")}
        self.codes: list[str] = []
        self.turns: list[tuple] = []
        self.seen: set[bytes] = set()
        self.role = "a"  # the last role that left, to tell what an inserted or changed turn is

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Take the next turn; gives the edits that have become final."""
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        body = text.rstrip(SPACE)
        fault = "blank" if not body else "duplicate" if mark in self.seen else None
        self.seen.add(mark)
        if fault is None and body[-1] not in ".!?":
            fault = "truncated"
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        self.codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
        self.turns.append((turn, fault, role, text))
        if len(self.codes) == PIECE:
            self._align()
            yield from self._leave(len(os.path.commonprefix([audit for _, audit in self.paths.values()])))

    def end(self) -> Iterator[tuple]:
        """The edits that are still open after the last turn."""
        self._align()
        self.paths = {0: min(self.paths[s] for s in (NONE, AFTER_ASSISTANT) if s in self.paths)}
        yield from self._leave(len(self.paths[0][1]))

    def _align(self) -> None:
        after: dict[int, tuple[int, str]] = {}
        for state, (cost, audit) in self.paths.items():
            for to, (more, letters) in align_piece("".join(self.codes), state).items():
                option = (cost + more, audit + letters)
                after[to] = min(after.get(to, option), option)
        # One state turns into what any other allows by two inserts and the deletion of a system turn at most.
        most = min(cost for cost, _ in after.values()) + 2 * INSERT + DELETE
        self.paths, self.codes = {s: path for s, path in after.items() if path[0] <= most}, []

    def _leave(self, n: int) -> Iterator[tuple]:
        """The first ``n`` edits of every open path, as rows of ``EDITS``."""
        letters = next(iter(self.paths.values()))[1][:n]
        used = 0
        for letter in letters:
            turn, fault, before, text = (None, None, None, "") if letter == "I" else self.turns[used]
            used += letter != "I"
            if letter == "D":
                yield letter, turn, fault, before, None, None
                continue
            if letter == "K":
                role = before
                self.role = before[0]
            else:
                self.role = "a" if self.role == "u" else "u"
                role = ROLE[self.role]
            yield letter, turn, fault, before, role, text
        self.turns = self.turns[used:]
        self.paths = {s: (cost, audit[n:]) for s, (cost, audit) in self.paths.items()}


def _by_task(rows_of: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], fields: list) -> Callable:
    """A function for ``mapInArrow`` whose rows start with the id column of its input, followed by ``fields``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), *fields])
        rows = rows_of(chain([first], batches))
        while held := list(islice(rows, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return run


def _edits_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    current, repair = None, None
    for batch in batches:
        for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or conv != current:
                if repair is not None:
                    yield from ((current, *edit) for edit in repair.end())
                current, repair = conv, Repair()
            yield from ((conv, *edit) for edit in repair.add(turn, role, text))
    if repair is not None:
        yield from ((current, *edit) for edit in repair.end())


EDIT_FIELDS = [("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()), ("role_before", pa.string()),
               ("role", pa.string()), ("text", pa.string())]


def repair_edits(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per edit, in order within each partition; the rows with a ``role`` are the repaired conversation.

    ``edit`` is K (keep), R (change the role to user or assistant), D (delete) or I (insert an empty turn).  ``fault``
    is the turn's first fault: blank, duplicate (the same role and text came before) or truncated (no ``.``, ``!`` or
    ``?`` at the end).  Blank and duplicate turns are always deleted.

    Turns are taken by number, null first; those with one number by role and text.  A null role or text counts as one
    space, so such a turn is blank or gets a new role.  Null ids form one conversation.  Repeated rows are duplicates.
    An empty table gives no rows.  Other columns are not read.

    A conversation is repaired by one task, which reads it in order and holds a few dozen turns, 16 bytes of every
    text seen and the edits that are still open.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"),
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _by_task(_edits_of, EDIT_FIELDS), f"conv_id {kind}, {EDITS}")


SUMMARY_FIELDS = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("audit", pa.string()), ("repaired_sha256", pa.string())]


class Summary:
    """Counts, cost, audit and digest of one conversation, from its edits in order."""

    def __init__(self) -> None:
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0)
        self.low = self.high = self.before = None
        self.letters: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, fault: str | None, before: str | None, role: str | None,
            text: str | None) -> None:
        self.letters.append(edit)
        self.count["cost"] += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
        if edit in "KR" and fault == "truncated":
            self.count["cost"] += CUT_OFF
        if edit != "I":
            if fault:
                self.count[fault] += 1
            if turn is not None and turn != self.high:
                self.low = turn if self.low is None else self.low
                self.high = turn
                self.count["turns"] += 1
            if self.before is not None and (self.before + before[:1]) not in ("su", "ua", "au"):
                self.count["illegal"] += 1
            self.before = before[:1]
        if role is not None:
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        c = self.count
        gaps = 0 if self.low is None else self.high - self.low + 1 - c["turns"]
        return (gaps, c["blank"], c["duplicate"], c["truncated"], c["illegal"], c["cost"], "".join(self.letters),
                self.digest.hexdigest())


def _summaries_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    current, summary = None, None
    for batch in batches:
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if summary is None or conv != current:
                if summary is not None:
                    yield (current, *summary.row())
                current, summary = conv, Summary()
            summary.add(*edit)
    if summary is not None:
        yield (current, *summary.row())


def repair_report(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with it, what its repair cost and how it was done.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that no conversation may have, ``audit`` has a letter
    for each edit, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  Odd input is treated as
    in :func:`repair_edits`.
    """
    edits = repair_edits(turns, conv_id, turn, role, text)
    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(_by_task(_summaries_of, SUMMARY_FIELDS), (
        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string"))
