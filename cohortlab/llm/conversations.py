"""Repair of conversation structure at the least cost.

A sound conversation is empty, or goes user, assistant, user, assistant and so on, after one system turn at most. Turns
can be kept, given another role, deleted, or inserted; every edit has a price and a letter. The letters of all edits in
order are the audit of a repair. The cheapest repair wins and, of several, the one whose audit comes first by letters.

Both decide through one number per path: high digits hold the cost, and each turn has three digits of its own for up to
two inserted turns and the edit of the turn itself; unused ones stay zero. Equal audits place equal letters in equal
digits, so numbers compare as audits do, and the smallest sum along a path through the possible states is the repair.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import batched, groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\x0c\r"
RENAMED, DELETED, INSERTED, CUT_SHORT = 3, 4, 3, 3
LETTERS = " DIKR"  # In ASCII order, so that a letter's place is its digit.
DIGIT, SLOT = 3, 9
#: What came last: nothing, the system, the user, the assistant. A repair may end after nothing or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Turns that one number covers. Longer conversations pass the order of their paths on, so numbers stay short.
BLOCK = 64


def _digits(letters: str) -> int:
    return sum(LETTERS.index(x) << SLOT - DIGIT * (k + 1) for k, x in enumerate(letters))


@cache
def _edges(initial: str, fault: str) -> tuple[tuple[int, int, int, int], ...]:
    """The cheapest edits of a turn, after up to two insertions, from each state to each other: from, to, cost, digits."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for start, inserted in product(range(4), range(3)):
        state = start
        for _ in range(inserted):
            state = NEXT.get((state, "a" if state == USER else "u"))
        edits = [("D", state, DELETED)]
        if fault not in ("blank", "duplicate"):
            extra = CUT_SHORT if fault == "truncated" else 0
            edits += [("K", NEXT.get((state, initial)), extra), *(("R", NEXT.get((state, role)), extra + RENAMED) for role in "ua")]
        for letter, end, cost in edits:
            if end is not None:
                found = cost + INSERTED * inserted, _digits("I" * inserted + letter)
                best[start, end] = min(found, best.get((start, end), found))
    return tuple((*states, *found) for states, found in best.items())


#: Insertions after the last turn.
ENDS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


class Repair:
    """The cheapest repair of one conversation, turn by turn."""

    def __init__(self):
        self._costs, self._ranks = {START: 0}, {START: 0}
        self._past: list[tuple[int, dict[int, tuple[int, int]]]] = []
        self._turns: list[tuple[str, str]] = []

    def add(self, initial: str, fault: str) -> None:
        self._turns.append((initial, fault))
        if len(self._turns) == BLOCK:
            self._close()

    def _close(self) -> None:
        """Follow all paths through the turns of this block. A number has the cost, the path's rank so far, the letters."""
        width = SLOT * len(self._turns)
        paths = {s: cost << width + DIGIT | self._ranks[s] << width for s, cost in self._costs.items()}
        for k, turn in enumerate(self._turns):
            reached: dict[int, int] = {}
            for start, end, cost, digits in _edges(*turn):
                if start in paths:
                    path = paths[start] + (cost << width + DIGIT) + (digits << width - SLOT * (k + 1))
                    reached[end] = min(path, reached.get(end, path))
            paths = reached
        before = {rank: state for state, rank in self._ranks.items()}
        letters = {s: path & (1 << width + DIGIT) - 1 for s, path in paths.items()}
        self._past.append((len(self._turns), {s: (before[x >> width], x & (1 << width) - 1) for s, x in letters.items()}))
        self._costs = {s: path >> width + DIGIT for s, path in paths.items()}
        self._ranks = {s: rank for rank, s in enumerate(sorted(letters, key=letters.get))}
        self._turns = []

    def finish(self) -> tuple[int, str]:
        """The cost and the audit."""
        self._close()
        cost, _, _, state = min((cost + INSERTED * len(ENDS[s]), self._ranks[s], ENDS[s], s) for s, cost in self._costs.items())
        audit = [ENDS[state]]
        for turns, paths in reversed(self._past):
            state, digits = paths[state]
            letters = (LETTERS[digits >> DIGIT * k & 7] for k in reversed(range(3 * turns)))
            audit.append("".join(letters).replace(" ", ""))
        return cost, "".join(reversed(audit))


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
    """The turns left, as role:text, when the edits of an audit are applied to turns of role and text."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter in "IR":
            role = "assistant" if state == USER else "user"
        if letter != "D":
            state = NEXT[state, role[:1]]
            yield f"{role}:{text}"


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SOUND = {"su", "ua", "au"}
_TYPES = [pa.int64()] * (len(COUNTS) + 1) + [pa.string()] * 2


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation with its rows, which pass by one at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, key=itemgetter(0))


def _records(rows: Iterator[tuple], names: list[str], size: int = 1000) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, size):
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part, strict=True), _TYPES)], names)


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and audit of each conversation, from its sorted rows of conv_id, turn, role, content and fault."""

    def decided() -> Iterator[tuple]:
        for conversation, rows in _turns(batches):
            repair, seen, found = Repair(), set(), Counter()
            first, last, distinct, before = None, None, 0, None
            for _, turn, role, content, fault in rows:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                if fault != "blank" and (role, content) in seen:
                    fault = "duplicate"
                seen.add((role, content))
                found[fault] += 1
                found["illegal"] += before is not None and before + role[:1] not in _SOUND
                before = role[:1]
                repair.add(before, fault)
            cost, audit = repair.finish()
            gaps = last - first + 1 - distinct if distinct else 0
            yield conversation, gaps, found["blank"], found["duplicate"], found["truncated"], found["illegal"], cost, audit

    return _records(decided(), ["conv_id", *COUNTS, "audit"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each repaired conversation while its turns pass by. Its first row holds the counts and the audit."""

    def digested() -> Iterator[tuple]:
        for conversation, rows in _turns(batches):
            head, digest, joint = next(rows), hashlib.sha256(), ""
            for turn in repaired_turns(head[-1], (row[1:3] for row in rows)):
                digest.update(f"{joint}{turn}".encode())
                joint = "\n"
            yield conversation, *head[3:], digest.hexdigest()

    return _records(digested(), ["conv_id", *COUNTS, "audit", "repaired_sha256"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    turns: conv_id, turn (integers), role, text; other columns are ignored. A null role or text counts as one space, and
    rows without turn come first. Equal turns are put in order by role and a hash of their text. A row's first fault
    counts: blank (no visible character), duplicate (an earlier row has its role and text) or truncated (the last visible
    character is none of . ! ?). `gaps` are missing turn numbers, `illegal` neighbours whose roles don't follow each
    other. Blank and duplicate rows are always deleted; truncated ones that stay cost extra.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit and repaired_sha256, the hash of the turns
    left as lines role:text. One row per conv_id; rows without one form a conversation. An empty table gives no rows.

    Only hashes of texts are sorted to decide. Texts then pass their conversation's audit once, one by one, so a
    conversation of any length needs memory for a few bytes and a hash per turn.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    visible = F.rtrim(text, F.lit(BLANK))
    fault = F.when(visible == "", "blank").when(F.right(visible, F.lit(1)).isin(*".!?"), "").otherwise("truncated")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("content"))
    order = ["turn", "role", "content"]
    narrow = rows.select("conv_id", *order, fault.alias("fault"))
    counts = ", ".join(f"{name} long" for name in ("conv_id", *COUNTS))
    decided = narrow.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(_decide, f"{counts}, audit string")
    both = decided.withColumn("head", F.lit(True)).unionByName(rows.withColumn("head", F.lit(False)), allowMissingColumns=True)
    return (
        both.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.desc("head"), *order)
        .select("conv_id", "role", "text", *COUNTS, "audit")
        .mapInArrow(_digest, f"{counts}, audit string, repaired_sha256 string")
    )
