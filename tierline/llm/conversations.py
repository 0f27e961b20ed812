"""Repair of damaged conversations by the cheapest edits of their rows.

A sound conversation is empty, or has an optional system row and then user and
assistant rows by turns, ending with the assistant. Rows can be blank, repeated or
cut off, can miss, and can have a wrong role. Each row is kept, gets another role or
is deleted, and empty rows can be inserted; the cheapest edits are chosen, and of
several cheapest the one whose letters (see ``Costs``) come first in ASCII.

The edits are found by Hirschberg's divide and conquer. What a conversation still
needs depends on one of four states: at its start, after system, user or assistant.
The costs of the best edits up to the middle row, and from there to the end, are two
vectors of four numbers. They give the state in which the best edits pass the middle;
both halves are then solved alone. So a conversation takes memory for one letter per
row, not for a table of costs.

Spark first finds the faults of all rows, without their texts leaving the JVM. Each
conversation's rows then pass a task in order as two streams: short codes to find the
edits, then texts to apply them. Neither stream holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a row whose role has this initial.
KEPT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
#: The state after a row that is inserted or gets another role, user or assistant.
FITTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEIGHBOURS = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Faults by number; a row has the first that applies.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Stands after the last row, where rows can still be inserted.
END = ("end", SOUND)

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


@dataclass(frozen=True)
class Costs:
    """Cost of each edit: (K)eep, (R)erole, (D)elete, (I)nsert, and of a truncated row that stays."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


Row = tuple[str, int]  # initial of the role, and fault
Moves = dict[tuple[int, int], tuple[int, str]]  # (state before, after) -> cost and letters


class Repairs:
    """The cheapest edits of conversations given as rows of (initial, fault)."""

    def __init__(self, costs: Costs = Costs()):
        self.costs = costs
        # There are few kinds of rows and, up to a constant, few vectors of costs.
        self.moves = lru_cache(1 << 12)(self._moves)
        self.forward = lru_cache(1 << 16)(self._forward)
        self.backward = lru_cache(1 << 16)(self._backward)

    def _moves(self, row: Row) -> Moves:
        """The best way from each state to each other over one row, with rows inserted before it."""
        initial, fault = row
        found: Moves = {}
        for start in range(4):
            state = start
            for inserted in range(3):  # more would only repeat states
                ways = [("", state, 0)] if row == END and state in (START, ASSISTANT) else []
                if row != END:
                    ways = [("D", state, self.costs.delete)]
                    if fault not in (BLANK, DUPLICATE):
                        more = self.costs.truncated if fault == TRUNCATED else 0
                        ways.append(("R", FITTED[state], self.costs.rerole + more))
                        if (state, initial) in KEPT:
                            ways.append(("K", KEPT[state, initial], self.costs.keep + more))
                for letter, after, cost in ways:
                    # Both sound ends count as one state.
                    key = (start, ASSISTANT if row == END else after)
                    way = (cost + inserted * self.costs.insert, "I" * inserted + letter)
                    found[key] = min(found.get(key, way), way)
                state = FITTED[state]
        return found

    def _forward(self, best: tuple, row: Row) -> tuple:
        """For each state after ``row``: the least cost, and its edits' place in ASCII order.

        Edits that end in different states differ in a letter that both have, so the
        places before the row and the row's own letters settle the places after it.
        """
        after: dict[int, tuple] = {}
        for (start, end), (cost, letters) in self.moves(row).items():
            if best[start] is not None:
                way = (best[start][0] + cost, best[start][1], letters)
                after[end] = min(after.get(end, way), way)
        places = sorted((place, letters) for _, place, letters in after.values())
        least = min(cost for cost, _, _ in after.values())
        return tuple(
            (after[s][0] - least, places.index(after[s][1:])) if s in after else None for s in range(4))

    def _backward(self, best: tuple, row: Row) -> tuple:
        """For each state before ``row``: the least cost from there on."""
        before: dict[int, int] = {}
        for (start, end), (cost, _) in self.moves(row).items():
            if best[end] is not None:
                before[start] = min(before.get(start, cost + best[end]), cost + best[end])
        least = min(before.values())
        return tuple(before[s] - least if s in before else None for s in range(4))

    def _solve(self, rows: list[Row], low: int, high: int, start: int, end: int, edits: list[tuple[int, str]]) -> None:
        """Append cost and letters of each row from ``low`` to ``high``."""
        if high - low == 1:
            edits.append(self.moves(rows[low])[start, end])
            return
        middle = (low + high) // 2
        ahead = tuple((0, 0) if s == start else None for s in range(4))
        for i in range(low, middle):
            ahead = self.forward(ahead, rows[i])
        behind = tuple(0 if s == end else None for s in range(4))
        for i in range(high - 1, middle - 1, -1):
            behind = self.backward(behind, rows[i])
        crossing = min(
            (ahead[s][0] + behind[s], ahead[s][1], s) for s in range(4) if ahead[s] is not None and behind[s] is not None)[2]
        self._solve(rows, low, middle, start, crossing, edits)
        self._solve(rows, middle, high, crossing, end, edits)

    def cheapest(self, rows: list[Row]) -> tuple[int, str]:
        """Cost and letters of the best edits."""
        edits: list[tuple[int, str]] = []
        self._solve([*rows, END], 0, len(rows) + 1, START, ASSISTANT, edits)
        return sum(cost for cost, _ in edits), "".join(letters for _, letters in edits)


def _rows(messages: DataFrame) -> DataFrame:
    """Messages with two hashes that tell equal ones, for the same order in both streams."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    return messages.select(
        "conv_id", "turn", (F.col("role").isNotNull() | F.col("text").isNotNull()).alias("present"),
        role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("h1"), F.xxhash64(text, F.lit(1), role).alias("h2"))


def _in_order(*keys: str) -> list[Column]:
    """A conversation's rows by turn, nulls first; equal rows are neighbours."""
    return [*(F.col(k) for k in keys), F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")]


def _with_faults(rows: DataFrame) -> DataFrame:
    """The first fault of each row, found in one shuffle of short columns."""
    shown = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    codes = rows.select(
        "conv_id", "turn", "h1", "h2", "present", F.left("role", F.lit(1)).alias("initial"),
        F.when(shown == "", BLANK).when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"),
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "h1", "h2", "present").orderBy(F.col("turn").asc_nulls_first())) > 1
    return codes.withColumn("fault", F.when((F.col("fault") != BLANK) & earlier, DUPLICATE).otherwise(F.col("fault")))


def _report(costs: Costs):
    """Faults and edits of each conversation, from its rows' codes in order."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs, names = Repairs(costs), [c.split()[0] for c in REPORT.split(", ")]
        done: list[tuple] = []
        rows: list[Row] = []
        turns: list[int] = []  # first, last, and how many different ones
        conv, started = None, False

        def end() -> tuple:
            faults = [fault for _, fault in rows]
            illegal = sum(a + b not in NEIGHBOURS for (a, _), (b, _) in zip(rows, rows[1:]))
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            return (conv, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *repairs.cheapest(rows))

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 7 + [pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

        for batch in batches:
            for key, turn, present, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or key != conv:
                    if started:
                        done.append(end())
                    conv, started, rows, turns = key, True, [], []
                if not present:
                    continue
                rows.append((initial, fault))
                if turn is not None:
                    turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            if done:
                yield batch_of(done)
                done = []
        if started:
            yield batch_of([end()])

    return report


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's report and the digest of its repaired rows.

    The report comes first, then the rows in the order in which they were edited.
    """
    report = None

    def joined(role: str, text: str) -> None:
        nonlocal lines
        digest.update((("\n" if lines else "") + f"{role}:{text}").encode())
        lines += 1

    def insert() -> None:
        """Insert the rows that the edits put here."""
        nonlocal at, state
        while audit[at : at + 1] == "I":
            state, at = FITTED[state], at + 1
            joined(ROLES[state], "")

    def end() -> dict:
        insert()
        return report | {"repaired_sha256": digest.hexdigest()}

    schema = pa.schema([
        *((n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    for batch in batches:
        done = []
        for new, role, text in zip(*(batch.column(c).to_pylist() for c in ("report", "role", "text"))):
            if new is not None:
                if report is not None:
                    done.append(end())
                report, audit, at, state, digest, lines = new, new["audit"], 0, START, hashlib.sha256(), 0
                continue
            insert()
            letter, at = audit[at], at + 1
            if letter == "R":
                state = FITTED[state]
                joined(ROLES[state], text)
            elif letter == "K":
                state = KEPT[state, role[:1]]
                joined(role, text)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if report is not None:
        yield pa.RecordBatch.from_pylist([end()], schema=schema)


def repair_conversations(messages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and the result's digest.

    ``messages`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's rows count by turn, nulls first. A row is blank without anything but
    white space, duplicate if role and text were there before, truncated unless its last
    character is one of .!?, and counts for its first fault only. Blank and duplicate
    rows are always deleted. A null role or text is empty; a row with neither is no
    message and only names its conversation, which may have no other.

    Returns conv_id, gaps (turns missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost,
    audit (the letters of the edits in order) and repaired_sha256, the digest of the
    repaired rows as ``role:text``, joined by line feeds.
    """
    rows = _rows(messages)
    codes = _with_faults(rows).sortWithinPartitions(*_in_order("conv_id"))
    reports = codes.select("conv_id", "turn", "present", "initial", "fault").mapInArrow(_report(costs), REPORT)
    named = F.struct(*[c.split()[0] for c in REPORT.split(", ")])
    first = reports.select("conv_id", F.lit(0).alias("kind"), named.alias("report"))
    texts = rows.where("present").withColumn("kind", F.lit(1)).drop("present")
    stream = first.unionByName(texts, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*_in_order("conv_id", "kind"))
    return stream.select("report", "role", "text").mapInArrow(_apply, f"{REPORT}, repaired_sha256 string")
