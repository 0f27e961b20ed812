"""Conversation repair against all possible edits. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tierline.llm.conversations import END, Repairs, repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        out.append(1 if not shown else 2 if (role, text) in seen else 3 if shown[-1] not in ".!?" else 0)
        seen.add((role, text))
    return out


def all_edits(rows, faults):
    """Cost, letters and result of every way to edit a short conversation."""
    def options(row, fault):
        yield 2, "D", []
        if fault not in (1, 2):
            more = 5 if fault == 3 else 0
            yield more, "K", [row]
            yield from ((1 + more, "R", [(NAMES[r], row[1])]) for r in "ua")
    inserts = [(0, "", []), *((5, "I", [(NAMES[r], "")]) for r in "ua"),
               *((10, "II", [(NAMES[a], ""), (NAMES[b], "")]) for a in "ua" for b in "ua")]
    steps = [inserts]
    for row, fault in zip(rows, faults):
        steps += [list(options(row, fault)), inserts]
    for way in itertools.product(*steps):
        result = [r for _, _, part in way for r in part]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in result)):
            yield sum(c for c, _, _ in way), "".join(letters for _, letters, _ in way), result


def expected(conv, rows):
    """The report of a conversation whose rows are in order, by trying everything."""
    turns = [t for t, _, _ in rows if t is not None]
    said = [(role, text) for _, role, text in rows]
    faults = faults_of(said)
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    cost, audit, result = min(all_edits(said, faults))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (conv, gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, audit, digest)


def test_equals_trying_all_edits(spark):
    draw, rows, want = random.Random(5), [], []
    for conv in range(120):
        turns = sorted(draw.sample(range(9), draw.randint(1, 3)))
        mine = [(t, draw.choice(["system", "user", "assistant", "tool", ""]), draw.choice(["Hi.", "Cut off", " \t", "Yes!\n", "é?"])) for t in turns]
        if draw.random() < 0.3:
            mine.append(mine[-1])
        rows += [(conv, *r) for r in mine]
        want.append(expected(conv, mine))
    draw.shuffle(rows)
    got = repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("seed", range(3))
def test_long_conversations_equal_a_table_of_edits(seed):
    """The best edits of every row and state kept whole, which takes memory for all of them."""
    draw, repairs = random.Random(seed), Repairs()
    for n in (0, 1, 2, 5, 50, 301):
        rows = [(draw.choice("suuaa?"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(n)]
        best = {0: (0, "")}
        for row in [*rows, END]:
            after = {}
            for (start, end), (cost, letters) in repairs.moves(row).items():
                if start in best:
                    way = (best[start][0] + cost, best[start][1] + letters)
                    after[end] = min(after.get(end, way), way)
            best = after
        assert repairs.cheapest(rows) == best[3]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, None, "user", "Hi."), (2, 5, "assistant", "Ho."), (3, 1, "user", None), (None, 0, "user", "A."),
            (None, 1, "assistant", "B.")] + [(4, i, "user" if i % 2 else "assistant", f"text {i}.") for i in range(1, 3001)]
    messages = spark.createDataFrame([(*r, "x") for r in rows], f"{COLUMNS}, audit string")
    got = {r.conv_id: r for r in repair_conversations(messages).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert (got[2].gaps, got[2].audit) == (0, "KK") and (got[3].blank, got[3].audit, got[3].repaired_sha256) == (1, "D", empty)
    assert got[None].audit == "KK" and got[4].audit == "K" * 3000
    assert repair_conversations(messages.limit(0)).count() == 0
