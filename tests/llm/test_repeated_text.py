"""Removal of repeated byte strings against a search of all strings."""

from __future__ import annotations

import hashlib
import random

from tierline.llm.repeated_text import remove_repeated_text


def expected(rows, length: int) -> list[tuple]:
    """Each row's result by looking up every string; rows that share an id are one document."""
    rows = [(i, (t or "").encode()) for i, t in rows if i is not None]
    first: dict[bytes, int] = {}
    for i, text in rows:
        for at in range(len(text) - length + 1):
            first[text[at : at + length]] = min(i, first.get(text[at : at + length], i))
    result = []
    for i, text in rows:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        result.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result)


def test_given_documents(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = expected(rows, 50)
    assert sorted(map(tuple, remove_repeated_text(documents).collect())) == found
    assert sum(r[2] for r in found) > 0


def test_odd_rows(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, remove_repeated_text(odd_documents).collect())) == expected(rows, 50)
    assert remove_repeated_text(no_documents).collect() == []


def test_strings_of_few_letters(spark):
    """Texts made up of two letters repeat at all offsets, across and within documents."""
    pick = random.Random(3)
    parts = ["".join(pick.choices("ab", k=40)) for _ in range(12)] + ["a" * 70, "ab" * 40]
    rows = [(i, "".join(pick.choices(parts, k=pick.randint(0, 6)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for length in (32, 50, 64):
        assert sorted(map(tuple, remove_repeated_text(docs, length).collect())) == expected(rows, length)
