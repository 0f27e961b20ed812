"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from tierline.llm.near_duplicates import SignatureTree, join_near_duplicates


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def expected(rows, size: int, percent: int) -> list[tuple]:
    sets = [(i, shingles(t, size)) for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, x) in enumerate(sets):
        for j, y in sets[:n]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return sorted((i, len(x), top(i)) for i, x in sets)


def test_given_documents(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    for size, percent in ((4, 85), (5, 80)):
        found = expected(rows, size, percent)
        assert sorted(map(tuple, join_near_duplicates(documents, size, percent).collect())) == found
        assert any(i != part for i, _, part in found)


def test_odd_rows(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, join_near_duplicates(odd_documents).collect())) == expected(rows, 4, 85)
    assert join_near_duplicates(no_documents).collect() == []


def test_chains_near_the_threshold(spark):
    """Edited copies of edited copies: links near 85 %, in chains, with shared openings."""
    pick = random.Random(11)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for _ in range(6):
        text = pick.choices(words, k=pick.choice((20, 60, 130)))
        for _ in range(25):
            text = list(text)
            for _ in range(pick.randint(0, 3)):
                text[pick.randrange(len(text))] = pick.choice(words)
            texts.append(" ".join(["common", "opening", "of", "many", "texts", *text]))
    rows = list(enumerate(pick.sample(texts, len(texts))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, join_near_duplicates(docs).collect())) == expected(rows, 4, 85)


def test_signature_tree_loses_no_pair():
    pick = np.random.default_rng(5)
    bits = pick.random((300, 256)) < 0.2
    bits[150:] = bits[:150] ^ (pick.random((150, 256)) < 0.01)
    sizes = bits.sum(axis=1)
    overlap = bits.astype(int) @ bits.T.astype(int)
    near = 185 * overlap >= 85 * (sizes[:, None] + sizes)
    pairs = {(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True) if a < b}
    tree = SignatureTree(sizes, np.packbits(bits, axis=1, bitorder="little").view(np.uint64))
    found = {(int(x), int(y)) for a, b, _ in tree.pairs(85) for x, y in zip(a, b, strict=True)}
    assert pairs and pairs <= found
