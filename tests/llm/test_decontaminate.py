"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import hashlib
import re

from tierline.llm.decontaminate import find_contamination


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(rows, items, window: int = 10) -> list[tuple]:
    passages: dict[tuple, set[str]] = {}
    for item_id, text in items:
        found = words(text)
        for at in range(max(len(found) - window, 0) + 1 if found and item_id is not None else 0):
            passages.setdefault(tuple(found[at : at + window]), set()).add(str(item_id))
    sizes = {len(p) for p in passages}
    result = []
    for doc_id, text in rows:
        if doc_id is None:
            continue
        found, hit, names = words(text), set(), set()
        for size in sizes:
            for at in range(len(found) - size + 1):
                if (passage := tuple(found[at : at + size])) in passages:
                    hit.update(range(at, at + size))
                    names |= passages[passage]
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        result.append((doc_id, len(found), len(hit), len(names), digest, bool(hit)))
    return sorted(result)


def found(df) -> list[tuple]:
    return sorted(tuple(r)[:6] for r in df.collect())


def test_given_documents(spark, documents, sf0001):
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    due = expected(rows, items)
    assert found(find_contamination(documents, benchmark)) == due
    assert found(find_contamination(documents, benchmark, block_items=7)) == due
    assert any(r[5] for r in due)


def test_odd_rows(spark, odd_documents, no_documents):
    items = [(1, "ONE"), (2, "one!"), (10, "word " * 12), (3, None), (4, "..."), (None, "text"), (5, "naïve café, 東京"), (5, "fox jumps")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert found(find_contamination(odd_documents, benchmark)) == expected(rows, items)
    assert found(find_contamination(odd_documents, benchmark.limit(0))) == expected(rows, [])
    assert find_contamination(no_documents, benchmark).collect() == []


def test_near_matches(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, item.replace("zeta", "new zeta")), (2, item), (3, item[:20])], "doc_id long, text string")
    result = find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: (r.contaminated, r.n_near) for r in result.collect()} == {1: (False, 1), 2: (True, 0), 3: (False, 0)}
