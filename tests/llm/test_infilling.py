"""Fill-in-the-middle texts against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from tierline.llm.infilling import Cuts, assemble, check_round_trip, cut_pieces

TEXTS = [
    "", None, "one line", "ends\n", "a\nb\nc\n", "\n\n\n", "é\n漢字\n𝄞 last", "has <M> mark\nx", "a\r\nb\x00\n",
    "".join(f"line {i} of a long text\n" for i in range(40_000)), "x" * 100_000 + "\n" + "é" * 50_000, *(f"{i}\n{i}\n{i}" for i in range(40)),
]


def plain_version(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_equals_plain_version_and_restores_every_text(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(4, "a\nb\nc\n", None), (4, "other\ntext", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(5)
    expected = [(i, *plain_version(i, t)[:4], sha(plain_version(i, t)[4]), sha(t)) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, check_round_trip(cut_pieces(docs)).collect()))) == sorted(map(str, expected))
    outputs = assemble(cut_pieces(docs)).collect()
    assert sorted(map(str, map(tuple, outputs))) == sorted(
        str((i, plain_version(i, t)[1], plain_version(i, t)[4])) for i, t, _ in rows)


def test_shares_follow_the_settings(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    forms = {r.form: r["count"] for r in check_round_trip(cut_pieces(docs, Cuts(changed=60, spm=25))).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 800) < 90 and abs(forms["spm"] - 300) < 70 and sum(forms.values()) == 2000


def test_null_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb")], "doc_id long, text string")
    row = check_round_trip(cut_pieces(docs)).first()
    assert row.doc_id is None and row.restored_sha256 == sha("a\nb")
    assert check_round_trip(cut_pieces(docs.limit(0))).count() == 0
