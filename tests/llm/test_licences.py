"""Licence texts found whole, however they are written."""

from __future__ import annotations

import textwrap

from tierline.llm.licences import all_licences, find_licences, licences_by_document


def test_spellings_and_places(spark):
    texts = [
        (1, "Released under the MIT License."),
        (2, "Copyright (c) 2020 A. Nobody\nreleased  UNDER the mit licence"),
        (3, "Some code.\nLicensed under CC BY 4.0.\nMore code."),
        (4, "Intro\n\nPermission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted.\n\nEnd"),
        (5, "We talk about the MIT License here."),
    ]
    found = find_licences(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "document", 0, "MIT"), (2, "document", 0, "MIT"), (2, "line", 1, "MIT"), (3, "line", 1, "CC-BY-4.0"), (4, "paragraph", 1, "0BSD"),
    ]


def test_full_texts_between_other_text(spark):
    """However wrapped and commented, with text before and after."""
    texts = {}
    for licence, text in all_licences():
        if len(text) > 600:
            texts.setdefault(licence, text)
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0-only", "GPL-3.0-only"} <= set(texts)
    docs = []
    for number, text in enumerate(texts.values()):
        lines = "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(text.split()), 50 + number, break_on_hyphens=False))
        docs += [(2 * number, text), (2 * number + 1, f"/* The Name\n * Copyright (c) 2020 A. Nobody\n{lines}\n */\nint main() {{}}")]
    found = {r.doc_id: r.licence_ids for r in licences_by_document(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {2 * n + k: [licence] for n, licence in enumerate(texts) for k in (0, 1)}


def test_usual_wordings(spark):
    texts = ["This work is licensed under the MIT License.", "This project is distributed under the Apache License 2.0", "Licensed under GPLv3."]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licence_id for r in found] == ["MIT", "Apache-2.0", "GPL-3.0-only"]


def test_own_licences(spark):
    docs = spark.createDataFrame([(1, "All wrongs reserved!")], "doc_id long, text string")
    assert [tuple(r) for r in licences_by_document(docs, [("Own", "all wrongs reserved")]).collect()] == [(1, 1, ["Own"])]


def test_every_row_has_a_result(spark, odd_documents, no_documents, sf001):
    rows = licences_by_document(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all((r.n_places, r.licence_ids) == (0, []) for r in rows)
    assert licences_by_document(no_documents).collect() == []
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = licences_by_document(docs)
    assert found.count() == docs.count() and found.where("n_places > 0").count() > 0


def test_only_dataframe_functions(odd_documents):
    plan = licences_by_document(odd_documents)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
