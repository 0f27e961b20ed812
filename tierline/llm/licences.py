"""Licence detection by canonical digest.

Texts are normalised (case, punctuation, copyright lines, equivalent
spellings), digested whole, and hash-joined with the digests of known licence
texts. The whole document, each paragraph and each line is looked up, so a
notice is found both alone and inside a longer document. Full licence texts span
many paragraphs: wherever a document has the opening words of one, as many
characters as that text has are looked up. Only DataFrame
functions are used.
"""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence notices and short licence texts, by SPDX identifier.
KNOWN_LICENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
]

#: Other names of those licences, and what notices say is licensed.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU GPL v2", "the GPL v2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU GPL v3", "the GPL v3", "GPL-3.0", "GPLv3"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1", "LGPL-2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPL-3.0", "LGPLv3"],
    "MIT": ["the MIT License", "MIT License", "MIT", "the terms of the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0", "MPL-2.0"],
    "ISC": ["the ISC License", "ISC"],
}
SUBJECTS = ["work", "software", "project", "program", "library", "package", "code", "file", "document", "repository", "content"]

#: Texts of at least so many words are also found between other text, by their first words.
LONG_TEXT, OPENING = 60, 8

#: Spellings that licence texts use for the same word, after lower-casing.
SAME_WORDS = [
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("noncommercial", "non commercial"),
    ("organisation", "organization"),
    ("v2", "version 2"),
    ("v3", "version 3"),
    ("released", "licensed"),
    ("distributed under", "licensed under"),
]

#: Who holds the copyright; not a line of a licence that happens to begin with that word.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\n]*(copyright\b(?![-\x22”])(?![ \t\r]*($|[,.;)]|(notices?|holders?|owners?|licen[sc]es?|laws?|statements?|interests?|treaty|"
    r"rights?|and|or|in|on|to|by the|disclaimers?|status|permission|protection|are|if|doctrines?)\b))|\(c\)(?=[^\n]*\b(19|20)\d\d\b)|©)[^\n]*$"
)


def all_licences() -> list[tuple[str, str]]:
    """Notices in their usual wordings and the full texts, by SPDX identifier."""
    notices = [
        (licence, f"{start}icensed under {name}")
        for licence, names in NAMES.items()
        for name in names
        for start in ("L", *(f"This {subject} is l" for subject in SUBJECTS))
    ]
    lines = files(__package__).joinpath("licence_texts.jsonl").read_text(encoding="utf-8").splitlines()
    return KNOWN_LICENCES + notices + [(row["licence_id"], row["text"]) for row in map(json.loads, lines)]


def canonical(text: Column) -> Column:
    """The words of a licence text: no case, punctuation or copyright lines."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, usual in SAME_WORDS:
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(words)


def known_digests(spark: SparkSession, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """licence_id, digest, and opening words and length of the known texts, one row per distinct digest.

    Short texts have no opening.
    """
    texts = [F.struct(F.lit(i).alias("licence_id"), F.lit(t).alias("licence_text")) for i, t in licences or all_licences()]
    words = spark.range(1).select(F.inline(F.array(*texts))).select("licence_id", canonical(F.col("licence_text")).alias("words"))
    opening = F.when(F.size(F.split("words", " ")) >= LONG_TEXT, F.substring_index("words", " ", OPENING))
    rows = words.select("licence_id", F.sha2("words", 256).alias("digest"), opening.alias("opening"), F.length("words").alias("size"))
    return rows.groupBy("digest").agg(*(F.min(c).alias(c) for c in ("licence_id", "opening", "size")))


def _passages(words: Column, openings: list[tuple[str, int]]) -> Column:
    """Stretches of canonical text that start and end like known long texts, with the number of words before."""

    def cut(known: Column) -> Column:
        mark = F.concat(F.lit(" "), known["opening"], F.lit(" "))
        pieces = F.split(F.concat(F.lit(" "), words, F.lit(" ")), mark)

        def at(i: Column) -> Column:
            before = F.call_function("array_join", F.slice(pieces, F.lit(1), i), mark)
            stretch = F.substring(F.concat(F.lit(" "), words, F.lit(" ")), F.length(before) + 2, known["size"] + 1)
            return F.struct(
                F.lit("passage").alias("part"), (F.length(before) - F.length(F.replace(before, F.lit(" ")))).alias("place"), F.trim(stretch).alias("words")
            )

        return F.when(F.size(pieces) > 1, F.transform(F.sequence(F.lit(1), F.size(pieces) - 1), at)).otherwise(F.array())

    return F.flatten(F.transform(F.array(*(F.struct(F.lit(o).alias("opening"), F.lit(n).alias("size")) for o, n in openings)), cut))


def find_licences(docs: DataFrame, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """Each place in ``docs`` that is a known licence text.

    Returns doc_id, part (document, paragraph, line or passage), place (number of
    that part in the text, from 0; of its first word for a passage) and licence_id.
    A passage is a long text between other text. A text that is one line is found
    as a document only, a paragraph of one line as a line. Null, empty and
    unknown texts give no row; a repeated row gives its places again.
    """
    text = F.col("text")
    units = F.array(
        F.struct(F.lit("document").alias("part"), F.array(text).alias("texts")),
        F.struct(
            F.lit("paragraph").alias("part"),
            F.when(text.rlike(r"\n[ \t\r]*\n"), F.split(text, r"\n(?:[ \t\r]*\n)+")).alias("texts"),
        ),
        F.struct(F.lit("line").alias("part"), F.when(F.instr(text, "\n") > 0, F.split(text, "\n")).alias("texts")),
    )
    parts = (
        docs.where(text.isNotNull())
        .select("doc_id", F.explode(units).alias("unit"))
        .select("doc_id", "unit.part", F.posexplode("unit.texts").alias("place", "piece"))
        .where((F.col("part") != "paragraph") | (F.instr(F.trim("piece"), "\n") > 0))
        .select("doc_id", "part", "place", canonical(F.col("piece")).alias("words"))
    )
    known = known_digests(docs.sparkSession, licences)
    openings = [tuple(r) for r in known.where("opening IS NOT NULL").select("opening", "size").distinct().collect()]
    if openings:
        words, itself = F.col("words"), F.array(F.struct("part", "place", "words"))
        begun = (F.col("part") == "document") & words.rlike("|".join(sorted({rf"\b{o}\b" for o, _ in openings})))
        inside = F.filter(_passages(words, openings), lambda p: p["words"] != words)
        parts = parts.select("doc_id", F.explode(F.when(begun, F.concat(itself, inside)).otherwise(itself)).alias("p")).select("doc_id", "p.*")
    parts = parts.select("doc_id", "part", "place", F.sha2("words", 256).alias("digest"))
    return parts.join(F.broadcast(known.select("digest", "licence_id")), "digest").select("doc_id", "part", "place", "licence_id")


def licences_by_document(docs: DataFrame, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every row's doc_id with n_places and its distinct licence_ids in order.

    Documents without a known licence text have 0 and an empty list. Rows that
    share a doc_id share their findings; a null doc_id has none.
    """
    found = find_licences(docs, licences).groupBy("doc_id").agg(
        F.count("*").alias("n_places"), F.sort_array(F.collect_set("licence_id")).alias("licence_ids")
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_places", F.lit(0)).alias("n_places"),
        F.coalesce("licence_ids", F.array().cast("array<string>")).alias("licence_ids"),
    )
