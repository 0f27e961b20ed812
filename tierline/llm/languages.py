"""Language identification by compression.

Each language gets a zstandard raw-content dictionary made of labelled text.
A text is compressed with every dictionary; the language whose dictionary
leaves the fewest bytes wins. A narrow margin rejects the text, unless the winner's
dictionary clearly saves bytes: then the text mixes known languages. All
dictionaries have one size, since matches further back cost more.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.llm.texts import freeing_memory

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
PIECE_CHARS = 2048
DICTIONARY_BYTES = 28_000
#: Ends every text: zstandard stores blocks as they are that it can't shorten at
#: all, which would hide the few matches of a short text.
PADDING = " " * 64
#: Sizes are whole bytes, so a margin can come out this much too narrow; it
#: matters for short texts only.
ROUNDING_BYTES = 3
#: Part of a text's bytes that a dictionary saves at least if the text holds its language.
#: Measured: 3 % and more for texts in two known languages, 1.4 % at most for foreign ones.
KNOWN_SAVING = 0.02


def letters_only(text: str | None) -> str:
    """Lower-case words of letters, one space apart."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def equal_shares(texts: list[str], size: int) -> bytes:
    """At most ``size`` bytes of all texts, as evenly as their lengths allow."""
    parts = [t.encode() + b" " for t in texts if t]
    share, left = 0, size
    for place, length in enumerate(sorted(map(len, parts))):
        share = left // (len(parts) - place)
        if length > share:
            break
        left -= length
        share = length
    return b"".join(p[:share] for p in parts)


def learn_dictionaries(
    labelled: DataFrame, texts_per_language: int = 150
) -> dict[str, bytes]:
    """One raw-content dictionary per value of ``lang``.

    ``labelled`` has doc_id, text and lang; rows without text or language teach
    nothing. The sample is bounded: of ``texts_per_language`` documents (those with
    the smallest id hash) each gives an equal share of the dictionary, from anywhere
    in its text; what short ones leave goes to the others. Languages
    of more labelled documents come first, which settles ties between them.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = [
        r.doc_id
        for r in known.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts_per_language)
        .select("doc_id")
        .collect()
    ]
    # The longest piece that a text can be asked for, as some of it is no letters.
    spare = F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id"), spare).cast("int") + 1
    rows = (
        known.where(F.col("doc_id").isin(chosen))
        .select("lang", "doc_id", F.col("text").substr(start, F.lit(PIECE_CHARS)).alias("text"))
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        texts.setdefault(r.lang, []).append(letters_only(r.text))
    found = {lang: equal_shares(parts, DICTIONARY_BYTES) for lang, parts in texts.items()}
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    first = sorted(found, key=lambda lang: (-sizes[lang], lang))
    return {lang: found[lang] for lang in first if len(found[lang]) >= 8}


class Classifier:
    """Compressors with the languages' dictionaries, made once per task."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 6):
        self.compressors = {}
        for lang, data in dictionaries.items():
            words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=level, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        self.without = zstandard.ZstdCompressor(level=level, write_content_size=False, write_checksum=False)

    def classify(self, text: str | None, min_margin: float) -> tuple[str, float, bool]:
        """Language, confidence and whether to reject the text, which is judged whole.

        The confidence is the winner's share when every byte that another
        language needs more makes that language e times less likely.
        """
        plain = letters_only(text)
        if not plain or not self.compressors:
            return UNDETERMINED, 0.0, not plain
        padded = plain + PADDING
        pieces = [padded[i : i + PIECE_CHARS].encode() for i in range(0, len(padded), PIECE_CHARS)]
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in self.compressors.values()]
        best, *others = sorted(sizes)
        narrow = bool(others) and others[0] - best + ROUNDING_BYTES < best * min_margin
        foreign = narrow and sum(len(self.without.compress(p)) for p in pieces) - best < best * KNOWN_SAVING
        share = 1.0 / sum(math.exp(max(best - s, -700)) for s in sizes)
        return list(self.compressors)[sizes.index(best)], share, foreign


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.04) -> DataFrame:
    """Every row of ``docs`` with lang_pred, score and rejected added.

    Texts that are null, empty or without letters get ``und`` and score 0; ties
    go to the first dictionary. ``rejected`` marks those and texts for which
    the second language needs less than ``min_margin`` more bytes while even the first
    hardly saves any: most texts in a language that no dictionary covers, but not those
    that mix two known ones. Without any dictionary, texts with letters are ``und`` too, but not rejected. Columns of those three names
    in ``docs`` are replaced; repeated rows are judged alike, and an empty
    table gives an empty result.
    """
    new, kinds = ("lang_pred", "score", "rejected"), (pa.string(), pa.float64(), pa.bool_())
    docs = docs.drop(*new)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in (b for b in batches if b.num_rows):
            found = [classifier.classify(t.as_py(), min_margin) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    *(pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)),
                ],
                names=[*batch.schema.names, *new],
            )

    schema = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(freeing_memory(judge), schema)
