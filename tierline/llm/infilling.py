"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into prefix, middle and suffix between its lines, and the parts are
moved so that a model learns to write the middle from what surrounds it. A plain
text keeps its order. The other orders are::

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

Whether, where and how a text is cut depends on its id and a seed alone, so reruns
give the same output. Texts travel as pieces of a few kilobytes, keyed by document
and place in the output. Spark deals the pieces to tasks by document and sorts them
there; each task reads them as a stream and never holds a whole text, however long.
Sorting the same pieces by their place in the original restores it.

A null text is empty. An empty text, or one that already holds a mark, stays plain.
Rows that share an id are separate documents, cut in the same way if their texts
are the same. A null id counts as an id of its own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before prefix, suffix and middle.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: Order of the parts in the output.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PIECE_BYTES = 16 << 10

#: ``row`` tells documents apart; ``place`` orders a document's pieces. ``form`` to
#: ``middle_chars`` describe the document and are given on its first piece only.
PIECES = (
    "row long, place int, data binary, doc_id long, n long, form string, prefix_chars long, middle_chars long"
)


@dataclass(frozen=True)
class Cuts:
    """How texts are cut: percentage of texts changed, of those in spm order, and the seed."""

    changed: int = 100
    spm: int = 50
    seed: str = "7"

    def plan(self, doc_id: int | None, text: bytes) -> tuple[int, str, int, int]:
        """Number of lines, form, and the byte offsets where prefix and middle end."""
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
        n = len(ends) + (bool(text) and not text.endswith(b"\n"))
        digest = hashlib.sha256(f"{self.seed}:{doc_id}".encode()).hexdigest()
        first, second, change, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or any(m in text for m in MARKS.values()) or change % 100 >= self.changed:
            return n, "plain", 0, 0
        cut = [0, *ends.tolist(), len(text)]
        a, b = sorted((first % (n + 1), second % (n + 1)))
        return n, "spm" if order % 100 < self.spm else "psm", cut[a], cut[b]


def _chars(text: bytes) -> int:
    return len(text.decode())


def cut_pieces(docs: DataFrame, cuts: Cuts = Cuts()) -> DataFrame:
    """The pieces of every text's output (see ``PIECES``), in no particular order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in PIECES.split(", ")]
        for batch in batches:
            rows, held = [], 0
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.select(["row", "doc_id", "data"]).columns)):
                n, form, a, b = cuts.plan(doc_id, text)
                about = (n, form, None, None)
                output = [text]
                if form != "plain":
                    parts = {"prefix": text[:a], "middle": text[a:b], "suffix": text[b:]}
                    about = (n, form, _chars(parts["prefix"]), _chars(parts["middle"]))
                    output = [MARKS[part] + parts[part] for part in ORDERS[form]]
                place = 0
                for part in output:
                    # A part's first piece starts with its mark.
                    for at in range(0, max(len(part), 1), PIECE_BYTES):
                        rows.append((row, place, part[at : at + PIECE_BYTES], doc_id, *(about if not place else (None,) * 4)))
                        place += 1
                held += len(text)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays(_columns(rows), names=names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(_columns(rows), names=names)

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    return texts.mapInArrow(cut, PIECES)


def _columns(rows: list[tuple]) -> list[pa.Array]:
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]


def in_output_order(pieces: DataFrame) -> DataFrame:
    """All pieces of a document in one partition, in the order of its output."""
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Sorted pieces one by one, with whether each is its document's first."""
    last = None
    for batch in batches:
        for piece in batch.to_pylist():
            yield piece["row"] != last, piece
            last = piece["row"]


def assemble(pieces: DataFrame) -> DataFrame:
    """doc_id, form and output text of every document, for writing training files."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list[tuple]) -> pa.RecordBatch:
            ids, forms, texts = zip(*done)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(forms), pa.array([b"".join(t).decode() for t in texts])],
                names=["doc_id", "form", "text"])

        done, held = [], 0
        for first, piece in _by_document(batches):
            if first:
                if held > 8 << 20:
                    yield rows(done)
                    done, held = [], 0
                done.append((piece["doc_id"], piece["form"], []))
            done[-1][2].append(piece["data"])
            held += len(piece["data"])
        if done:
            yield rows(done)

    return in_output_order(pieces).mapInArrow(join, "doc_id long, form string, text string")


_PART_PLACES = {MARKS["prefix"]: 0, MARKS["middle"]: 1, MARKS["suffix"]: 2}


_ABOUT = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_MOVED = pa.schema([
    ("row", pa.int64()), ("part", pa.int32()), ("place", pa.int32()), ("data", pa.binary()),
    ("about", pa.struct([*_ABOUT, ("output_sha256", pa.string())]))])
#: Part number of the row that ends a document.
_END = 3


def _digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces keyed by their place in the original, and a last row with the output's digest.

    The parts are told from the output itself: each starts with a mark.
    """
    rows, held = [], 0
    row = about = digest = None

    def end() -> dict:
        return {"row": row, "part": _END, "place": 0, "data": b"", "about": about | {"output_sha256": digest.hexdigest()}}

    for first, piece in _by_document(batches):
        if first:
            if about is not None:
                rows.append(end())
            row, about, digest, part = piece["row"], {name: piece[name] for name, _ in _ABOUT}, hashlib.sha256(), 0
        data = piece["data"]
        digest.update(data)
        if about["form"] != "plain" and data[:3] in _PART_PLACES:
            part, data = _PART_PLACES[data[:3]], data[3:]
        rows.append({"row": row, "part": part, "place": piece["place"], "data": data})
        held += len(data)
        if held > 8 << 20:
            yield pa.RecordBatch.from_pylist(rows, schema=_MOVED)
            rows, held = [], 0
    if about is not None:
        yield pa.RecordBatch.from_pylist([*rows, end()], schema=_MOVED)


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document, whose pieces come in their original order."""
    schema = pa.schema([*_ABOUT, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
    digest = hashlib.sha256()
    for batch in batches:
        done = []
        for data, about in zip(batch.column("data").to_pylist(), batch.column("about").to_pylist()):
            if about is None:
                digest.update(data)
            else:
                done.append(about | {"restored_sha256": digest.hexdigest()})
                digest = hashlib.sha256()
        yield pa.RecordBatch.from_pylist(done, schema=schema)


def check_round_trip(pieces: DataFrame) -> DataFrame:
    """Digests of each document's output and of the text restored from it.

    Returns doc_id, n (its lines), form, prefix_chars, middle_chars, output_sha256 and
    restored_sha256. The pieces are shuffled once; for the restoration they are only
    sorted again where they are.
    """
    moved = in_output_order(pieces).mapInArrow(
        _digest_output,
        "row long, part int, place int, data binary, about struct<doc_id: long, n: long, form: string, "
        "prefix_chars: long, middle_chars: long, output_sha256: string>")
    return moved.sortWithinPartitions("row", "part", "place").mapInArrow(
        _digest_restored,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
