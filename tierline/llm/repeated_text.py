"""Removal of byte strings that an earlier document already holds.

This is the part of a suffix array that exact substring removal needs: which
positions start with the same ``length`` bytes. Positions are ranked by prefix
doubling: a rank for 8 bytes, two of them for 16, then 32; positions that are
unique by then drop out, and two ranks at a smaller offset tell the rest apart at
the full length. Ranking needs equal strings together only, not all positions in
order. So Spark deals every position by the least 8-byte hash in its string
(equal strings have equal ones), and neighbours with the same least hash travel
as one stretch of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.texts import blocks, mix, text_bytes

GRAM = 8
#: Text per shuffled bucket; each task holds one bucket at a time.
BUCKET_BYTES = 3 << 20
#: Text per map-side block. Equal stretches of a block are sent once.
SEND_BYTES = 6 << 20
#: Positions ranked at once; larger buckets are ranked in several passes.
MOST_POSITIONS = 5_000_000
#: Documents judged together at the end have about so many bytes.
GROUP_BYTES = 6 << 20

STRETCHES = "bucket long, doc_ids binary, starts binary, sizes binary, data binary, known boolean"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as numbers."""
    if len(data) < GRAM:
        return np.empty(0, np.uint64)
    return np.ndarray(len(data) - GRAM + 1, "<u8", data.tobytes(), strides=(1,)).copy()


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[: len(values) - step], values[step:])
        span += step
    return values


def _stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last position, least hash and document of runs of equal least hashes."""
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.int64))
    least = _least(mix(_words(data)), length - GRAM + 1)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    lasts = np.maximum(ends[1:] - length + 1, ends[:-1])  # after a document's last position
    first = np.unique(np.concatenate([[0], change, ends[:-1], lasts]))
    first = first[first < len(least)]
    doc = np.searchsorted(ends, first, side="right") - 1
    stop = np.append(first[1:], len(least))
    whole = first < lasts[doc]
    return first[whole], stop[whole], least[first[whole]], doc[whole]


def _text_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of whole stretches of text, from running sums."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    powers = np.multiply.accumulate(np.full(len(data) + 1, _STEP))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data] * powers[:-1], dtype=np.uint64)])
    # a later stretch is brought to the same power by the factor it lacks
    return mix((sums[stops] - sums[starts]) * powers[len(data) - starts]) + (stops - starts).astype(np.uint64)


def cut_stretches(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """All positions' strings, as stretches of text by bucket.

    A stretch that a block of the table holds in several documents is sent for
    the first of them; for the others it is known to repeat.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in blocks(batches, limit=SEND_BYTES):
            data, ends = text_bytes(batch.column("text"))
            first, stop, least, doc = _stretches(data, ends, length)
            if not len(first):
                continue
            ids = np.asarray(batch.column("doc_id"), np.int64)[doc]
            at, sizes = first - ends[doc], stop - first + length - 1
            text = _text_hashes(data, first, first + sizes)
            order = np.lexsort((ids, text))
            group = np.cumsum(np.append(True, text[order][1:] != text[order][:-1])) - 1
            earliest = ids[order][np.append(True, group[1:] != group[:-1])]
            known = np.empty(len(ids), bool)
            known[order] = ids[order] > earliest[group]
            bucket = (mix(least) % np.uint64(buckets)).astype(np.int64)
            raw = data.tobytes()
            for flag in (False, True):
                mine = np.flatnonzero(known == flag)
                mine = mine[np.lexsort((least[mine], bucket[mine]))]
                edges = np.flatnonzero(np.diff(bucket[mine], prepend=-1, append=-1))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    part = mine[a:b]
                    text_part = b"" if flag else b"".join([raw[s:e] for s, e in zip(first[part].tolist(), (first + sizes)[part].tolist(), strict=True)])
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "bucket": int(bucket[part[0]]),
                                "doc_ids": pack(ids[part].tobytes()),
                                "starts": pack(at[part].astype(np.int32).tobytes()),
                                "sizes": pack(sizes[part].astype(np.int32).tobytes()),
                                "data": pack(text_part),
                                "known": flag,
                            }
                        ]
                    )

    return docs.mapInArrow(cut, STRETCHES)


class _Stretches:
    """Unpacked stretches of one row: the positions in them and their documents."""

    def __init__(self, row: dict, length: int):
        unpack = zstandard.ZstdDecompressor().decompress
        self.doc_ids = np.frombuffer(unpack(row["doc_ids"]), np.int64)
        self.starts = np.frombuffer(unpack(row["starts"]), np.int32).astype(np.int64)
        self.sizes = np.frombuffer(unpack(row["sizes"]), np.int32).astype(np.int64)
        self.counts = self.sizes - length + 1
        self.packed, self.unpack, self.length = row["data"], unpack, length

    def ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Each position's ranks for its first 32 bytes and for all."""
        rank = mix(_words(np.frombuffer(self.unpack(self.packed), np.uint8)))
        for offset in (8, 16):
            rank = mix(rank[:-offset] * _STEP + rank[offset:])
        begin = np.cumsum(self.sizes) - self.sizes
        position = np.arange(self.counts.sum()) + np.repeat(begin - (np.cumsum(self.counts) - self.counts), self.counts)
        return rank[position], mix(rank[position] * _STEP + rank[position + self.length - 32])


def _repeated(rank: np.ndarray) -> np.ndarray:
    """Indices of the positions whose rank isn't unique, equal ranks together."""
    order = np.argsort(rank)
    same = rank[order][1:] == rank[order][:-1]
    return order[np.append(same, False) | np.append(False, same)]


def _covered(rows: list[_Stretches], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """doc_id, start and end of the text at positions that repeat an earlier document's."""
    total = sum(int(r.counts.sum()) for r in rows)
    passes = -(-total // MOST_POSITIONS)
    for number in range(passes):
        ranks, wholes, docs, places = [], [], [], []
        for row in rows:
            rank, whole = row.ranks()
            doc = np.repeat(row.doc_ids, row.counts)
            place = np.arange(len(doc)) + np.repeat(row.starts - (np.cumsum(row.counts) - row.counts), row.counts)
            mine = slice(None) if passes == 1 else rank % np.uint64(passes) == number
            for column, values in zip((ranks, wholes, docs, places), (rank, whole, doc, place), strict=True):
                column.append(values[mine])
        left = _repeated(np.concatenate(ranks))
        rank, doc, place = (np.concatenate(x)[left] for x in (wholes, docs, places))
        order = np.lexsort((doc, rank))
        rank, doc, place = rank[order], doc[order], place[order]
        new = np.append(True, rank[1:] != rank[:-1])[: len(rank)]
        later = doc > doc[new][np.cumsum(new) - 1]
        doc, place = doc[later], place[later]
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        apart = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + length))[: len(doc)]
        ends = np.append(apart[1:], True)[: len(doc)]
        yield doc[apart], place[apart], place[ends] + length


def _by_group(doc: np.ndarray, start: np.ndarray, end: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Spans packed by group of documents."""
    group = (mix(doc.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    edges = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
    pack = zstandard.ZstdCompressor(level=1).compress
    rows = [
        {"group": int(group[order[a]]), "spans": pack(np.stack([x[order[a:b]] for x in (doc, start, end)]).tobytes())}
        for a, b in zip(edges[:-1], edges[1:], strict=True)
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def repeated_spans(stretches: DataFrame, length: int, groups: int) -> DataFrame:
    """Spans to remove, packed by group of documents."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows, found = None, [], []

        def flush(least: int) -> Iterator[pa.RecordBatch]:
            if sum(len(f[0]) for f in found) > least:
                yield from _by_group(*(np.concatenate(x) for x in zip(*found, strict=True)), groups)
                found.clear()

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["bucket"] != bucket:
                    found += _covered(rows, length)
                    yield from flush(1_000_000)
                    bucket, rows = row["bucket"], []
                part = _Stretches(row, length)
                if row["known"]:
                    found.append((part.doc_ids, part.starts, part.starts + part.sizes))
                else:
                    rows.append(part)
        found += _covered(rows, length)
        yield from flush(0)

    dealt = stretches.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(judge, "group long, spans binary")


def _remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """What is left of a group of documents without their spans."""
    data, ends = text_bytes(texts.column("text").combine_chunks())
    ids = texts.column("doc_id").to_numpy()
    unpack = zstandard.ZstdDecompressor().decompress
    parts = [np.frombuffer(unpack(s.as_py()), np.int64).reshape(3, -1) for s in spans.column("spans")]
    doc, start, end = np.concatenate(parts, axis=1) if parts else np.empty((3, 0), np.int64)
    order = np.argsort(ids, kind="stable")
    depth = np.zeros(len(data) + 1, np.int64)
    row, last = np.searchsorted(ids[order], doc), np.searchsorted(ids[order], doc, side="right")
    while len(row):  # once, or once for each repetition of a doc_id
        begin = ends[order[row]]
        size = ends[order[row] + 1] - begin
        depth += np.bincount(begin + np.minimum(start, size), minlength=len(depth))
        depth -= np.bincount(begin + np.minimum(end, size), minlength=len(depth))
        more = row + 1 < last
        row, last, doc, start, end = row[more] + 1, last[more], doc[more], start[more], end[more]
    gone = np.cumsum(depth[:-1]) > 0
    rising = gone & ~np.append(False, gone[:-1])[: len(gone)]
    rising[ends[:-1][ends[:-1] < len(gone)]] = gone[ends[:-1][ends[:-1] < len(gone)]]
    removed, runs = (np.append(0, np.cumsum(x)) for x in (gone, rising))
    left = memoryview(data[~gone].tobytes())
    kept = ends - removed[ends]
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "n_bytes": np.diff(ends),
            "n_removed": np.diff(removed[ends]),
            "n_spans": np.diff(runs[ends]),
            "kept_sha256": [hashlib.sha256(left[a:b]).hexdigest() for a, b in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True)],
        }
    )


def remove_repeated_text(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each document without strings of earlier documents.

    A byte goes when a string of ``length`` bytes (32 to 64) around it also starts
    in a document with a smaller doc_id; overlaps count, and strings are judged on
    the texts as given. Returns doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept_sha256 (of the bytes left). Null texts are empty.
    Rows without doc_id are left out; rows that share one are one document, and
    each gets the spans found in any of them.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    stretches = cut_stretches(texts, length, total // BUCKET_BYTES + 1)
    spans = repeated_spans(stretches, length, groups)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"), np.int64)
            yield batch.append_column("group", pa.array((mix(ids.view(np.uint64)) % np.uint64(groups)).astype(np.int64)))

    grouped = texts.mapInArrow(group, "doc_id long, text string, group long")
    return grouped.groupBy("group").cogroup(spans.groupBy("group")).applyInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
