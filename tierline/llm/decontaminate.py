"""Benchmark decontamination with a positional inverted index.

Documents are indexed in segments: per segment, the distinct terms and the
sorted positions of each. A benchmark passage is looked up from its rarest term:
the positions of the next rarer terms, less their places in the passage, are
intersected until none is left or all terms agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.storage import stored
from tierline.llm.texts import NOT_ALPHANUMERIC, blocks, freeing_memory, text_bytes

SEGMENT_BYTES = 24 << 20
INDEX = "doc_ids binary, ends binary, terms binary, counts binary, positions binary"


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments over all words of ``docs`` (doc_id, text).

    doc_ids and ends (words before each next document) describe the segment's
    documents; terms (64-bit word hashes, rising), counts and positions its
    postings. Null and empty texts are documents without words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=SEGMENT_BYTES):
            hashes, ends = [], [np.zeros(1, np.int64)]
            for part in blocks(iter([batch])):
                data, offsets = text_bytes(part.column("text"))
                starts, stops, words = NOT_ALPHANUMERIC.split(data, offsets)
                hashes.append(NOT_ALPHANUMERIC.hashes(data, starts, stops))
                ends.append(words[1:] + ends[-1][-1])
            words = np.concatenate(hashes)
            order = np.argsort(words, kind="stable").astype(np.int32)
            words = words[order]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.empty(0, np.int64)
            columns = (
                np.asarray(batch.column("doc_id"), np.int64),
                np.concatenate(ends),
                words[first],
                np.diff(first, append=len(words)).astype(np.int32),
                order,
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.tobytes()], pa.binary()) for c in columns],
                names=["doc_ids", "ends", "terms", "counts", "positions"],
            )

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(freeing_memory(index), INDEX).withColumn("segment", F.monotonically_increasing_id())


@dataclass
class Passages:
    """Windows of benchmark items: term hashes by place, and the items with each."""

    terms: list[np.ndarray]
    items: list[list[str]]

    @classmethod
    def of(cls, rows: list, window: int) -> Passages:
        """Each run of ``window`` words of an item, or a shorter item whole."""
        items: dict[bytes, set[str]] = {}
        texts = pa.array([r.text for r in rows], pa.string())
        data, offsets = text_bytes(texts)
        starts, stops, ends = NOT_ALPHANUMERIC.split(data, offsets)
        hashes = NOT_ALPHANUMERIC.hashes(data, starts, stops)
        for row, begin, end in zip(rows, ends[:-1], ends[1:], strict=True):
            for at in range(begin, max(end - window, begin) + 1):
                if end > begin:
                    items.setdefault(hashes[at : min(at + window, end)].tobytes(), set()).add(str(row.item_id))
        return cls([np.frombuffer(key, np.uint64) for key in items], [sorted(v) for v in items.values()])


def term_counts(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How often each of the given terms occurs in the whole index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, n in zip(batch.column("terms"), batch.column("counts"), strict=True):
                known, n = np.frombuffer(known.as_py(), np.uint64), np.frombuffer(n.as_py(), np.int32)
                if len(known):
                    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                    total += np.where(known[at] == terms, n[at], 0)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(total)], names=["term", "n"])

    rows = index.select("terms", "counts").mapInArrow(freeing_memory(count), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term % (1 << 64): r.n for r in rows.collect()}


def _matches(terms: list[np.ndarray], places: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage starts where all terms lie within ``slop`` words of their place, and whether exactly there."""
    starts = terms[0] - places[0]
    exact = np.ones(len(starts), bool)
    for positions, place in zip(terms[1:], places[1:], strict=True):
        if not len(starts):
            break
        due = starts + place
        after = np.searchsorted(positions, due)
        gap = np.minimum(
            np.abs(positions[np.minimum(after, len(positions) - 1)] - due), np.abs(due - positions[np.maximum(after - 1, 0)])
        )
        exact, starts = (exact & (gap == 0))[gap <= slop], starts[gap <= slop]
    return starts, exact


def _search(index: DataFrame, passages: Passages, slop: int) -> DataFrame:
    """A row for each document of the index: words, hit words, items, near matches."""
    every = np.unique(np.concatenate(passages.terms)) if passages.terms else np.empty(0, np.uint64)
    counts = term_counts(index, every) if len(every) else {}
    # places of each passage's terms, rarest first; passages with an absent term can't occur
    frequency = np.array([counts.get(int(t), 0) for t in every], np.int64)
    plans = []
    for terms, items in zip(passages.terms, passages.items, strict=True):
        numbers = np.searchsorted(every, terms)
        if frequency[numbers].min() > 0:
            places = np.argsort(frequency[numbers], kind="stable")
            plans.append((numbers[places], places, items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield _search_segment(batch.slice(at, 1).to_pylist()[0], every, plans, slop)

    return index.mapInArrow(
        freeing_memory(search), "segment long, place long, doc_id long, n_words long, hits binary, items array<string>, n_near long"
    )


def _search_segment(row: dict, every: np.ndarray, plans: list, slop: int) -> pa.RecordBatch:
    doc_ids, ends = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["ends"], np.int64)
    known, counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.int32)
    positions, stops = np.frombuffer(row["positions"], np.int32), np.cumsum(counts, dtype=np.int64)
    at = np.searchsorted(known, every)
    found = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == every) if len(known) else []
    postings = {int(i): positions[stops[at[i]] - counts[at[i]] : stops[at[i]]].astype(np.int64) for i in found}
    hits: dict[int, set[int]] = {}
    items: dict[int, set[str]] = {}
    near: dict[int, int] = {}
    for numbers, places, names in plans:
        if any(int(n) not in postings for n in numbers):
            continue
        starts, exact = _matches([postings[int(n)] for n in numbers], places, slop)
        docs = np.searchsorted(ends, starts, side="right") - 1
        inside = (starts >= 0) & (docs >= 0) & (docs < len(doc_ids))
        inside[inside] = starts[inside] + len(places) <= ends[docs[inside] + 1]
        for doc, start, whole in zip(docs[inside], starts[inside], exact[inside], strict=True):
            if whole:
                first = int(start - ends[doc])
                hits.setdefault(int(doc), set()).update(range(first, first + len(places)))
                items.setdefault(int(doc), set()).update(names)
            else:
                near[int(doc)] = near.get(int(doc), 0) + 1
    order = range(len(doc_ids))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(doc_ids), row["segment"])),
            pa.array(np.arange(len(doc_ids))),
            pa.array(doc_ids),
            pa.array(np.diff(ends)),
            pa.array([np.array(sorted(hits.get(i, ())), np.int32).tobytes() for i in order], pa.binary()),
            pa.array([sorted(items.get(i, ())) for i in order], pa.list_(pa.string())),
            pa.array([near.get(i, 0) for i in order], pa.int64()),
        ],
        names=["segment", "place", "doc_id", "n_words", "hits", "items", "n_near"],
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2, block_items: int = 20_000
) -> DataFrame:
    """What each document shares with the benchmark texts.

    Words are runs of ASCII letters and digits and of all non-ASCII characters;
    A-Z count as a-z. A passage is ``window`` consecutive words of an item, or
    the whole of a shorter item. Returns per document doc_id, n_words, n_hit
    (words inside an exact occurrence), n_items, items (their item_ids as text,
    in order), and n_near (occurrences with words up to ``slop`` places off).
    Null and empty texts have no words and items without words no passages;
    rows without doc_id or item_id are left out; repeated rows count each. Items
    are searched in blocks of ``block_items``, which every task holds.
    """
    index = stored(build_index(docs), "index")
    asked = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    parts = max(1, -(-asked.count() // block_items))
    found = None
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        rows = _search(index, Passages.of(block, window), slop)
        found = rows if found is None else found.unionAll(rows)
    if parts > 1:
        found = found.groupBy("segment", "place", "doc_id", "n_words").agg(  # a row for each block of items
            F.collect_list("hits").alias("hit_lists"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.sum("n_near").alias("n_near"),
        )
    else:
        found = found.withColumn("hit_lists", F.array("hits"))

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = [len(set().union(*(np.frombuffer(h, np.int32).tolist() for h in lists))) for lists in batch.column("hit_lists").to_pylist()]
            items = [sorted(names) for names in batch.column("items").to_pylist()]
            digests = [hashlib.sha256(",".join(names).encode()).hexdigest() for names in items]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("n_words"),
                    pa.array(hit, pa.int64()),
                    pa.array(map(len, items), pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array([n > 0 for n in hit], pa.bool_()),
                    pa.array(items, pa.list_(pa.string())),
                    batch.column("n_near"),
                ],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items", "n_near"],
            )

    return found.mapInArrow(
        freeing_memory(count_hits),
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean,"
        " items array<string>, n_near long",
    )
