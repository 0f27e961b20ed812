"""Exact Jaccard join of documents on word n-grams.

Documents are compared only where they can be similar enough. Any two such
documents share one of the first n-grams of both, in one order for all
documents. Groups around such an n-gram are joined in two steps. First each
member is compared with one of the group, which settles most copies. Then
signature trees look for further pairs among members that are still apart: a
tree's nodes hold the OR of their documents' bitmaps and their range of sizes,
and pairs of nodes are dropped when even the largest possible overlap is too
small. All candidates are checked on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.components import components
from tierline.llm.storage import stored, with_ids
from tierline.llm.texts import WHITE_SPACE, Words, blocks, freeing_memory, mix, text_bytes

#: Share of documents from which an n-gram counts as common, and is compared last.
COMMON = 1 / 1000
#: Groups are joined in blocks of so many documents.
BLOCK_DOCS = 4000
BRANCHES = 8
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("more", pa.bool_()), ("key", pa.int64())])


class Shingles:
    """Distinct n-grams of words as 64-bit hashes; shorter texts are one n-gram."""

    def __init__(self, size: int, words: Words = WHITE_SPACE):
        self.size, self.words = size, words

    def sets(self, column: pa.Array) -> list[np.ndarray]:
        data, ends = text_bytes(column)
        starts, stops, ends = self.words.split(data, ends)
        words = self.words.hashes(data, starts, stops)
        runs = np.zeros(max(len(words) - self.size + 1, 0), np.uint64)
        for i in range(self.size):
            runs = mix(runs + words[i : i + len(runs)])
        return [
            np.unique(runs[a : b - self.size + 1]) if b - a >= self.size else self._short(words[a:b])
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)
        ]

    @staticmethod
    def _short(words: np.ndarray) -> np.ndarray:
        whole = np.full(min(len(words), 1), len(words), np.uint64)
        for i in range(len(words)):
            whole = mix(whole + words[i : i + 1])
        return whole


def common_shingles(docs: DataFrame, shingles: Shingles) -> np.ndarray:
    """N-grams in about ``COMMON`` of all documents or more.

    They only set the order in which n-grams are compared, so a miss costs time
    and changes no result. There are at most 1 / COMMON times as many as in an
    average document, however large the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=16 << 20):
            sets = [s for part in blocks(iter([batch])) for s in shingles.sets(part.column("text"))]
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(3, len(sets) * COMMON / 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(counts[often], 0)), pa.array([0] * often.sum() + [len(sets)], pa.int64())],
                names=["shingle", "n", "docs"],
            )

    counts = stored(docs.select("text").mapInArrow(freeing_memory(count), "shingle long, n long, docs long"), "common")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    rows = counts.where("n > 0").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(3, total * COMMON))
    return np.sort(np.array([r.shingle for r in rows.collect()], np.int64).view(np.uint64))


def signatures(docs: DataFrame, shingles: Shingles, percent: int, common: np.ndarray) -> DataFrame:
    """A row per document: n (set size), digest of the set, keys and bitmap.

    keys are the first n-grams, common ones last: so many that two documents
    with enough in common share one. The bitmap has 4 to 8 bits per n-gram.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = []
            for found in shingles.sets(batch.column("text")):
                n = len(found)
                if not n:
                    rows.append((0, None, [], None))
                    continue
                often = np.isin(found, common, assume_unique=True) if len(common) else np.zeros(n, bool)
                keys = np.concatenate([found[~often], found[often]])[: n + (-percent * n // 100) + 1]
                bits = np.zeros(max(64, 1 << int(4 * n - 1).bit_length()), bool)
                bits[(found & np.uint64(len(bits) - 1)).astype(np.int64)] = True
                both = mix(found), mix(found + np.uint64(1))
                digest = b"".join(h.sum(dtype=np.uint64).tobytes() for h in both)
                rows.append((n, digest, keys.view(np.int64), np.packbits(bits, bitorder="little").tobytes()))
            n, digests, keys, bitmaps = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                names=["doc_id", "n", "digest", "keys", "bitmap"],
            )

    return docs.mapInArrow(freeing_memory(sign), "doc_id long, n long, digest binary, keys array<long>, bitmap binary")


class SignatureTree:
    """Documents' bitmaps under nodes with the OR of their bits and range of sizes."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray):
        spare = sizes - np.bitwise_count(bitmaps).sum(axis=1)  # n-grams that share a bit
        self.levels = [(bitmaps, sizes, sizes, spare)]
        while len(self.levels[-1][1]) > BRANCHES:
            bits, least, most, spare = self.levels[-1]
            at = np.arange(0, len(least), BRANCHES)
            self.levels.append(
                (np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(spare, at))
            )

    def pairs(self, percent: int, block: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of documents that can be similar, and their largest possible overlap."""
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top][1]))
        waiting = [(top, a, b)]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > block:
                waiting += [(level, a[i : i + block], b[i : i + block]) for i in range(0, len(a), block)]
                continue
            bits, least, most, spare = self.levels[level]
            overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
            overlap = np.minimum(overlap, np.minimum(most[a], most[b]))
            near = (100 + percent) * overlap >= percent * (least[a] + least[b])
            a, b, overlap = a[near], b[near], overlap[near]
            if level == 0:
                yield a[a < b], b[a < b], overlap[a < b]
            elif len(a):
                step = np.arange(BRANCHES)
                below = len(self.levels[level - 1][1])
                a, b = np.broadcast_arrays((a[:, None] * BRANCHES + step)[:, :, None], (b[:, None] * BRANCHES + step)[:, None, :])
                a, b = a.ravel(), b.ravel()
                keep = (a <= b) & (b < below)
                waiting.append((level - 1, a[keep], b[keep]))


def _bit_rows(bitmaps: list[bytes], width: int) -> np.ndarray:
    """Bitmaps folded to a common width in bytes; a wider one is a multiple of it."""
    rows = [np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8), axis=0) for b in bitmaps]
    return np.stack(rows)


def _tree_join(rows: list[tuple], percent: int, done: int, most: int) -> list[tuple[int, int, bool]]:
    """For each document of a group, its likeliest partners that are still apart.

    rows: doc_id, first component, present component, n, bitmap, side. Documents
    of side 0 meet all, those of side 1 only side 0 when there are two sides. A
    document's partners are those of other first components, likeliest first;
    the first ``done`` have been tried, and those up to ``most`` are next. The last
    value tells whether later ones are apart, too.
    """
    rows.sort(key=lambda r: (r[3], r[4], r[0]))
    ids, firsts, parts, sizes = (np.array([r[i] for r in rows], np.int64) for i in range(4))
    widths = np.array([len(r[4]) for r in rows])
    sides = np.array([r[5] for r in rows])
    found: list[tuple[np.ndarray, ...]] = []
    for width in np.unique(widths):
        # similar documents differ less than twofold in size, so in one step of width at most
        mine = np.flatnonzero((widths == width) | ((widths == 2 * width) & (percent * sizes <= 100 * sizes[widths == width].max())))
        tree = SignatureTree(sizes[mine], _bit_rows([rows[i][4] for i in mine], int(width)))
        for a, b, overlap in tree.pairs(percent):
            a, b = mine[a], mine[b]
            apart = (firsts[a] != firsts[b]) & ((widths[a] == width) | (widths[b] == width))
            if sides.any():
                apart &= sides[a] != sides[b]
            found.append((a[apart], b[apart], overlap[apart] / (sizes[a] + sizes[b] - overlap)[apart]))
    a, b, likely = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 3
    order = np.lexsort((ids[b], ids[a], -likely, b))
    a, b = a[order], b[order]
    place = np.arange(len(b)) - np.searchsorted(b, b)
    left = parts[a] != parts[b]
    more = bool((left & (place >= most)).any())
    due = left & (place >= done) & (place < most)
    pairs = [(x, y, more) for x, y in zip(ids[a[due]].tolist(), ids[b[due]].tolist(), strict=True)]
    return pairs or [(int(ids[0]), int(ids[0]), True)] * more


def _check(pairs: DataFrame, docs: DataFrame, shingles: Shingles, percent: int) -> DataFrame:
    """a, b and similar: the pairs with their texts' exact similarity judged."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    texts = stored(with_ids(docs, ids), "texts")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(blocks(batches, "text_a"), "text_b"):
            sets = zip(shingles.sets(batch.column("text_a")), shingles.sets(batch.column("text_b")), strict=True)
            similar = []
            for x, y in sets:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar, pa.bool_())], names=["a", "b", "similar"])

    return pairs.join(first, "a").join(second, "b").mapInArrow(freeing_memory(judge), "a long, b long, similar boolean")


def _apart(keys: DataFrame, parts: DataFrame, signs: DataFrame, percent: int, done: int, most: int) -> DataFrame:
    """Candidate pairs among documents that share a key and not a component.

    more: the key has further ones (and if it has no other pair, a document with itself).
    """
    keys = keys.join(parts, keys.doc_id == parts.node, "left").select("key", "doc_id", "first", F.coalesce("component", "doc_id").alias("component"))
    split = keys.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("component").alias("x"), F.max("component").alias("y"))
    split = split.where("x < y")
    blocks_in = F.ceil(F.col("n_docs") / BLOCK_DOCS).cast("long")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = (
        keys.join(split.select("key", blocks_in.alias("blocks")), "key")
        .withColumn("own", own)
        .withColumn("other", other)
        .join(signs.select("doc_id", "n", "bitmap"), "doc_id")
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"), "doc_id", "first", "component", "n", "bitmap")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []

        def found() -> pa.RecordBatch:
            pairs = _tree_join(rows, percent, done, most) if len({r[2] for r in rows}) > 1 else []
            return pa.RecordBatch.from_pylist([dict(zip(PAIRS.names, (*p, group[0]), strict=True)) for p in pairs], PAIRS)

        for batch in batches:
            for r in batch.to_pylist():
                if (r["key"], r["low"], r["high"]) != group:
                    if len(rows) > 1:
                        yield found()
                    group, rows = (r["key"], r["low"], r["high"]), []
                rows.append((r["doc_id"], r["first"], r["component"], r["n"], r["bitmap"], r["side"]))
        if len(rows) > 1:
            yield found()

    dealt = members.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return dealt.mapInArrow(freeing_memory(join), "a long, b long, more boolean, key long")


def join_near_duplicates(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents linked by similar sets of word n-grams.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with
    fewer than ``size`` words is one n-gram, one without words or a null text
    has none and is linked with nothing. Two documents are linked when their sets
    share ``percent`` of their union or more. Returns doc_id, n_shingles and
    component_id, the smallest doc_id reached by links, for each row of ``docs``.
    Rows without doc_id are left out; rows that share one are one document.
    """
    shingles = Shingles(size)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    signs = stored(signatures(texts, shingles, percent, common_shingles(texts, shingles)), "signatures")
    # Texts with the same set are linked; only the first of them goes on.
    copies = signs.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("head"))
    heads = signs.join(copies.select("digest", F.col("head").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    heads = stored(heads.dropDuplicates(["doc_id", "digest"]), "heads")
    keys = heads.select(F.explode("keys").alias("key"), "doc_id", "n")
    # Copies share most of their keys; of keys with the same documents, one is enough.
    members = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members")
    shared = keys.groupBy("key").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n_docs"), members)
    shared = shared.where("first.doc_id < last").groupBy("first", "last", "n_docs", "members").agg(F.min("key").alias("key"))
    keys = stored(keys.join(shared.select("key", "first"), "key").select("key", "doc_id", "n", "first"), "keys")

    sized = f"100 * least(n, first.n) >= {percent} * greatest(n, first.n)"
    pairs = keys.where(f"pmod(key, 16) = 0 AND doc_id > first.doc_id AND {sized}").select(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b"))
    pairs = stored(pairs.distinct(), "pairs")
    tried = stored(_check(pairs, texts, shingles, percent), "tried")
    parts, done, most = components(tried.where("similar")), 0, 1
    keys = keys.join(parts, keys.doc_id == parts.node, "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("first"))
    while True:
        found = stored(_apart(keys, parts, heads, percent, done, most), "found")
        pairs = stored(found.where("a != b").select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
        if not pairs.isEmpty():
            tried = tried.unionAll(stored(_check(pairs, texts, shingles, percent), "tried"))
            parts = components(tried.where("similar"))
        if found.where("more").isEmpty():
            break
        keys = stored(keys.join(found.where("more").select("key").distinct(), "key", "left_semi"), "keys")
        done, most = most, 8 * most
    heads = copies.join(parts, copies["head"] == parts["node"], "left").select("digest", F.coalesce("component", "head").alias("component_id"))
    return signs.join(heads, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
