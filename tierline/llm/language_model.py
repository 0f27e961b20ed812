"""Scores of texts under word counts and under a self-attention model.

Word counts are exact, over all documents that teach. Each task keeps the
commonest words' counts; the other words of a text, few in number, are joined
with the rest of the counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.attention import SCORED, Attention, Steps, untrained
from tierline.llm.packing import ENCODED_BYTES, WordTokenizer, narrow, widen
from tierline.llm.storage import stored
from tierline.llm.texts import WHITE_SPACE, blocks, freeing_memory, text_bytes

#: Words whose counts every task holds (16 bytes each).
MOST_WORDS = 500_000
#: First and last sixteenth of the texts that a round of learning takes, and its rate.
ROUNDS = [(0, 0, 0.02), (1, 3, 0.015), (4, 7, 0.01), (8, 15, 0.005)]
#: Tables of fewer windows are gone over again, at most so often.
LEAST_WINDOWS, MOST_PASSES = 200_000, 40


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, ends = text_bytes(column)
    starts, stops, ends = WHITE_SPACE.split(data, ends)
    return WHITE_SPACE.hashes(data, starts, stops), ends


def count_words(texts: DataFrame) -> DataFrame:
    """word (a 64-bit hash) and n, its number in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=24 << 20):
            words = np.concatenate([_words(part.column("text"))[0] for part in blocks(iter([batch]))])
            found, counts = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.select("text").mapInArrow(freeing_memory(count), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordCounts:
    """Counts of all words, stored; the commonest also at hand."""

    table: DataFrame
    tokens: int
    distinct: int
    texts: int
    common: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> WordCounts:
        """Every text ends with one more token, the same for all."""
        table = stored(count_words(texts), "words")
        rows = texts.count()
        total = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
        # the least count that at most MOST_WORDS words reach
        sizes = table.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
        held, least = 0, 100_001
        for r in sizes:
            held += r.words
            if held > MOST_WORDS:
                break
            least = r.n
        common = table.where(F.col("n") >= least).toArrow()
        words, counts = common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy()
        order = np.argsort(words)
        return cls(table, total.n + rows, total.distinct + (rows > 0), rows, words[order], counts[order])


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, text and the text's subword ids (packed) of every row, stored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        for batch in blocks(batches, limit=ENCODED_BYTES):
            ids, ends = tokenizer.encode(batch.column("text"))
            packed = [narrow(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield batch.append_column("ids", pa.array(packed, pa.binary()))

    key = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(freeing_memory(encode), f"doc_id {key}, text string, ids binary"), "subwords")


def count_subwords(texts: DataFrame, size: int) -> np.ndarray:
    """How often each subword id occurs in all encoded texts; the last number is that of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids = [widen(i.as_py()) for i in batch.column("ids").slice(at, 500)]
                total[:-1] += np.bincount(np.concatenate(ids), minlength=size)
                total[-1] += len(ids)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    counts = np.zeros(size + 1)
    for r in texts.select("ids").mapInArrow(freeing_memory(count), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r.id] = r.n
    return counts


def learn_attention(texts: DataFrame, tokenizer_file: str) -> Attention:
    """A model of encoded texts, fitted to every window of all of them.

    Each round takes its part of the texts: every task goes on from the same
    weights over its share, and the tasks' weights are averaged by their windows.
    The first rounds are short, as copies drift apart fastest then. Small tables
    are gone over several times.
    """
    from tokenizers import Tokenizer

    counts = count_subwords(texts, Tokenizer.from_file(tokenizer_file).get_vocab_size())
    model = untrained(counts)
    windows = counts.sum() / SCORED + counts[-1]
    passes = int(np.ceil(LEAST_WINDOWS / max(windows, LEAST_WINDOWS / MOST_PASSES)))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    for first, last, rate in ROUNDS:
        rows = texts.where("text IS NOT NULL").where(part.between(first, last)).select("text", "ids")
        model.weights = _averaged(rows, model, rate, passes)
    return model


def _averaged(texts: DataFrame, model: Attention, rate: float, passes: int) -> dict[str, np.ndarray]:
    """The weights after all tasks went over their texts."""

    def row(total: np.ndarray, windows: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([windows], pa.int64())], names=["total", "windows"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = replace(model, weights={name: w.copy() for name, w in model.weights.items()})
        steps, windows = Steps(mine), 0
        for batch in blocks(batches):
            windows += steps.over([widen(i.as_py()).astype(np.int64) for i in batch.column("ids")], rate, passes)
        if windows:
            yield row(np.concatenate([w.ravel() for w in mine.weights.values()]).astype(np.float64) * windows, windows)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, windows = 0.0, 0
        for batch in batches:
            for data, n in zip(batch.column("total"), batch.column("windows"), strict=True):
                total, windows = total + np.frombuffer(data.as_py()), windows + n.as_py()
        if windows:
            yield row(total, windows)

    kind = "total binary, windows long"
    sums = texts.mapInArrow(freeing_memory(learn), kind).repartition(16).mapInArrow(freeing_memory(add), kind).collect()
    if not sums:
        return model.weights
    mean = sum(np.frombuffer(bytes(r.total)) for r in sums) / sum(r.windows for r in sums)
    ends = np.cumsum([w.size for w in model.weights.values()])[:-1]
    parts = np.split(mean.astype(np.float32), ends)
    return {name: p.reshape(w.shape) for (name, w), p in zip(model.weights.items(), parts, strict=True)}


def score_texts(texts: DataFrame, words: WordCounts, model: Attention) -> DataFrame:
    """Scores of each row of encoded texts under counts and model.

    Returns doc_id, n_tokens (words and one end), n_known (those that the counts
    have), train_tokens, base_score (log10 probability under the counts, plus one
    each) and score (log10 probability of the text's subwords and its end under
    the model). Null texts are empty; repeated rows score alike.
    """
    common, counts = words.common, words.counts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found, ends = _words(batch.column("text"))
            distinct, number = np.unique(found, return_inverse=True)
            at = np.minimum(np.searchsorted(common, distinct), max(len(common) - 1, 0))
            n = np.where(common[at] == distinct, counts[at], 0)[number] if len(common) else np.zeros(len(found))
            logs = np.append(0, np.cumsum(np.log10(n + 1)))
            known = np.append(0, np.cumsum(n > 0))
            rare = np.flatnonzero(n == 0)
            ids = [widen(i.as_py()).astype(np.int64) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(ends) + 1),
                    pa.array(np.diff(known[ends])),
                    pa.array(np.diff(logs[ends])),
                    pa.array(model.score(ids)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends).astype(np.int32)), pa.array(found[rare].view(np.int64))),
                ],
                names=["doc_id", "n_tokens", "n_known", "logs", "score", "rare"],
            )

    key = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(
        freeing_memory(score), f"doc_id {key}, n_tokens long, n_known long, logs double, score double, rare array<long>"
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(words.table, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    end_known, end_log = int(words.texts > 0), float(np.log10(words.texts + 1))
    base = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end_log
    each = float(np.log10(words.tokens + words.distinct + 1))
    return rows.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * each).alias("base_score"),
        "score",
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
