"""Toxicity scores of texts after undoing disguised spelling.

A disguised word is read as a noisy channel: digits and signs may stand for
letters, letters may be repeated, and single letters may be spaced out. Viterbi
decoding picks the likeliest spelling under a character model of ordinary text.
The restored text is then scored by the words and word beginnings that toxic
documents have, or repeat, and others don't.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.storage import stored
from tierline.llm.texts import freeing_memory, mix

#: Letters that digits and signs stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SIGNS = re.escape("".join(STANDS_FOR))
SPACED = re.compile(rf"(?<![^\W_])[a-z{SIGNS}](?:([ ._*-])[a-z{SIGNS}])(?:\1[a-z{SIGNS}])+(?![^\W_])")
#: Words that hold a letter, and also a sign or a letter three times in a row.
DISGUISED = re.compile(rf"(?<![a-z{SIGNS}])(?=[{SIGNS}]*[a-z])(?:[a-z]*[{SIGNS}]|[a-z]*?([a-z])\1\1)[a-z{SIGNS}]*")
#: Signs after a word that are punctuation or ornament.
AFTER_WORD = re.compile(r"(?:[!|+]|([@$])\1\1+)+$")
LONG_REPETITION = re.compile(r"(.)\1{3,}")

#: Cost of reading a character as another letter, or as a mere repetition in a
#: longer run or of two; two are more often meant.
CHANGE, REPEAT, REPEAT_OF_TWO = 1.0, 2.0, 6.0

GRAM_BITS = 20
GRAM_BYTES = (5, 6, 7, 8)
MOST_TIMES = 3
TO_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


LETTERS = " abcdefghijklmnopqrstuvwxyz"


def letter_pairs(texts: Iterable[str]) -> Counter[str]:
    """How often each letter follows another; a space stands between words."""
    pairs: Counter[str] = Counter()
    for text in texts:
        words = " ".join(re.findall(r"[a-z]+", text.lower()))
        pairs.update(map("".join, zip(f" {words}", f"{words} ", strict=True)))
    return pairs


def learn_characters(texts: Iterable[str]) -> dict[str, float]:
    """Log probability of each letter pair, the first letter given."""
    return pair_costs(letter_pairs(texts))


def pair_costs(pairs: Mapping[str, int]) -> dict[str, float]:
    """The same from the counts of ``letter_pairs``."""
    firsts: Counter[str] = Counter()
    for pair, n in pairs.items():
        firsts[pair[0]] += n
    return {a + b: math.log((pairs.get(a + b, 0) + 0.1) / (firsts[a] + 2.7)) for a in LETTERS for b in LETTERS}


def decode(word: str, characters: dict[str, float]) -> str:
    """The likeliest plain spelling of a word of letters and signs."""
    paths = {" ": (0.0, None)}  # by last letter: score, and the letters linked from the last to the first
    for i, char in enumerate(word):
        found: dict[str, tuple[float, tuple | None]] = {}
        for last, (score, letters) in paths.items():
            for letter in STANDS_FOR.get(char, char):
                total = score + characters.get(last + letter, -12.0) - CHANGE * (letter != char)
                if letter not in found or total > found[letter][0]:
                    found[letter] = (total, (letter, letters))
            if i and char == word[i - 1]:
                longer = char in (word[i - 2 : i - 1], word[i + 1 : i + 2])
                total = score - (REPEAT if longer else REPEAT_OF_TWO)
                if last not in found or total > found[last][0]:
                    found[last] = (total, letters)
        paths = found
    best = max(paths, key=lambda last: (paths[last][0] + characters.get(last + " ", -12.0), last))
    letters, spelled = paths[best][1], []
    while letters:
        letter, letters = letters
        spelled.append(letter)
    return "".join(reversed(spelled))


def restore(text: str | None, characters: dict[str, float]) -> str:
    """The lower-case text with disguised words spelled out."""

    def join(m: re.Match) -> str:
        return m[0].replace(m[1], "") if any("a" <= c <= "z" for c in m[0]) else m[0]

    def spell(m: re.Match) -> str:
        word = AFTER_WORD.sub("", m[0])
        if not DISGUISED.match(word):
            return m[0]
        return decode(LONG_REPETITION.sub(r"\1\1\1", word), characters) + m[0][len(word) :]

    return DISGUISED.sub(spell, SPACED.sub(join, (text or "").lower()))


def grams(text: str) -> np.ndarray:
    """Hashes of what words begin with, and of how often.

    These are the first five to eight bytes from each word's start, which hold
    short words whole; each counts anew when it occurs a second and a third time.
    All but letters count as spaces.
    """
    data = b" " + text.encode().translate(TO_LETTERS) + b"        "
    letters = np.frombuffer(data, np.uint8)[:-7] != 32
    runs = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[1:][letters[1:] & ~letters[:-1]]
    runs = np.sort(runs.astype(np.uint64))  # runs of the same beginning are neighbours
    found = []
    for size in GRAM_BYTES:
        starts = runs >> np.uint64(64 - 8 * size)
        first = np.flatnonzero(np.append(True, starts[1:] != starts[:-1])[: len(starts)])
        times = np.diff(first, append=len(starts))
        found += [mix(starts[first[times > n]]) + np.uint64(size * MOST_TIMES + n) for n in range(MOST_TIMES)]
    return mix(np.concatenate(found)) >> np.uint64(64 - GRAM_BITS)


@dataclass
class Model:
    """What toxic texts look like: letter pairs, weights of grams, and the scale of scores."""

    characters: dict[str, float]
    grams: np.ndarray
    weights: np.ndarray
    slope: float
    middle: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << GRAM_BITS, np.float32)
        table[self.grams] = self.weights
        return table


def strength(text: str, table: np.ndarray) -> float:
    """Mean weight of a text's three most telling grams."""
    found = table[np.unique(grams(text))]
    return float(np.sort(found)[-3:].sum() / 3)


#: Scores are told apart to this part of one when their scale is fitted.
SCORE_STEPS = 1000


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1).

    Every labelled text is read whole, on the executors; the driver gets counts of
    letter pairs, grams and rounded scores, whose number is bounded. All documents set the
    weights. A third of them, by the hash of their id, sets the scale, with weights that the
    others give. Null texts and labels teach nothing; without both kinds of label every
    score is the share of toxic rows.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(known, "doc_id").select(
        "text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("teaches"))
    rows = stored(rows, "labelled", compression="zstd")  # read three times, but joined once

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Counter()
        for batch in batches:
            pairs.update(letter_pairs(t.as_py() for t in batch.column("text")))
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs.keys(), pa.string()), "n": pa.array(pairs.values(), pa.int64())})

    pairs = rows.select("text").mapInArrow(freeing_memory(count_pairs), "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    characters = pair_costs({r.pair: r.n for r in pairs.collect()})

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, 1 << GRAM_BITS), np.int32)
        for batch in batches:
            for text, toxic, teaches in zip(*batch.columns, strict=True):
                counts[2 * teaches.as_py() + toxic.as_py(), np.unique(grams(restore(text.as_py(), characters)))] += 1
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (found, *counts[:, found])], names=["gram", *kinds])

    kinds = ["clean", "bad", "clean_first", "bad_first"]
    rows_of = {(r.teaches, r.toxic): r["count"] for r in rows.groupBy("teaches", "toxic").count().collect()}
    found = (
        rows.select("text", "toxic", "teaches")
        .mapInArrow(freeing_memory(count_grams), "gram long, " + ", ".join(f"{k} long" for k in kinds))
        .groupBy("gram").agg(*(F.sum(k).alias(k) for k in kinds))
        .where("bad + bad_first >= 3").orderBy("gram").toArrow()
    )
    counts = {k: found.column(k).to_numpy() for k in found.column_names}

    def weigh(folds: dict[bool, str]) -> Model:
        """A model without scale from some of the folds."""
        clean, bad = (sum(counts[kind + end] for end in folds.values()) for kind in ("clean", "bad"))
        n_clean, n_bad = (sum(rows_of.get((fold, toxic), 0) for fold in folds) for toxic in (False, True))
        weights = np.log((bad + 0.5) / (n_bad + 1)) - np.log((clean + 0.5) / (n_clean + 1))
        kept = (weights > 0) & (bad >= 3)
        return Model(characters, counts["gram"][kept], weights[kept].astype(np.float32), 0.0, 0.0)

    first, model = weigh({True: "_first"}), weigh({True: "_first", False: ""})

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = first.table()
        for batch in batches:
            steps = [round(strength(restore(t.as_py(), characters), table) * SCORE_STEPS) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(steps, pa.int64()), batch.column("toxic")], names=["step", "toxic"])

    scores = (
        rows.where("NOT teaches").select("text", "toxic").mapInArrow(freeing_memory(rate), "step long, toxic boolean")
        .groupBy("step", "toxic").count().orderBy("step", "toxic").collect()
    )
    model.slope, model.middle = fit_scale(
        np.array([r.step / SCORE_STEPS for r in scores], float), np.array([r.toxic for r in scores], bool),
        np.array([r["count"] for r in scores], float))
    return model


def fit_scale(scores: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits the labels, by Newton steps; ``times`` says how often each row occurs."""
    if not toxic.any() or toxic.all():
        share = (times[toxic].sum() + 0.5) / (times.sum() + 1)
        return 0.0, -math.log(share / (1 - share))
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = x.T @ (times * (toxic - p)) - 0.01 * beta
        beta += np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), pull)
    return float(beta[0]), float(-beta[1])


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (score >= threshold) of every row.

    Whole texts are restored and scored; null and empty texts score as texts
    without anything telling. Repeated rows score alike.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            found = np.array([strength(restore(t.as_py(), model.characters), table) for t in batch.column("text")], float)
            scores = 1 / (1 + np.exp(np.clip(model.middle - model.slope * found, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(freeing_memory(score), f"doc_id {key}, score double, predicted int")
