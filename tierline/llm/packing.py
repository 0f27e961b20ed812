"""Mixture-controlled packing of documents into fixed-length sequences.

Every source is a queue of tokens. Deficit round-robin fills each window of
``length`` tokens: a source may send its share of the window plus what earlier
windows still owed it. Documents can be cut anywhere, so after any number of
windows a source is less than one token from its share. What a queue has sent
by then is thus known without replaying the rounds, and every task can start at
any window with the right deficits.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.storage import stored
from tierline.llm.texts import CASED_WORDS, blocks, freeing_memory, text_bytes

#: Memory for encoded words and pieces; a task that has filled it starts anew.
KEPT_BYTES = 64 << 20
#: What a remembered word takes beside its characters and ids: two objects and a place in the dictionary.
WORD_BYTES = 200
QUEUE_BYTES = 12 << 20
#: Text that is encoded at once; splitting it takes many times its size.
ENCODED_BYTES = 2 << 20
#: Latin, Greek, Cyrillic and common punctuation, which all Unicode tables know alike.
USUAL = re.compile("[\\0-\u052f\u2010-\u205e]*")


class ByteLevel(dict):
    """Each character's UTF-8 bytes as the printable characters that stand for them.

    Bytes that are printable in Latin-1 stand for themselves; the others follow
    from U+0100 on, in order.
    """

    def __init__(self):
        others = [b for b in range(256) if b == 0xAD or not (0x21 <= b <= 0x7E or b >= 0xA1)]
        self.signs = {b: chr(256 + i) for i, b in enumerate(others)}

    def __missing__(self, char: str) -> str:
        self[char] = found = "".join(self.signs.get(b, chr(b)) for b in char.encode())
        return found


class WordTokenizer:
    """Ids of a byte-level BPE tokenizer that never joins text across white space.

    Each distinct word of a block is looked up once, and each word and piece of
    a word is encoded once as long as it is remembered. Ids are kept as packed
    32-bit numbers, which take a fraction of the memory of lists.

    Words of unusual characters, whose kind the tokenizer's Unicode tables may not
    know, and words that hold one of its added tokens (such as <|endoftext|>) are
    left to the tokenizer itself. Without ``added_tokens`` those are plain text.
    """

    def __init__(self, file: str, added_tokens: bool = True):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(file)
        split = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        tokenizer.encode_special_tokens = not added_tokens
        self.whole = tokenizer.encode
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.holds_added = re.compile("|".join(added) or "(?!)").search
        self.tokenize = tokenizer.model.tokenize
        self.byte_level = ByteLevel()
        every_id = np.arange(tokenizer.get_vocab_size(), dtype=np.uint32).tobytes()
        self.packed = [every_id[at : at + 4] for at in range(0, len(every_id), 4)]
        self.known: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}
        self.kept = 0

    def _piece(self, piece: str) -> bytes:
        found = self.known.get(piece)
        if found is None:
            plain = piece if piece.isascii() and piece.isprintable() else "".join(map(self.byte_level.__getitem__, piece))
            found = self.known[piece] = b"".join([self.packed[t.id] for t in self.tokenize(plain)])
            self.kept += len(plain) + len(found) + WORD_BYTES
        return found

    def _whole(self, word: str) -> bytes:
        return array("I", self.whole(word, add_special_tokens=False).ids).tobytes()

    def _new_word(self, raw: bytes) -> bytes:
        word = raw.decode()
        if self.holds_added(word):
            return self._whole(word)
        if word.isascii():
            word = word.lower()
        elif USUAL.fullmatch(word) and word.isprintable() and "Σ" not in word:  # Python lowers a final sigma differently
            word = normalize("NFC", word).lower()
        else:
            return self._whole(word)
        if word.isalpha():
            return self._piece(word)
        return b"".join([self._piece(piece) for piece in self.pieces(word)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column, and each text's offsets in them."""
        data, ends = text_bytes(column)
        starts, stops, ends = CASED_WORDS.split(data, ends)
        _, first, number = np.unique(CASED_WORDS.hashes(data, starts, stops), return_index=True, return_inverse=True)
        text, known, words = data.tobytes(), self.words, []
        for a, b in zip(starts[first].tolist(), stops[first].tolist(), strict=True):
            raw = text[a:b]
            found = known.get(raw)
            if found is None:
                found = known[raw] = self._new_word(raw)
                self.kept += len(raw) + len(found) + WORD_BYTES
                if self.kept > KEPT_BYTES:
                    self.known.clear()
                    known.clear()
                    self.kept = 0
            words.append(found)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
        ids = np.frombuffer(b"".join(words), np.uint32)
        counts = sizes[number]
        offsets = np.append(0, np.cumsum(counts))
        at = np.arange(offsets[-1]) + np.repeat((np.cumsum(sizes) - sizes)[number] - offsets[:-1], counts)
        return ids[at], offsets[ends]


def token_queues(docs: DataFrame, tokenizer_file: str, end_id: int, added_tokens: bool = False) -> DataFrame:
    """Documents' ids by part of the table and source.

    part numbers the blocks of the table; doc_ids, counts (tokens by document)
    and ids (all of them, in order) are packed numbers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file, added_tokens)
        end = np.array([end_id], np.uint32)
        for number, batch in enumerate(blocks(batches, limit=QUEUE_BYTES)):
            part = (TaskContext.get().partitionId() << 32) + number
            queues: dict[str | None, tuple[list[int], list[np.ndarray]]] = {}
            for piece in blocks(iter([batch]), limit=ENCODED_BYTES):
                ids, ends = tokenizer.encode(piece.column("text"))
                rows = zip(piece.column("doc_id").to_pylist(), piece.column("source").to_pylist(), ends[:-1], ends[1:], strict=True)
                for doc_id, source, a, b in rows:
                    doc_ids, texts = queues.setdefault(source, ([], []))
                    doc_ids.append(doc_id)
                    texts.append(np.concatenate([ids[a:b], end]))
            counts = [np.array([len(t) for t in texts], np.int64) for _, texts in queues.values()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(queues), pa.int64()),
                    pa.array(list(queues), pa.string()),
                    pa.array([c.sum() for c in counts], pa.int64()),
                    pa.array([np.array(doc_ids, np.int64).tobytes() for doc_ids, _ in queues.values()], pa.binary()),
                    pa.array([c.tobytes() for c in counts], pa.binary()),
                    pa.array([narrow(np.concatenate(texts)) for _, texts in queues.values()], pa.binary()),
                ],
                names=["part", "source", "n_tokens", "doc_ids", "counts", "ids"],
            )

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"))
    return texts.mapInArrow(freeing_memory(encode), "part long, source string, n_tokens long, doc_ids binary, counts binary, ids binary")


def narrow(ids: np.ndarray) -> bytes:
    """Ids in 16 bits each where all fit, else in 32; the first byte tells."""
    size = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([size]) + ids.astype(f"<u{size}").tobytes()


def widen(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


class Schedule:
    """How many tokens each source has sent after any number of windows.

    A source with weight w sends its n-th token in round n / w, so all send in
    proportion to their weights until they run out and leave the rest to the
    others. Tokens of one moment go in source order; a window takes the next
    ``length`` tokens.
    """

    def __init__(self, totals: list[int], weights: list[float], length: int):
        self.totals, self.weights = np.array(totals, float), np.array(weights, float)
        self.length, self.total = length, int(sum(totals))
        self.last_round = (self.totals / self.weights).max(initial=0) * (1 + 1e-9)
        self.chunks: dict[int, np.ndarray] = {}

    def _by(self, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(self.totals, np.floor(rounds[:, None] * self.weights))

    def _sent(self, windows: np.ndarray) -> np.ndarray:
        """Tokens sent before each window, by source; bisects for the round it begins in."""
        tokens = np.minimum(windows * self.length, self.total)
        low, high = np.zeros(len(windows)), np.full(len(windows), self.last_round)
        for _ in range(64):
            middle = (low + high) / 2
            enough = self._by(middle).sum(axis=1) >= tokens
            low, high = np.where(enough, low, middle), np.where(enough, middle, high)
        sent = self._by(low)
        due = self._by(high) - sent
        room = (tokens - sent.sum(axis=1))[:, None] - (np.cumsum(due, axis=1) - due)
        return (sent + np.clip(room, 0, due)).astype(np.int64)

    def sent(self, first: int, last: int, chunk: int = 1024) -> np.ndarray:
        """Tokens sent before the windows first to last, by source."""
        if len(self.chunks) > 64:
            self.chunks = {}
        parts = range(first // chunk, last // chunk + 1)
        for part in parts:
            if part not in self.chunks:
                self.chunks[part] = self._sent(np.arange(part * chunk, (part + 1) * chunk))
        start = parts[0] * chunk
        return np.concatenate([self.chunks[p] for p in parts])[first - start : last - start + 1]

    def window_of(self, source: int, token: int) -> int:
        """About the window that takes a source's token, early rather than late."""
        return int(self._by(np.array([token / self.weights[source]])).sum()) // self.length


def _cut(row: dict, start: int, source: int, schedule: Schedule) -> pa.RecordBatch:
    """The pieces of one queue part that starts at the source's token ``start``."""
    ids = widen(row["ids"])
    doc_ids, counts = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["counts"], np.int64)
    spare = len(schedule.totals) // schedule.length + 2
    first = max(0, schedule.window_of(source, start) - spare)
    last = schedule.window_of(source, start + len(ids)) + spare
    sent = schedule.sent(first, last)
    taken, before = sent[:, source], sent[:, :source].sum(axis=1)
    ends = np.cumsum(counts)
    edges = np.unique(np.concatenate([[0], ends, np.clip(taken - start, 0, len(ids))]))
    begin, end = edges[:-1], edges[1:]
    doc = np.searchsorted(ends, begin, side="right")
    window = np.searchsorted(taken - start, begin, side="right") - 1
    data = memoryview(ids).cast("B")
    checks = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
    offset = before[window + 1] - before[window] + begin + start - taken[window]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_ids[doc]),
            pa.array(begin - (ends - counts)[doc]),
            pa.array(end - begin),
            pa.array(checks, pa.int64()),
            pa.array(counts[doc]),
            pa.array(window + first),
            pa.array(offset),
        ],
        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
    )


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    weights: dict[str | None, float] | None = None,
    added_tokens: bool = False,
) -> DataFrame:
    """Pieces of all documents, dealt to sequences of ``length`` tokens.

    A document (doc_id, text, source) is its text's ids and then ``end_id``;
    null and empty texts are that id alone. Returns a row for each piece: doc_id,
    start and length in the document's ids, ids_crc32 (of the piece's ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset there. All
    sequences are full but the last. Each holds the sources in proportion to
    ``weights`` (one for each source; default: their tokens, so all end together);
    a null source is one of its own, and the schedule holds one number for each source. Rows
    without doc_id are left out, repeated rows are packed each. ``tokenizer_file``
    must split at white space (default: word_bpe_49k.json in TOKENIZER_DIR).
    With ``added_tokens``, marks such as <|endoftext|> in a text get the ids that the
    tokenizer adds for them; otherwise they are read as plain text.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    queues = stored(token_queues(docs, file, end_id, added_tokens), "queues")
    sizes = queues.select("part", "source", "n_tokens")
    totals = sizes.groupBy("source").agg(F.sum("n_tokens").alias("n")).orderBy("source").collect()
    names = [r.source for r in totals]
    shares = [float(weights[r.source]) if weights else float(r.n) for r in totals]
    schedule = Schedule([r.n for r in totals], shares, length)
    earlier = Window.partitionBy("source").orderBy("part")
    starts = sizes.select(
        F.col("part").alias("at_part"), F.col("source").alias("at_source"), (F.sum("n_tokens").over(earlier) - F.col("n_tokens")).alias("first_token")
    )
    placed = queues.join(starts, (F.col("part") == F.col("at_part")) & F.col("source").eqNullSafe(F.col("at_source")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                yield _cut(row, row["first_token"], names.index(row["source"]), schedule)

    return placed.select("source", "first_token", "doc_ids", "counts", "ids").mapInArrow(
        freeing_memory(cut),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
