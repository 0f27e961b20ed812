"""Vectorised splitting and hashing of the words in Arrow text columns.

Everything works on the UTF-8 bytes of a block of texts at once, so a task
needs memory for one block (a few megabytes of text, or one longer text), not
for its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX_A
    h = (h ^ (h >> np.uint64(29))) * _MIX_B
    return h ^ (h >> np.uint64(32))


def freeing_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` on a task's batches, whose freed memory goes back to the system.

    Spark's Python workers go on to other tasks and would keep it: Arrow its own,
    the C library (behind Arrow's system pool) that of numpy and Python.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each text's offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


class Words:
    """A word rule: which bytes separate words, and 64-bit hashes of the words.

    A-Z count as a-z unless ``cased``. ``separators`` lists the ASCII bytes between words.
    """

    def __init__(self, separators: bytes, cased: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * _MIX_B)
        if not cased:
            self.codes[65:91] = self.codes[97:123]
        self.codes[~self.inside] = 0
        self.powers = self._powers(256)

    @staticmethod
    def _powers(n: int) -> np.ndarray:
        return np.multiply.accumulate(np.full(n, _MIX_A))

    def split(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and each text's offsets in that list."""
        if not len(data):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(ends), np.int64)
        inside = self.inside[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[ends] = True  # no word crosses from one text into the next
        at = np.flatnonzero(edge)
        keep = inside[at[:-1]]
        starts, stops = at[:-1][keep], at[1:][keep]
        return starts, stops, np.searchsorted(starts, ends)

    def hashes(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word found by ``split``."""
        if not len(starts):
            return np.empty(0, np.uint64)
        longest = int((stops - starts).max())
        if longest > len(self.powers):
            self.powers = self._powers(2 * longest)
        first = starts[0]
        gaps = np.diff(starts, append=len(data))
        place = np.arange(first, len(data)) - np.repeat(starts, gaps)
        np.minimum(place, len(self.powers) - 1, out=place)
        return mix(np.add.reduceat(self.codes[data[first:]] * self.powers[place], starts - first))


WHITE_SPACE = Words(b" \t\n\x0b\x0c\r")
CASED_WORDS = Words(b" \t\n\x0b\x0c\r", cased=True)
NOT_ALPHANUMERIC = Words(bytes(b for b in range(128) if not chr(b).isalnum()))
