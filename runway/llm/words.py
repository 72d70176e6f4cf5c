"""Vectorised word hashing over Arrow text columns.

Tasks receive texts as Arrow string arrays. The functions here find the words
of a whole batch at once on its UTF-8 bytes and hash them, and runs of them,
to 64 bits without building a Python string per word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time. Work arrays take about forty times that in every Python worker, which keeps the memory.
SLICE_BYTES = 1 << 18

#: Separators of words that white space divides: tab to carriage return, and space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[*range(9, 14), 32]] = True

#: Separators of words of letters and digits: every other ASCII character once A-Z are lower-cased.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = True
PUNCTUATION[[*range(48, 58), *range(97, 123)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse, self.up = base, pow(base, -1, 1 << 64), np.zeros(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            grown = []
            for b in (self.base, self.inverse):
                steps = np.full(n, b, np.uint64)
                steps[0] = 1
                grown.append(np.multiply.accumulate(steps))
            self.up, self.down = grown
        return self.up, self.down


_POWERS = _Powers(0xD6E8FEB86659FD93)
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``codes[start:end]`` of already scattered uint64 codes."""
    up, down = _POWERS.get(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of a batch in text order: row, byte span in ``data`` and hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words of one row."""
        count = len(self.row) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.row[:count] == self.row[n - 1:])
        total = np.full(len(first), n, np.uint64)
        for k in range(n):
            total = total * _ODD + self.hash[first + k]
        return first, mix(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its rows in them; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of every row, with A-Z lower-cased in their hashes."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    edge = (inside[1:] != inside[:-1]) | breaks
    start = np.flatnonzero(edge & inside[1:])
    end = np.flatnonzero(edge & inside[:-1])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(row, start, end, run_hashes(_SYMBOLS[data], start, end), data, offsets)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
