"""Cut texts into the pieces that byte-pair merges never cross, a whole batch at once.

Two public tokenizer styles are supported. ``BYTES`` keeps white space and
attaches one space to the piece after it; ``WORDS`` drops white space and takes
digits one by one. Pieces are found on arrays of code points, so no Python
string is made for a piece that is already known.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

from runway.llm.words import mix, run_hashes

BYTES, WORDS = "bytes", "words"
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash code of every code point."""
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"[\p{White_Space}]")):
        kinds[[ord(c) for c in regex.findall(pattern, text)]] = kind
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Pieces:
    """Pieces in order: the row of each, its span in ``text`` and its hash."""

    text: str
    points: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def cut_pieces(texts: list[str], style: str) -> Pieces:
    """Pieces of every text."""
    kinds, codes = _tables()
    text = "".join(texts)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if not len(points):
        none = np.zeros(0, np.int64)
        return Pieces(text, points, none, none, none, np.zeros(0, np.uint64))
    kind = kinds[points]
    first = np.zeros(len(points) + 1, bool)
    first[1:-1] = kind[1:] != kind[:-1]
    first[offsets] = True
    start = np.flatnonzero(first[:-1])
    end = np.append(start[1:], len(points))
    run = kind[start]
    text_end = np.isin(end, offsets)
    space = run == _SPACE
    attached = np.zeros(len(start), bool)
    if style == BYTES:
        gives = space & ~text_end & (points[end - 1] == 32)
        attached[1:] = gives[:-1]
    at = np.append(points, np.zeros(3, np.uint32))
    quote = (run == _OTHER) & (end - start == 1) & (points[start] == 39) & ~attached & ~text_end
    one, two = at[start + 1], at[start + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    next_end = np.append(end[1:], end[-1])
    taken = np.where(quote & short, 1, np.where(quote & long & (start + 3 <= next_end), 2, 0))
    end = end + taken
    begin = start - attached
    begin[1:] += taken[:-1]
    if style == BYTES:
        last = space & ~text_end
        own = last & ~np.append(attached[1:], False)
        end = np.where(last, end - 1, end)
        begin, end = np.append(begin, end[own]), np.append(end, end[own] + 1)
        order = np.lexsort((end, begin))
        begin, end = begin[order], end[order]
    else:
        digits = run == _NUMBER
        singles = np.flatnonzero(kind == _NUMBER)
        keep = ~space & ~digits
        begin, end = np.append(begin[keep], singles), np.append(end[keep], singles + 1)
        order = np.argsort(begin, kind="stable")
        begin, end = begin[order], end[order]
    full = end > begin
    begin, end = begin[full], end[full]
    row = np.searchsorted(offsets, begin, side="right") - 1
    return Pieces(text, points, row, begin, end, run_hashes(codes[points], begin, end))


class PieceIds:
    """Token ids by piece hash, filled by ``merge`` for pieces not seen yet.

    Holds ``limit`` pieces at most and starts afresh beyond them; ids never
    depend on what it holds.
    """

    def __init__(self, merge: Callable[[list[str]], list[list[int]]], limit: int = 1 << 20):
        self.merge, self.limit = merge, limit
        self._clear()

    def _clear(self) -> None:
        self.mask = np.uint64(4 * self.limit - 1)
        self.keys = np.zeros(4 * self.limit, np.uint64)
        self.values = np.zeros(4 * self.limit, np.int32)
        self.starts, self.ids, self.count = np.zeros(1, np.int64), np.zeros(0, np.uint16), 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        left, slot = np.arange(len(keys)), keys & self.mask
        while len(left):
            held = self.keys[slot]
            same = held == keys[left]
            out[left[same]] = self.values[slot[same]]
            go = ~same & (held != 0)
            left, slot = left[go], (slot[go] + np.uint64(1)) & self.mask
        return out

    def _add(self, keys: np.ndarray) -> None:
        left, slot = np.arange(len(keys)), keys & self.mask
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            won = self.keys[slot] == keys[left]
            self.values[slot[won]] = self.count + left[won]
            left, slot = left[~won], (slot[~won] + np.uint64(1)) & self.mask
        self.count += len(keys)

    def lookup(self, pieces: Pieces, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chosen pieces one after another, and how many each has."""
        keys = pieces.hash[which] | np.uint64(1)
        place = self._find(keys)
        if (new := place < 0).any():
            fresh, at = np.unique(keys[new], return_index=True)
            if self.count + len(fresh) > self.limit:
                self._clear()
                fresh, at = np.unique(keys, return_index=True)
                at = which[at]
            else:
                at = which[new][at]
            ids = self.merge([pieces.text[a:b] for a, b in zip(pieces.start[at].tolist(), pieces.end[at].tolist())])
            self._add(fresh)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, np.fromiter((i for x in ids for i in x), np.uint16, sizes.sum()))
            place = self._find(keys)
        return spread_ids(self.ids, self.starts, place)


def spread_ids(ids: np.ndarray, starts: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``ids[starts[p]:starts[p + 1]]`` one after another, and their lengths."""
    sizes = starts[place + 1] - starts[place]
    ends = np.cumsum(sizes)
    return ids[np.repeat(starts[place] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


def split_specials(texts: list[str], specials: dict[str, int]) -> tuple[list[str], np.ndarray, list[int | None]]:
    """Cut the texts at special tokens written in them: segments, the row of each, and the id of those that are special."""
    if not any(s in t for t in texts for s in specials):
        return texts, np.arange(len(texts)), [None] * len(texts)
    pattern = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")")
    parts = [(part, i, specials.get(part)) for i, t in enumerate(texts) for part in pattern.split(t)]
    return [p for p, _, _ in parts], np.array([i for _, i, _ in parts]), [s for _, _, s in parts]
