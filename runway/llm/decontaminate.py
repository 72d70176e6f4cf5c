"""Find benchmark passages in training texts and take them out.

The benchmark's word windows are hashed into a set that every task holds. Tasks
scan the windows of whole texts against it, compare the words of each hit, and
report which words are covered. A benchmark of more than ``BLOCK_WORDS`` words
is searched in several passes, each with a set of bounded size; a pass is stored
before the next one's set is built, so that one set is held at a time.

Words are runs of letters and digits, A-Z lower-cased. A window is ``window``
consecutive words of an item; a shorter item is one window, an item without
words none. Null texts have no words. Items without an id are searched but not
named. Repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.aside import bring_back, set_aside
from runway.llm.words import PUNCTUATION, Words, find_words, slices, text_bytes
from runway.session import ensure_checkpoint_dir

#: Benchmark words that one pass holds in memory, at about 60 bytes each.
BLOCK_WORDS = 2_000_000
_BITS = np.uint64(44)


def _spelled(words: Words, first: int, n: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[first:first + n], words.end[first:first + n]))


@dataclass
class WindowSet:
    """Benchmark windows of one length, sorted by hash: windows of equal words form a group."""

    bits: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


class Benchmark:
    """The words of benchmark items and their windows, in flat arrays of about 60 bytes a word."""

    def __init__(self, texts: list[str], names: list[str | None], window: int):
        self.words, self.names, self.sets = find_words(pa.array(texts, pa.string()), PUNCTUATION), names, {}
        counts = np.bincount(self.words.row, minlength=len(texts))
        for n in range(1, window + 1):
            first, found = self.words.runs(n)
            if n < window:
                short = counts[self.words.row[first]] == n
                first, found = first[short], found[short]
            if len(first):
                self.sets[n] = self._grouped(first, found, n)
        self.words.hash = np.zeros(0, np.uint64)

    def _grouped(self, first: np.ndarray, found: np.ndarray, n: int) -> WindowSet:
        order = np.argsort(found, kind="stable")
        first, found = first[order], found[order]
        new = np.append(True, found[1:] != found[:-1])
        edges = np.append(np.flatnonzero(new), len(found))
        for a, b in zip(edges[:-1][np.diff(edges) > 1].tolist(), edges[1:][np.diff(edges) > 1].tolist()):
            spelled = [_spelled(self.words, at, n) for at in first[a:b].tolist()]
            if len(set(spelled)) > 1:
                by_words = sorted(range(b - a), key=spelled.__getitem__)
                first[a:b] = first[a:b][by_words]
                new[a + 1:b] = [spelled[x] != spelled[y] for x, y in zip(by_words, by_words[1:])]
        bits = np.zeros(1 << 20, bool)
        bits[(found >> _BITS).astype(np.int64)] = True
        starts = np.flatnonzero(new)
        return WindowSet(bits, found[starts], np.append(starts, len(found)), first)

    def items_with(self, n: int, spelled: bytes, group: int) -> np.ndarray | None:
        """Rows of the items that hold these ``n`` words; ``group`` is the first one with their hash."""
        held = self.sets[n]
        at = group
        while at < len(held.hashes) and held.hashes[at] == held.hashes[group]:
            members = held.first[held.starts[at]:held.starts[at + 1]]
            if _spelled(self.words, int(members[0]), n) == spelled:
                return self.words.row[members]
            at += 1
        return None


def _scan(words: Words, benchmark: Benchmark, covered: np.ndarray, items: list[set]) -> None:
    """Mark the words inside benchmark windows, and note the items by row."""
    for n, held in benchmark.sets.items():
        first, found = words.runs(n)
        maybe = np.flatnonzero(held.bits[(found >> _BITS).astype(np.int64)])
        group = np.minimum(np.searchsorted(held.hashes, found[maybe]), len(held.hashes) - 1)
        hit = held.hashes[group] == found[maybe]
        for at, g in zip(first[maybe[hit]].tolist(), group[hit].tolist()):
            rows = benchmark.items_with(n, _spelled(words, at, n), g)
            if rows is not None:
                covered[at:at + n] = True
                items[words.row[at]].update(benchmark.names[r] for r in rows.tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    ``docs`` needs ``text``; ``benchmark`` has ``item_id`` and ``text``. Adds
    ``leak_n_words`` (words of the text), ``leak_words`` (positions of covered
    words) and ``leak_items`` (names of the items found, sorted); columns that
    already have these names are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // (2 * BLOCK_WORDS)
    out = docs.drop("leak_n_words", "leak_words", "leak_items").select(
        "*", F.lit(0).cast("long").alias("leak_n_words"), F.lit(None).cast("array<int>").alias("leak_words"),
        F.lit(None).cast("array<string>").alias("leak_items"))
    ensure_checkpoint_dir(docs.sparkSession)
    for k in range(blocks):
        if k:
            out = out.checkpoint()
        held = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).collect()
        out = out.mapInArrow(_scanner(Benchmark([r.text for r in held], [r.name for r in held], window)), out.schema)
    return out


def _scanner(benchmark: Benchmark):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column(part.schema.get_field_index("text")), PUNCTUATION)
                edges = np.searchsorted(words.row, np.arange(part.num_rows + 1))
                covered = np.zeros(len(words.row), bool)
                items = [set(x or ()) for x in part.column(part.num_columns - 1).to_pylist()]
                for i, earlier in enumerate(part.column(part.num_columns - 2).to_pylist()):
                    if earlier:
                        covered[edges[i] + np.array(earlier)] = True
                _scan(words, benchmark, covered, items)
                at = np.flatnonzero(covered)
                offsets = np.searchsorted(at, edges)
                position = at - edges[words.row[at]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-3], pa.array(np.diff(edges), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(position, pa.int32())),
                     pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))], part.schema.names)

    return scan


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that contain no benchmark window, columns unchanged."""
    found = find_leaks(set_aside(docs), benchmark, window)
    return bring_back(found.where("coalesce(size(leak_words), 0) = 0"), docs)


def cut_leaking_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """All documents, with every covered passage cut out of ``text`` from its first to its last word."""
    packed = set_aside(docs)
    found = find_leaks(packed, benchmark, window)
    place = packed.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column(place))
                words = find_words(part.column(place), PUNCTUATION)
                edges = np.searchsorted(words.row, np.arange(part.num_rows + 1))
                texts = part.column(place).to_pylist()
                for i, hits in enumerate(part.column(part.num_columns - 2).to_pylist()):
                    if hits:
                        keep = np.ones(offsets[i + 1] - offsets[i], bool)
                        at = edges[i] + np.array(hits)
                        joined = np.diff(at, append=-1) == 1
                        for w, on in zip(at.tolist(), joined.tolist()):
                            keep[words.start[w] - offsets[i]:(words.start[w + 1] if on else words.end[w]) - offsets[i]] = False
                        texts[i] = data[offsets[i]:offsets[i + 1]][keep].tobytes().decode()
                columns = list(part.columns[:-3])
                columns[place] = pa.array(texts, part.column(place).type)
                yield pa.RecordBatch.from_arrays(columns, part.schema.names[:-3])

    return bring_back(found.mapInArrow(cut, packed.schema), docs)
