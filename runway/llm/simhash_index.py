"""Near-duplicate groups by SimHash fingerprints, searched with a Gray-order index.

A fingerprint has a bit for each of 64 votes over the hashes of a text's word
shingles. Documents are linked when their fingerprints differ in few bits.

Two fingerprints that differ in at most three bits agree on at least two of five
runs of bits, so each fingerprint stands under the ten masked patterns that two
runs make: the upper nodes of the index. Below a pattern, fingerprints lie in
Gray order, where neighbours differ in few bits. Sixteen neighbours form a node
that knows which bits they all share; where the shared bits of two nodes already
differ too often, no pair of them is looked at.

Rows are dealt to tasks by ranges of that order, so a pattern that very many
fingerprints share is spread over many tasks. Its pieces are then compared with
each other by the same rule. Only distinct fingerprints take part, copies stay
out, and from each comparison come as many links as join its groups, not all pairs.

Null and empty texts, and those without words, have fingerprint zero and are
linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.components import connected_components

#: Most bits in which linked fingerprints differ.
MOST_BITS = 3
#: Neighbours in one node of the index.
NODE = 16
#: Shingles whose votes are counted at a time.
_VOTES = 1 << 16
#: Pairs of fingerprints compared at a time.
_PAIRS = 1 << 21

_CUTS = [0, 13, 26, 39, 52, 64]
_RUNS = [(1 << b) - (1 << a) for a, b in zip(_CUTS, _CUTS[1:])]
#: The masked patterns: every choice of two runs of bits.
MASKS = [a | b for a, b in combinations(_RUNS, len(_RUNS) - MOST_BITS)]


def fingerprint(text: str | None, n: int = 3, seed: int = 42) -> int:
    """SimHash of the text's ``n``-word shingles, with A-Z lower-cased and words divided by ASCII white space.

    A text with fewer words has one shingle. A bit is set if more than half of the hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - n + 1)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    votes, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, count, _VOTES):
        held = np.array([hashed(joined[a:b], seed) for a, b in zip(starts[at:at + _VOTES], ends[at:at + _VOTES])], "<u8")
        votes += np.unpackbits(held.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, n: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed number, of every document."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), n) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {kind}, print long")


def gray_rank(bits: Column) -> Column:
    """Place of a bit pattern in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def near_pairs(prints: np.ndarray, group: np.ndarray, other: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near fingerprints of one group, in blocks.

    ``prints`` are sorted by group and Gray order. With ``other``, places from
    ``other`` on are compared with those before, and only with them.
    """
    count = len(prints)
    fresh = np.ones(count, bool)
    fresh[1:] = group[1:] != group[:-1]
    if other is not None:
        fresh[other] = True
    begins = np.flatnonzero(fresh)
    within = np.arange(count) - begins[np.cumsum(fresh) - 1]
    starts = np.flatnonzero(within % NODE == 0)
    sizes = np.diff(np.append(starts, count))
    pattern = np.bitwise_and.reduceat(prints, starts)
    shared = ~(pattern ^ np.bitwise_or.reduceat(prints, starts))
    of = group[starts]

    def opened(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Near pairs of the nodes ``a`` and ``b`` whose shared bits differ little enough."""
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= MOST_BITS
        a, b = a[near], b[near]
        pairs = np.cumsum(sizes[a] * sizes[b])
        at = 0
        while at < len(a):
            to = max(at + 1, int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + _PAIRS)))
            x, y = a[at:to], b[at:to]
            each = sizes[x] * sizes[y]
            nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            width = np.repeat(sizes[y], each)
            left, right = np.repeat(starts[x], each) + nth // width, np.repeat(starts[y], each) + nth % width
            found = (left < right) & (np.bitwise_count(prints[left] ^ prints[right]) <= MOST_BITS)
            yield left[found], right[found]
            at = to

    if other is not None:
        first = int(np.searchsorted(starts, other))
        for node in range(first):
            yield from opened(np.full(len(starts) - first, node), np.arange(first, len(starts)))
        return
    alone = np.flatnonzero(sizes > 1)
    yield from opened(alone, alone)
    left = np.arange(len(starts))
    for apart in range(1, len(starts)):
        left = left[left + apart < len(starts)]
        left = left[of[left] == of[left + apart]]
        if not len(left):
            break
        yield from opened(left, left + apart)


def joining_links(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """As many links as join the places that the pairs connect: each place with the least one of its group."""
    root = np.arange(count)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    linked = np.flatnonzero(root != np.arange(count))
    return linked, root[linked]


_FOUND = "a long, b long, mask int, held long, piece long, shared long, pattern long, prints binary"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each batch of sorted rows, and the groups at its ends, which may go on in other batches."""
    task = TaskContext.get().partitionId() << 32
    for nth, batch in enumerate(batches):
        mask, held, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:3])
        if not len(mask):
            continue
        fresh = np.ones(len(mask), bool)
        fresh[1:] = (mask[1:] != mask[:-1]) | (held[1:] != held[:-1])
        group = np.cumsum(fresh)
        bits = prints.view(np.uint64)
        linked, root = joining_links(len(bits), near_pairs(bits, group))
        rows = [{"a": int(a), "b": int(b)} for a, b in zip(prints[linked], prints[root])]
        for end in sorted({int(group[0]), int(group[-1])}):
            run = np.flatnonzero(group == end)
            both, either = (int(f.reduce(prints[run])) for f in (np.bitwise_and, np.bitwise_or))
            rows.append({"mask": int(mask[run[0]]), "held": int(held[run[0]]), "piece": task + 2 * nth + (end > 1), "shared": ~(both ^ either),
                         "pattern": both, "prints": prints[run].tobytes()})
        yield pa.RecordBatch.from_pylist(rows, schema=_FOUND_ARROW)


_FOUND_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("mask", pa.int32()), ("held", pa.int64()), ("piece", pa.int64()),
                          ("shared", pa.int64()), ("pattern", pa.int64()), ("prints", pa.binary())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two pieces of one group."""
    for batch in batches:
        for one, two in zip(*(c.to_pylist() for c in batch.columns)):
            prints = np.frombuffer(one + two, np.int64)
            pairs = near_pairs(prints.view(np.uint64), np.zeros(len(prints), np.int8), len(one) // 8)
            linked, root = joining_links(len(prints), pairs)
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root])], ["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``print``) within ``MOST_BITS`` of each other."""
    patterns = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("held"))
                                   for i, m in enumerate(MASKS)]))
    order = ["mask", "held", "rank"]
    rows = prints.select("print", patterns.alias("p")).select("p.mask", "p.held", "print", gray_rank(F.col("print")).alias("rank"))
    found = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("mask", "held", "print").mapInArrow(_search, _FOUND).checkpoint()
    pieces = found.where("prints IS NOT NULL").drop("a", "b")
    other = pieces.select("mask", "held", *[F.col(c).alias(f"other_{c}") for c in ("piece", "shared", "pattern", "prints")])
    differ = F.bit_count(F.col("pattern").bitwiseXOR(F.col("other_pattern")).bitwiseAND(F.col("shared")).bitwiseAND(F.col("other_shared")))
    pairs = pieces.join(other, ["mask", "held"]).where((F.col("piece") < F.col("other_piece")) & (differ <= MOST_BITS))
    return found.where("a IS NOT NULL").select("a", "b").unionByName(pairs.select("prints", "other_prints").mapInArrow(_compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, n: int = 3) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the least ``doc_id`` that links lead to, of every document.

    Repeated rows stay. A null ``doc_id`` never names a group that has others.
    """
    docs = add_fingerprints(docs, n).checkpoint()
    prints = docs.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(near_links(prints))
    grouped = prints.join(roots, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return docs.join(grouped.join(names, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")
