"""Exact near-duplicate components by Jaccard similarity of word shingles.

Method, a token-group matrix:

1. Every text becomes its set of distinct word shingles, hashed to 64 bits.
   Texts with equal sets fold into one class, so copies cost one row.
2. Classes that share their least shingles under three orders form a group; a
   group is split by hash wherever it would hold more than ``GROUP_SHINGLES``
   shingles or ``GROUP_SETS`` sets.
3. The matrix holds, per group, the union of its members' rarest shingles. Two
   sets of the wanted similarity always share one of those, so groups that
   share no matrix entry, or only one among sets of too different sizes, need
   not meet.
4. For groups that meet, counts of each member's shingles in ``SKETCH`` buckets
   bound the overlap of any two members from above. Where a bound allows a link,
   each set of one group is compared with the other's whole union. Only when
   that overlap is large enough is the group opened and its members compared
   one by one, exactly.
5. Links are joined to components without gathering any component in a task.

No candidate is dropped: rareness only orders the shingles, and any order gives
the same links. Families of near copies are compared block by block in many
tasks.

Defined results: a text with fewer words than a shingle has its whole word
sequence as one; a null or wordless text has an empty set and is linked with
nothing. Rows with equal ids are judged row by row. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from runway.llm.aside import bring_back, set_aside
from runway.llm.components import connected_components
from runway.llm.words import find_words, mix, slices
from runway.session import ensure_checkpoint_dir, run_location

#: Shingles and sets that a group holds at most (on average, as hashing splits it), unless one text alone has more.
GROUP_SHINGLES, GROUP_SETS = 1 << 15, 128
#: Buckets in which shingles are counted to find the common ones, and the rows that carry them.
COUNT_BUCKETS, COUNT_ROWS = 1 << 20, 16

#: Buckets in which a set's shingles are counted to bound overlaps.
SKETCH = 128

#: Bits of the filter that keeps most unneeded texts out of the shuffle.
FILTER_BITS = 1 << 25

_KEYS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89, 0x452821E638D01377], np.uint64)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle of ``n`` words, sorted by both."""
    words = find_words(texts)
    counts = np.bincount(words.row, minlength=len(texts))
    rows, hashes = [], []
    for k in range(1, n + 1):
        first, found = words.runs(k)
        row = words.row[first]
        keep = slice(None) if k == n else counts[row] == k
        rows.append(row[keep])
        hashes.append(found[keep])
    row, found = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


def _set_keys(row: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, 128-bit key and family of each non-empty set.

    The family hashes the set's least shingles under three orders, so it mostly
    survives small edits.
    """
    first = np.flatnonzero(np.diff(row, prepend=-1))
    if not len(first):
        return first, np.zeros((0, 2), np.uint64), np.zeros(0, np.uint64)
    sums = [np.add.reduceat(mix(found ^ k), first) for k in _KEYS[:2]]
    least = [np.minimum.reduceat(mix(found ^ k), first) for k in _KEYS[2:]]
    return first, np.stack(sums, axis=1), mix(least[0] ^ mix(least[1] ^ mix(least[2])))


def _pack(counts: np.ndarray) -> bytes:
    """Counts of one row of buckets in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) * COUNT_ROWS // COUNT_BUCKETS}").astype(np.int64)


def shingle_ranks(texts: DataFrame, n: int) -> np.ndarray:
    """How common each bucket of shingles is over all texts, as a small rank (logarithm of the count).

    ``texts`` has one column. Tasks count into arrays of fixed size that are
    summed in two steps; the driver receives ``COUNT_BUCKETS`` numbers in all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                _, found = shingle_sets(part.column(0), n)
                total += np.bincount((found >> np.uint64(44)).astype(np.int64), minlength=COUNT_BUCKETS)
        if total.any():
            salt = int(total.sum()) % 64
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(COUNT_ROWS), pa.int32()), pa.array([salt] * COUNT_ROWS, pa.int32()),
                 pa.array([_pack(x) for x in np.split(total, COUNT_ROWS)], pa.binary())], ["part", "salt", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(_unpack(x.as_py()) for x in table["counts"])
        return pa.table({"part": table["part"][:1], "salt": table["salt"][:1], "counts": pa.array([_pack(total)], pa.binary())})

    kind = "part int, salt int, counts binary"
    counted = texts.toDF("text").mapInArrow(count, kind).groupBy("part", "salt").applyInArrow(add, kind)
    total = np.zeros((COUNT_ROWS, COUNT_BUCKETS // COUNT_ROWS), np.int64)
    for r in counted.groupBy("part").applyInArrow(add, kind).collect():
        total[r.part] = _unpack(r.counts)
    return np.minimum(255, 4 * np.log2(total.ravel() + 1)).astype(np.uint8)


def document_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_key``, ``family``, ``sketch`` and its rarest shingles (``rare``).

    ``rare`` starts with the rarest and is long enough that two sets whose intersection is ``percent`` of
    their union or more share an entry. Documents without words have null keys.
    """
    texts = docs.select("doc_id", "text")
    ranks = shingle_ranks(docs.select("text"), n)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, found = shingle_sets(part.column(1), n)
                rank = ranks[(found >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
                by_rank = np.lexsort(((rank << np.uint64(56)) | (found >> np.uint64(8)), row))
                first, keys, least = _set_keys(row, found)
                size = np.diff(np.append(first, len(row)))
                prefix = size - (percent * size + 99) // 100 + 1
                rare = found[by_rank][np.arange(len(row)) - np.repeat(first, size) < np.repeat(prefix, size)]
                held = row[first]
                n_shingles = np.zeros(part.num_rows, np.int64)
                n_shingles[held] = size
                key, family = np.full(part.num_rows, None, object), np.full(part.num_rows, None, object)
                key[held] = [k.tobytes() for k in keys]
                family[held] = least.view(np.int64)
                spread = np.bincount(row * SKETCH + (found >> np.uint64(57)).astype(np.int64), minlength=part.num_rows * SKETCH)
                sketch = np.minimum(spread, 255).astype(np.uint8).reshape(-1, SKETCH)
                ends = np.zeros(part.num_rows, np.int32)
                ends[held] = prefix
                offsets = np.concatenate([[0], np.cumsum(ends)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_shingles), pa.array(key, pa.binary()), pa.array(family, pa.int64()),
                     pa.array([x.tobytes() for x in sketch], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare.view(np.int64)))],
                    ["doc_id", "n_shingles", "set_key", "family", "sketch", "rare"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(build, f"doc_id {id_type}, n_shingles long, set_key binary, family long, sketch binary, rare array<long>")


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every key of the one-column table ``keys`` has its bit set."""
    # Spark numbers bitmap buckets and their bits from 1 on.
    numbered = keys.toDF("key").where("key IS NOT NULL").select((_place("key") + 1).alias("bit"))
    bits = numbered.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    held = np.zeros((FILTER_BITS // (8 * 4096), 4096), np.uint8)
    for r in bits.collect():
        held[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return held.ravel()


def _filtered(rows: DataFrame, column: str, flags: np.ndarray, held: bool) -> DataFrame:
    """The rows whose key in ``column`` the filter may hold, or else those whose key it surely does not.

    A few keys pass as held that are not. Null keys always count as held.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(batch.num_columns - 1).to_numpy()
            found = (bit < 0) | (flags[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(found == held))

    bit = F.when(F.col(column).isNull(), F.lit(-1)).otherwise(_place(column))
    return rows.withColumn("_bit", bit.cast("long")).mapInArrow(keep, rows.schema)


def _members(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """Whole shingle sets of the wanted classes, gathered per group."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, found = shingle_sets(part.column(2), n)
                first, keys, _ = _set_keys(row, found)
                held = {r: (k.tobytes(), s.tobytes()) for r, k, s in zip(row[first].tolist(), keys, np.split(found, first[1:]))}
                asked = part.column(1).to_pylist()
                keep = [i for i, k in enumerate(asked) if i in held and held[i][0] == k]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(keep, pa.int64())), pa.array([asked[i] for i in keep], pa.binary()),
                     pa.array([held[i][1] for i in keep], pa.binary())], ["grp", "set_key", "shingles"])

    texts = _filtered(docs.select(F.col("doc_id").alias("text_id"), "text"), "text_id", _key_filter(wanted.select("doc_id")), True)
    found = wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("text_id"))).select("grp", "set_key", "text")
    sets = found.mapInArrow(build, "grp long, set_key binary, shingles binary")
    return sets.groupBy("grp").agg(F.collect_list(F.struct("set_key", "shingles")).alias("sets"))


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int, same: bool) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets, enough of them to connect all that are linked."""
    owner = np.repeat(np.arange(len(right)), [len(s) for s in right])
    union = np.concatenate(right)
    order = np.argsort(union, kind="stable")
    union, owner = union[order], owner[order]
    size = np.array([len(s) for s in right])
    shift = 0 if same else len(left)
    parent = list(range(len(left) + shift * len(right) + len(right)))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i, query in enumerate(left):
        low, high = np.searchsorted(union, query, "left"), np.searchsorted(union, query, "right")
        if 100 * np.count_nonzero(high > low) < percent * len(query):
            continue
        width = high - low
        at = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
        shared = np.bincount(owner[at], minlength=len(right))
        for j in np.flatnonzero(100 * shared >= percent * (len(query) + size - shared)).tolist():
            a, b = top(i), top(j + shift)
            if a != b:
                parent[b] = a
                yield i, j


def _may_link(one: np.ndarray, two: np.ndarray, percent: int, same: bool) -> bool:
    """Whether the sketches allow that a set of one group is similar to a set of the other.

    Two sets share at most the sum of the lesser counts. A count of 255 stands
    for any higher one, so it excludes nothing.
    """
    if (one == 255).any() or (two == 255).any():
        return True
    size = two.sum(axis=1, dtype=np.int64)
    for i, sketch in enumerate(one):
        shared = np.minimum(two[i + 1:] if same else two, sketch).sum(axis=1, dtype=np.int64)
        if (100 * shared >= percent * (sketch.sum(dtype=np.int64) + size[i + 1 if same else 0:] - shared)).any():
            return True
    return False


def _within_bound(meet: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs of groups, or of a group with itself, that may hold a link."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(b"".join(c.flatten().to_pylist()), np.uint8).reshape(-1, SKETCH) for c in (batch.column(2), batch.column(3))]
            cuts = [c.offsets.to_numpy() - c.offsets[0].as_py() for c in (batch.column(2), batch.column(3))]
            names = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            ok = [_may_link(held[0][cuts[0][k]:cuts[0][k + 1]], held[1][cuts[1][k]:cuts[1][k + 1]], percent, a == b)
                  for k, (a, b) in enumerate(names)]
            yield batch.select(["one", "two"]).filter(pa.array(ok, pa.bool_()))

    side = lambda name: groups.select(F.col("grp").alias(name), F.col("sketches").alias(f"{name}_sketches"))
    return meet.join(side("one"), "one").join(side("two"), "two").select(
        "one", "two", "one_sketches", "two_sketches").mapInArrow(keep, "one long, two long")


def _classes(sets: DataFrame) -> DataFrame:
    """One row per distinct non-empty set. Only sets that may occur more than once are shuffled."""
    held = sets.where("set_key IS NOT NULL")
    copied = _key_filter(held.groupBy("set_key").agg(F.count("*").alias("n")).where("n > 1").select("set_key"))
    folded = _filtered(held, "set_key", copied, True).groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "family", "sketch", "rare")])
    return _filtered(held, "set_key", copied, False).unionByName(folded)


def _large_families(sets: DataFrame) -> DataFrame:
    """``family`` and ``parts`` of the families that have to be split into several groups.

    They are few, and stored so that Spark knows their size: the sets need no shuffle to meet them.
    """
    distinct = sets.where("set_key IS NOT NULL").groupBy("set_key", "family").agg(F.first("n_shingles").alias("n_shingles"))
    weight = distinct.groupBy("family").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("members"))
    parts = F.ceil(F.greatest(F.col("weight") / GROUP_SHINGLES, F.col("members") / GROUP_SETS))
    stored = run_location(sets.sparkSession, "large-families")
    weight.select("family", parts.alias("parts")).where("parts > 1").write.parquet(stored)
    return sets.sparkSession.read.schema("family long, parts long").parquet(stored)


def similar_sets(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between set keys that connect exactly the similar sets."""
    grouped = _classes(sets).join(_large_families(sets), "family", "left").select(
        "doc_id", "set_key", "n_shingles", "sketch", "rare",
        F.xxhash64("family", F.pmod(F.xxhash64("set_key"), F.coalesce("parts", F.lit(1)))).alias("grp")).checkpoint()
    # The rarest shingle that two similar sets share is among the first `early` of the smaller set.
    n_early = F.col("n_shingles") - F.ceil(2 * percent * F.col("n_shingles") / (100 + percent) - 1e-9) + 1
    entries = grouped.select("grp", F.col("n_shingles").cast("int").alias("size"), n_early.alias("n_early"), F.posexplode("rare").alias(
        "place", "shingle")).select("shingle", "grp", "size", (F.col("place") < F.col("n_early")).alias("early"))
    matrix = entries.repartition("shingle").groupBy("shingle", "grp").agg(
        F.count("*").alias("members"), F.min("size").alias("least"), F.max("size").alias("most"), F.max("early").alias("early"))
    close = (F.col("l.most") * 100 >= F.col("r.least") * percent) & (F.col("r.most") * 100 >= F.col("l.least") * percent)
    apart = "l.grp < r.grp OR (l.grp = r.grp AND l.members > 1)"
    meet = matrix.alias("l").join(matrix.alias("r"), "shingle").where(apart).where("l.early OR r.early").where(close).select(
        F.col("l.grp").alias("one"), F.col("r.grp").alias("two")).distinct()
    groups = grouped.groupBy("grp").agg(F.collect_list("sketch").alias("sketches"))
    meet = _within_bound(meet, groups, percent).checkpoint()
    asked = meet.select(F.explode(F.array("one", "two")).alias("grp")).distinct()
    members = _members(docs, grouped.join(asked, "grp").select("grp", "doc_id", "set_key"), n).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one, two = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                left, right = ([np.frombuffer(x["shingles"], np.uint64) for x in side] for side in (one, two))
                same = one[0]["set_key"] == two[0]["set_key"]
                links = list(_linked(left, right, percent, same))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one[i]["set_key"] for i, _ in links], pa.binary()),
                     pa.array([two[j]["set_key"] for _, j in links], pa.binary())], ["a", "b"])

    pairs = meet.join(members.select(F.col("grp").alias("one"), F.col("sets").alias("left")), "one").join(
        members.select(F.col("grp").alias("two"), F.col("sets").alias("right")), "two").select("left", "right")
    return pairs.mapInArrow(compare, "a binary, b binary")


def near_duplicate_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``set_key``.

    Two documents are linked when their sets' intersection is at least
    ``percent`` of their union; ``component_id`` is the least id reachable by
    links. Needs columns ``doc_id`` and ``text``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sets = document_sets(docs, n, percent).checkpoint()
    roots = connected_components(similar_sets(docs, sets, n, percent))
    classes = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    rooted = classes.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "least", F.coalesce("root", "set_key").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select(F.col("set_key").alias("key"), "component_id")
    return sets.join(named, F.col("set_key") == F.col("key"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"), "set_key")


def keep_one_per_component(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component the row with the least id stays.

    Rows without words are all kept. Of rows that repeat the kept id and its
    words, one stays. All columns are returned as they are.
    """
    return bring_back(_keep_least(set_aside(docs), n, percent), docs)


def _keep_least(docs: DataFrame, n: int, percent: int) -> DataFrame:
    found = near_duplicate_components(docs, n, percent).select("doc_id", "set_key", "component_id").checkpoint()
    # Rows with an id of their own that is their component's least stay as they are. Only the others are looked up.
    further = found.where("set_key IS NOT NULL AND NOT doc_id <=> component_id").select("doc_id")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    doubtful = _key_filter(further.unionByName(repeated))
    kept = found.where("set_key IS NOT NULL AND doc_id <=> component_id").select("doc_id", "set_key").distinct()
    wordless = found.where("set_key IS NULL").select("doc_id", "set_key").distinct()
    kept = kept.unionByName(wordless).select(F.col("doc_id").alias("_kept_id"), F.col("set_key").alias("_kept_key"))
    keyed = with_set_key(_filtered(docs, "doc_id", doubtful, True), n)
    joined = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & F.col("_set_key").eqNullSafe(F.col("_kept_key")))
    order = Window.partitionBy("_kept_id", "_kept_key").orderBy(F.xxhash64("text"))
    chosen = joined.withColumn("_nth", F.row_number().over(order)).where("_nth = 1 OR _kept_key IS NULL").select(*docs.columns)
    return _filtered(docs, "doc_id", doubtful, False).unionByName(chosen)


def with_set_key(docs: DataFrame, n: int) -> DataFrame:
    """Add ``_set_key``, the 128-bit key of each text's shingle set (null without words)."""
    docs = docs.drop("_set_key")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, found = shingle_sets(part.column(part.schema.get_field_index("text")), n)
                first, keys, _ = _set_keys(row, found)
                key = np.full(part.num_rows, None, object)
                key[row[first]] = [k.tobytes() for k in keys]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(key, pa.binary())], [*part.schema.names, "_set_key"])

    return docs.mapInArrow(build, StructType([*docs.schema, StructField("_set_key", BinaryType())]))
