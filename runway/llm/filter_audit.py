"""What each text filter removes in every order of applying them.

Documents are counted by the set of filters that they fail, so the corpus is
read once whatever the number of orders. A document that fails a set of filters
is removed by the first of them that an order applies. In the list of all orders
from first to last, those that share their beginning lie side by side; a set
therefore removes its documents at a step in whole intervals of that list. The
counts are added where such an interval begins and taken off where it ends, and
running sums give the numbers for every order.

A null text counts as empty and a null part as the empty text. Without documents
there are no parts and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.session import ensure_checkpoint_dir

AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of four rules: too short, too repetitive, too many capitals, symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    # The words are found once and both rules read their two counts.
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different")))[0]
    return [sizes["all"] < 200, sizes["different"] * 100 < sizes["all"] * 50, capitals * 100 > F.length(text) * 2,
            text.rlike(r"[#$%&*|]")]


def failure_counts(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Documents per part and set of failed filters, with those of good quality and toxic ones among them.

    ``failed`` has a bit for each rule of ``text_failures`` and a fifth for texts
    that a smaller ``doc_id`` has too. Copies are found without bringing them
    together: of each text only the first document escapes the fifth filter.
    Repeated labels of a document count as one, good or toxic if any of them is.
    """
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")))), F.lit(0))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = docs.select("doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                         F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_digest")).join(marks, "doc_id", "left").select(
        "doc_id", "text_digest", F.struct("part", "failed", F.coalesce("good", F.lit(0)).alias("good"),
                                          F.coalesce("toxic", F.lit(0)).alias("toxic")).alias("kind"))
    # One row per text and kind of document, however many copies there are.
    ensure_checkpoint_dir(docs.sparkSession)
    texts = judged.groupBy("text_digest", "kind").agg(F.count("*").alias("n"), F.min(F.struct("doc_id")).alias("least")).checkpoint()
    firsts = texts.groupBy("text_digest").agg(F.min_by("kind", "least").alias("kind"))
    # All documents count as copies first; then each text's first document moves to those without that mark.
    copy = 1 << 4
    moves = F.array(F.struct(F.lit(copy).alias("copy"), F.lit(-1).cast("long").alias("n")),
                    F.struct(F.lit(0).alias("copy"), F.lit(1).cast("long").alias("n")))
    signed = texts.select("kind", F.lit(copy).alias("copy"), "n").unionByName(firsts.select("kind", F.inline(moves)))
    return signed.groupBy(F.col("kind.part").alias("part"), (F.col("kind.failed") + F.col("copy")).alias("failed")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("kind.good")).alias("good"),
        F.sum(F.col("n") * F.col("kind.toxic")).alias("toxic")).where("n > 0")


def removal_intervals(filters: int) -> np.ndarray:
    """Rows ``failed, step, begin, end``: a document that fails the set ``failed`` goes at ``step`` in the orders from ``begin`` to ``end``."""
    found = []

    def extend(left: list[int], step: int, begin: int, passed: int) -> None:
        """``passed`` filters come first; list what the next one removes, then put each further filter behind them."""
        width = factorial(len(left) - 1) if left else 0
        for place, which in enumerate(left):
            at = begin + place * width
            for failed in range(1 << filters):
                if failed >> which & 1 and not failed & passed:
                    found.append((failed, step, at, at + width))
            extend(left[:place] + left[place + 1:], step + 1, at, passed | 1 << which)

    extend(list(range(filters)), 0, 0, 0)
    return np.array(found)


def audit_filters(counts: DataFrame, names: str) -> DataFrame:
    """Per part, order and step: what its filter removes, and what it would remove without those before it.

    ``counts`` has ``part``, ``failed`` (bit ``i`` for filter ``names[i]``),
    ``n``, ``good`` and ``toxic``. Each part needs at most one row per set of
    filters. ``shapley`` sums a filter's removals over all orders.
    """
    filters = len(names)
    orders = np.array(list(permutations(range(filters))))
    written = ["".join(names[i] for i in order) for order in orders]
    failed, step, begin, end = removal_intervals(filters).T

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = np.zeros((1 << filters, 3), np.int64)
                for c in row["counts"]:
                    held[c["failed"]] = c["n"], c["good"], c["toxic"]
                ends = np.zeros((len(orders) + 1, filters, 3), np.int64)
                np.add.at(ends, (begin, step), held[failed])
                np.subtract.at(ends, (end, step), held[failed])
                gone = np.cumsum(ends, axis=0)[:-1]
                removed = gone[:, :, 0]
                fails = np.array([held[[s for s in range(1 << filters) if s >> f & 1], 0].sum() for f in range(filters)])
                alone = held[[1 << f for f in range(filters)], 0]
                total = np.zeros(filters, np.int64)
                np.add.at(total, orders, removed)
                columns = [held[:, 0].sum() - np.cumsum(removed, axis=1), removed, fails[orders] - removed, alone[orders],
                           gone[:, :, 1], gone[:, :, 2], total[orders]]
                size = orders.size
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * size), pa.array(np.repeat(written, filters).tolist()),
                     pa.array(np.tile(np.arange(1, filters + 1, dtype=np.int32), len(orders))), *[pa.array(c.ravel()) for c in columns]],
                    ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])

    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    return parts.mapInArrow(audit, AUDIT_SCHEMA)
