"""Quality scores from document statistics.

Each text gives a dozen statistics. Random Fourier features of these stand for a
Gaussian kernel, and ridge regression on them is solved from normal equations
that tasks sum over their rows. Isotonic regression on labelled rows that the
fit did not see turns the raw output into a chance between 0 and 1.

Ids, languages and sources are never inputs. Null and empty texts are scored
like any other; without labels every score is 0.5. Labels that contradict each other for one id are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.words import find_words, slices, text_bytes
from runway.session import ensure_checkpoint_dir

#: Labelled rows that take part in the fit at most.
FIT_ROWS = 200_000
FEATURES, RIDGE, WIDTH, FIT_TASKS = 256, 1e-3, 3.0, 16
_GROUPS = [b"#*$%&|<>", b"!", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b".,;:?", b"\n", b"\x20\t\r"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    data, offsets = text_bytes(texts)
    words = find_words(texts)
    size = np.diff(offsets)
    n = np.bincount(words.row, minlength=len(texts))

    def per_row(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[offsets[1:]] - total[offsets[:-1]]

    columns = [np.log1p(size), np.log1p(n), size / np.maximum(n, 1) / 10]
    for group in _GROUPS:
        table = np.zeros(256, bool)
        table[list(group)] = True
        columns.append(per_row(table[data]) / np.maximum(size, 1))
    order = np.lexsort((words.hash, words.row))
    row, found = words.row[order], words.hash[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    columns.append(np.bincount(row[new], minlength=len(texts)) / np.maximum(n, 1))
    twice = (words.row[1:] == words.row[:-1]) & (words.hash[1:] == words.hash[:-1])
    columns.append(np.bincount(words.row[1:][twice], minlength=len(texts)) / np.maximum(n, 1))
    return np.stack(columns, axis=1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                stats = text_statistics(part.column(1)).tolist()
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, stats array<double>")


@dataclass
class Model:
    """Scales, random projection, ridge weights, and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    turn: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.turn + self.phase) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        if not self.weights.any():
            return np.full(len(stats), 0.5)
        return np.clip(np.interp(self.raw(stats), self.levels, self.chances), 0, 1)


def _stats(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return np.array(batch.column(column).to_pylist(), float).reshape(batch.num_rows, -1)


def isotonic(levels: np.ndarray, means: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising steps through the means of ordered levels, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for x, m, w in zip(levels.tolist(), means.tolist(), weights.tolist()):
        pools.append([x * w, m * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    held = np.array(pools)
    return held[:, 0] / held[:, 2], held[:, 1] / held[:, 2]


def fit(samples: DataFrame, seed: int = 7) -> Model:
    """Fit on ``stats``, ``label`` (0 or 1) and ``calibrate`` (rows kept from the fit for the calibration)."""
    shape = samples.agg(F.count("*").alias("n"), F.max(F.size("stats")).alias("width")).first()
    if not shape.n:
        return Model(np.zeros(1), np.ones(1), np.zeros((1, FEATURES)), np.zeros(FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    values = [F.get("stats", F.lit(k)) for k in range(shape.width)]
    moments = samples.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    mean, scale = np.array(moments[:shape.width]), np.maximum(np.array(moments[shape.width:]), 1e-6)
    made = np.random.default_rng(seed)
    model = Model(mean, scale, made.normal(size=(shape.width, FEATURES)) / WIDTH, made.uniform(0, 2 * np.pi, FEATURES),
                  np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_stats(batch, 0))
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    fitted = samples.where("NOT calibrate").select("stats", "label").repartition(FIT_TASKS)
    total = sum(np.frombuffer(r.sums).reshape(FEATURES + 1, -1) for r in fitted.mapInArrow(add_up, "sums binary").toLocalIterator())
    n = max(total[-1, FEATURES], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                levels = np.clip(model.raw(_stats(batch, 0)), -1, 2).round(3)
                yield pa.RecordBatch.from_arrays([pa.array(levels), batch.column(1)], ["level", "label"])

    seen = samples.where("calibrate").select("stats", F.col("label").cast("double").alias("label")).mapInArrow(rate, "level double, label double")
    steps = seen.groupBy("level").agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("level").collect()
    if steps:
        model.levels, model.chances = isotonic(*(np.array([r[k] for r in steps], float) for k in range(3)))
    else:
        model.levels, model.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score_documents(docs: DataFrame, labels: DataFrame, limit: int = FIT_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (chance of label 1) of every document.

    ``labels`` has ``doc_id`` and ``label``; about ``limit`` of its rows, chosen
    by hash, take part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stats = with_statistics(docs).checkpoint()
    clear = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most")
    share = min(1.0, limit / max(1, clear.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    samples = stats.join(clear.where(draw < int(share * (1 << 20))).select("doc_id", "label"), "doc_id").select(
        "stats", "label", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("calibrate"))
    model = fit(samples.checkpoint())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_stats(batch, 1)))], ["doc_id", "score"])

    return stats.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
