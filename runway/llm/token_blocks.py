"""Token files: documents in id order, packed in patched frame-of-reference blocks.

A table of chunks holds the corpus. Each chunk has consecutive documents and
their token ids in blocks of ``BLOCK`` ids. A block stores its least id, every
other id as the difference from it in ``width`` bits, and the few differences
that need more bits in an exception list. ``width`` is what the chosen
percentile of the block's differences needs. The chunk also stores where each
block starts, so any block can be read alone.

Chunks are rows of a Parquet table: Spark writes them, a failed task is
repeated without a trace, and a reader picks columns and chunks.

Documents come in ascending order of ``doc_id``, nulls first, equal ids in the
order of a hash of their texts. Every document ends with ``end_id``; a null or
empty text has that id alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runway.llm.bpe_lexicon import merge_pieces
from runway.llm.pieces import BYTES, PieceIds, cut_pieces, split_specials
from runway.llm.words import slices

BLOCK = 256
PERCENTILE = 95

_CHUNK = ("part int, chunk int, part_start long, n_ids long, doc_ids array<{id}>, doc_sizes array<long>, least binary, "
          "widths binary, starts binary, packed binary, n_exceptions binary, exception_places binary, exception_values binary")


def pack_blocks(ids: np.ndarray, percentile: int = PERCENTILE) -> dict[str, bytes]:
    """Pack ids; the last block is filled up with its last id."""
    blocks = -(-len(ids) // BLOCK)
    full = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).astype(np.uint32).reshape(blocks, BLOCK)
    least = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = full - least[:, None]
    usual = np.sort(rest, axis=1)[:, (BLOCK - 1) * percentile // 100]
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    over = rest >> widths[:, None].astype(np.uint32) > 0
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        which = np.flatnonzero(widths == width)
        bits = (rest[which][:, :, None] >> np.arange(width, dtype=np.uint32) & 1).astype(np.uint8)
        packed[starts[which][:, None] + np.arange(width * BLOCK // 8)] = np.packbits(bits.reshape(len(which), -1), axis=1)
    return {"least": least.tobytes(), "widths": widths.tobytes(), "starts": starts.tobytes(), "packed": packed.tobytes(),
            "n_exceptions": over.sum(axis=1).astype(np.uint16).tobytes(),
            "exception_places": np.nonzero(over)[1].astype(np.uint8).tobytes(), "exception_values": rest[over].tobytes()}


def unpack_blocks(chunk: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``pack_blocks`` packed."""
    get = lambda name, kind: np.frombuffer(chunk[name], kind)
    least, widths, starts, packed = get("least", np.uint32), get("widths", np.uint8), get("starts", np.int64), get("packed", np.uint8)
    rest = np.zeros((len(least), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        which = np.flatnonzero(widths == width)
        rows = packed[starts[which][:, None] + np.arange(width * BLOCK // 8)]
        bits = np.unpackbits(rows, axis=1).reshape(len(which), BLOCK, width)
        held = np.zeros((len(which), BLOCK), np.uint32)
        for k in range(width):
            held |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
        rest[which] = held
    rest[np.repeat(np.arange(len(least)), get("n_exceptions", np.uint16)), get("exception_places", np.uint8)] = get("exception_values", np.uint32)
    return (rest + least[:, None]).ravel()[:n_ids]


class _ByteEncoder:
    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.merged = PieceIds(lambda pieces: merge_pieces(self.tokenizer, pieces))

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with the end id after each, and how many each has."""
        parts, rows, special = split_specials(texts, self.specials)
        pieces = cut_pieces(["" if s is not None else p for p, s in zip(parts, special)], BYTES)
        ids, sizes = self.merged.lookup(pieces, np.arange(len(pieces.row)))
        in_part = np.bincount(pieces.row, weights=sizes, minlength=len(parts)).astype(np.int64)
        ends = np.cumsum(in_part)
        marks = [i for i, s in enumerate(special) if s is not None]
        last = np.searchsorted(rows, np.arange(len(texts)), side="right") - 1
        at = np.concatenate([ends[marks], ends[last]]).astype(np.int64)
        extra = np.concatenate([[special[i] for i in marks], np.full(len(texts), end_id)]).astype(np.int64)
        order = np.lexsort((np.concatenate([marks, last + 0.5]), at))
        n_special = np.bincount(rows[marks], minlength=len(texts)) if marks else 0
        return (np.insert(ids.astype(np.int64), at[order], extra[order]),
                np.bincount(rows, weights=in_part, minlength=len(texts)).astype(np.int64) + n_special + 1)


@cache
def _encoder(vocabulary: str) -> _ByteEncoder:
    return _ByteEncoder(vocabulary)


def write_token_blocks(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Encode whole texts and write them to a new table at ``path``. Needs ``doc_id`` and ``text``."""
    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = _CHUNK.format(id=docs.schema["doc_id"].dataType.simpleString())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start, chunk = _encoder(shared.value), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, sizes = encoder.encode([t or "" for t in piece.column(1).to_pylist()], end_id)
                row = {"part": part, "chunk": chunk, "part_start": start, "n_ids": len(ids), "doc_ids": piece.column(0).to_pylist(),
                       "doc_sizes": sizes.tolist(), **pack_blocks(ids)}
                types = {"part": pa.int32(), "chunk": pa.int32(), "doc_ids": pa.list_(piece.column(0).type)}
                yield pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()], list(row))
                start, chunk = start + len(ids), chunk + 1

    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str, columns: str, take) -> DataFrame:
    """Read the documents of a token table.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and the columns named by the schema text ``columns``, which ``take(ids)``
    gives for each document's array of ids.
    """
    chunks = spark.read.parquet(path)
    totals = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select(F.col("part").alias("of"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # One short row per written partition, so the broadcast stays small at any corpus size.
    placed = chunks.join(F.broadcast(before), F.col("part") == F.col("of")).withColumn("part_start", F.col("part_start") + F.col("before"))
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = spark.createDataFrame([], f"doc_id {kind}, start long, n_tokens long, {columns}").schema
    names = schema.names[3:]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                sizes = np.array(row["doc_sizes"], np.int64)
                ends = np.cumsum(sizes)
                taken = [take(x) for x in np.split(unpack_blocks(row, row["n_ids"]), ends[:-1])]
                held = [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                        pa.array(row["part_start"] + ends - sizes), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays([*held, *(pa.array([t[n] for t in taken]) for n in names)], schema.names)

    return placed.drop("of", "before", "part", "chunk").mapInArrow(decode, schema)
