"""Byte-pair encoding with a minimal acyclic transducer of frequent words.

The words that the corpus uses most are compiled into a shared-suffix automaton.
Each transition carries how many words sort before those behind it, so the sum
along a word's path is its number, which points at its token ids. Tasks
memory-map the automaton and walk all words of a batch through it side by side.
Words that it lacks are merged exactly by the tokenizer's own merge rules, so
the ids never depend on which words were compiled.

The vocabulary file is one of the ``tokenizers`` library whose words end in a
marker, which lower-cases and drops white space. Special tokens written in a
text become their ids. Null and empty texts have no ids.
"""

from __future__ import annotations

import tempfile
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runway.llm.pieces import WORDS, PieceIds, cut_pieces, split_specials, spread_ids
from runway.llm.words import slices
from runway.session import ensure_checkpoint_dir

#: Most frequent words that the automaton holds.
LEXICON_WORDS = 65_536
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


_SYMBOLS = dict(enumerate(byte_symbols()))


def merge_pieces(tokenizer: Tokenizer, pieces: list[str]) -> list[list[int]]:
    """Token ids of each piece by the tokenizer's merge rules."""
    merge = tokenizer.model.tokenize
    return [[t.id for t in merge(p.encode().decode("latin-1").translate(_SYMBOLS))] for p in pieces]


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, ``limit`` at most; words as frequent as the first one too many are left out.

    How many words have each frequency tells how frequent a word must be, so only those words are sent to the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().checkpoint()
    sizes = counts.groupBy("count").agg(F.count("*").alias("words"))
    least = sizes.withColumn("up_to", F.sum("words").over(Window.orderBy(F.desc("count")))).where(F.col("up_to") <= limit).agg(
        F.min("count")).first()[0]
    return [] if least is None else [r.word for r in counts.where(F.col("count") >= least).select("word").collect()]


def _minimal_automaton(words: list[str]) -> tuple[list[dict[str, int]], list[bool]]:
    """Transitions and final flags of the smallest acyclic automaton of sorted words; state 0 is the start."""
    moves, final, register, path = [{}], [False], {}, [0]

    def settle(depth: int, word: str) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            shape = (final[state], tuple(moves[state].items()))
            moves[path[-1]][word[len(path) - 1]] = register.setdefault(shape, state)

    last = ""
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        settle(same, last)
        for c in word[same:]:
            moves.append({})
            final.append(False)
            moves[path[-1]][c] = len(moves) - 1
            path.append(len(moves) - 1)
        final[path[-1]] = True
        last = word
    settle(0, last)
    return moves, final


def compile_lexicon(words: list[str], ids: list[list[int]]) -> bytes:
    """Pack words and their ids into one block of 32-bit numbers.

    Transitions of all states share one table: a state's transition on symbol
    ``s`` lies at ``base[state] + s`` and names the state as its owner.
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    moves, final = _minimal_automaton([words[i] for i in order])
    behind: dict[int, int] = {}
    todo = [0]
    while todo:
        state = todo[-1]
        if missing := [t for t in moves[state].values() if t not in behind]:
            todo += missing
        else:
            behind[state] = final[state] + sum(behind[t] for t in moves[state].values())
            todo.pop()
    symbols = {c: i + 1 for i, c in enumerate(sorted({c for w in words for c in w}))}
    number = {s: i for i, s in enumerate(sorted(behind))}
    room = 2 * sum(len(moves[s]) for s in behind) + 4 * (len(symbols) + 2)
    owner = [-1] * room
    target, before = [0] * room, [0] * room
    base, free, tried = [0] * len(number), len(symbols) + 1, {}
    for state in sorted(behind, key=lambda s: -len(moves[s])):
        at = [symbols[c] for c in moves[state]]
        if not at:
            continue
        while owner[free] >= 0:
            free += 1
        place = max(0, free - at[0], tried.get(len(at), 0) if len(at) > 1 else 0)
        while any(owner[place + s] >= 0 for s in at):
            place += 1
            if place + len(symbols) + 1 >= len(owner):
                for table, blank in ((owner, -1), (target, 0), (before, 0)):
                    table.extend([blank] * room)
        base[number[state]], tried[len(at)], passed = place, place, int(final[state])
        for s, t in zip(at, moves[state].values()):
            owner[place + s], target[place + s], before[place + s] = number[state], number[t], passed
            passed += behind[t]
    sizes = np.cumsum([0, *(len(ids[i]) for i in order)])
    parts = [[ord(c) for c in symbols], base, [final[s] for s in sorted(behind)], owner, target, before, sizes,
             [x for i in order for x in ids[i]]]
    arrays = [np.array(p, np.int32) for p in parts]
    return np.concatenate([np.array([len(a) for a in arrays], np.int32), *arrays]).tobytes()


class Lexicon:
    """A compiled lexicon, mapped into memory from a file without a name that ends with the process."""

    def __init__(self, packed: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(packed)
            file.flush()
            held = np.memmap(file, np.int32, "r")
        cuts = 8 + np.cumsum(held[:8])
        symbols, self.base, self.final, self.owner, self.target, self.before, self.starts, self.ids = np.split(
            np.asarray(held), [8, *cuts[:-1]])[1:]
        self.symbol = np.zeros(0x110000, np.int32)
        self.symbol[symbols] = np.arange(1, len(symbols) + 1)

    def numbers(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of each word ``points[start:end]``, or -1 where the lexicon lacks it."""
        out = np.full(len(start), -1, np.int64)
        symbols = self.symbol[points]
        left, at, end = np.arange(len(start)), start, end
        state, passed = np.zeros(len(start), np.int32), np.zeros(len(start), np.int32)
        while len(left):
            s = symbols[at]
            slot = self.base[state] + s
            go = (self.owner[slot] == state) & (s > 0)
            left, at, end, slot = left[go], at[go] + 1, end[go], slot[go]
            state, passed = self.target[slot], passed[go] + self.before[slot]
            done = at == end
            found = done & (self.final[state] > 0)
            out[left[found]] = passed[found]
            go = ~done
            left, at, end, state, passed = left[go], at[go], end[go], state[go], passed[go]
        return out


def _plain(text: str) -> str:
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Encoder:
    """Encodes batches of texts with a lexicon and, for other words, the merge rules."""

    def __init__(self, vocabulary: str, packed: bytes):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.lexicon = Lexicon(packed)
        self.merged = PieceIds(lambda pieces: merge_pieces(self.tokenizer, pieces), 1 << 19)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        parts, rows, special = split_specials(texts, self.specials)
        pieces = cut_pieces(["" if s is not None else _plain(p) for p, s in zip(parts, special)], WORDS)
        number = self.lexicon.numbers(pieces.points, pieces.start, pieces.end)
        known, other = np.flatnonzero(number >= 0), np.flatnonzero(number < 0)
        found = [(known, *spread_ids(self.lexicon.ids, self.lexicon.starts, number[known])),
                 (other, *self.merged.lookup(pieces, other))]
        marks = np.array([i for i, s in enumerate(special) if s is not None], np.int64)
        row = np.concatenate([pieces.row, marks])
        sizes = np.zeros(len(row), np.int64)
        for which, _, size in found:
            sizes[which] = size
        sizes[len(pieces.row):] = 1
        order = np.argsort(row, kind="stable")
        ends = np.cumsum(sizes[order])
        begin = np.empty(len(row), np.int64)
        begin[order] = ends - sizes[order]
        ids = np.empty(ends[-1] if len(ends) else 0, np.int32)
        found.append((np.arange(len(pieces.row), len(row)), np.array([special[i] for i in marks], np.int32), np.ones(len(marks), np.int64)))
        for which, values, size in found:
            ids[np.repeat(begin[which] - np.cumsum(size) + size, size) + np.arange(len(values))] = values
        return ids, np.bincount(rows[row], weights=sizes, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, packed: bytes) -> Encoder:
    """The encoder in use. Python workers outlive a job and every corpus has a lexicon of its own, so earlier ones are let go."""
    return Encoder(vocabulary, packed)


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file on the driver's machine; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def build_lexicon(docs: DataFrame, vocabulary: str, limit: int = LEXICON_WORDS) -> bytes:
    """Compile the most frequent words of all texts."""
    words = frequent_words(docs, limit)
    return compile_lexicon(words, merge_pieces(Tokenizer.from_str(vocabulary), words))


def encode_documents(docs: DataFrame, vocabulary: str, lexicon: bytes, use: Callable | None = None, schema: str = "") -> DataFrame:
    """Add ``token_ids``, the ids of each whole text; a column of that name is replaced.

    ``use`` may turn the encoded batches into rows of ``schema`` where they are made, which spares each task a second Python process.
    """
    docs = docs.drop("token_ids")
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((vocabulary, lexicon))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*shared.value)
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for part in slices(batch, "text"):
                ids, sizes = encoder.encode([t or "" for t in part.column(place).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], [*part.schema.names, "token_ids"])

    if use is not None:
        return docs.mapInArrow(lambda batches: use(encode(batches)), schema)
    return docs.mapInArrow(encode, docs.select("*", F.lit(None).cast("array<int>").alias("token_ids")).schema)


def decode_ids(ids: list[np.ndarray], tokens: np.ndarray) -> list[str]:
    """Texts of token ids as the vocabulary spells them, joined by spaces."""
    return [" ".join(tokens[i].tolist()) for i in ids]


def token_texts(vocabulary: str) -> np.ndarray:
    """Spelling of every token id."""
    spelled = Tokenizer.from_str(vocabulary).get_vocab(with_added_tokens=True)
    out = np.full(max(spelled.values()) + 1, "", object)
    out[list(spelled.values())] = list(spelled)
    return out
