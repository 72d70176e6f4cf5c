"""Token encoding, packed token files and the piece cutter against the tokenizers library."""

import gc
import os
import random
import weakref

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from runway.llm import bpe_lexicon, token_blocks
from runway.llm.pieces import BYTES, WORDS, cut_pieces

PATTERNS = {
    BYTES: r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    WORDS: r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}
# Texts made up to be awkward: special tokens as text, marks, capitals that lower to two letters, long runs.
TEXTS = [None, "", " ", "the cat's hat", "Don'told  \n\n x", "a<|endoftext|>b <|startoftext|>", "İΣΑΣ é é ２٣ 中文 😀", "x" * 3000,
         "12 345'll", "the the the cat", "the the the cat"]


def vocabulary(name):
    return bpe_lexicon.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("style", [BYTES, WORDS])
def test_pieces_match_the_pattern(style):
    made = random.Random(3)
    signs = [*"  \n\t'''srtevmld aé1２-!. 中", "'re", "'s "]
    texts = ["".join(made.choices(signs, k=made.randint(0, 14))) for _ in range(3000)]
    found = [[] for _ in texts]
    pieces = cut_pieces(texts, style)
    for row, a, b in zip(pieces.row, pieces.start, pieces.end):
        found[row].append(pieces.text[a:b])
    assert found == [regex.findall(PATTERNS[style], t) for t in texts]


def test_lexicon_encoding_equals_the_library(spark):
    words = vocabulary("word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'old' AS token_ids")
    known = bpe_lexicon.encode_documents(docs, words, bpe_lexicon.build_lexicon(docs, words, limit=5))
    library = Tokenizer.from_str(words)
    tokens = bpe_lexicon.token_texts(words)
    for row in known.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert bpe_lexicon.decode_ids([np.array(ids, int)], tokens) == [library.decode(ids, skip_special_tokens=False)]
    assert bpe_lexicon.encode_documents(docs.limit(0), words, bpe_lexicon.build_lexicon(docs.limit(0), words)).count() == 0


def test_a_worker_keeps_one_encoder():
    words = vocabulary("word_bpe_49k.json")
    earlier = weakref.ref(bpe_lexicon._encoder(words, bpe_lexicon.compile_lexicon(["cat"], [[1]])))
    later = bpe_lexicon._encoder(words, bpe_lexicon.compile_lexicon(["hat"], [[2]]))
    gc.collect()
    assert earlier() is None
    assert bpe_lexicon._encoder(words, bpe_lexicon.compile_lexicon(["hat"], [[2]])) is later


def test_blocks_round_trip():
    made = np.random.default_rng(1)
    for n in (1, 255, 256, 257, 5000):
        ids = np.where(made.random(n) < 0.02, made.integers(0, 1 << 31, n), made.integers(40, 90, n))
        assert (token_blocks.unpack_blocks(token_blocks.pack_blocks(ids), n) == ids).all()


def test_token_table_round_trip(spark, scratch_dir):
    texts = vocabulary("byte_bpe_50k.json")
    rows = [(9 - i, t) for i, t in enumerate(TEXTS[:9])] + [(None, "no id"), (4, "id used twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_blocks.write_token_blocks(docs, texts, f"{scratch_dir}/tokens")
    read = token_blocks.read_token_blocks(spark, f"{scratch_dir}/tokens", "ids array<long>", lambda ids: {"ids": ids.tolist()}).collect()
    library = Tokenizer.from_str(texts)
    wanted = sorted(((i is not None, i or 0), library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows)
    read.sort(key=lambda r: r.start)
    assert [r.doc_id for r in read] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.ids) for r in read) == wanted
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1].tolist()]
    token_blocks.write_token_blocks(docs.limit(0), texts, f"{scratch_dir}/none")
    assert token_blocks.read_token_blocks(spark, f"{scratch_dir}/none", "n long", lambda ids: {"n": 0}).count() == 0
