"""Fingerprints and groups against plain Python; texts are made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from runway.llm import simhash_index


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    return shingles, words


def groups_of(prints):
    """Least position that links lead to, by comparing all pairs."""
    found = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


def near_prints(count):
    made = random.Random(3)
    prints = [made.getrandbits(64) for _ in range(12)]
    while len(prints) < count:
        changed = made.choice(prints[-40:])
        for _ in range(made.randint(1, 5)):
            changed ^= 1 << made.randrange(64)
        if changed not in prints:
            prints.append(changed)
    return prints


def test_fingerprints_equal_spark_hashes(spark):
    texts = [None, "", " \n", "One", "one two", "A b\tc", "É é É é", "a b c a b c a b c", "x y " * 70_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS print")
    found = {r.doc_id: r.print % 2**64 for r in simhash_index.add_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        shingles, words = plain_fingerprint(text)
        if not words:
            assert found[i] == 0
            continue
        hashes = spark.createDataFrame([(s,) for s in shingles[:2000]], "s string").select(F.xxhash64("s")).collect()
        expected = sum(1 << b for b in range(64) if 2 * sum(r[0] >> b & 1 for r in hashes) > len(hashes))
        assert found[i] == expected


@pytest.mark.parametrize("batch", [10_000, 37])
def test_groups_equal_all_pairs(spark, monkeypatch, batch):
    prints = near_prints(700)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = [(p - (p >> 63 << 64),) for p in prints]
        links = simhash_index.near_links(spark.createDataFrame(rows, "print long").distinct()).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    place = {p: i for i, p in enumerate(prints)}
    found = list(range(len(prints)))
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        low, high = sorted((found[place[a]], found[place[b]]))
        found = [low if f == high else f for f in found]
    expected = groups_of(prints)
    assert [found[place[p]] for p in prints] == [expected[place[p]] for p in prints]


def test_pairs_of_a_large_group():
    prints = np.array(sorted(near_prints(900)), np.uint64)
    near = {(i, j) for j in range(900) for i in range(j) if int(prints[i] ^ prints[j]).bit_count() <= 3}
    found = [p for a, b in simhash_index.near_pairs(prints, np.zeros(900)) for p in zip(a.tolist(), b.tolist())]
    assert len(found) == len(set(found)) and set(found) == near
    across = [p for a, b in simhash_index.near_pairs(prints, np.zeros(900), 300) for p in zip(a.tolist(), b.tolist())]
    assert set(across) == {(i, j) for i, j in near if i < 300 <= j}


def test_documents_keep_their_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    texts = [None, "", text, text + " end", text, "something else entirely here", text.upper()]
    docs = spark.createDataFrame([*enumerate(texts), (6, texts[6])], "doc_id long, text string")
    found = sorted((r.doc_id, r.component_id) for r in simhash_index.near_duplicate_groups(docs).collect())
    assert found == [(0, 0), (1, 0), (2, 2), (3, 2), (4, 2), (5, 5), (6, 2), (6, 2)]
    assert simhash_index.near_duplicate_groups(docs.limit(0)).count() == 0
