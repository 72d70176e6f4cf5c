"""Manifests against trees built leaf by leaf in plain Python; rows are made up for the test."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from runway.llm import merkle_manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of nodes, and the neighbours of each on its way up."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in held[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        nodes, held = [h(*[nodes[i] for i in run]) for run in runs], [sum((held[i] for i in run), []) for run in runs]
    return (nodes or [None])[0], paths


def test_manifest_equals_plain_trees(spark, monkeypatch):
    made = random.Random(7)
    sizes = {None: 1, "": 3, "a": 730, "é": 2, "b": 4, "zz": 82}
    rows = [(s, t) for s, n in sizes.items() for t in range(n)]
    rows = [(i * 7 % 10_007, s, made.choice([None, "", "x\ny", "é" * 3])) for i, (s, _) in enumerate(rows)] + [(None, "b", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'x' AS path", "1 AS tree").repartition(7)
    leaf = merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    plain, roots = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        leaves = [(d, h(*map(value, (d, s, t)))) for d, s, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)) if s == source]
        roots.append(climb([x for _, x in leaves])[0])
        plain[source] = leaves
    root, above = climb(roots)
    expected = []
    for (source, leaves), subroot, top in zip(plain.items(), roots, above):
        for (doc_id, x), path in zip(leaves, climb([x for _, x in leaves])[1]):
            expected.append((doc_id, x, subroot, root, h(*path, *top), True))
    for digits in (6, 2):
        monkeypatch.setattr(merkle_manifest, "DIGITS", digits)
        monkeypatch.setattr(merkle_manifest, "BLOCK", 3 ** digits)
        found = merkle_manifest.build_manifest(docs, F.col("source"), F.col("doc_id"), leaf, [F.col("doc_id")]).select(
            "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("path")),
            merkle_manifest.fold(F.col("leaf"), F.col("path")) == F.col("root"))
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    changed = merkle_manifest.fold(F.lit(h("other")), F.col("path")) == F.col("root")
    assert merkle_manifest.build_manifest(docs, F.col("source"), F.col("doc_id"), leaf, []).where(changed).count() == 0
    assert merkle_manifest.build_manifest(docs.limit(0), F.col("source"), F.col("doc_id"), leaf, []).count() == 0
