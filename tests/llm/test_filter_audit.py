"""Filter orders against a simulation that applies every order to every document; texts are made up for the test."""

import random
import re
from itertools import permutations

from runway.llm import filter_audit
from pyspark.sql import functions as F


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, bad in (
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search(r"[#$%&*|]", text)), ("E", text in earlier)) if bad)


def simulate(rows, labels):
    out, earlier, failed = {}, set(), []
    for doc_id, source, text in sorted(rows):
        failed.append((source or "", fails(text or "", earlier), *labels.get(doc_id, (0, 0))))
        earlier.add(text or "")
    for part in {f[0] for f in failed}:
        docs = [f for f in failed if f[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                total[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(name in d[1] for d in docs) - len(gone), sum(d[1] == name for d in docs),
                                          sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_every_order_equals_its_simulation(spark):
    made = random.Random(1)
    rows = [(0, None, None), (1, "", ""), (2, "a", "\n"), (3, "a", "x" * 200_000), (4, "b", "é É ")]
    for i in range(5, 90):
        words = [f"{made.choice(['w', 'w', 'W'])}{made.randint(0, made.choice([40, 900]))}" for _ in range(made.choice([20, 199, 200, 260]))]
        rows.append((i, made.choice(["a", "b", None]), " ".join(words) + made.choice(["", "", " #"])))
    rows += [(100 + i, made.choice(["a", "c"]), rows[made.randint(0, 30)][2]) for i in range(40)]
    labels = {i: (made.choice([0, 1, None]), made.choice([0, 1])) for i in range(0, 140, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'x' AS failed", "1 AS good", "2 AS part")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(docs.repartition(5), marks.unionByName(marks), F.col("source"))
    found = filter_audit.audit_filters(counts, "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == simulate(rows, labels)
    assert len(found) == 4 * 600
    assert filter_audit.audit_filters(filter_audit.failure_counts(docs.limit(0), marks, F.col("source")), "ABCDE").count() == 0
