"""Find secrets in whole texts, on Spark functions only.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
Beside them, two character Markov models judge every other token of at least 16
characters: one knows random strings, one ordinary identifiers. A token whose
characters follow each other more like the former, by the log-likelihood ratio,
is a secret of kind ``random``. The ratio must be high both per character and
in all, so a short token needs clearer evidence than a long one.

Positions count code points and exclude the end. Matches of one kind never
overlap; the model adds no span that touches a pattern's. Null texts are empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.aside import bring_back, set_aside
from runway.llm.quality_rules import bound

#: Kind, pattern, group whose length counts, and its least length; in the order in which equal starts are listed.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Least length of the tokens that the models judge, and their pattern.
LEAST_LENGTH = 16
TOKEN = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}+"
#: Log-likelihood ratio, per pair of characters and in all, from which a token counts as random.
LEAST_RATIO, LEAST_SUM = 0.8, 20.0
#: Texts that ordinary identifiers are learnt from at most, and random strings that are made.
SAMPLE_TEXTS, SAMPLE_STRINGS = 20_000, 20_000
#: Printable ASCII characters, and one class for all others.
_SIGNS = 95


def labelled_samples(docs: DataFrame, limit: int = SAMPLE_TEXTS) -> DataFrame:
    """Samples to learn from: ``token`` and ``random`` (1 or 0).

    Ordinary identifiers are the words of letters, digits and joining signs in
    a share of the texts, chosen by hash so that about ``limit`` texts take
    part; patterns' matches are cut out first. Random strings are digests
    written in hexadecimal and base 64.
    """
    spark: SparkSession = docs.sparkSession
    share = min(1.0, limit / max(1, docs.count()))
    text = F.col("text")
    for _, pattern, _, _ in PATTERNS:
        text = F.regexp_replace(text, pattern, " ")
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    words = chosen.select(F.explode(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("token"), F.lit(0).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = spark.range(SAMPLE_STRINGS).select(F.explode(F.array(F.substring(digest, 1, 40), F.base64(F.unhex(digest)))).alias("token"), F.lit(1).alias("random"))
    return words.unionByName(made)


def _sign(token: Column, place: Column) -> Column:
    code = F.ascii(F.substring(token, place, F.lit(1)))
    return F.when((code > 31) & (code < 127), code - 32).otherwise(_SIGNS - 1)


def _pairs(token: Column) -> Column:
    """Number of each pair of neighbouring characters."""
    signs = F.transform(F.split(token, ""), lambda c: _sign(c, F.lit(1)))
    return bound(signs, lambda s: F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1), lambda a, b: a * _SIGNS + b))


def pair_ratios(samples: DataFrame) -> list[float]:
    """Log ratio of the two models' transition probabilities for each pair of characters."""
    common = samples.groupBy("token", "random").count()
    pairs = common.where("length(token) > 1").select("random", "count", F.explode(_pairs(F.col("token"))).alias("pair"))
    counts = np.full((2, _SIGNS, _SIGNS), 0.5)
    for r in pairs.groupBy("random", "pair").agg(F.sum("count").alias("n")).collect():
        counts[r.random, r.pair // _SIGNS, r.pair % _SIGNS] += r.n
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chances[1] - chances[0]).round(4).ravel().tolist()


def _found(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Spans of the matches of a pattern: what lies between matches gives their places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def place(m: Column) -> Column:
        sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else m
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(m))
        steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(m, F.length).alias("size"),
                             F.transform(sized, lambda x: F.length(x) >= least).alias("ok"))
        start = F.struct(F.lit(0).alias("at"), none.alias("out"))

        def step(a: Column, x: Column) -> Column:
            begin = a["at"] + x["gap"]
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + x["size"]).alias("end"))
            return F.struct((begin + x["size"]).alias("at"), F.when(x["ok"], F.concat(a["out"], F.array(span))).otherwise(a["out"]).alias("out"))

        return F.when(F.size(m) == 0, none).otherwise(F.aggregate(steps, start, step, lambda a: a["out"]))

    return bound(matches, place)


def find_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """Add ``secrets``: an array of spans (``start``, ``kind``, ``end``), by start and then kind.

    ``kind`` is the place in ``PATTERNS``, or one more for tokens that only the
    models find. ``ratios`` come from ``pair_ratios``; without them they are
    learnt from the texts given.
    """
    table = F.split(F.lit(",".join(map(str, ratios or pair_ratios(labelled_samples(docs))))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_found(text, pattern, i, group, least) for i, (_, pattern, group, least) in enumerate(PATTERNS)])
    tokens = _found(text, TOKEN, len(PATTERNS), 0, LEAST_LENGTH)

    def random(span: Column) -> Column:
        token = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return bound(_pairs(token), lambda p: F.aggregate(p, F.lit(0.0), lambda a, k: a + F.get(table, k))
                     >= F.greatest(F.lit(LEAST_SUM), LEAST_RATIO * F.size(p)))

    apart = lambda found, span: ~F.exists(found, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    return docs.withColumn("secrets", bound(base, lambda found: F.sort_array(
        F.concat(found, F.filter(tokens, lambda span: apart(found, span) & random(span))))))


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(p[0]) for p in PATTERNS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; other columns and texts stay as they are."""
    found = find_secrets(set_aside(docs))
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        fresh = s["start"] >= a["at"]
        out = F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(fresh, out).otherwise(a["out"]).alias("out"))

    masked = F.aggregate("secrets", start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return bring_back(found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(text)), docs)
