"""Rule counts per text and an n-gram verdict, on Spark functions only.

The verdict compares two multinomials over words and word pairs: that of the
trusted texts and that of the whole corpus. A text's score is the mean
log-likelihood ratio of its n-grams; a text that reads much more like the rest
of the corpus than like the trusted part is dropped. Both multinomials count
every text.

N-grams are counted by hash in a table of slots. The table has a million slots
at least and doubles whenever the corpus grows fourfold, about as vocabularies
do, up to the size that every task can hold (``MOST_SLOTS``). Its ratios are
broadcast in packed runs, so only counts are shuffled, never a text's n-grams.

Trusted is a text without signs of junk: see ``looks_trusted``. Null and empty
texts have no words and fail the base rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.aside import bring_back, set_aside
from runway.session import ensure_checkpoint_dir

#: Slots for n-gram counts: the least and the most, both powers of two. A slot takes four bytes of each executor.
LEAST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 24
#: Slots whose ratios are packed into one row.
RUN = 4096
#: Characters of text up to which the least number of slots serves.
SMALL_CORPUS = 1 << 30
#: Mean log-likelihood ratio under which a text is dropped. Good texts lie above -0.1, texts of symbol junk below -0.7.
LEAST_RATIO = -0.3
#: Words in a window whose repeats are counted.
WINDOW = 5

def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_words(text: Column) -> Column:
    """Words between ASCII white space. Splitting at one plain character is much faster than at a pattern."""
    return F.array_remove(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " "), " "), "")


def gram_rows(texts: DataFrame, *keep: str) -> DataFrame:
    """Hashes of all words and of all pairs of neighbours in ``words``, one in each row as ``gram``, with the columns ``keep``.

    Words become rows before they are hashed: Spark compiles that, but not functions over the elements of an array.
    """
    pairs = texts.select(*keep, F.inline(F.arrays_zip("words", F.slice("words", 2, F.size("words")))).alias("word", "after"))
    hashed = pairs.select(*keep, "after", F.xxhash64("word").alias("one"), F.xxhash64("after").alias("two"))
    both = F.array("one", F.when(F.col("after").isNotNull(), F.xxhash64("one", "two")))
    return hashed.select(*keep, F.explode(both).alias("gram")).where("gram IS NOT NULL")


def _repeated(words: Column) -> Column:
    """Words inside windows that the text has twice or more."""
    n = F.size(words)
    starts = F.sequence(F.lit(0), n - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, first, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")), lambda a: a["n"])

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(x["h"] == F.get(s, k)["h"], F.lit(False))
        places = bound(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: same(s, x, k + 1) | same(s, x, k - 1)), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(places))

    return F.when(n <= WINDOW, 0).otherwise(bound(windows, count))


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add the struct ``rules`` with the counts of each text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.withColumn("rules", bound(text_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        _repeated(w).cast("long").alias("n_repeat_words"))))


def looks_trusted(text: Column, words: Column) -> Column:
    """Ordinary prose: ten words or more, varied, hardly any symbols, mostly small letters."""
    n = F.size(words)
    marks = F.length(F.regexp_replace(text, r"[^#*$%&|<>!]+", ""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))
    return (n >= 10) & (marks * 50 <= n) & (capitals * 5 <= F.length(text)) & (F.size(F.array_distinct(words)) * 4 >= n)


def slot_count(characters: int) -> int:
    """Slots for a corpus of so many characters."""
    slots = LEAST_SLOTS
    while slots < MOST_SLOTS and (slots / LEAST_SLOTS) ** 2 * SMALL_CORPUS < characters:
        slots *= 2
    return slots


def slot_ratios(docs: DataFrame, slots: int) -> DataFrame:
    """Log-likelihood ratio, trusted texts to all texts, of the n-grams of every slot, packed by ``run`` of slots."""
    texts = docs.select("text", text_words(F.col("text")).alias("words"))
    trusted = F.coalesce(looks_trusted(F.col("text"), F.col("words")), F.lit(False)).cast("int")
    grams = gram_rows(texts.select("words", trusted.alias("trusted")), "trusted")
    counts = grams.groupBy(_slot(slots).alias("slot")).agg(F.count("*").alias("n"), F.sum("trusted").alias("t")).checkpoint()
    n, t = (x or 0 for x in counts.agg(F.sum("n"), F.sum("t")).first())
    # Both multinomials count every slot once more than it occurs.
    ratio = F.log((F.coalesce("t", F.lit(0)) + 1) / (F.coalesce("n", F.lit(0)) + 1) * F.lit((n + slots) / (t + slots)))
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot")).join(counts, "slot", "left")
    return every.groupBy(F.shiftright("slot", RUN.bit_length() - 1).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("slot", ratio.cast("float").alias("ratio"))))["ratio"].alias("ratios"))


def _slot(slots: int) -> Column:
    return F.pmod("gram", F.lit(slots)).cast("int")


def mean_ratios(docs: DataFrame) -> DataFrame:
    """``text_key`` and ``text_ratio``, the mean log-likelihood ratio of the text's n-grams, of every document with words."""
    ensure_checkpoint_dir(docs.sparkSession)
    slots = slot_count(docs.agg(F.sum(F.length("text"))).first()[0] or 0)
    runs = F.broadcast(slot_ratios(docs, slots).checkpoint())
    # The key is made before the words become rows, once per text.
    keyed = docs.select(text_key(), text_words(F.col("text")).alias("words"))
    grams = gram_rows(keyed, "text_key").withColumn("slot", _slot(slots))
    found = grams.join(runs, F.shiftright("slot", RUN.bit_length() - 1) == F.col("run"))
    return found.groupBy("text_key").agg(F.avg(F.get("ratios", F.col("slot").bitwiseAND(RUN - 1))).alias("text_ratio"))


def text_key() -> Column:
    """Key that copies of a text under other ids do not share, so that no task gets all of them."""
    return F.xxhash64("doc_id", "text").alias("text_key")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add ``rules`` (counts), ``ratio`` (mean log-likelihood ratio), ``base_failed`` and ``kept`` to every document."""
    ratios = mean_ratios(docs.select("doc_id", "text")).withColumnRenamed("text_key", "ratio_key")
    # With the key as a column of its own, texts take part in the join only if the caller wants them back.
    judged = rule_counts(docs.withColumn("text_key", text_key())).join(ratios, F.col("text_key") == F.col("ratio_key"), "left")
    n = F.col("rules.n_words")
    return judged.withColumn("ratio", F.coalesce("text_ratio", F.lit(0.0))).drop("text_key", "ratio_key", "text_ratio").withColumn(
        "base_failed", (n < 10) | (F.col("rules.n_repeat_words") * 100 > n * 20)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns only."""
    return bring_back(judge_quality(set_aside(docs)).where("kept"), docs)
