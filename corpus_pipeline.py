"""Corpus pipeline: from raw documents to token ids.

``STAGES`` names the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of the landed tables, and returns a
DataFrame; all but the last return the columns of ``documents``. ``run`` writes
every step's result to the shared folder and reads it back, so a lost executor
repeats only the running step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm import bpe_lexicon, decontaminate, jaccard_join, quality_rules, secret_scan
from runway.llm.queries import tokenizer_file
from runway.session import read_table, run_location


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that five-word shingles link at 80 percent similarity."""
    return jaccard_join.keep_one_per_component(docs, n=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontaminate.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters of the changed texts anew."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    vocabulary = bpe_lexicon.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    return bpe_lexicon.encode_documents(docs, vocabulary, bpe_lexicon.build_lexicon(docs, vocabulary))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
