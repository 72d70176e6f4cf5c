"""Whole-table jobs of this package: each takes a session and the folder of the landed tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm import (bpe_lexicon, decontaminate, filter_audit, jaccard_join, main_text, merkle_manifest, quality_classifier, quality_rules, secret_scan,
                        simhash_index, token_blocks, url_reputation, warc)
from runway.session import read_table, run_location


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the component that three-word shingles link them to at 90 percent similarity."""
    docs = read_table(spark, tables_dir, "documents")
    return jaccard_join.near_duplicate_components(docs, n=3, percent=90).select("doc_id", "n_shingles", "component_id")


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = bpe_lexicon.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    lexicon = bpe_lexicon.build_lexicon(docs, vocabulary)
    tokens = spark.sparkContext.broadcast(bpe_lexicon.token_texts(vocabulary))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(2)
            offsets = held.offsets.to_numpy()
            ids = np.split(held.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]], offsets[1:-1] - offsets[0])
            texts = bpe_lexicon.decode_ids(ids, tokens.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return bpe_lexicon.encode_documents(
        docs, vocabulary, lexicon, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.coalesce(F.size("leak_words"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", F.col("leak_n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"), F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token blocks, read them back, and return place and checksum of each document."""
    docs = read_table(spark, tables_dir, "documents")
    path = run_location(spark, "token-blocks")
    token_blocks.write_token_blocks(docs, bpe_lexicon.read_vocabulary(tokenizer_file("byte_bpe_50k.json")), path)
    return token_blocks.read_token_blocks(
        spark, path, "ids_crc32 long", lambda ids: {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())})


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    judged = quality_rules.judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col(f"rules.{n}") for n in names], "base_failed", "kept", "ratio")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [name for name, *_ in secret_scan.PATTERNS]
    counts = [F.size(F.filter(F.col("secrets.kind"), lambda x: x == F.lit(kinds.index(name)))).cast("long").alias(f"n_{name}") for name in kinds]
    base = F.filter("secrets", lambda s: s["kind"] < len(kinds))
    return found.select("doc_id", *counts, F.sha2(secret_scan.written_spans(base), 256).alias("base_sha256"),
                        secret_scan.written_spans(F.col("secrets")).alias("spans"))


#: Verdicts for hosts and paths that need no evidence.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score_documents(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return what each record holds."""
    path = run_location(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url.

    The number in a url's path is the id of the document that the page shows,
    so that document's label is the page's outcome: bad if it is of low quality
    or toxic.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    shown = F.expr("try_cast(nullif(regexp_extract(url, '://[^?#]*/([0-9]+)', 1), '') AS BIGINT)")
    outcomes = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id", "left").select("url", "bad")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = main_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove per source in each of their 120 orders.

    A: under 200 words; B: under half of the words differ; C: over 2 percent
    capitals; D: symbols; E: a smaller id has the same text.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return filter_audit.audit_filters(filter_audit.failure_counts(docs, labels, F.col("source")), "ABCDE")


def tamper_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, and whether each still verifies.

    Every second document, by a checksum of its id, is checked with the line
    breaks of its text deleted, so those that had any must fail.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    seen = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaf, seen_leaf = (merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
                       for text in (F.col("text"), seen))
    found = merkle_manifest.build_manifest(docs, F.col("source"), F.col("doc_id"), leaf, [F.col("doc_id"), seen_leaf.alias("seen_leaf")])
    folded = found.withColumn("folded_root", merkle_manifest.fold(F.col("seen_leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their fingerprint and the group that fingerprints of at most three other bits link them to."""
    found = simhash_index.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
