"""The text operators applied to whole tables, with production settings."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripewatch.llm.backoff_lm import score_texts
from ripewatch.llm.bpe_counts import token_counts
from ripewatch.llm.columns import cut, read
from ripewatch.llm.filter_audit import filter_audit
from ripewatch.llm.golay_simhash import fingerprints, link_fingerprints
from ripewatch.llm.host_quality import base_failed, judge_signals, text_signals
from ripewatch.llm.html_layout import visible_text
from ripewatch.llm.importance import importance_sample
from ripewatch.llm.line_dedup import dedup_lines
from ripewatch.llm.packing import pack
from ripewatch.llm.template_leaks import find_leaks
from ripewatch.llm.toxicity import score_toxicity
from ripewatch.llm.url_rules import url_verdicts

WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_ID = 2

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address may be used, and the rule that says so."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return url_verdicts(pages, "url", BLOCKED, ALLOWED, into="v").select("page_id", "v.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rules and the verdict with the host's record for each document."""
    docs = read(spark, root, "documents")
    signals = cut(docs.select("doc_id", "source", text_signals(F.col("text")).alias("s")))
    return judge_signals(signals, "source", "s", "kept").select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines",
        "s.n_repeat_words", base_failed(F.col("s")).alias("base_failed"), "kept")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    counted = token_counts(docs, "text", vocabulary(WORD_VOCABULARY))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def page_visible_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of each web page."""
    return visible_text(read(spark, root, "pages").select("page_id", "url", "html")).drop("html")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id in its group of near-duplicates."""
    docs = read(spark, root, "documents")
    prints = cut(docs.select("doc_id", fingerprints(F.col("text"), 3).alias("print")))
    groups = link_fingerprints(prints, "print")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first")).join(groups, "print")
    ids = first.groupBy("group").agg(F.min("first").alias("component_id"))
    named = first.join(ids, "group").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its ids' checksum."""
    packed = pack(read(spark, root, "documents"), vocabulary(WORD_VOCABULARY), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items each document contains, as they are or with other values."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents with each repeated or nearly repeated line left in one place only."""
    return dedup_lines(read(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability under a model of the collection; a fifth is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(read(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each document's weight under the benchmark's word use, and the rank of those drawn by it."""
    return importance_sample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order of them."""
    return filter_audit(read(spark, root, "documents"), read(spark, root, "labels"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; the labels of a fifth are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scored = score_toxicity(docs, read(spark, root, "labels"), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
