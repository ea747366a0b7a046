"""How filters interact: what each removes, alone and after others, in every order."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ripewatch.llm.columns import cut, join_counted

# The five filters, one letter each: few words, few different words, many capitals, symbols,
# and a copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

# Texts that more than one in ten thousand documents hold: at most ten thousand texts, whose
# copies are compared in SPREAD tasks each.
COMMON_SHARE = 10_000
COMMON_ROWS = 1_000
SPREAD = 64


def text_faults(text: str) -> int:
    """The filters A to D that reject a text, as bits from the lowest up."""
    raw = text.encode()
    words = raw.split()  # at the six ASCII white-space characters, as these are bytes
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return (len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1 | (
        100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2 | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3


@F.pandas_udf(IntegerType())
def _faults(texts: pd.Series) -> pd.Series:
    return texts.map(text_faults)


def later_copies(texts: DataFrame) -> DataFrame:
    """``(doc_id, hash)`` of the rows whose text a smaller ``doc_id`` also has.

    ``texts`` has the columns ``doc_id``, ``text`` without nulls, and ``hash``, a hash of it.
    Each text that occurs again is compared with its first document only, which decides it for
    all.  The copies of common texts are spread over many tasks.
    """
    sizes = cut(texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"))
    limit = max(COMMON_ROWS, texts.count() // COMMON_SHARE)
    common = sizes.where(F.col("n") > limit).select("hash", F.lit(True).alias("common"))
    part = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(0).cast("int")
    parts = F.when(F.col("n") > limit, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    places = sizes.select("hash", F.explode(parts).alias("part"))
    rows = texts.join(F.broadcast(common), "hash", "left").select("doc_id", "text", "hash", part.alias("part"))
    again = join_counted(rows, places, ["hash", "part"], "left_semi")
    first = again.groupBy("hash", "text").agg(F.min("doc_id").alias("first"))
    first = first.join(places, "hash")
    same = [again[c] == first[c] for c in ("hash", "part", "text")]
    return again.join(first, [*same, first["first"] < again["doc_id"]], "left_semi").select("doc_id", "hash")


def interactions(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes in every order of them, from how many documents fail which.

    ``judged`` has ``part``, ``fails`` (one bit per letter of ``filters``, from the lowest up),
    and the counts ``n``, ``good`` and ``toxic``.  One row per part, order and step:
    ``kept`` after the step, ``removed`` in it, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost``, and
    ``shapley``, what the filter removes at its step, summed over all orders.
    """
    bit = {letter: 1 << i for i, letter in enumerate(filters)}
    steps = [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"),
                      F.lit(bit[order[i]]).alias("own"), F.lit(sum(bit[x] for x in order[:i])).alias("earlier"))
             for order in permutations(filters) for i in range(len(order))]
    combined = judged.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    rows = combined.select("*", F.explode(F.array(*steps)).alias("s")).select("*", "s.*")
    fails = F.col("fails").bitwiseAND(F.col("own")) > 0
    before = F.col("fails").bitwiseAND(F.col("earlier")) > 0
    # In each order, a document goes at the first of the filters it fails: each is first equally often.
    orders = F.lit(factorial(len(filters))) / F.bit_count("fails")

    def total(count: Column, when: Column, name: str) -> Column:
        return F.sum(F.when(when, count).otherwise(0)).cast("long").alias(name)

    n = F.col("n")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(n, ~fails & ~before, "kept"), total(n, fails & ~before, "removed"), total(n, fails & before, "redundant"),
        total(n, F.col("fails") == F.col("own"), "unique_fails"),
        total(F.col("good"), fails & ~before, "good_lost"), total(F.col("toxic"), fails & ~before, "toxic_lost"),
        total(F.round(n * orders), fails, "shapley"))


def filter_audit(docs: DataFrame, labels: DataFrame, part: str = "lang", doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """What five common filters remove from each part of ``docs``, in each of their 120 orders.

    The columns are those of ``interactions``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``, where 1 marks documents that are good or toxic.  A null part is the empty string.
    Null texts are empty, and equal to each other.  Rows that repeat an id and its text are
    counted each but aren't copies of each other; a null id has no earlier document.  Without
    documents there are no rows.
    """
    held = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    copies = later_copies(held.select("doc_id", "text", "hash"))
    rows = cut(held.select("doc_id", "hash", "part", _faults("text").alias("fails")))
    failures = rows.where("fails > 0").select("doc_id", "hash", "fails").union(
        copies.select("doc_id", "hash", F.lit(1 << 4))).groupBy("doc_id", "hash").agg(
        F.bit_or("fails").alias("fails")).toDF("failed", "failed_hash", "all")
    marks = labels.groupBy(F.col("doc_id").alias("marked")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = rows.join(failures, F.col("doc_id").eqNullSafe(F.col("failed")) & (F.col("hash") == F.col("failed_hash")),
                       "left").join(marks, F.col("doc_id") == F.col("marked"), "left")
    return interactions(judged.select(
        "part", F.coalesce("all", F.lit(0)).alias("fails"), F.lit(1).alias("n"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))
