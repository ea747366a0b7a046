"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ripewatch.llm.columns import cut, free_name, join_counted
from ripewatch.llm.components import connected_components

HASH_SEED = 42
MAX_BITS = 2

# Generator polynomial of the perfect binary Golay code: 12 data bits, 11 check bits.  Every
# 23-bit word lies within three bits of exactly one codeword.
GENERATOR = 0b101011100011

# Position and width of the fingerprint's three segments.
SEGMENTS = ((42, 22), (21, 21), (0, 21))

# Members of one key above which links are found through shared one-bit neighbours.
PAIRED_MEMBERS = 64

_CHUNK = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed long; 0 for a text without words."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (GENERATOR << bit - 11)
    return words


def _corrections() -> np.ndarray:
    """For each of the 2,048 remainders the error of at most three bits that leaves it."""
    bits = 1 << np.arange(23)
    errors = {0, *(int(a | b | c) for a in bits for b in bits for c in bits)}
    errors = np.array(sorted(errors), dtype=np.int64)
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_syndromes(errors)] = errors
    return table


def codeword_keys(words: np.ndarray, width: int) -> np.ndarray:
    """Indices of the codewords nearest to each word and to each word one bit away from it.

    Two words at most two bits apart have a word within one bit of both, so they share an
    index.  The word's own index comes first; indices repeat.
    """
    near = words[:, None] ^ np.array([0, *(1 << np.arange(width))], dtype=np.int64)
    return (near ^ _corrections()[_syndromes(near)]) >> 11


def search_keys(prints: np.ndarray) -> list[np.ndarray]:
    """Keys under which fingerprints at most ``MAX_BITS`` = 2 bits apart meet.

    Of three segments two errors leave one intact.  A key joins that segment with a nearby
    codeword's index for the next one.
    """
    parts = [(prints >> at) & ((1 << width) - 1) for at, width in SEGMENTS]
    keys = []
    for i, intact in enumerate(parts):
        j = (i + 1) % 3
        near = codeword_keys(parts[j], SEGMENTS[j][1])
        keys.append((np.int64(i) << 34) | (intact[:, None] << 12) | near)
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def close_links(prints: DataFrame) -> DataFrame:
    """Edges between distinct fingerprints, enough to connect all that are 2 bits or less apart.

    ``prints`` has one column of distinct fingerprints.  Members of a key are compared pair by
    pair.  Where a key has more than ``PAIRED_MEMBERS``, each member instead links to the
    smallest one with which it shares a fingerprint within one bit of both: exactly the
    members 2 bits apart or less share one, and the work stays in proportion to the members.
    """
    name = prints.columns[0]

    @F.pandas_udf("array<long>")
    def keys_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(search_keys(batch.to_numpy(dtype=np.int64)), dtype=object)

    keyed = cut(prints.select(F.col(name).alias("p"), F.explode(keys_of(name)).alias("key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = keyed.join(shared, "key")
    few = met.where(F.col("members") <= PAIRED_MEMBERS).select("key", "p")
    pairs = few.select("key", F.col("p").alias("a")).join(
        few.select("key", F.col("p").alias("b")), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    masks = F.array(F.lit(0), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    around = met.where(F.col("members") > PAIRED_MEMBERS).select("p").distinct().select(
        "p", F.explode(masks).alias("mask")).select(
        "p", F.col("p").bitwiseXOR(F.col("mask")).alias("middle"))
    least = around.groupBy("middle").agg(F.min("p").alias("m"), F.count("*").alias("n")).where("n > 1")
    stars = around.join(least, "middle").select(F.col("m").alias("a"), F.col("p").alias("b"))
    return pairs.select("a", "b").union(stars.where("a < b")).distinct()


def link_fingerprints(prints: DataFrame, print_column: str) -> DataFrame:
    """``(print_column, group)`` for each distinct fingerprint; groups link within 2 bits."""
    distinct = prints.select(print_column).distinct()
    groups = connected_components(close_links(distinct))
    return distinct.join(groups.withColumnRenamed("node", print_column), print_column, "left").select(
        print_column, F.coalesce("component", print_column).alias("group"))


def near_dedup(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
               shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates.

    Documents whose fingerprints differ by at most 2 bits are linked, and links chain.  The
    document with the smallest ``doc_id`` stays (a null id counts as the largest), then that
    with the smallest text hash; of rows that agree in both, one stays.  Texts without words,
    null ones included, form one group.  Texts count whole, however long.  All columns are kept
    as they are; no documents give no rows.
    """
    key = free_name(docs, "row")
    keyed = docs.withColumn(key, F.xxhash64(doc_id, text))
    rows = cut(keyed.select(F.col(doc_id).alias("id"), key,
                            fingerprints(F.col(text), shingle_words).alias("print")))
    grouped = rows.join(link_fingerprints(rows, "print"), "print")
    order = F.struct(F.col("id").isNull().alias("last"), "id", key)
    first = grouped.groupBy("group").agg(F.min(order).alias("first"))
    fate = cut(grouped.join(first, "group").groupBy(key).agg(
        F.max(F.col("first")[key] == F.col(key)).alias("stays"), F.count("*").alias("rows")))
    gone = fate.where("not stays").select(key)
    left = join_counted(keyed, gone, [key], "left_anti")
    again = fate.where("stays and rows > 1").select(key)
    if not again.isEmpty():
        left = join_counted(left, again, [key], "left_anti").union(
            join_counted(left, again, [key], "left_semi").dropDuplicates([key]))
    return left.drop(key)
