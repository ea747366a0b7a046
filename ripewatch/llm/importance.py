"""Drawing the documents that read most like a target collection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.llm.columns import cut
from ripewatch.llm.nth_key import nth_key

BUCKETS = 10_000
LONGEST = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# Log-ratios count in thousandths, so that sums don't depend on their order.
SCALE = 1000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.  In UTF-8 the
# latter consist of bytes from 128 up, so a text can be cut byte by byte.
_KEPT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def text_features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """A text's number of words, and its runs of up to ``longest`` words, A to Z in lower case."""
    words = (text or "").encode().translate(_KEPT).split()
    runs = [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), words + runs


def hashed(text: Column, buckets: int, longest: int) -> Column:
    """``n_words`` of a text and the packed ``buckets`` of its features, repeats included."""
    @F.pandas_udf("n_words long, buckets binary")
    def pack(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            n, found = text_features(text, longest)
            ids = np.fromiter(map(crc32, found), "<u4", len(found)) % buckets
            out.append((n, ids.astype(_width(buckets)).tobytes()))
        return pd.DataFrame(out, columns=["n_words", "buckets"])

    return pack(text)


def _width(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(rows: DataFrame, column: str, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; each task adds up its own first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, "int64")
        for batch in batches:
            for packed in batch[column]:
                total += np.bincount(np.frombuffer(packed, _width(buckets)), minlength=buckets)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    sums = np.zeros(buckets, "int64")
    for bucket, n in rows.select(column).mapInPandas(count, "bucket int, n long").groupBy("bucket").sum("n").collect():
        sums[bucket] = n
    return sums


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the log-ratio of its smoothed share in the target to that in the corpus."""
    buckets, n_corpus, n_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1) * (n_corpus + buckets) / ((s + 1) * (n_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], "int64")


def _luck(doc_id: Column, seed: int) -> Column:
    """Gumbel noise from a hash of the id: the highest sums are a draw by weight without return."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    part = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log(part)))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                      buckets: int = BUCKETS, longest: int = LONGEST, seed: int = SEED,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's weight under the target's word use, and its rank if it is drawn.

    One row per document: ``doc_id``, ``n_features``, ``weight`` (the sum of its features'
    log-ratios, in thousandths), ``score`` (weight plus noise) and ``rank``.  Of the documents
    with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down: those of
    the highest scores, ties going to the smaller id.  The others have no rank.

    ``doc_id`` holds whole numbers; null ones come last in ties.  Null and empty texts have no
    features and weight 0; of very long texts every word counts.  Rows that repeat an id are
    documents of their own.  If rows of one id and score lie across the cut, all are drawn.  An
    empty target is one that holds each bucket equally; no documents give no rows.
    """
    rows = cut(docs.select(F.col(doc_id).alias("doc_id"), hashed(F.col(text), buckets, longest).alias("f"))
               .select("doc_id", "f.*"))
    wanted = target.select(hashed(F.col(text), buckets, longest)["buckets"].alias("buckets"))
    gain = gains(bucket_counts(rows, "buckets", buckets), bucket_counts(wanted, "buckets", buckets))
    width = _width(buckets)

    @F.pandas_udf("n_features long, weight long")
    def weigh(packed: pd.Series) -> pd.DataFrame:
        ids = [np.frombuffer(p, width) for p in packed]
        return pd.DataFrame({"n_features": [len(i) for i in ids], "weight": [int(gain[i].sum()) for i in ids]})

    scored = cut(rows.select("doc_id", (F.col("n_words") >= min_words).alias("fit"), weigh("buckets").alias("w"))
                 .select("doc_id", "fit", "w.*", (F.col("w.weight") + _luck(F.col("doc_id"), seed)).alias("score")))
    key = [-F.col("score"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 2))]
    fit = scored.where("fit")
    n = percent * fit.count() // 100
    none = F.lit(None).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n:
        return scored.select(*columns, none)
    a, b = nth_key(fit.select(*key), n)
    drawn = F.col("fit") & ((key[0] < a) | ((key[0] == a) & (key[1] <= b)))
    return ranked(scored.where(drawn), key).select(*columns, "rank").union(
        scored.where(~drawn).select(*columns, none))


def ranked(rows: DataFrame, key: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 in the order of ``key``, sorted in many tasks."""
    place = F.monotonically_increasing_id()
    # Once written, a row's number holds its task and its place within that.
    held = cut(rows.repartitionByRange(*key).sortWithinPartitions(*key)).withColumn("__place", place)
    task, at = F.shiftright("__place", 33), F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    offsets, before = [], 0
    for number, n in sorted(held.groupBy(task.alias("task")).count().collect()):
        offsets.append((number, before))
        before += n
    starts = rows.sparkSession.createDataFrame(offsets, "task long, before long")
    return held.withColumn("task", task).join(F.broadcast(starts), "task").withColumn(
        "rank", F.col("before") + at + 1).drop("task", "before", "__place")
