"""Scoring texts for toxicity by the words that toxic texts use, also where they are disguised."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.llm.columns import cut
from ripewatch.llm.deobfuscate import Restorer, letter_runs, log_odds
from ripewatch.llm.word_memo import WordMemo, kept_memo

# Labelled documents to learn from, about: more don't change which words tell.
LEARN_DOCS = 40_000

# What tells a toxic word: its first letters or the whole of it, if at least so many toxic
# documents have it and it is so much more frequent there.
STARTS = range(3, 9)
MIN_DOCS = 5
MIN_RATIO = 8.0
MAX_MARKERS = 20_000

_WORDS = re.compile(r"[^\W\d_]+")


def word_starts(word: str) -> list[str]:
    """A word's beginnings from the shortest up, and the word with an end mark."""
    return [word[:n] for n in STARTS if n <= len(word)] + [word + "$"]


def token_uses(text: str) -> dict[str, int]:
    """How often a text has each of its tokens, up to a twentieth of them all.

    So a text that repeats one word over and over isn't judged by that word alone.
    """
    tokens = text.split()
    most = 1 + len(tokens) // 20
    return {token: min(n, most) for token, n in Counter(tokens).items()}


class _TokenWords(WordMemo):
    """The restored words of tokens."""

    def __init__(self, restorer: Restorer) -> None:
        super().__init__()
        self.restorer = restorer

    def work_out(self, token: str) -> list[str]:
        return _WORDS.findall(self.restorer.token(token))


class _TokenValues(_TokenWords):
    """What each token adds to a text's log-odds of being toxic."""

    def __init__(self, restorer: Restorer, markers: dict[str, float], plain: float) -> None:
        super().__init__(restorer)
        self.markers, self.plain = markers, plain

    def work_out(self, token: str) -> float:
        return sum(map(self.value, super().work_out(token)))

    def value(self, word: str) -> float:
        """The value of the longest known start of a word."""
        return next((self.markers[s] for s in reversed(word_starts(word)) if s in self.markers), self.plain)

    def total(self, text: str) -> float:
        """The values of all tokens of a text, added up."""
        return sum(n * self[token] for token, n in token_uses(self.restorer.joined(text)).items())


def _word_evidence(known: DataFrame, restorer: Restorer) -> DataFrame:
    """Per word start, in how many toxic and clean documents it is, and its uses there.

    The empty start stands for all words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words_of, found = _TokenWords(restorer), {}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                uses = Counter({"": 0})
                for token, n in token_uses(restorer.joined(text)).items():
                    for word in words_of[token]:
                        for start in ("", *word_starts(word)):
                            uses[start] += n
                for start, n in uses.items():
                    row = found.setdefault(start, [0, 0, 0, 0])
                    row[2 * toxic] += 1
                    row[2 * toxic + 1] += n
        yield pd.DataFrame([(s, *row) for s, row in found.items()],
                           columns=["start", "clean_docs", "clean", "toxic_docs", "toxic"])

    columns = ("clean_docs", "clean", "toxic_docs", "toxic")
    return known.mapInPandas(count, "start string, " + ", ".join(f"{c} long" for c in columns)).groupBy("start").agg(
        *(F.sum(c).alias(c) for c in columns))


def learn_markers(known: DataFrame, restorer: Restorer) -> tuple[dict[str, float], float, float]:
    """Word starts that tell toxic texts with their log-odds, the log-odds of any other word, and
    those of a text without words.

    ``known`` has ``text`` without nulls and ``toxic``, 0 or 1.
    """
    evidence = cut(_word_evidence(known, restorer))
    total = evidence.where("start = ''").first()
    if total is None or not (total["toxic"] and total["clean"]):
        return {}, 0.0, math.log(((total["toxic_docs"] if total else 0) + 0.5) / ((total["clean_docs"] if total else 0) + 0.5))
    scale = total["clean"] / total["toxic"]
    ratio = (F.col("toxic") + 0.5) * F.lit(scale) / (F.col("clean") + 0.5)
    telling = evidence.where((F.col("start") != "") & (F.col("toxic_docs") >= MIN_DOCS) & (ratio >= MIN_RATIO))
    best = telling.orderBy(F.desc(F.col("toxic_docs") * F.log(ratio)), "start").limit(MAX_MARKERS)
    markers = {start: math.log(value) for start, value in best.select("start", ratio).collect()}

    key = uuid.uuid4().hex

    @F.pandas_udf("long")
    def marked(texts: pd.Series) -> pd.Series:
        values = kept_memo(key, lambda: _TokenValues(restorer, dict.fromkeys(markers, 1.0), 0.0))
        return pd.Series([int(values.total(t)) for t in texts], dtype="int64")

    uses = dict(known.groupBy("toxic").agg(F.sum(marked("text"))).collect())
    rates = [(uses.get(k, 0) + 0.5) / (total[c] + 1) for k, c in enumerate(("clean", "toxic"))]
    plain = math.log((1 - rates[1]) / (1 - rates[0]))
    return markers, plain, math.log((total["toxic_docs"] + 0.5) / (total["clean_docs"] + 0.5))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text",
                   into: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic, in the column ``into``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  Words are learnt from
    about ``LEARN_DOCS`` of the labelled documents for which ``learn``, a condition on ``docs``,
    holds; equal texts count once.  Disguised words are restored before anything is counted or
    scored, with a character model of all texts.

    Null and empty texts get the share of toxic documents among those learnt from.  If there are
    no labels of both kinds, all texts get the same score.  Repeated rows get equal scores.
    """
    session = docs.sparkSession
    restorer = Restorer(log_odds(letter_runs(docs, text)))
    marks = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").alias("marked")).agg(F.max("toxic").alias("toxic"))
    fit = docs.where(learn).select(F.col(doc_id).alias("marked"), F.coalesce(text, F.lit("")).alias("text"))
    rate = LEARN_DOCS / max(marks.count(), LEARN_DOCS)
    chosen = marks.where(F.pmod(F.xxhash64("marked"), F.lit(1_000_000)) < rate * 1_000_000)
    known = cut(fit.join(F.broadcast(chosen), "marked").groupBy("text").agg(F.max("toxic").alias("toxic")))
    markers, plain, empty = learn_markers(known, restorer)
    model = session.sparkContext.broadcast((restorer, markers, plain))
    key = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        values = kept_memo(key, lambda: _TokenValues(*model.value))
        for texts in batches:
            odds = (empty + values.total(t or "") for t in texts)
            yield pd.Series([1 / (1 + math.exp(-o / (1 + abs(o) / 30))) for o in odds], dtype="float64")

    return docs.withColumn(into, score(text))
