"""Scoring texts with a word n-gram model that is learnt from the same collection."""

from __future__ import annotations

from array import array

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ripewatch.llm.columns import cut
from ripewatch.llm.word_memo import WordMemo

BLOCK_BYTES = 8_000_000

# Pairs of words that training has so often are states of their own.
STATE_COUNT = 2

# Bytes of an n-gram's hash that are sent; its range is known besides.
SENT_BYTES = 5

# Part of each word's count that goes to unknown words, and how many words after a context
# weigh as much as what is known without it.
DISCOUNT = 0.75
BACKOFF = 100.0

# Added to each count by the plain unigram score.
BASE_COUNT = 0.5

_ODD = np.uint64(1)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class _WordHashes(WordMemo):
    def work_out(self, word: bytes) -> int:
        return xxh64_intdigest(word) & ~1


# No word holds a line break.
_END = xxh64_intdigest(b"\n") & ~1


def _mixed(context: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Odd hashes of tokens after what ``context`` stands for."""
    out = context * _MIX[0] + tokens
    out ^= out >> np.uint64(32)
    out *= _MIX[1]
    out ^= out >> np.uint64(29)
    return out | _ODD


class Block:
    """The tokens of some texts, and the n-grams among them as sorted, distinct hashes.

    Tokens are words with A-Z lower-cased and one end per text.  A text starts in the state
    that an end leaves.  Hashes of single tokens are even, those of a token with the one or two
    before it are odd.  ``tokens`` and ``pairs`` give the n-gram at each place.
    """

    def __init__(self, texts: pd.Series) -> None:
        memo = _WordHashes()
        parts = []
        for text in texts:
            words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space
            words = np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=len(words))
            parts += [words, np.array([_END], dtype=np.uint64)]
        memo.clear()
        self.lengths = np.array([len(p) + 1 for p in parts[::2]])
        self.starts = np.cumsum(self.lengths) - self.lengths
        tokens = np.concatenate(parts)
        self.before = np.arange(len(tokens)) - 1
        self.before[self.starts] = self.starts + self.lengths - 1
        self.later = np.ones(len(tokens), dtype=bool)
        self.later[self.starts] = False
        pairs = _mixed(tokens[self.before], tokens)
        self.grams, where = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        self.tokens, self.pairs = np.split(where.astype(np.int32), 2)

    def counts(self, learn: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the texts marked in ``learn``."""
        use = np.repeat(learn, self.lengths)
        return np.bincount(np.concatenate([self.tokens[use], self.pairs[use]]), minlength=len(self.grams)).astype(np.uint32)

    def triples(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Three words in a row whose both pairs are states: distinct hashes, places and which is at each."""
        often = counts[self.pairs] >= STATE_COUNT
        places = np.flatnonzero(self.later & often & often[self.before])
        hashes = _mixed(self.grams[self.pairs[self.before[places]]], self.grams[self.tokens[places]])
        grams, where = np.unique(hashes, return_inverse=True)
        return grams, places, where.astype(np.int32)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def unseen_words(once: int, twice: int, met: int) -> int:
    """How many words exist that training never saw: Chao's estimate from the rare ones.

    It is at least ``met``, the number of such words in the other texts.
    """
    return max(once * (once - 1) // (2 * (twice + 1)), met, 1)


class Automaton:
    """A backoff automaton over the n-grams of a block that training has seen.

    There is a state for each known word and each frequent pair of words, which stand for what was
    read last, and a root.  A known n-gram is an arc from the state of its first words to that of
    its last, with the log10 probability of its last word.  A state without an arc for the next
    word has a failure arc to the state that forgets the oldest word, with the log10 weight of
    what the state's own arcs leave.  The root takes any other word for an unseen one and stays.

    Probabilities are smoothed from below: after a context seen n times, the state's own counts
    weigh n / (n + BACKOFF), and the shorter context the rest, so they sum to one or less.
    """

    def __init__(self, block: Block, counts: np.ndarray, triples: np.ndarray, total: int, distinct: int,
                 unseen: int) -> None:
        size, tokens, pairs, before = len(block.grams), block.tokens, block.pairs, block.before
        self.words = size
        self.unseen = float(np.log10(DISCOUNT * distinct / unseen / total if total else 1 / unseen))
        words, at_word = np.unique(tokens, return_index=True)
        twos, at_two = np.unique(pairs, return_index=True)
        _, places, where = block.triples(counts)
        threes, at_three = np.unique(where, return_index=True)
        at_word, at_two = at_word[counts[words] > 0], at_two[counts[twos] > 0]
        threes, at_three = threes[triples[threes] > 0], places[at_three[triples[threes] > 0]]
        words, twos = tokens[at_word], pairs[at_two]

        often = counts[twos] >= STATE_COUNT
        known = np.concatenate([words, twos[often]])
        states = np.zeros(size, dtype=np.int64)
        states[known] = np.arange(1, len(known) + 1)
        self.failure = array("q", np.concatenate([np.zeros(len(words) + 1, dtype=np.int64), states[tokens[at_two[often]]]]))
        self.weight = array("d", np.concatenate([[0.0], np.log10(BACKOFF / (counts[known] + BACKOFF))]))

        # From short to long n-grams, as each leans on the one without its first word.
        chance = np.zeros(size)
        chance[words] = (counts[words] - DISCOUNT) / max(total, 1)
        first = tokens[before[at_two]]
        chance[twos] = (counts[twos] + BACKOFF * chance[tokens[at_two]]) / (counts[first] + BACKOFF)
        context = pairs[before[at_three]]
        long = (triples[threes] + BACKOFF * chance[pairs[at_three]]) / (counts[context] + BACKOFF)
        after_two = np.where(often, states[twos], states[tokens[at_two]])
        keys = np.concatenate([words, states[first] * size + tokens[at_two], states[context] * size + tokens[at_three]])
        self.targets = array("q", np.concatenate([states[words], after_two, states[pairs[at_three]]]))
        self.gains = array("d", np.log10(np.concatenate([chance[words], chance[twos], long])))
        self.arcs = dict(zip(keys.tolist(), range(len(keys))))

    def walk(self, words: list[int], state: int = 0) -> float:
        """The log10 probability of a text, read from left to right from ``state`` on."""
        arc_of, size, total = self.arcs.get, self.words, 0.0
        weight, failure, gains, targets = self.weight, self.failure, self.gains, self.targets
        for word in words:
            while (arc := arc_of(state * size + word)) is None and state:
                total += weight[state]
                state = failure[state]
            if arc is None:
                total += self.unseen
            else:
                total += gains[arc]
                state = targets[arc]
        return total

    def scores(self, block: Block) -> list[float]:
        """The log10 probability of each text of the block."""
        words, end = block.tokens.tolist(), int(block.tokens[-1])
        start = self.arcs.get(end)
        start = 0 if start is None else self.targets[start]
        return [self.walk(words[i:i + n], start) for i, n in zip(block.starts.tolist(), block.lengths.tolist())]


def _sent(grams: np.ndarray) -> bytes:
    """The low bytes of hashes."""
    return grams.view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes()


def _received(sent: bytes) -> np.ndarray:
    out = np.zeros((len(sent) // SENT_BYTES, 8), dtype=np.uint8)
    out[:, :SENT_BYTES] = np.frombuffer(sent, dtype=np.uint8).reshape(-1, SENT_BYTES)
    return out.view(np.uint64).ravel()


def _split(grams: np.ndarray, counts: np.ndarray, number: int, buckets: int) -> pd.DataFrame:
    """Sorted n-grams and their counts in a block, by range of the hash."""
    edges = [-(-(b << 64) // buckets) for b in range(1, buckets)]
    cuts = [0, *np.searchsorted(grams, np.array(edges, dtype=np.uint64)), len(grams)]
    rows = [(b, number, _sent(grams[i:j]), counts[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
    return pd.DataFrame(rows, columns=["bucket", "block", "grams", "counts"])


def _joined(answers: pd.DataFrame, long: bool) -> np.ndarray:
    """The counts that a block asked for, in its order."""
    parts = answers[answers["long"] == long].sort_values("bucket")["counts"]
    return np.concatenate([np.zeros(0, dtype=np.uint32), *(np.frombuffer(c, dtype=np.uint32) for c in parts)])


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Each block's n-grams of one hash range with their counts over all blocks."""
    grams = np.concatenate([_received(g) for g in rows["grams"]])
    counts = np.concatenate([np.frombuffer(c, dtype=np.uint32) for c in rows["counts"]])
    distinct, where = np.unique(grams, return_inverse=True)
    sums = np.bincount(where, weights=counts, minlength=len(distinct)).astype(np.int64)
    single = sums[distinct & _ODD == 0]
    sizes = {"total": single.sum(), "distinct": (single > 0).sum(), "once": (single == 1).sum(),
             "twice": (single == 2).sum(), "met": (single == 0).sum()}
    ends = np.cumsum([len(g) // SENT_BYTES for g in rows["grams"]])[:-1]
    return pd.DataFrame({
        "block": rows["block"], "bucket": rows["bucket"],
        "counts": [c.tobytes() for c in np.split(sums[where].astype(np.uint32), ends)],
        **{name: [int(n), *[0] * (len(rows) - 1)] for name, n in sizes.items()}, "all": 1})


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model learnt from those where ``learn`` holds.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigrams with 0.5 added to each count) and ``score``.
    ``base_score`` takes all words that training never saw for one unknown word; ``score``
    gives each of them an even share.

    The model is never held in one place.  Texts are dealt to blocks; each block asks for the
    counts of its own n-grams, which are added up over all blocks by hash range and sent
    back, so a task holds what its texts need.  First come words and pairs, then three words in
    a row where both pairs are frequent.

    Null and empty texts have only their end token; a null ``learn`` counts as true.  With no
    training texts, all words are equally likely.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(learn, F.lit(True)).alias("learn"),
                       F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    ranges = 1 + blocks // 2
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
                            ).repartition(blocks, "block")

    def ask(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        block = Block(texts["text"])
        return _split(block.grams, block.counts(texts["learn"].to_numpy(dtype=bool)), int(key[0]), ranges)

    def ask_long(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(texts["text"])
        grams, places, where = block.triples(_joined(answers, False))
        learn = np.repeat(texts["learn"].to_numpy(dtype=bool), block.lengths)[places]
        counts = np.bincount(where[learn], minlength=len(grams)).astype(np.uint32)
        return _split(grams, counts, int(texts["block"].iloc[0]), ranges)

    def answer(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(texts["text"])
        counts = _joined(answers, False)
        total, distinct, once, twice, met = (
            int(answers[n].iloc[0]) for n in ("train_tokens", "train_words", "once", "twice", "met"))
        seen = counts[block.tokens]
        base = np.log10((seen + BASE_COUNT) / (total + BASE_COUNT * (distinct + 1)))
        automaton = Automaton(block, counts, _joined(answers, True), total, distinct, unseen_words(once, twice, met))
        return pd.DataFrame({
            "doc_id": texts["doc_id"], "learn": texts["learn"], "n_tokens": block.lengths,
            "n_known": block.per_text((seen > 0).astype(np.int64)), "train_tokens": total,
            "base_score": block.per_text(base), "score": automaton.scores(block)})

    asked, sums = "bucket int, block int, grams binary, counts binary", (
        "block int, bucket int, counts binary, total long, distinct long, once long, twice long, met long, all int")
    short = cut(dealt.groupBy("block").applyInPandas(ask, asked).groupBy("bucket").applyInPandas(_add_up, sums)
                .withColumn("long", F.lit(False)))
    long = dealt.groupBy("block").cogroup(short.groupBy("block")).applyInPandas(ask_long, asked).groupBy(
        "bucket").applyInPandas(_add_up, sums).withColumn("long", F.lit(True))
    totals = short.groupBy("all").agg(
        F.sum("total").alias("train_tokens"), F.sum("distinct").alias("train_words"),
        *(F.sum(n).alias(n) for n in ("once", "twice", "met")))
    answers = short.union(long).drop("total", "distinct", "once", "twice", "met").join(
        F.broadcast(totals), "all").drop("all")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        answer, f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")
