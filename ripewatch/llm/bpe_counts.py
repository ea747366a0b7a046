"""Token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripewatch.llm.word_memo import WordMemo, drops_spaces, split_words


class Merges:
    """The merge rules of a byte-pair vocabulary, with its symbols as numbers."""

    def __init__(self, merges: list[tuple[str, str]], symbols: dict[str, int]) -> None:
        self.symbols = symbols
        self.size = len(symbols)
        self.ranks = {symbols[a] * self.size + symbols[b]: rank for rank, (a, b) in enumerate(merges)}
        self.made = [symbols[a + b] for a, b in merges]

    def merged_length(self, piece: list[str]) -> int:
        """Symbols left when the lowest-ranked adjacent pair is merged until none is left.

        The symbols form a doubly linked list; a heap holds the mergeable pairs by rank, then
        position.  A pair that has changed since it was pushed no longer has its rank and is
        skipped.
        """
        size, ranks, made = self.size, self.ranks, self.made
        ids = [self.symbols[s] for s in piece]
        left = len(ids)
        heap = [(rank, i) for i in range(left - 1)
                if (rank := ranks.get(ids[i] * size + ids[i + 1])) is not None]
        if not heap:
            return left
        heapq.heapify(heap)
        after = [*range(1, left), -1]
        before = [*range(-1, left - 1)]
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j < 0 or ids[i] < 0 or ranks.get(ids[i] * size + ids[j]) != rank:
                continue
            ids[i] = new = made[rank]
            ids[j] = -1
            after[i] = k = after[j]
            left -= 1
            if k >= 0:
                before[k] = i
                if (rank := ranks.get(new * size + ids[k])) is not None:
                    heapq.heappush(heap, (rank, i))
            h = before[i]
            if h >= 0 and (rank := ranks.get(ids[h] * size + new)) is not None:
                heapq.heappush(heap, (rank, h))
        return left


class _PieceLengths(WordMemo):
    """Tokens of pieces that the vocabulary merges within."""

    def __init__(self, merges: Merges, end_of_word: str) -> None:
        super().__init__()
        self.merges, self.end_of_word = merges, end_of_word

    def work_out(self, piece: str) -> int:
        return self.merges.merged_length([*piece[:-1], piece[-1] + self.end_of_word])


class TokenCounter(WordMemo):
    """Counts the tokens of texts under a byte-pair vocabulary; remembers words it has seen.

    The vocabulary's own library normalises and splits the text; the merging is done here.
    Where white space leaves no trace in the tokens, texts are counted word by word and each
    new word is worked out once.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        parsed = json.loads(spec)
        model, tokenizer = parsed["model"], Tokenizer.from_str(spec)
        plain = not any(model.get(k) for k in ("dropout", "byte_fallback", "ignore_merges",
                                               "continuing_subword_prefix"))
        if model["type"] != "BPE" or not plain:
            raise ValueError("only plain byte-pair vocabularies can be counted")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.lengths = _PieceLengths(Merges(merges, model["vocab"]),
                                     model.get("end_of_word_suffix") or "")
        normalizer = tokenizer.normalizer
        self.normalize = normalizer.normalize_str if normalizer else str
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        special = [t["content"] for t in parsed["added_tokens"]]
        if any(t["normalized"] for t in parsed["added_tokens"]):
            raise ValueError("added tokens must match their plain text")
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))
                                  or r"(?!)")
        self.by_word = drops_spaces(spec)

    def work_out(self, word: str) -> int:
        parts = self.special.split(word)
        count = len(parts) - 1
        for part in filter(None, parts):
            count += sum(self.lengths[p] for p, _ in self.pieces(self.normalize(part)))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; 0 for null."""
        if not text:
            return 0
        return sum(map(self.__getitem__, split_words(text) if self.by_word else [text]))


def token_counts(docs: DataFrame, text: Column | str, tokenizer: str,
                 into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in the long column ``into``.

    ``tokenizer`` is the path of a ``tokenizers`` file with a byte-pair vocabulary, read on
    Spark's driver and broadcast.  Begin and end tokens are not counted; special strings in a
    text count as their one token.  A null text has 0 tokens.  A column named ``into`` is
    replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(spec.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(into, count(F.col(text) if isinstance(text, str) else text))
