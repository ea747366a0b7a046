"""Packing documents into training sequences that hold their sources in set proportions."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripewatch.llm.columns import cut
from ripewatch.llm.word_memo import WordMemo, drops_spaces, kept_memo, parts_words, split_words, word_parts

# Tokens that one task packs, and tokens it gathers before it fills windows.
SHARD_TOKENS = 8_000_000
QUEUED_TOKENS = 2_000_000
ROWS_OUT = 20_000


class WordIds(WordMemo):
    """Token ids of words as packed little-endian 32-bit numbers."""

    def __init__(self, spec: str) -> None:
        super().__init__()
        self.encode = Tokenizer.from_str(spec).encode
        self.by_word = drops_spaces(spec)
        self.by_part = self.by_word and parts_words(spec)

    def work_out(self, word: str) -> bytes:
        return np.array(self.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of many words, worked out with one call."""
        found = self.encode("\n".join(words), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = (4 * np.searchsorted([start for start, _ in found.offsets], ends)).tolist()
        return {word: ids[at:end] for word, at, end in zip(words, [0, *cuts], cuts)}

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of many new words, remembered together with those of their parts."""
        if not self.by_part:
            new = self._encode_words(words)
            for word, value in new.items():
                self.keep(word, value)
            return new
        parts = {word: word_parts(word) for word in words}
        known = {part: self.get(part) for pair in parts.values() for part in pair}
        fresh = [part for part, value in known.items() if value is None]
        if fresh:
            known.update(self._encode_words(fresh))
            for part in fresh:
                self.keep(part, known[part])
        new, fresh = {}, set(fresh)
        for word, (stem, marks) in parts.items():
            new[word] = value = known[stem] + known[marks]
            if stem not in fresh:  # most words with a new stem are never seen again
                self.keep(word, value)
        return new

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        if not text:
            return b""
        if not self.by_word:
            return self.work_out(text)
        words = split_words(text)
        parts = list(map(self.get, words))
        if missing := [i for i, part in enumerate(parts) if part is None]:
            new = self.learn(list({words[i] for i in missing}))
            for i in missing:
                parts[i] = new[words[i]]
        return b"".join(parts)


def _short(ids: bytes) -> bytes:
    """Half the bytes where every id is below 65,536, marked by the first byte."""
    wide = np.frombuffer(ids, dtype="<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else b"\x04" + ids


def token_ids(docs: DataFrame, text: str, tokenizer: str, end_id: int) -> Column:
    """Each text's token ids and ``end_id``, as packed bytes; a null text has only the latter."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    key = uuid.uuid4().hex

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = kept_memo(key, lambda: WordIds(spec.value))
        for texts in batches:
            yield pd.Series([_short(memo.ids(t) + end) for t in texts], dtype=object)

    return encode(text)


class MixturePacker:
    """Deficit round-robin over one queue of documents per source.

    Every window gives each source its share of the tokens as credit.  A source adds as many
    tokens as its credit covers; what a queue cannot fill, the others fill on future credit.
    Credits carry over from window to window, so the proportions hold over time to within a
    token's rounding.  Documents are cut where a window or a source's credit ends.
    """

    def __init__(self, length: int, shares: Mapping[str, float], credit: Mapping[str, float]) -> None:
        self.length, self.shares = length, shares
        self.credit = {s: credit.get(s, 0.0) for s in shares}
        self.queues: dict[str, deque] = {s: deque() for s in shares}
        self.waiting = dict.fromkeys(shares, 0)
        self.queued = 0

    def add(self, source: str, doc: object, tokens: int) -> None:
        self.queues[source].append([doc, 0, tokens])
        self.waiting[source] += tokens
        self.queued += tokens

    def _amounts(self, room: int) -> dict[str, int]:
        ready = [s for s, n in self.waiting.items() if n]
        for s in ready:
            self.credit[s] += self.shares[s] * room
        ready.sort(key=self.credit.__getitem__, reverse=True)
        take, left = {}, room
        for s in ready:
            take[s] = min(max(int(self.credit[s]), 0), self.waiting[s], left)
            left -= take[s]
        for s in sorted(ready, key=lambda s: take[s] - self.credit[s]) if left else ():
            more = min(self.waiting[s] - take[s], left)
            take[s] += more
            left -= more
        for s in ready:
            self.credit[s] -= take[s]
            if take[s] == self.waiting[s]:
                self.credit[s] = 0.0  # an empty queue saves up no credit
        return take

    def window(self, room: int) -> Iterator[tuple[object, int, int, int]]:
        """Pieces ``(doc, start, length, offset)`` that fill ``room`` tokens of those queued."""
        offset = 0
        for source, wanted in self._amounts(room).items():
            queue = self.queues[source]
            self.waiting[source] -= wanted
            self.queued -= wanted
            while wanted:
                head = queue[0]
                n = min(wanted, head[2] - head[1])
                yield head[0], head[1], n, offset
                head[1] += n
                offset += n
                wanted -= n
                if head[1] == head[2]:
                    queue.popleft()

    def windows(self, keep: int) -> Iterator[list[tuple[object, int, int, int]]]:
        """Full windows while more than ``keep`` tokens are queued.

        With ``keep`` 0 the rest, less than a window, goes into windows whose lengths are
        powers of two, so nothing needs padding.
        """
        while self.queued > keep and self.queued >= self.length:
            yield list(self.window(self.length))
        while self.queued and not keep:
            yield list(self.window(1 << self.queued.bit_length() - 1))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096,
         doc_id: str = "doc_id", text: str = "text", source: str = "source",
         mixture: Mapping[str, float] | None = None) -> DataFrame:
    """All documents cut and packed into sequences of at most ``length`` tokens, without padding.

    One row per piece: ``doc_id``; ``start`` and ``length`` in the document's tokens, of which
    there are ``doc_tokens``, ``end_id`` included; ``ids``, little-endian 32-bit numbers;
    ``sequence_id`` and ``offset``, the piece's place.  ``length`` must be a power of two; a few
    sequences at the end of a task's share are shorter powers of two.

    ``mixture`` gives the token share each source should have in every sequence (others share
    what is left over); by default that is its share of all tokens.  As every token is packed,
    a source that runs out early is missing from later sequences.  Documents are dealt to
    tasks at random; a task starts with the credits that the tasks before it leave.

    A null text counts as empty, a document without a source as of source "".
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    rows = cut(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        token_ids(docs, text, tokenizer, end_id).alias("ids")))
    width = F.when(F.substring("ids", 1, 1) == F.lit(b"\x02"), 2).otherwise(4)
    rows = rows.withColumn("tokens", ((F.octet_length("ids") - 1) / width).cast("long"))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    shards = max(1, -(-total // SHARD_TOKENS))
    # The rows were written above, so their numbers stay the same in every pass.
    rows = rows.withColumn("row", F.xxhash64(F.monotonically_increasing_id())).withColumn(
        "shard", F.pmod("row", F.lit(shards)).cast("int"))
    heads = _credits(rows, total, length, mixture or {}).withColumn("row", F.lit(None).cast("long"))
    dealt = rows.unionByName(heads, allowMissingColumns=True).repartitionById(
        shards, F.col("shard")).sortWithinPartitions("shard", F.col("row").asc_nulls_first())
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    return dealt.select("shard", "doc_id", "source", "ids", "tokens", "credits").mapInPandas(
        lambda batches: _pack_rows(batches, length),
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long")


def _credits(rows: DataFrame, total: int, length: int, mixture: Mapping[str, float]) -> DataFrame:
    """Per shard the sources' shares, and the credit that earlier shards leave each of them.

    That is the tokens its share would have given it so far less those it had, at most one
    window's worth, so that a share which the documents can't fill doesn't starve the others.
    """
    counts = rows.groupBy("shard", "source").agg(F.sum("tokens").alias("had"))
    sources = counts.groupBy("source").agg(F.sum("had").alias("all"))
    wish = F.lit(None).cast("double")
    for name, share in mixture.items():
        wish = F.when(F.col("source") == name, F.lit(float(share))).otherwise(wish)
    free = max(0.0, 1.0 - sum(mixture.values()))
    shares = sources.select("source", F.coalesce(
        wish, F.lit(free) * F.col("all") / F.lit(max(total, 1))).alias("share"))
    before = "rows between unbounded preceding and 1 preceding"
    # One row per shard, so a single task adds up their sizes.
    per_shard = counts.groupBy("shard").agg(F.sum("had").alias("size")).select(
        "shard", F.expr(f"coalesce(sum(size) over (order by shard {before}), 0)").alias("packed"))
    grid = counts.join(per_shard, "shard").join(shares, "source")
    had = F.expr(f"coalesce(sum(had) over (partition by source order by shard {before}), 0)")
    owed = F.col("share") * F.col("packed") - had
    return grid.withColumn("credit", F.greatest(F.lit(-1.0 * length), F.least(F.lit(1.0 * length), owed))
                           ).groupBy("shard").agg(F.sort_array(F.collect_list(
                               F.struct("source", "share", "credit"))).alias("credits"))


def _pack_rows(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Pieces of the documents of one or more shards, each led by its row of credits."""
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    out: list[tuple] = []
    packer, number = None, 0

    def fill(keep: int) -> Iterator[pd.DataFrame]:
        nonlocal number, out
        for pieces in packer.windows(keep) if packer else ():
            for (doc, ids, tokens), start, n, offset in pieces:
                width = ids[0]
                part = np.frombuffer(ids, f"<u{width}", n, 1 + start * width).astype("<u4")
                out.append((doc, start, n, part.tobytes(), tokens, number, offset))
            number += 1
            if len(out) >= ROWS_OUT:
                yield pd.DataFrame(out, columns=names)
                out = []

    for batch in batches:
        for shard, doc, source, ids, tokens, credits in batch.itertuples(index=False, name=None):
            if credits is not None:
                yield from fill(0)
                packer = MixturePacker(length, {c["source"]: c["share"] for c in credits},
                                       {c["source"]: c["credit"] for c in credits})
                number = int(shard) << 32
                continue
            tokens = int(tokens)
            packer.add(source, (doc, ids, tokens), tokens)
            if packer.queued >= 2 * QUEUED_TOKENS:
                yield from fill(QUEUED_TOKENS)
    yield from fill(0)
    if out:
        yield pd.DataFrame(out, columns=names)
