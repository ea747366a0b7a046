"""Finding benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ripewatch.llm.columns import FILTER_BITS, bit_filter, cut, free_name, join_counted
from ripewatch.llm.word_memo import WordMemo

WINDOW = 5
MIN_PLAIN_WORDS = 3
MIN_SHARE = 0.8

# Words that count as units when they follow a number.
UNITS = frozenset("""
    % ° °c °f mm cm m km in inch inches ft foot feet yd yard yards mi mile miles
    mg g kg t gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml cl l liter liters litre litres gallon gallons pint pints cup cups
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years meter meters metre metres kilometer kilometers kilometre kilometres
    centimeter centimeters centimetre centimetres kph mph km/h m/s hz khz mhz ghz
    w kw kwh v volt volts watt watts j joule joules cal kcal n pa degree degrees
    percent dollar dollars cent cents euro euros € $ £
""".split())

_EDGES = re.compile(r"^[^\w%°€$£]+|[^\w%°€$£]+$")
_NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*(?P<unit>[^\W\d_]{0,3}|%|°[cf]?|€|\$)")

# What a word is, in the low bits of its code; the rest is the hash of the word.
_NUMERIC, _CAPITAL, _UNIT, _ENDS = 1, 2, 4, 8
_KINDS = 16
_SLOTS = {1: "number", 2: "name", 3: "unit"}
_MIX = np.uint64(0x9E3779B97F4A7C15)

# How a window was read: its sentence starts as words, as names, or all of it word for word.
_WORDS, _NAMES, _EXACT = range(3)

SEEN = "array<struct<at:int,window:long,slots:array<string>,reading:int>>"


def plain(word: str) -> str:
    """A word without case and the punctuation around it."""
    return _EDGES.sub("", word).lower()


class _WordCodes(WordMemo):
    def work_out(self, word: str) -> int:
        bare = _EDGES.sub("", word)
        if not bare:
            return _ENDS if word[-1:] in ".!?" else 0
        code = xxh64_intdigest(bare.lower()) & ~(_KINDS - 1)
        return (code or _KINDS) | (
            (_NUMERIC if _NUMBER.fullmatch(bare) else 0) | (_CAPITAL if bare[0].isupper() else 0)
            | (_UNIT if bare.lower() in UNITS else 0) | (_ENDS if word[-1] in ".!?:" else 0))


def template_windows(text: str | None, codes: _WordCodes, wanted: np.ndarray | None = None
                     ) -> list[tuple[int, int, list[str], int]]:
    """Windows of five template words: position, hash, the values of its slots, and the reading.

    Numbers become one placeholder, as do capitalised words inside a sentence (names) and
    units after a number.  Words that are only punctuation don't count.  Windows with fewer
    than three plain words are read word for word, since tables of numbers would all look alike.
    A capitalised word that starts a sentence may be a name or not, so windows with one are
    read both ways; as names, two plain words are enough.
    ``wanted``, a bit array by the hash's high bits, drops windows that nobody looks for.
    """
    words = text.split() if text else []
    if len(words) < WINDOW:
        return []
    code = np.fromiter(map(codes.__getitem__, words), dtype=np.uint64, count=len(words))
    ends = np.empty(len(code), dtype=bool)
    ends[0] = True
    ends[1:] = code[:-1] & np.uint64(_ENDS) != 0
    real = np.flatnonzero(code >= _KINDS)
    if len(real) < WINDOW:
        return []
    code, starts = code[real], ends[real]
    number = code & np.uint64(_NUMERIC) != 0
    capital = (code & np.uint64(_CAPITAL) != 0) & ~number
    after = np.zeros(len(code), dtype=bool)
    after[1:] = number[:-1]
    unit = (code & np.uint64(_UNIT) != 0) & after & ~number
    bare = code & ~np.uint64(_KINDS - 1)
    n = len(code) - WINDOW + 1

    def read(slot: np.ndarray, reading: int) -> tuple[np.ndarray, np.ndarray]:
        template = np.where(slot > 0, slot, bare)
        hashes = np.full(n, reading == _EXACT, dtype=np.uint64)
        slots = np.zeros(n, dtype=np.int64)
        for k in range(WINDOW):
            hashes = (hashes ^ template[k:k + n]) * _MIX
            hashes ^= hashes >> np.uint64(29)
            slots += slot[k:k + n] > 0
        return hashes, slots

    as_words = np.select([number, unit, capital & ~starts], [1, 3, 2], 0).astype(np.uint64)
    as_names = np.where(capital & starts & ~unit, np.uint64(2), as_words)
    none = np.zeros(len(code), dtype=np.uint64)
    hashes, slots = read(as_words, _WORDS)
    plenty = slots <= WINDOW - MIN_PLAIN_WORDS
    named, more = read(as_names, _NAMES)
    found = []
    for reading, slot, signed, use in (
            (_WORDS, as_words, hashes, plenty),
            (_NAMES, as_names, named, (more > slots) & (more <= WINDOW - MIN_PLAIN_WORDS + 1)),
            (_EXACT, none, read(none, _EXACT)[0] if not plenty.all() else hashes, ~plenty)):
        if wanted is not None:
            high = (signed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            use = use & (wanted[high >> 3] >> (high & 7).astype(np.uint8) & 1).astype(bool)
        signed = signed.view(np.int64)
        found += [(at, int(signed[at]),
                   [f"{_SLOTS[int(slot[k])]} {plain(words[real[k]])}" for k in range(at, at + WINDOW) if slot[k]],
                   reading) for at in np.flatnonzero(use).tolist()]
    return found


def _windows(df: DataFrame, text: str, wanted: bytes | None = None) -> DataFrame:
    """``df`` without its text, with one row per window."""
    shared = df.sparkSession.sparkContext.broadcast(wanted) if wanted else None

    @F.pandas_udf(SEEN)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = _WordCodes()
        bits = np.frombuffer(shared.value, dtype=np.uint8) if shared else None
        for texts in batches:
            yield pd.Series([[{"at": a, "window": h, "slots": s, "reading": r}
                              for a, h, s, r in template_windows(t, codes, bits)] for t in texts],
                            dtype=object)

    return df.withColumn("w", F.explode(of(text))).drop(text).select("*", "w.*").drop("w")


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, item_id, found, windows, changed)``: benchmark items that documents contain.

    An item is contained if at least 0.8 of its windows of five template words are.  Along
    one alignment of a document with an item, each of the item's slot values must map to one
    value of the document ("3 ... 3 ... 5" may return as "7 ... 7 ... 2" or "7 ... 7 ... 7", not
    as "7 ... 8 ... 2"); windows of other alignments don't count.  Items that are nearly all
    numbers and names, without a template window, are found by their exact words.  ``changed`` tells that a value differs.

    Items of fewer than five words can't be told from chance and are never found.  Null and
    empty texts contain nothing.  Documents that share an id are taken together.
    """
    read = _windows(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), "text"
                    ).withColumnsRenamed({"at": "item_at", "slots": "item_slots"}).distinct()
    exact = F.min("reading").over(Window.partitionBy("item_id")) == _EXACT
    items = cut(read.withColumn("exact", exact).where(F.col("exact") | (F.col("reading") != _EXACT)).drop("exact"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("windows"))
    seen = _windows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                    bit_filter(items, "window"))
    pairs = F.arrays_zip("item_slots", "slots")
    # Starts of sentences read as names can only add to what is found without them.
    aligned = seen.join(items, ["window", "reading"]).withColumn("names", F.explode(F.when(
        F.col("reading") == _NAMES, F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True))))).groupBy(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "names").agg(
        F.collect_set("item_at").alias("places"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    one_value = F.size("pairs") == F.size(F.array_distinct("pairs.item_slots"))
    changed = F.exists("pairs", lambda p: p["slots"] != p["item_slots"])
    found = aligned.where(one_value).select(
        "doc_id", "item_id", changed.alias("changed"), F.explode("places").alias("place")).groupBy(
        "doc_id", "item_id").agg(F.count_distinct("place").alias("found"), F.max("changed").alias("changed"))
    return found.join(sizes, "item_id").where(F.col("found") >= MIN_SHARE * F.col("windows")).select(
        "doc_id", "item_id", "found", "windows", "changed")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Rows are told apart by id and text, so a null or repeated id harms no other document.
    """
    key = free_name(docs, "row")
    keyed = docs.withColumn(key, F.xxhash64(doc_id, text))
    leaks = cut(find_leaks(keyed, benchmark, key, text).select(F.col("doc_id").alias(key)).distinct())
    return join_counted(keyed, leaks, [key], "left_anti").drop(key)
