"""Quality rules for documents, judged against the record of the host they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.llm.columns import bind, cut, free_name, join_counted, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Share of a document above which a rule fails: symbols per word, lines that repeat an
# earlier line.  On a host with a poor record half of it is enough.
LIMITS = {"symbols": 0.1, "dup_lines": 0.5}
MAX_HOST_FAILURE = 0.5


def _repeat_words(w: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the word list ``w``."""
    n = F.size(w)
    windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        repeated = bind(by_hash, lambda s: F.transform(F.filter(
            s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
            lambda x: x["at"]))
        # Each window adds its three words, less those the next repeated window starts within.
        return bind(F.sort_array(repeated), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.get(p, i + 1) - x)),
            F.lit(0), lambda total, x: total + x))

    return F.when(n < 4, 0).otherwise(bind(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_signals(text: Column) -> Column:
    """Struct of counts over the whole text; all zero for a null text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in three-word windows found twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    by_line = bind(lines, lambda n: F.struct(
        F.size(n).cast("long").alias("n_lines"),
        (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    return bind(F.struct(counts.alias("w"), by_line.alias("l"), symbols.alias("s")),
                lambda x: F.struct(
                    x["w"]["n_words"].alias("n_words"), x["w"]["word_chars"].alias("word_chars"),
                    x["s"].alias("n_symbols"), x["l"]["n_lines"].alias("n_lines"),
                    x["l"]["n_dup_lines"].alias("n_dup_lines"),
                    x["w"]["n_repeat_words"].alias("n_repeat_words")))


def base_failed(s: Column) -> Column:
    """Too few words, or too many of them inside repeated three-word windows."""
    return ((s["n_words"] < MIN_WORDS)
            | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"]))


def _over(s: Column, share: float) -> Column:
    return ((s["n_symbols"] > share * LIMITS["symbols"] * s["n_words"])
            | (s["n_dup_lines"] > share * LIMITS["dup_lines"] * s["n_lines"]))


def host_records(signals: DataFrame, host: str, signal: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk towards the other hosts.

    The rates of all hosts give a beta prior by the method of moments: its mean is their mean,
    its weight follows from how much they differ beyond chance.  A host with few documents
    stays near the prior.
    """
    failed = base_failed(F.col(signal)) | _over(F.col(signal), 1.0)
    hosts = cut(signals.groupBy(host).agg(F.count("*").alias("documents"),
                                          F.sum(failed.cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    row = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("var"),
                    F.avg(1 / F.col("documents")).alias("inverse")).first()
    mean = row["mean"] or 0.0
    chance = mean * (1 - mean)
    beyond = row["var"] - chance * (row["inverse"] or 0.0)
    # Hosts that differ by no more than chance would share one rate: a very heavy prior.
    weight = max(1.0, chance / beyond - 1) if beyond > 1e-9 else 1e9
    return hosts.select(host, "documents", "failures", (
        (F.col("failures") + weight * mean) / (F.col("documents") + weight)).alias("failure_rate"))


def judge_signals(marked: DataFrame, host: str, signal: str, into: str) -> DataFrame:
    """``marked`` with a boolean column ``into``: whether the document is kept.

    A document goes if it fails a rule.  Where the host's shrunk failure rate is above
    ``MAX_HOST_FAILURE``, half of each limit is enough.
    """
    name, poor = free_name(marked, "host_name"), free_name(marked, "host_is_poor")
    keyed = marked.withColumn(name, F.coalesce(F.col(host).cast("string"), F.lit("")))
    records = host_records(keyed.select(name, signal), name, signal)
    verdicts = records.where(F.col("failure_rate") > MAX_HOST_FAILURE).select(
        name, F.lit(True).alias(poor))
    s = F.col(signal)
    kept = ~base_failed(s) & ~F.when(F.col(poor), _over(s, 0.5)).otherwise(_over(s, 1.0))
    return join_counted(keyed, verdicts, [name]).withColumn(into, kept).drop(name, poor)


def quality_filter(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass the quality rules, with their own columns.

    Null and empty texts have no words and go.  Documents without a host are judged together.
    Repeated rows are judged alike.  An empty table stays empty.
    """
    signals, kept = free_name(docs, "signals"), free_name(docs, "kept")
    # Written once, as both the hosts' records and the verdicts need the signals.
    marked = cut(docs.withColumn(signals, text_signals(F.col(text))))
    return judge_signals(marked, host, signals, kept).where(kept).drop(signals, kept)
