"""Removing lines that repeat, exactly or nearly, anywhere in a collection of documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.llm.columns import bind, cut, free_name, join_counted
from ripewatch.llm.components import connected_components

MIN_SIMILARITY = 0.8

# Lines are compared by the shingles at all their characters; a shorter line is one shingle.
SHINGLE_CHARS = 5

# Signatures are made of longer shingles, as ordinary lines of one language share too many short
# ones.  Those of long lines leave out the shingles that start with other characters than these,
# so that four in five needn't be hashed.  Lines of middle length get both kinds of signature.
SIGNED_CHARS = 8
SAMPLED_STARTS = r"[enr0-9\u0250-\uFFFF\x{10000}-\x{10FFFF}]"
LONG_CHARS = 128

# MinHash values of a line: the shingle hashes nearest to points spread over the hash space.
VALUES = 20
POINTS = [(k << 32) // VALUES - (1 << 31) + 0x1D2B4F8 for k in range(VALUES)]

# Lines that share the values of any band are compared.  Lines of similarity 0.8 still share 0.7
# of the longer shingles if they differ in many places: one in 60 such pairs shares no band.
BANDS = 16
BAND_VALUES = (0, 1, 4)

# All lines of a band are compared if there are no more than this.  Those of larger bands are
# first compared with two of them, as most are copies of one line with small changes, and then
# with all lines that these comparisons left apart and that share enough rare shingles.
BAND_LINES = 8

# Marks of a line, in numbers of 64 bits: which of so many parts of its shingles are odd in number.
MARKS = 8

# So many of the first values tell which of the lines it meets a line resembles most.
SKETCHED = 16


def _cut_at_each(line: Column, chars: int, first: str = ".") -> Column:
    """The runs of ``chars`` characters of a line that start with one of ``first``."""
    return F.regexp_extract_all(line, F.lit(rf"(?s)(?=({first}.{{{chars - 1}}}))"), F.lit(1))


def shingles(line: Column) -> Column:
    """The distinct character shingles of a line, without regard to case."""
    lower = F.lower(line)
    return F.when(F.length(line) < SHINGLE_CHARS, F.array(lower)).otherwise(
        F.array_distinct(_cut_at_each(lower, SHINGLE_CHARS)))


def _lines(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """One row per line with a word: its number, text and hash, and the columns ``keep``."""
    return docs.select(*keep, F.posexplode(F.split(text, "\n")).alias("at", "line")).where(
        F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("hash", F.xxhash64("line"))


def _signatures(lines: DataFrame) -> DataFrame:
    """``hash, kind, values`` and ``sketch``, four bits of each of 16 MinHash values, per line.

    ``kind`` is 0 for signatures of all shingles and 1 for those of a sample.
    """
    size, lower = F.length("line"), F.col("lower")
    sampled = lines.select("hash", "line", F.lower("line").alias("lower"), F.when(
        size >= LONG_CHARS, _cut_at_each(F.lower("line"), SIGNED_CHARS, SAMPLED_STARTS)).alias("some"))
    every = F.when(size < SIGNED_CHARS, F.array(lower)).otherwise(_cut_at_each(lower, SIGNED_CHARS))
    lists = F.array(F.struct(F.lit(0).alias("kind"), F.when(size < LONG_CHARS / MIN_SIMILARITY, every).alias("s")),
                    F.struct(F.lit(1).alias("kind"), F.when(F.size("some") == 0, every).otherwise(F.col("some")).alias("s")))
    # One row per shingle, reduced to signatures before anything is shuffled.
    rows = sampled.select("hash", F.explode(lists).alias("l")).select("hash", "l.kind", F.explode("l.s").alias("s")).select(
        "hash", "kind", F.hash("s").alias("s"))
    signed = rows.groupBy("hash", "kind").agg(*(
        F.min(F.col("s").bitwiseXOR(F.lit(p))).alias(f"v{k}") for k, p in enumerate(POINTS)))
    bits = [F.shiftleft(F.xxhash64(f"v{k}").bitwiseAND(F.lit(15)), 4 * k) for k in range(SKETCHED)]
    return signed.select("hash", "kind", F.array(*(f"v{k}" for k in range(VALUES))).alias("values"),
                         reduce(Column.bitwiseOR, bits).alias("sketch"))


def _band(turn: int) -> Column:
    first = turn * VALUES // BANDS
    return F.xxhash64(F.lit(turn), F.col("kind"), *(F.get("values", F.lit((first + k) % VALUES)) for k in BAND_VALUES))


def _shared(a: str, b: str) -> Column:
    """How many values two sketches share."""
    x = F.col(a).bitwiseXOR(F.col(b))
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
    x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
    return SKETCHED - F.bit_count(x)


def _all_pairs(rows: DataFrame, group: str) -> DataFrame:
    """``(a, b)`` for each two hashes of a group; groups must be small."""
    members = rows.groupBy(group).agg(F.collect_list("hash").alias("m"))
    return members.select("m", F.explode("m").alias("a")).select("a", F.explode("m").alias("b")).where("a < b")


def _with_leads(rows: DataFrame) -> DataFrame:
    """Each ``hash`` paired with the first and the last of its group, ``a`` and ``b``."""
    return rows.select("hash", F.explode(F.array("a", "b")).alias("lead")).where("hash != lead").select(
        F.least("hash", "lead").alias("a"), F.greatest("hash", "lead").alias("b"))


def _candidates(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(a, b, shared)``: lines that meet in a band, with how many values their sketches share.

    Lines of large bands only meet two others there, so these bands are returned too, as
    ``hash, band, a, b`` with the two.
    """
    rows = signed.select("hash", F.explode(F.array(*map(_band, range(BANDS)))).alias("band"))
    bands = cut(rows.groupBy("band").agg(F.count("*").alias("n"), F.min("hash").alias("a"), F.max("hash").alias("b"))
                .where("n > 1"))
    some = join_counted(rows, bands.where(f"n between 3 and {BAND_LINES}").select("band"), ["band"], "left_semi")
    large = cut(join_counted(rows, bands.where(f"n > {BAND_LINES}").select("band", "a", "b"), ["band"], "inner"))
    found = bands.where("n = 2").select("a", "b").union(_all_pairs(some, "band")).union(_with_leads(large))
    sketches = signed.select("hash", "kind", "sketch")
    return found.distinct().join(sketches.toDF("a", "kind", "x"), "a").join(
        sketches.toDF("b", "kind", "y"), ["b", "kind"]).groupBy("a", "b").agg(
        F.max(_shared("x", "y")).alias("shared")), large


def _apart(large: DataFrame, edges: DataFrame) -> DataFrame:
    """``hash, group`` of the lines in ``large`` bands that hold lines of several groups."""
    groups = connected_components(edges).toDF("hash", "group")
    members = cut(join_counted(large.select("hash", "band"), groups, ["hash"]).select(
        "hash", "band", F.coalesce("group", "hash").alias("group")))
    mixed = members.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("band")
    return members.join(mixed, "band", "left_semi").select("hash", "group").distinct()


def _pairs_across(texts: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of lines of different groups that can have a similarity of 0.8 or more.

    With the shingles of all lines in one order, the rarest first, two such lines share one that
    has enough shingles behind it in both.  So it is among the first fifth of either line, and the
    first ninth of the shorter one: wording that many lines have in common brings none together.
    """
    rows = texts.select("hash", "group", F.explode(shingles(F.col("line"))).alias("s")).withColumn("s", F.xxhash64("s"))
    counts = rows.groupBy("s").agg(F.count("*").alias("n"))
    ordered = join_counted(rows, counts, ["s"], "inner").groupBy("hash", "group").agg(
        F.sort_array(F.collect_list(F.struct("n", "s"))).alias("o")).withColumn("size", F.size("o"))
    firsts = cut(ordered.select("hash", "group", "size", F.posexplode(
        F.slice("o", 1, F.expr("size - (4 * size + 4) div 5 + 1").cast("int"))).alias("at", "o")).where("o.n > 1").select(
        "hash", "group", "size", "at", F.col("o.s").alias("s")))
    short = firsts.where("at <= size - (8 * size + 8) div 9")
    pairs = short.toDF("a", "group_a", "size_a", "at_a", "s").join(
        firsts.toDF("b", "group_b", "size_b", "at_b", "s"), "s").where(
        "group_a != group_b and (size_a < size_b or size_a = size_b and a < b) and "
        "9 * least(size_a - at_a, size_b - at_b) >= 4 * (size_a + size_b)").select(
        "a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes")).distinct()
    # Each mark that two lines don't share stands for a shingle or more that only one of them has.
    marks = cut(rows.groupBy("hash").agg(F.array(*(F.coalesce(F.bit_xor(F.when(
        F.shiftright("s", 6).bitwiseAND(F.lit(MARKS - 1)) == k, F.expr("shiftleft(1L, cast(s & 63 as int))"))), F.lit(0))
        for k in range(MARKS))).alias("marks")))
    unlike = sum((F.bit_count(F.get("x", F.lit(k)).bitwiseXOR(F.get("y", F.lit(k)))) for k in range(MARKS)), F.lit(0))
    return join_counted(join_counted(pairs, marks.toDF("a", "x"), ["a"], "inner"), marks.toDF("b", "y"), ["b"], "inner").where(
        9 * unlike <= F.col("sizes")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose shingles have a Jaccard similarity of 0.8 or more."""
    similar = bind(shingles(F.col("line_a")), lambda x: bind(shingles(F.col("line_b")), lambda y: bind(
        F.size(F.array_intersect(x, y)), lambda common: common >= MIN_SIMILARITY * (F.size(x) + F.size(y) - common))))
    return pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b").where(similar).select("a", "b")


def similar_lines(lines: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that link the hashes of all different lines of similarity 0.8 or more.

    Lines share each of their MinHash values with the probability of their similarity.  Lines
    with three values in common, in any of 16 choices, form a band and are compared.  In bands of
    many lines, each is compared with two of them at first.  Where that leaves several groups, all
    lines of different groups are compared that share enough rare shingles to be similar.

    Each edge is verified by the exact Jaccard similarity.  Copies of one line with small changes
    all resemble each other, so each line is first compared with the one it resembles most.  Two
    lines that are linked through others by then need no edge of their own.
    """
    found, large = _candidates(cut(_signatures(lines)))
    pairs = cut(found)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct()
    texts = cut(join_counted(lines, wanted, ["hash"], "left_semi").groupBy("hash").agg(F.first("line").alias("line")))
    nearest = cut(pairs.groupBy("b").agg(F.max_by("a", "shared").alias("a")).select("a", "b"))
    linked = connected_components(_verified(nearest, texts)).toDF("line", "group")
    rest = pairs.select("a", "b").join(nearest, ["a", "b"], "left_anti").join(
        linked.toDF("a", "group_a"), "a", "left").join(linked.toDF("b", "group_b"), "b", "left")
    apart = rest.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    edges = cut(linked.toDF("b", "a").where("a != b").select("a", "b").union(_verified(apart, texts)))
    if large.isEmpty():
        return edges
    crowd = cut(_apart(large, edges))
    texts = cut(join_counted(lines, crowd, ["hash"], "inner").groupBy("hash", "group").agg(F.first("line").alias("line")))
    return edges.union(_verified(_pairs_across(texts), texts.select("hash", "line")))


def repeated_lines(docs: DataFrame, doc_id: str, row: str, text: str) -> DataFrame:
    """``(row, gone)``: the numbers of the lines that each document loses.

    Lines that are equal or linked by similarity form a class.  Its first line stays: that of
    the smallest id (null last), then the smallest ``row``, then the earliest in the text.
    """
    classes = connected_components(similar_lines(_lines(docs, text))).toDF("hash", "class")
    places = _lines(docs, text, F.col(doc_id).alias("id"), F.col(row).alias("row"))
    named = cut(join_counted(places.select("hash", "id", "row", "at"), classes, ["hash"]).select(
        F.coalesce("class", "hash").alias("class"), "id", "row", "at"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "at")
    first = named.groupBy("class").agg(F.min(place).alias("first")).select("first.row", "first.at")
    # All lines but the first of each class, so that no task gathers a common line.
    return named.select("row", "at").join(first, ["row", "at"], "left_anti").groupBy("row").agg(
        F.collect_set("at").alias("gone"))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one line left of every class of equal or similar lines.

    Lines without a word stay.  A document that loses every line with a word goes; null texts
    and texts without words stay as they are.  Rows that repeat both id and text are one
    document: they keep the same lines.  Other columns are left alone.  Lines of any length are
    compared as a whole.  No documents give no rows.
    """
    row, lost = free_name(docs, "row"), free_name(docs, "gone")
    keyed = docs.withColumn(row, F.xxhash64(doc_id, text))
    gone = cut(repeated_lines(keyed, doc_id, row, text)).toDF(row, lost)
    lines = F.split(text, "\n")
    left = bind(lines, lambda n: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(n) - 1), F.col(lost)), lambda i: F.get(n, i)), "\n"))
    return join_counted(keyed, gone, [row], weight=F.size(lost)).withColumn(
        text, F.when(F.col(lost).isNull(), F.col(text)).otherwise(left)).where(
        F.col(lost).isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
