"""The text operators on small made-up rows, against brute force or answers known by hand."""

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripewatch.llm import golay_simhash as simhash
from ripewatch.llm import backoff_lm, licence_scan, packing
from ripewatch.llm.backoff_lm import score_texts
from ripewatch.llm.bpe_counts import TokenCounter, token_counts
from ripewatch.llm.components import connected_components
from ripewatch.llm.host_quality import quality_filter, text_signals
from ripewatch.llm.html_layout import render, visible_text
from ripewatch.llm.licence_scan import file_licences
from ripewatch.llm.line_dedup import dedup_lines, similar_lines
from ripewatch.llm.packing import pack
from ripewatch.llm.queries import vocabulary
from ripewatch.llm.template_leaks import drop_leaks, find_leaks
from ripewatch.llm.url_rules import RuleTrie, url_verdicts

DOCS = "doc_id long, text string, lang string, source string"
PROSE = ("the tall heron waits near the river while seven boats drift past the old mill and nobody on "
         "the bank looks up from their lines because rain is coming over the hills again this evening "
         "and every bucket is still empty although the fish were jumping all morning long today here")
ODD = ["", None, " \n ", "x", "a\x1cb c", "Σ ΟΔΟΣ İ ﬁ é é", "don't <|endoftext|>x", "漢字かな 5kg no", "🙂" * 9,
       "w" * 3000, "%%% | --", "Tab\tand\r\nbreak"]


def docs_df(spark, rows):
    return spark.createDataFrame([(i, t, "en", s) for i, t, s in rows], DOCS)


def groups_of(links, nodes):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i + 1, i) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (100, 101)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    nodes = {n for link in links for n in link} - {7}
    assert dict(found) == groups_of([x for x in links if 7 not in x], nodes)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_url_rules_longest_match(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/EN/1", "https://NET/x?q", "http://example.network/",
            "http://x.net", None, "no address", "ftp://b.org/fr/9#t", "http://b.org/fr", "http://example.com/de/a?x"]
    rows = url_verdicts(spark.createDataFrame([(u,) for u in urls], "url string"), "url",
                        block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"], into="v")
    assert [(r.v.host, r.v.path, r.v.rule, r.v.verdict) for r in rows.collect()] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/EN/1", "net/", "block"),
        ("net", "/x", "net/", "block"), ("example.network", "/", None, "allow"), ("x.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("b.org", "/fr/9", "org/fr/", "allow"),
        ("b.org", "/fr", None, "allow"), ("example.com", "/de/a", "example.com/de/", "block")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(spark, name):
    path = vocabulary(name)
    tokenizer, counter = Tokenizer.from_file(path), TokenCounter(open(path, encoding="utf-8").read())
    for text in [*ODD, PROSE]:
        expected = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert counter.count(text) == expected, text
    counted = token_counts(docs_df(spark, [(1, PROSE, "a"), (2, None, "a")]), "text", path).collect()
    assert [r.n_tokens for r in counted] == [counter.count(PROSE), 0]


def brute_signals(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [n for n in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", n)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_text_signals_equal_brute_force(spark):
    texts = [*ODD, PROSE, "a b c a b c a b", "a a a a", "a b c d a b c", "x y\nx y\nx y \n\n# | $"]
    rows = docs_df(spark, [(i, t, "a") for i, t in enumerate(texts)]).select("text", text_signals(F.col("text")).alias("s"))
    for r in rows.collect():
        assert tuple(r.s) == brute_signals(r.text), r.text


def test_quality_filter_is_stricter_on_poor_hosts(spark):
    some_symbols = PROSE + " # # #"  # under the limit, over half of it
    rows = [(1, PROSE, "good"), (2, some_symbols, "good"), (3, None, "good"), (4, PROSE, "poor"),
            (5, some_symbols, "poor"), (6, PROSE, None)]
    rows += [(10 + i, PROSE + f" {i}", "good") for i in range(40)] + [(100 + i, "spam " * 60, "poor") for i in range(40)]
    kept = {r.doc_id for r in quality_filter(docs_df(spark, rows)).collect()}
    assert kept == {1, 2, 4, 6, *range(10, 50)}
    assert quality_filter(docs_df(spark, [])).count() == 0


def test_golay_keys_meet_for_two_errors():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 63, 300, dtype=np.int64)
    keys = simhash.search_keys(words)
    for flips in (1, 2):
        near = words.copy()
        for i in range(len(near)):
            for bit in rng.choice(63, flips, replace=False):
                near[i] ^= np.int64(1) << np.int64(bit)
        assert all(set(a) & set(b) for a, b in zip(keys, simhash.search_keys(near)))


@pytest.mark.parametrize("paired", [1, 64])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", paired)
    rng = np.random.default_rng(4)
    prints = [0, -1, 1 << 62]
    for _ in range(150):
        base = prints[rng.integers(len(prints))] if rng.random() < 0.7 else int(rng.integers(-(1 << 63), 1 << 63 - 1))
        for bit in rng.choice(63, rng.integers(1, 4), replace=False):
            base ^= 1 << int(bit)
        prints.append(base)
    prints = list(dict.fromkeys(prints))
    links = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    found = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "p long"), "p").collect()
    assert dict(found) == groups_of(links, prints)


def test_near_dedup_leaves_one_of_each_group(spark):
    other = " ".join(reversed(PROSE.split()))
    rows = [(3, PROSE, "a"), (1, PROSE.upper(), "a"), (1, PROSE.upper(), "a"), (None, PROSE, "b"), (7, other, "a"),
            (8, None, "a"), (9, "", "a")]
    left = simhash.near_dedup(docs_df(spark, rows)).collect()
    assert sorted(r.doc_id for r in left) == [1, 7, 8]


def test_line_dedup_exact_and_similar_lines(spark):
    edited = PROSE.replace("evening", "night")
    rows = [(1, f"{PROSE}\n\nfirst own line", "a"), (2, f"second own line\n{edited}", "a"), (3, PROSE, "a"),
            (4, None, "a"), (5, " \n", "a"), (5, " \n", "a"), (6, "first own line\nthird own line\nthird own line", "a")]
    left = sorted((r.doc_id, r.text) for r in dedup_lines(docs_df(spark, rows)).where("text is not null").collect())
    assert left == [(1, f"{PROSE}\n\nfirst own line"), (2, "second own line"), (5, " \n"), (5, " \n"), (6, "third own line")]
    assert dedup_lines(docs_df(spark, rows)).where("doc_id = 4").count() == 1


def test_lines_that_differ_late_in_long_words_stay(spark):
    lines = ["see " + " ".join(f"https://www.example.com/{w}/{n}" for w in words) for n, words in enumerate(
        [("harbour-lights", "winter-markets", "paper-lanterns", "stone-gardens", "velvet-curtains"),
         ("quiet-orchards", "copper-bridges", "frozen-rivers", "amber-windows", "distant-thunder")])]
    left = dedup_lines(docs_df(spark, [(i, t, "a") for i, t in enumerate(lines)])).collect()
    assert sorted(r.text for r in left) == sorted(lines)


def test_similar_lines_meet_among_many_of_one_template(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    lines = [f"Posted by {word(6)} on 2 May in the group {word(8)} {word(4)}" for _ in range(1500)]
    edited = [t[:-1] + "#" for t in lines]
    rows = spark.createDataFrame([(t,) for t in lines + edited], "line string").withColumn("hash", F.xxhash64("line"))
    name = {r.hash: r.line for r in rows.collect()}
    met = {frozenset((name[a], name[b])) for a, b in similar_lines(rows).collect()}
    assert sum(frozenset(p) in met for p in zip(lines, edited)) >= 0.998 * len(lines)


def test_pairs_just_above_the_limit_meet_in_a_crowded_template(spark):
    rng = random.Random(9)

    def word(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    def shingles(line):
        return {line[i:i + 5] for i in range(len(line) - 4)}
    # Made-up notices of one wording: only a line's own partner is similar to it.
    one, two = [], []
    for _ in range(5000):
        names = [word(12) for _ in range(5)]
        text = "Posted by {} on 2 May 2021 to {} and {}, read by {} of {} so far, in the public notes of the town"
        one.append(text.format(*names))
        two.append(text.format(*names[:4], names[4][:3] + word(9)))
    rows = spark.createDataFrame([(t,) for t in one + two], "line string").withColumn("hash", F.xxhash64("line"))
    name = {r.hash: r.line for r in rows.collect()}
    met = {frozenset((name[a], name[b])) for a, b in similar_lines(rows).collect()}

    def similarity(a, b):
        a, b = shingles(a.lower()), shingles(b.lower())
        return len(a & b) / len(a | b)
    wanted = [frozenset(p) for p in zip(one, two) if similarity(*p) >= 0.8]
    assert len(wanted) > 4500 and max(similarity(*p) for p in zip(one, two)) < 0.9
    assert sum(p in met for p in wanted) >= 0.99 * len(wanted)
    assert all(similarity(*p) >= 0.8 for p in met)


def test_groups_of_similar_lines_equal_those_of_all_pairs(spark):
    rng = random.Random(12)
    words = PROSE.split()

    def edited(line):
        line = list(line)
        for _ in range(rng.randint(1, 4)):
            line[rng.randrange(len(line))] = rng.choice("abc é")
        return "".join(line)
    # Families of copies with small changes, each made from an earlier one.
    lines = [" ".join(rng.choices(words, k=rng.choice((6, 25, 80)))) for _ in range(40)]
    for _ in range(260):
        lines.append(edited(rng.choice(lines)))
    lines = sorted(set(lines))
    sets = [{t[i:i + 5] for i in range(len(t) - 4)} for t in map(str.lower, lines)]
    links = [(i, j) for j in range(len(lines)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    rows = spark.createDataFrame([(t,) for t in lines], "line string").withColumn("hash", F.xxhash64("line"))
    name = {r.hash: lines.index(r.line) for r in rows.collect()}
    found = [(name[a], name[b]) for a, b in similar_lines(rows).collect()]
    want, got = groups_of(links, range(len(lines))), groups_of(found, range(len(lines)))
    assert len(links) > 300 and sum(want[i] != got[i] for i in want) <= 2


def test_similar_lines_with_few_common_values_are_linked(spark):
    # Made-up lines of similarity 0.8 that have only 5 of their first 16 MinHash values in common.
    lines = ["lake17 market35 north63 light24 forest21 paper98 river17 bridge52 lake34 thunder56 glass87 green0 horse59",
             "lake17 market35 north64 light24 forest21 paper98 river10 bridge52 lake34 thunder56 glass87 green0 horse53"]
    assert [r.doc_id for r in dedup_lines(docs_df(spark, [(i, t, "a") for i, t in enumerate(lines)])).collect()] == [0]


def test_a_large_family_without_a_common_centre_stays_linked(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)]
    # Made-up copies of one notice: each is similar to some of the others, and to few in particular.
    lines = set()
    for _ in range(400):
        line = list(words)
        for at in rng.sample(range(60), 4):
            line[at] = rng.choice(("maple", "stone", "river", "cloud"))
        lines.add(" ".join(line))
    lines = sorted(lines)
    sets = [{t[i:i + 5] for i in range(len(t) - 4)} for t in lines]
    links = [(i, j) for j in range(len(lines)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    rows = spark.createDataFrame([(t,) for t in lines], "line string").withColumn("hash", F.xxhash64("line"))
    name = {r.hash: lines.index(r.line) for r in rows.collect()}
    found = [(name[a], name[b]) for a, b in similar_lines(rows).collect()]
    assert groups_of(found, range(len(lines))) == groups_of(links, range(len(lines)))


def test_operators_keep_columns_of_any_name(spark):
    rows = [(i, t, "a", i, "x", True) for i, t in enumerate([PROSE, PROSE, f"{PROSE} {PROSE[:60]} more", "x", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int, gone string, signals boolean")
    benchmark = spark.createDataFrame([(1, "nothing of this is anywhere else here")], "item_id long, text string")
    for left in (dedup_lines(docs), simhash.near_dedup(docs), drop_leaks(docs, benchmark), quality_filter(docs)):
        assert left.columns == docs.columns and left.where("row != doc_id or gone != 'x'").count() == 0


def test_short_lines_and_small_edits_are_similar(spark):
    footer = "Copyright 2021 by the makers of this page and all who sail with them every single summer"
    rows = [(1, f"Subscribe to our newsletter\n{footer}", "a"), (2, "own words here\nSubscribe to our newsletter!", "a"),
            (3, footer.replace("2021", "2022"), "a"), (4, "Home", "a"), (5, "About", "a")]
    assert {r.doc_id: r.text for r in dedup_lines(docs_df(spark, rows)).collect()} == {
        1: rows[0][1], 2: "own words here", 4: "Home", 5: "About"}


def test_leaks_with_other_values_must_map_one_to_one(spark):
    item = "A farmer called Miller sells 12 crates of apples for 30 dollars and then sells 12 crates of pears to her friend"
    changed = item.replace("12", "45").replace("30", "8").replace("Miller", "Okafor")
    broken = item.replace("12", "45", 1)
    docs = docs_df(spark, [(1, f"Intro text. {item}. More follows here.", "a"), (2, changed, "a"), (3, broken, "a"),
                           (4, PROSE, "a"), (5, None, "a"), (None, item, "a")])
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 10): False, (2, 10): True, (None, 10): False}
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {3, 4, 5}


def test_leaks_with_few_values_new_names_or_hardly_a_word(spark):
    items = ["They put 5 apples and 3 pears into the basket and carry it home before dinner",
             "Alice has 5 apples. Bob has 3 apples. How many apples do they have together?", "Compute 12 + 35 * 7 - 4"]
    texts = [items[0].replace("5", "4").replace("3", "4"), items[1].replace("Alice", "Chidi").replace("Bob", "Mei"),
             f"Now: {items[2]}", "Compute 12 + 36 * 7 - 4", PROSE]
    found = find_leaks(docs_df(spark, [(i, t, "a") for i, t in enumerate(texts)]),
                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_packing_is_an_exact_round_trip_in_proportion(spark):
    path, length = vocabulary("word_bpe_49k.json"), 64
    rows = [(i, PROSE + f" {i}", "a" if i % 3 else "b") for i in range(90)] + [(200 + i, t, None) for i, t in enumerate(ODD)]
    pieces = pack(docs_df(spark, rows), path, 2, length).collect()
    tokenizer, parts, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length, p.doc_id))
    for doc, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for _, part, _ in sorted(parts[doc]) for i in part] == ids
        assert {n for *_, n in parts[doc]} == {len(ids)}
    sizes = []
    for members in sequences.values():
        at = 0
        for offset, n, _ in sorted(members):
            assert offset == at
            at += n
        sizes.append(at)
    assert all(s & (s - 1) == 0 and s <= length for s in sizes) and sizes.count(length) >= len(sizes) - 6
    mixed = [sum(n for _, n, d in m if d < 90 and d % 3 == 0) for _, m in sorted(sequences.items())[:50]]
    assert max(mixed) - min(mixed) <= 12


def test_ids_of_a_word_serve_its_capitalised_and_marked_forms():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    ids, encode = packing.WordIds(spec), Tokenizer.from_str(spec).encode
    asked = []
    ids.encode = lambda text, **options: asked.append(text) or encode(text, **options)
    # Made-up words, some with marks, combining accents or the tokenizer's own special strings.
    texts = ["zorbel élan it's", "Zorbel, zorbel. Élan... (zorbel) Zorbel,", "dogs' IT'S İstanbul! ΟΔΟΣ, ΟΔΟΣ a_ a_b",
             "E\u0301lan, x=\u0338 <|endoftext|>. <|ENDOFTEXT|> Endoftext|> a1, $$$ !", "ſee, ǅep ßa ŉx K9. \u212Aelvin,"]
    for text in texts * 2:
        assert ids.ids(text) == np.array(encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    assert sum(re.findall(r"\S+", " ".join(asked)).count(w) for w in ("zorbel", "Zorbel", "Zorbel,", "zorbel.")) == 1


def test_packing_over_many_shards_with_a_rare_source(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 500)
    path = vocabulary("word_bpe_49k.json")
    rows = [(i, PROSE, "rare" if i % 40 == 0 else "a" if i % 3 else "b") for i in range(120)]
    pieces = pack(docs_df(spark, rows), path, 2, 64).collect()
    assert len({p.sequence_id >> 32 for p in pieces}) > 10
    found = defaultdict(int)
    for p in pieces:
        found[p.doc_id] += p.length
    assert found == {p.doc_id: p.doc_tokens for p in pieces} and len(found) == 120
    # A source has as much credit in a shard as the shards before fell short of its share.
    counts = [(0, "a", 90), (0, "b", 10), (1, "a", 100), (2, "a", 60), (2, "b", 40), (3, "b", 50), (3, "c", 50)]
    credits = packing._credits(spark.createDataFrame(counts, "shard int, source string, tokens long"), 400, 1000, {})
    shares = {s: sum(n for _, x, n in counts if x == s) / 400 for s in "abc"}
    for shard, found in credits.collect():
        for source, share, credit in found:
            before = [(x, n) for k, x, n in counts if k < shard]
            assert share == pytest.approx(shares[source])
            assert credit == pytest.approx(share * sum(n for _, n in before) - sum(n for x, n in before if x == source))


def test_scores_of_held_out_texts(spark):
    rows = [(i, " ".join(PROSE.split()[i % 20:]) + " End", "a") for i in range(60)] + [(90, None, "a"), (91, "new WORDS only", "a")]
    scored = {r.doc_id: r for r in score_texts(docs_df(spark, rows), F.col("doc_id") % 5 != 1).collect()}
    counts = Counter(w for i, t, _ in rows if i % 5 != 1 for w in [*(t or "").lower().split(), "\n"])
    total = sum(counts.values())
    for i, text, _ in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert scored[i].n_tokens == len(tokens) and scored[i].n_known == sum(counts[w] > 0 for w in tokens)
        assert scored[i].base_score == pytest.approx(base) and scored[i].train_tokens == total
    held = [r for i, r in scored.items() if i % 5 == 1 and i < 90]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("block_bytes", [10_000_000, 900])
def test_scores_equal_those_of_plain_backoff(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(backoff_lm, "BLOCK_BYTES", block_bytes)
    rng = random.Random(14)
    texts = [" ".join(rng.choices(["Tide", "moon", "river", "the", "a", f"w{i}"], k=rng.randint(0, 30))) for i in range(80)]
    rows = [(i, t, "a") for i, t in enumerate([*texts, None, "one", "a " * 300])]
    got = {r.doc_id: r for r in score_texts(docs_df(spark, rows), F.col("doc_id") % 4 != 1).collect()}

    split = {i: [*(t or "").lower().split(), "\n"] for i, t, _ in rows}
    counts = Counter()
    for i, words in split.items():
        if i % 4 != 1:
            led = ["\n", *words]  # a text follows an end
            counts.update((w,) for w in words)
            counts.update(tuple(led[j:j + n]) for n in (2, 3) for j in range(len(led) - n + 1))
    single = {g[0]: n for g, n in counts.items() if len(g) == 1}
    total = sum(single.values())
    met = {w for words in split.values() for w in words} - single.keys()
    unseen = backoff_lm.unseen_words(*(list(single.values()).count(n) for n in (1, 2)), len(met))

    def chance(context, word):
        if not context:
            return (single[word] - 0.75 if word in single else 0.75 * len(single) / unseen) / total
        # Longer contexts count where training has both of their pairs at least twice.
        if len(context) == 2 and counts[context] < 2:
            return chance(context[1:], word)
        own = counts[*context, word] if len(context) == 1 or counts[context[1], word] >= 2 else 0
        return (own + 100 * chance(context[1:], word)) / (counts[context] + 100)
    for i, words in split.items():
        led = ["\n", *words]
        want = sum(math.log10(chance(tuple(led[max(j - 2, 0):j]), led[j])) for j in range(1, len(led)))
        assert got[i].score == pytest.approx(want)


def test_unseen_words_share_what_is_left_for_them(spark):
    # Made-up words that training lacks.
    junk = [f"zq{i}" for i in range(40)]
    rows = [(0, PROSE, "a"), (1, junk[0], "a"), (2, " ".join(junk[:2]), "a"), (3, " ".join(junk), "a"),
            (4, " ".join(PROSE.split()[:40]), "a")]
    score = {r.doc_id: r.score for r in score_texts(docs_df(spark, rows), F.col("doc_id") == 0).collect()}
    assert len(junk) * 10 ** (score[2] - score[1]) <= 1
    assert score[3] < score[4]


def test_licence_texts_without_titles_and_wrapped_notices(spark):
    by_words = {name: text for name, text in licence_scan.NOTICES if name in ("Apache-2.0", "GPL-3.0", "MPL-2.0")}
    files = [(f"{name}/LICENSE", f"{PROSE}\n\n1. {text}\n\n{PROSE}") for name, text in by_words.items()]
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation").split()
    wrapped = "\n".join(" # " + " ".join(header[i:i + 2]) for i in range(0, len(header), 2))
    files += [("x/one.py", f"{wrapped}\n\n{PROSE}"), ("x/two.py", PROSE + " " + PROSE)]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {**{f"{name}/LICENSE": name for name in by_words}, "x/one.py": "GPL-3.0", "x/two.py": None}


def test_licence_cosines_equal_every_stretch_of_words(spark):
    rng = random.Random(13)
    vectors = licence_scan.NoticeVectors(licence_scan.NOTICES)
    words = [t for _, terms in vectors.notices for t in terms]
    files = []
    for i in range(60):
        terms = list(rng.choice(vectors.notices)[1])
        for at in rng.sample(range(len(terms)), len(terms) // rng.choice((2, 4, 9))):
            terms[at] = rng.choice(["other", rng.choice(words)])
        files.append((f"f{i}", " ".join(rng.choices(["heron", "boat"], k=rng.randint(0, 9)) + terms)))

    telling = defaultdict(list)
    for term, notice, offset, _ in vectors.telling_terms(0.75):
        telling[notice].append((offset, term))

    def best(text, placed):
        """The best cosine of all stretches, or of those with a telling word in its place."""
        terms, found = licence_scan.notice_terms(text), 0.0
        for number, ((_, notice), vector) in enumerate(zip(vectors.notices, vectors.vectors)):
            for start in range(1 - len(notice), len(terms)):
                if placed and not any(terms[start + o:start + o + 1] == [t] for o, t in telling[number] if start + o >= 0):
                    continue
                here = set(terms[max(start, 0):start + len(notice)])
                length = math.sqrt(sum(vectors.idf.get(t, vectors.unseen) ** 2 for t in here))
                found = max(found, sum(vectors.idf[t] * vector[t] for t in here if t in vector) / length)
        return found if found >= 0.75 else 0.0
    got = {r.file: r.cosine for r in licence_scan.notice_matches(
        spark.createDataFrame(files, "file string, text string"), "file", "text").collect()}
    assert {n: got.get(n, 0.0) for n, _ in files} == pytest.approx({n: best(t, True) for n, t in files}, abs=1e-8)
    assert {n for n, t in files if best(t, False)} == set(got)


def test_licences_own_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "nothing"), ("a/b/COPYING", "Text\nLicensed under CC BY-NC 4.0."),
             ("a/y.txt", "head\nLicensed under the Apache License, Version 2.0.\nbody"), ("c/z.txt", None), (None, "plain"),
             ("a/w.txt", "the general version of this is under way")]
    found = {r.path: (r.licence, r.origin) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "own"), "a/b/x.txt": ("CC-BY-NC-4.0", "inherited"), "a/b/COPYING": ("CC-BY-NC-4.0", "own"),
                     "a/y.txt": ("Apache-2.0", "own"), "c/z.txt": (None, None), None: (None, None), "a/w.txt": ("MIT", "inherited")}


def test_licences_in_wrapped_and_joined_notices(spark):
    texts = {"BSD-3-Clause": "Redistribution and use in source and binary forms, with or without\n"
                             "modification, are permitted provided that the following conditions are met:",
             "MIT": "Copyright 2020 Foo Inc. Released under the MIT License.",
             "Apache-2.0": "                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/",
             "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"}
    files = spark.createDataFrame([(f"{name}/LICENSE", text) for name, text in texts.items()], "path string, text string")
    assert {r.path: r.licence for r in file_licences(files).collect()} == {f"{name}/LICENSE": name for name in texts}


PAGE = """<!DOCTYPE html><head><title>no</title><style>p{}</style><body><h1>Top &amp; more</h1><script>var t="</p>";</script>
<p>One  <b>two</b><p hidden>gone<p>three<br>four<ul><li>a<li>b<ol start=3><li>c</ol></ul><div style="display: none">x</div>
<table><tr><th>Name<th>Qty<tr><td>Fig<td>10<tr><td>Banana<td>2</table><pre>  keep
 this</pre>end"""


def test_page_layout(spark):
    assert render(PAGE) == ("Top & more\n\nOne two\n\nthree\nfour\n\n- a\n- b\n  3. c\n\nName    Qty\nFig     10\n"
                            "Banana  2\n\n  keep\n this\n\nend")
    assert render(None) is None and render("") == "" and render("a < b &lt; c<!-- x") == "a < b < c"
    assert render("<div>" * 50_000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None), (2, "<p>hi")], "page_id long, html string")
    assert [r.text for r in visible_text(pages).collect()] == [None, "hi"]


@pytest.mark.parametrize("page, text", [
    ("<table><tr><td rowspan=2>Box<td>one<td>1<tr><td>two<td>22<tr><td>end<td>x<td>y</table>",
     "Box  one  1\n     two  22\nend  x    y"),
    ("<table><tr><td>a<td rowspan=0 colspan=2>wide<tr><td>b<tr><td>c</table>", "a  wide\nb\nc"),
    (f"<table><tr><td>{'heron ' * 12}<td>1<tr><td>x<td>2</table>",
     f"{'heron ' * 5}heron  1\n{'heron ' * 5}heron\nx{' ' * 36}2"),
    (f"<table><tr><td>{'w' * 60}<td>1<tr><td>x<td>2</table>", f"{'w' * 60}  1\nx{' ' * 61}2"),
    ("<details><summary>More</summary>hidden</details>shown", "More\nshown"),
    ("<details open><summary>More</summary>seen</details>", "More\nseen"),
    ('<details open style="display:none">no</details>a<dialog open hidden>no</dialog><dialog open>b</dialog>', "ab"),
    ("<ul><li>x" * 30, "\n".join(f"{'  ' * i}- x" for i in range(30)))])
def test_tables_details_and_deep_lists(page, text):
    assert render(page) == text


def test_very_long_addresses_take_no_longer_than_they_must():
    trie = RuleTrie(["net/ab/cd"], ["org/"])
    start = time.process_time()
    assert trie.find("a.net", "/ab/cd" + "x" * 1_000_000) == ("net/ab/cd", "block")
    assert trie.find("a.org", "/" + "x" * 1_000_000) == ("org/", "allow")
    assert trie.find("a.net", "/ab/" + "/" * 300_000) is None
    assert time.process_time() - start < 1


def test_url_rules_equal_trying_every_rule():
    rng = random.Random(15)
    hosts, parts = ["net", "a.net", "b.a.net", "org", "x.org"], ["", "a", "ab", "a/", "a/b", "a/b/", "ab/c"]
    rules = {f"{h}/{p}": rng.choice(["allow", "block"]) for h in hosts for p in parts if rng.random() < 0.5}
    trie = RuleTrie(*([r for r, v in rules.items() if v == kind] for kind in ("block", "allow")))
    for _ in range(2000):
        host = rng.choice(["", "www.", "b."]) + rng.choice(hosts)
        path = "/" + "".join(rng.choices("ab/c", k=rng.randint(0, 6)))
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        found = trie.find(host, path)
        assert (len(found[0]), found[1] in ("allow", "block")) == (max(map(len, fits)), True) if fits else found is None
        assert found is None or found[0] in fits and rules[found[0]] == found[1]


def test_registered_queries_on_odd_tables(spark):
    from ripewatch.llm import queries
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{root}/documents.parquet").count()
    for query in (queries.document_quality, queries.document_token_counts, queries.document_scores, queries.document_groups):
        assert query(spark, root).count() == rows, query.__name__
