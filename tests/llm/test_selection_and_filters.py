"""Drawing documents, auditing filters and scoring toxicity, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ripewatch.llm import filter_audit as audit
from ripewatch.llm import nth_key as keys
from ripewatch.llm.deobfuscate import Restorer, letter_runs, log_odds
from ripewatch.llm.importance import importance_sample
from ripewatch.llm.toxicity import score_toxicity

# The columns after the text have names that the operators also use for their own.
DOCS = "doc_id long, text string, lang string, score string, rank int, hash string"
ODD = ["", None, " \n ", "É É É é", "ÀB" * 40, "W" * 30_000, "a\x1cb\x85c d", "# # #", "Q " * 3000, "漢字 かな 5kg"]


def docs_df(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", 1, "y") for i, t, lang in rows], DOCS)


def sentences(rng, words, n):
    return [" ".join(rng.choices(words, k=rng.choice((5, 30, 250)))) for _ in range(n)]


@pytest.mark.parametrize("few", [0, 7])
def test_nth_key_equals_sorting(spark, monkeypatch, few):
    monkeypatch.setattr(keys, "FEW_KEYS", few)
    rng = random.Random(few)
    rows = [(rng.randint(-3, 3), rng.randint(0, 9)) for _ in range(300)] + [(0, 5)] * 80
    df = spark.createDataFrame(rows, "x long, y long").repartition(7)
    for n in (1, 2, 190, 379, 380):
        assert keys.nth_key(df, n) == sorted(rows)[n - 1]
    with pytest.raises(ValueError, match="381"):
        keys.nth_key(df, 381)


def expected_draw(rows, target):
    def buckets(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]

    found = [(i, buckets(t)) for i, t, _ in rows]
    s, t = Counter(b for _, bs in found for b in bs), Counter(b for x in target for b in buckets(x))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in s}
    out = []
    for i, bs in found:
        weight = sum(gain[b] for b in bs)
        luck = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((luck + .5) / 2 ** 32))), None])
    fit = sorted((o for o in out if o[1] >= 20), key=lambda o: (-o[3], math.inf if o[0] is None else o[0]))
    for place, o in enumerate(fit[:len(fit) // 10]):
        o[4] = place + 1
    return out


def test_importance_sample_equals_brute_force(spark):
    rng = random.Random(1)
    texts = ODD + sentences(rng, ["Tide", "moon", "RIVER", "été", "7up", "boat-house"], 300)
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "tide " * 40, "en")]
    target = ["tide moon tide", None, "Boat house"]
    got = importance_sample(docs_df(spark, rows).repartition(5),
                            spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]

    def order(row):
        return [math.inf if v is None else v for v in row]
    assert sorted(map(list, got.collect()), key=order) == sorted(expected_draw(rows, target), key=order)


def test_importance_sample_without_rows(spark):
    none = docs_df(spark, [])
    assert importance_sample(none, none).count() == 0
    one = importance_sample(docs_df(spark, [(1, "a b", "en")]), none).collect()
    assert [(r.doc_id, r.n_features, r["rank"]) for r in one] == [(1, 2, None)]


def faults(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
        "E": earlier}.items() if fails}


@pytest.mark.parametrize("common", [1_000, 3])
def test_filter_audit_equals_running_every_order(spark, monkeypatch, common):
    monkeypatch.setattr(audit, "COMMON_ROWS", common)
    rng = random.Random(2)
    texts = ODD + sentences(rng, [f"w{i}" for i in range(400)] + ["Up", "a#b"], 60)
    texts += ["the same again"] * 30 + rng.choices(texts, k=40)
    rows = [(i, t, rng.choice(["en", "fr", None])) for i, t in enumerate(texts)]
    rows += [rows[20], (None, "the same again", "fr")]
    marks = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, len(texts), 2)}
    labels = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in marks.items()],
                                   "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit.filter_audit(docs_df(spark, rows), labels).collect()}

    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    judged = [(lang or "", faults(t or "", i is not None and first[t or ""] < i), *marks.get(i, (False, False)))
              for i, t, lang in rows]
    want, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        left = judged
        for step, name in enumerate(order):
            for part in ("", "en", "fr"):
                here = [d for d in left if d[0] == part]
                gone = [d for d in here if name in d[1]]
                failing = [d[1] for d in judged if d[0] == part and name in d[1]]
                want[part, "".join(order), step + 1] = [
                    len(here) - len(gone), len(gone), len(failing) - len(gone), failing.count({name}),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
                shapley[part, name] += len(gone)
            left = [d for d in left if name not in d[1]]
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_filter_audit_without_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.filter_audit(docs_df(spark, []), labels).count() == 0


PLAIN = ("please stupid people worthless writing idiot between dinner river morning loser table "
         "window garden under summer winter little water letter number another question").split()


@pytest.fixture(scope="module")
def restorer(spark):
    rng = random.Random(3)
    texts = spark.createDataFrame([(" ".join(rng.choices(PLAIN, k=50)),) for _ in range(60)], "text string")
    return Restorer(log_odds(letter_runs(texts, "text")))


@pytest.mark.parametrize("disguised, plain", [
    ("stup1d", "stupid"), ("$TUPID!", "stupid"), ("1d10t", "idiot"), ("l0$er", "loser"), ("st*pid", "stupid"),
    ("wooorthless", "worthless"), ("i.d.i.o.t", "idiot"), ("w0rth1e55", "worthless"), ("winter", "winter"),
    ("letter,", "letter"), ("2024", "2024"), ("", "")])
def test_disguised_words_are_restored(restorer, disguised, plain):
    assert restorer.token(disguised) == plain


def test_spaced_letters_are_joined(restorer):
    assert restorer.joined("you s t u p i d one") == "you stupid one"
    assert restorer.joined("a b is short") == "a b is short"


def test_toxicity_of_held_out_and_disguised_texts(spark):
    rng = random.Random(4)
    rude, disguises = ["idiot", "stupid", "loser"], ["1d1ot", "s t u p i d", "looooser"]
    calm = [w for w in PLAIN if w not in rude]

    def text(toxic, words=rude):
        out = rng.choices(calm, k=rng.randint(20, 200))
        for at in range(0, len(out), 20) if toxic else ():
            out[at] = rng.choice(words)
        return " ".join(out)

    rows = [(i, text(i % 4 == 0), "en") for i in range(400)]
    tricky = [(1000 + i, text(True, disguises), "en") for i in range(40)]
    odd = [(2000 + i, t, None) for i, t in enumerate(ODD)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = score_toxicity(docs_df(spark, rows + tricky + odd), labels, F.col("doc_id") < 300, into="p").collect()
    p = {r.doc_id: r.p for r in scored}
    assert len(p) == len(scored) == 450 and all(0 <= v <= 1 for v in p.values())
    assert all((p[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert sum(p[i] >= 0.5 for i, _, _ in tricky) >= 38
    assert p[2000] == p[2001] == p[2002] < 0.5


def test_toxicity_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    same = score_toxicity(docs_df(spark, [(1, "a", "en"), (2, None, "en")]), labels, F.lit(True)).collect()
    assert len({r.score for r in same}) == 1
    assert score_toxicity(docs_df(spark, []), labels, F.lit(True)).count() == 0
