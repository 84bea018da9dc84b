"""Resampling, hard negatives and language identification against brute force or held-out accuracy, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import hard_negatives, languages, resampling

WORDS = ["data", "Über", "x", "42", "naïve", "слово", "日本語", "a" * 90, "the", "THE", "of"]


def texts(n=150):
    rng = random.Random(8)
    made = [rng.choice(" ,\n#").join(rng.choice(WORDS) for _ in range(rng.randrange(60))) for _ in range(n)]
    return [*made, None, "", " .. ", made[0], "one", "long " * 40_000]


def test_resampling_matches_brute_force(spark):
    docs = [(i - 20, t, "x") for i, t in enumerate(texts())] + [(2**62, "the of " * 12, "x"), (None, "the of " * 12, "x")]
    target = ["the data of data, the слово", None, "of 42"]
    table = spark.createDataFrame(docs, "doc_id long, text string, rank string")
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()

    def runs(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return w, [zlib.crc32(f.encode()) % 10000 for f in [*w, *map(" ".join, zip(w, w[1:]))]]

    s, t = (Counter(b for x in own for b in runs(x)[1]) for own in ([d[1] for d in docs], target))
    big_s, big_t = sum(s.values()), sum(t.values())
    want = []
    for doc, text, _ in docs:
        words, own = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        want.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)])
    fit = sorted((w for w in want if w[4] >= 20), key=lambda w: (-w[3], w[0] is None, w[0]))
    ranks = {w[0]: i for i, w in enumerate(fit[:25 * len(fit) // 100], 1)}
    assert sorted((*map(str, r),) for r in got) == sorted((*map(str, w[:4]), str(ranks.get(w[0]))) for w in want) and len(ranks) > 20
    assert resampling.resample(table.limit(0), table.limit(0).select("text")).count() == 0


@pytest.mark.parametrize("block", [7, 10_000])
def test_radix_ranks_sort_by_all_keys(spark, block):
    rng = random.Random(1)
    rows = [(rng.randrange(9), rng.choice([3, 2**40 + 1, -5, -2**63]), "z") for _ in range(300)]
    got = resampling.radix_ranks(spark.createDataFrame(rows, "a long, b long, digit string"), ["a", "b"], block).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 301))
    assert [(r.a, r.b) for r in got] == sorted(((a, b) for a, b, _ in rows), key=lambda r: (r[0], r[1] % 2**64))


@pytest.mark.parametrize("part", [9, 16_384])
def test_hard_negatives_match_brute_force(spark, part):
    rng = np.random.default_rng(3)
    made = [(i, int(rng.integers(3)), (np.round(rng.standard_normal(4) * 4) / 4).tolist()) for i in range(160)]
    made += [(200 + i, int(rng.integers(3)), made[i][2]) for i in range(20)]
    odd = [(300, 1, None), (350, None, [1.0] * 4), (400, 1, [1.0, None, 1.0, 1.0]), (450, 1, [float("nan")] * 4), (500, 1, [float("inf")] * 4), (550, 1, []), (600, 1, [1.0])]
    table = spark.createDataFrame([(*r, 1) for r in [*made, *odd]], "vec_id long, label int, embedding array<float>, score int")
    want = []
    for a, label, v in made:
        if a % 10:
            continue
        score = {i: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(v, w)) for i, _, w in made}
        first = lambda fits: sorted((i for i, k, _ in made if fits(i, k)), key=lambda i: (-score[i], i))
        for p in first(lambda i, k: k == label and i != a)[:5]:
            fits = first(lambda i, k: k != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p])
            want += [(a, p, r, n, score[p], score[n]) for r, n in enumerate(fits[:3], 1)]
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, part=part)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(5)
    reader = languages.Reader(*(rng.standard_normal(s) for s in ((256, 9), (3, 9))))
    x, above = rng.integers(0, 256, (4, 5)), rng.standard_normal((4, 5, 3))
    trace = []
    reader.read(x, trace)
    slopes = reader.learn(x, trace, above)
    for w, slope in zip((reader.table, reader.inner), slopes):
        for at in [(x[0, 0] % len(w), 2), (x[1, 3] % len(w), 7), (x[2, 4] % len(w), 4)]:
            ends = []
            for step in (1e-4, -2e-4):
                w[at] += step
                ends.append((reader.read(x) * above).sum())
            w[at] += 1e-4
            assert math.isclose((ends[0] - ends[1]) / 2e-4, slope[at], rel_tol=0.02, abs_tol=2e-3)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi", "nu"], "bb": ["sch", "ber", "ung", "ä"], "cc": ["при", "во", "дат"], "dd": ["語", "本", "日"]}
    rows = []
    for i in range(600):
        lang = rng.choice([*parts])
        rows.append((" ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(2, 40))), lang))
    learn = spark.createDataFrame([*rows[:400], (None, "aa"), ("ka lo", None), ("", "bb")], "text string, lang string")
    model = languages.fit_languages(learn)
    odd = [None, "", "12 + 3 = €", "LO! " * 50_000 + "MI"]
    got = spark.createDataFrame([*rows[400:], *((t, "odd") for t in odd)], "text string, lang string").select("text", "lang", languages.language(F.col("text"), model).alias("l")).collect()
    assert sum(r.l.lang == r.lang for r in got[:200]) >= 198
    assert [r.l.lang for r in got[200:]] == ["und", "und", "und", "aa"] and all(0 <= r.l.score <= 1 for r in got)
    nothing = languages.fit_languages(learn.limit(0))
    assert {r.l.lang for r in learn.select(languages.language(F.col("text"), nothing).alias("l")).collect()} == {"und"}
