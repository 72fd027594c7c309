"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cellmetry.llm import phrases


def slow_collocations(rows, support, longest, top, absorbed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        rated = []
        for p, a in found.items():
            if any(100 * b >= absorbed * a for q, b in found.items() if len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("support,longest,top,share", [(5, 4, 2000, 0.5), (5, 4, 40, 0.1), (2, 3, 2000, 0.0), (30, 4, 2000, 1.0)])
def test_phrases_equal_a_plain_count(spark, support, longest, top, share):
    # Made-up words; some sequences recur on purpose.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(25)] + ["Été", "日本", "a b", "New", "york"]
    fixed = ["New York  City hall", "x y\tz", "a a a a a", "été 日本 w1", "w1 w2 w3 w4 w5"]
    rows = [(None, None), ("en", ""), ("en", " \n.,"), ("de", "alone"), (None, "und und"), ("und", "und und")]
    for k in range(300):
        text = ""
        for _ in range(rng.randrange(1, 15)):
            text += (rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words)) + rng.choice([" ", " ", " ", ". ", "\n", "  ", ","])
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    rows += [rows[10]] * 40 + [("en", "so long " * 3000)]
    frame = spark.createDataFrame([(t, a, 1) for a, t in rows], "text string, lang string, count int")
    got = phrases.collocations(frame.repartition(6), support, longest, top, sample_share=share)
    assert sorted(map(tuple, got.collect())) == slow_collocations(rows, support, longest, top, 80)


def test_words_that_are_names_of_languages(spark):
    # Made-up texts: each language's name also occurs as a word, in its own texts and in the other's.
    rows = [("en", "en es here")] * 5 + [("es", "en es en aqui")] * 7 + [("en", "es there")] * 6
    frame = spark.createDataFrame(rows, "lang string, text string")
    got = phrases.collocations(frame, 5, 4, 2000)
    assert sorted(map(tuple, got.collect())) == slow_collocations(rows, 5, 4, 2000, 80)


def test_texts_are_counted_twice_at_most_beside_the_sample(spark, monkeypatch):
    # Made-up texts. Without a sample, nothing is proposed, so each longer phrase is opened up by shorter ones.
    rows = [("en", "one two three four")] * 6 + [("en", "two three"), ("en", "four one two")]
    count, calls = phrases.count_phrases, []
    monkeypatch.setattr(phrases, "count_phrases", lambda *a, **b: calls.append(a) or count(*a, **b))
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 5, 4, 2000, 101, sample_share=0.0)
    assert sorted(map(tuple, got.collect())) == slow_collocations(rows, 5, 4, 2000, 101)
    assert len(calls) == 3


def test_counts_beyond_64_bits(spark):
    # The score's product passes 64 bits from a count of 4.6e12 on.
    frame = spark.createDataFrame([(9 * 10**18,)], "a long").selectExpr("cast(cast(a AS decimal(20,0)) * 2000000 div (a + 0) AS long) AS s")
    assert frame.first().s == 2_000_000


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
