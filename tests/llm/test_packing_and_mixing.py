"""Packing as an exact round trip of token ids; mixing against the Poisson distribution."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellmetry.llm import mixing, packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_stay_whole():
    """Of made-up lengths, most documents that fit a sequence aren't cut, and crumbs are rare."""
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 20_000).astype(int) + 1, 30_000)
    packer = packing._Packer(2048, 0)
    for i, n in enumerate(lengths.tolist()):
        packer.add(i, bytes(4 * n))
    packer.finish()
    pieces, size = Counter(p[0] for p in packer.out), Counter()
    for p in packer.out:
        size[p[5]] += p[2]
    fits = np.flatnonzero(lengths <= 2048)
    assert sum(pieces[i] == 1 for i in fits.tolist()) > 0.85 * len(fits)
    assert sum(size.values()) == lengths.sum() > 0.985 * 2048 * len(size)
    assert sum(p[2] < 16 and lengths[p[0]] > p[2] for p in packer.out) < 0.003 * len(packer.out)


def test_equal_hashes_of_long_words_are_told_apart(spark, vocabulary):
    """Words of two letters in an order for which sums of powers collide."""
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    frame = spark.createDataFrame([(1, word), (2, other)], "doc_id long, text string").coalesce(1)
    found = defaultdict(list)
    for r in packing.pack_documents(frame, vocabulary).collect():
        found[r.doc_id].append((r.start, r.ids))
    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text in ((1, word), (2, other)):
        ids = np.frombuffer(b"".join(x for _, x in sorted(found[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_ids_come_back(spark, vocabulary, capacity):
    """Every document's pieces join to its own ids, and every sequence has no gap."""
    # Made-up texts: special tokens spelled out, apostrophes, combining marks and odd white space.
    texts = [None, "", " \n", "a", "Hello, World!", "a <|endoftext|> B", "<|ENDOFTEXT|>", "don't DON'T 's. x.'s",
             "été É. — . —.", "İstanbul ΑΣ ΑΣ.", "1.5% 日本語, ok", "a b c", "word " * 5000]
    rows = [(i % 11, t, "x") for i, t in enumerate(texts)] + [(5, "Hello, World!", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    got = packing.pack_documents(frame, vocabulary, capacity).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    wanted = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, _ in rows)
    by_id = defaultdict(Counter)
    for (i, ids), n in wanted.items():
        by_id[i].update(dict.fromkeys(enumerate(ids), 0))
        for place in enumerate(ids):
            by_id[i][place] += n
    found = defaultdict(Counter)
    sequences = defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        found[r.doc_id].update(enumerate(ids, r.start))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == by_id
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity and (at & (at - 1) == 0 or at > 0.95 * capacity or capacity < 2048)


def test_packing_wastes_little(spark, small_dir):
    lengths = packing.packed_documents(spark, small_dir).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    full = lengths.where("(n & (n - 1)) != 0").agg(F.sum("n"), F.count("*")).first()
    assert full[0] / full[1] > 0.98 * 2048


def test_empty_table(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack_documents(empty, vocabulary).count() == 0
    assert mixing.mix_sources(empty).count() == 0


@pytest.mark.parametrize("rate", [0.0, 0.3, 2.0, 40.0, 900.0])
def test_poisson_steps(spark, rate):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
    wanted, total = [], 0.0
    for k in range(len(steps)):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
        wanted.append(total)
    assert np.allclose(steps, wanted, atol=1e-9)


def test_sources_reach_their_weights(spark):
    rows = [(i, "abcdefghij", "big" if i % 10 else "small" if i % 20 else None, "clash") for i in range(20000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mixing.mix_sources(frame, weights={"big": 1, "small": 3}, total=400_000)
    assert mixed.columns == frame.columns
    shares = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert set(shares) == {"big", "small"}
    assert abs(shares["big"] - 10_000) < 500 and abs(shares["small"] - 30_000) < 900
    again = mixing.mix_sources(frame.repartition(5), weights={"big": 1, "small": 3}, total=400_000)
    assert mixed.exceptAll(again).count() == 0 and again.count() == mixed.count()
    order = [r.doc_id for r in mixed.collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05


def test_flattened_shares_lift_small_sources_and_joined_rates_agree(spark, monkeypatch):
    rows = [(i, "x" * 100, None if i % 9 == 0 else "rare" if i % 9 == 1 else "often") for i in range(9000)]
    rows += [(9001, None, "blank"), (9002, "", "blank")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(frame)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["rare"] > 1200 and counts[None] > 1200 and counts["often"] < 6800 and counts["blank"] == 2
    monkeypatch.setattr(mixing, "MAX_INLINE_SOURCES", 1)
    assert mixing.mix_sources(frame).exceptAll(mixed).count() == 0
