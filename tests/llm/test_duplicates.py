"""Near-duplicate groups and passage removal against brute-force versions on small rows."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cellmetry.llm import simhash, substrings
from cellmetry.llm.textarrays import text_chunks
from cellmetry.llm.xxh64 import xxh64_spans


def words_of(text):
    return (text or "").encode().split()


def some_texts(seed=3):
    """Made-up word strings with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünï", "日本", " x"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, long = prose(60), prose(300)
    texts = [None, "", " \n\t", "one", "one two", "ONE two", long, long, long.replace(" ", "  ", 3), long + " end",
             prose(49), prose(50), passage, prose(30) + "\n" + passage + "\n\n" + prose(20), passage + " " + passage,
             "x " * 200, "x " * 120, prose(5000) + passage]
    for _ in range(20):
        words = long.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts


def test_span_hashes_equal_the_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 4000, dtype=np.uint8)
    start = rng.integers(0, 3800, 400)
    end = start + rng.integers(0, 150, 400)
    got = xxh64_spans(data, start, end, 7)
    assert [int(x) for x in got] == [xxhash.xxh64_intdigest(data[a:b].tobytes(), 7) for a, b in zip(start, end)]


def slow_fingerprint(text):
    words = [w.lower() for w in words_of(text)]  # bytes.lower changes A-Z alone
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, prints, distance):
    low = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if (x ^ y).bit_count() <= distance and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_groups_equal_brute_force(spark, distance):
    texts = some_texts()
    ids = [7 * i % 101 for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(ids, texts, ["clash"] * len(ids))), "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.simhash_groups(rows, max_distance=distance).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in ids] == prints
    assert {i: r.component_id for i, r in got.items()} == slow_components(ids, prints, distance)


def test_one_row_stays_of_each_group(spark):
    # Made-up texts a to d; rows repeat, share an id or have none.
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    rows = [(3, a), (3, a), (5, a), (5, b), (None, a), (None, c), (None, c), (7, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(3, a), (5, b), (None, c), (7, d)], key=str)


def test_frequent_segments_are_split(spark, monkeypatch):
    """Fingerprints that share half their bits: the same links, whether their segment counts as frequent or not."""
    rng = random.Random(6)
    values = {(rng.getrandbits(12) << 40 | 77) for _ in range(400)} | {rng.getrandbits(64) >> 1 for _ in range(50)}
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for often in (1000, 5):
        monkeypatch.setattr(simhash, "OFTEN", often)
        assert {tuple(sorted((r.a, r.b))) for r in simhash.near_links(frame, 3).collect()} == expected


def test_links_of_close_random_fingerprints(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for v in values]
    signed = {v - 2**64 if v >> 63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)
    got = {tuple(sorted((r.a, r.b))) for r in links.collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= 3}


def slow_removal(rows, window):
    first = {}
    for i, text in rows:
        if i is None:
            continue
        words = words_of(text)
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words = words_of(text)
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [50, 17, 70])
def test_removal_equals_brute_force(spark, window):
    texts = some_texts()
    rows = list(zip([13 * i % 101 for i in range(len(texts))], texts))
    rows += [rows[7], (rows[9][0], "another text of the same id " * 12), (None, texts[6]), (500, "another text of the same id " * 12)]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_words int, parts string")
    result = substrings.remove_repeated_passages(frame, window=window)
    assert result.columns == ["doc_id", "text", "parts", "n_words", "n_removed"]
    got = [(r.doc_id, r.n_words, r.n_removed, b" ".join(words_of(r.text))) for r in result.collect()]
    assert sorted(got, key=str) == slow_removal(rows, window)
    assert result.where("text IS NULL").count() == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(empty).count() == 0
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_chunks_keep_texts_whole():
    import pyarrow as pa
    texts = ["a b", None, "c" * 50, "", " d\ne "]
    chunks = list(text_chunks(pa.array(["skip", *texts])[1:], max_bytes=10))
    assert [int(n) for c in chunks for n in np.diff(c.word_first)] == [2, 0, 1, 0, 2]


def test_results_over_the_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    groups = simhash.near_duplicate_groups(spark, small_dir)
    assert groups.count() == documents.count()
    assert groups.where("component_id > doc_id OR length(fingerprint) != 16").count() == 0
    kept = substrings.deduplicated_passages(spark, small_dir)
    assert kept.agg(F.sum("n_removed")).first()[0] > 0
