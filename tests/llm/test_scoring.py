"""Quality statistics and sketches against brute force; models by held-out accuracy."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cellmetry.llm import boosting, divergence, language, sketches


def words_of(text):
    return (text or "").encode().split()


# Made-up texts with repeated lines and runs, symbols and odd white space.
ODD = [None, "", " \n \n", "a\na\n a\n\na", "x " * 30, "one two three four five six seven eight " * 2, "# * $ % & | < > é日 " * 4,
       "a b c d e f g h i j\r\na b c d e f g h i j\r\n" * 3, "\n\nend", "word\x0bword\x0cword", "a\u00a0b \u2003 c"]


def slow_statistics(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered), failed)


def test_statistics_equal_brute_force(spark, small_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    frame = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    got = divergence.judge_quality(frame).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [tuple(r[c] for c in names) for r in got] == [slow_statistics(t) for t in texts]
    assert not any(r.kept and r.base_failed for r in got)


def test_junk_goes_and_prose_stays(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = divergence.quality_verdicts(spark, folder).join(labels, "doc_id").where("NOT base_failed")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.15


def test_languages_with_little_text_are_not_compared(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang", "n_chars")
    clean = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality = 1").select("doc_id")
    few = documents.where("lang = 'de' AND n_chars BETWEEN 3000 AND 5000").join(clean, "doc_id").orderBy("doc_id").limit(4)
    judged = divergence.judge_quality(documents.where("lang != 'de'").unionByName(few.select(documents.columns)))
    got = judged.where("lang = 'de' AND NOT base_failed").collect()
    assert got and all(r.kept and r.character_distance is None and r.word_distance is None for r in got)


def test_junk_goes_beside_languages_without_common_words(spark, data_root):
    # Made-up texts: sentences without spaces, and words in Latin letters that never repeat.
    rng = random.Random(2)
    text = lambda first, last, size: " ".join("".join(chr(rng.randint(first, last)) for _ in range(size)) for _ in range(60))
    rows = [(-1 - i, text(0x4E00, 0x9FFF, 12) if i % 2 else text(97, 122, 7), ("zh", "fi")[i % 2 == 0]) for i in range(240)]
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    judged = divergence.judge_quality(documents.unionByName(spark.createDataFrame(rows, documents.schema)))
    judged = judged.where("NOT base_failed").join(labels, "doc_id", "left").where("quality IS NOT NULL OR doc_id < 0")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.15 and shares[None] == 1


def test_jensen_shannon_distance():
    p, q = np.array([[0.5, 0.5, 0], [0, 0, 1], [0.2, 0.3, 0.5]]), np.array([0.2, 0.3, 0.5])
    assert np.allclose(divergence.jensen_shannon(p, q)[2], 0)
    assert np.allclose(divergence.jensen_shannon(p[1:2], np.array([0.5, 0.5, 0])), 1)


def test_models_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    some = spark.createDataFrame([(1, "hello there", None), (2, None, None)], empty.schema)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = language.train_languages(some)
    assert {(r.lang_pred, r.score) for r in language.identify_languages(some, model).collect()} == {("und", 0.0)}
    assert divergence.judge_quality(empty).count() == language.identify_languages(empty, model).count() == 0
    assert {r.score for r in boosting.score_quality(some, labels).collect()} == {0.5}
    assert boosting.score_quality(empty, labels).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = language.predicted_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    held = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert held[0] > 0.98 and held[1] > 200


def test_every_one_of_many_languages_is_known(spark):
    # Made-up languages, each of its own thirty words.
    rng = random.Random(4)
    rows = []
    for k in range(450):
        words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(30)]
        rows += [(2 * k + i, " ".join(rng.choices(words, k=80)), f"l{k}") for i in range(2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(documents.where("doc_id % 2 = 0"))
    got = language.identify_languages(documents.where("doc_id % 2 = 1"), model).collect()
    assert len(got) == 450 and all(r.lang_pred == f"l{r.doc_id // 2}" for r in got)


def test_mixed_text_has_both_languages(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.train_languages(documents)
    one, two = (documents.where(f"lang = '{k}' AND n_chars > 1000").first().text[:1000] for k in ("en", "de"))
    rows = spark.createDataFrame([(1, one + " " + one + " " + two), (2, one), (3, "12 - 3"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(rows, model).collect()}
    assert set(got[1].languages) == {"en", "de"} and abs(got[1].languages["en"] - 2 / 3) < 0.1
    assert set(got[2].languages) == {"en"} and got[3].lang_pred == got[4].lang_pred == "und"


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = boosting.scored_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_trees_learn_a_rule():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = boosting.fit_trees(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    texts = [" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:40]), "two words", "two  words", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn("sketch", sketches.sketch(F.col("text"), 256))
    a, b = frame.where("i = 0").selectExpr("sketch a"), frame.selectExpr("i", "sketch b")
    got = {r.i: r for r in a.crossJoin(b).select(
        "i", sketches.resemblance(F.col("a"), F.col("b"), 256).alias("same"), sketches.containment(F.col("b"), F.col("a"), 256).alias("inside"),
        sketches.distinct_shingles(F.col("b"), 256).alias("n"), "b").collect()}
    assert abs(got[1].same - 1 / 3) < 0.1 and abs(got[1].inside - 0.5) < 0.15 and got[0].same == 1
    assert abs(got[0].n - 1996) < 400 and got[2].n == 36 and got[2].inside > 0.5
    assert got[3].b == got[4].b and len(got[3].b) == 1 and got[5].b == got[6].b == []
    merged = sketches.merge_by(frame.where("i < 2").selectExpr("'all' k", "sketch"), "k", k=256).first().sketch
    both = frame.where("i < 2").agg(F.collect_list("sketch").alias("s")).select(sketches.merge(F.col("s")[0], F.col("s")[1], 256)).first()[0]
    assert merged == both and len(merged) == 256
    by_key = sketches.merge_by(frame.selectExpr("IF(i < 5, 'some', 'none') k", "sketch").union(frame.where("i = 5").selectExpr("'some'", "sketch")), "k", k=256)
    got = {r.k: r.sketch for r in by_key.collect()}
    assert got["none"] == [] and len(got["some"]) == 256 and None not in got["some"]
