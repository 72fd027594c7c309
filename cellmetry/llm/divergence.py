"""Quality rules that compare a document's distributions with those of its language.

Two histograms describe a text: its characters by class, and its words by the common words of a
language. References are the same histograms over all documents of each language. A text is dropped
when even the nearest language is further away, in Jensen-Shannon distance, than sound text of that
length gets. Short texts scatter widely: a limit falls with the square root of the length, and each
comparison only speaks from a minimum length on. A language with little text has no reference, and its
documents are not compared: they would be far from all others, however sound. Nor are words compared in a
language that hardly repeats any, as one written without spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.llm import statistics
from cellmetry.llm.textarrays import Texts, text_chunks
from cellmetry.sources.sinks import shared_dir, stage_table

#: Words are counted in so many buckets by hash, which bounds what a language's counts take.
BUCKETS = 8192
#: A task passes its counts on when it holds this many languages.
MAX_HELD_LANGUAGES = 64


@dataclass(frozen=True)
class DivergenceRules:
    """Limits of the quality rules.

    A text fails at once with fewer than ``min_words`` words, or if over ``max_repeated`` of its words lie in
    repeated runs of eight. Distances apply from ``min_chars`` characters and ``min_words`` words on; for a
    text of n characters or words a limit is its first number plus its second over the root of n.
    ``common_share`` is the share of a language's words from which a word is common;
    languages with less than ``min_language_words`` words in sound documents get no reference. Where common words are
    less than ``min_common`` of a language's words, they do not tell its texts from others.
    """

    min_words: int = 20
    max_repeated: float = 0.30
    min_chars: int = 100
    character_limit: tuple[float, float] = (0.12, 4.0)
    word_limit: tuple[float, float] = (0.16, 2.0)
    common_share: float = 0.003
    min_language_words: int = 5000
    min_common: float = 0.15


def _word_buckets(texts: Texts) -> np.ndarray:
    return (texts.word_hashes % np.uint64(BUCKETS)).astype(np.int64)


def base_failures(texts: Texts, rules: DivergenceRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, repeated words, and whether these alone fail the text."""
    words, repeated = np.diff(texts.word_first), statistics.repeated_words(texts)
    return words, repeated, (words < rules.min_words) | (100 * repeated > round(100 * rules.max_repeated) * words)


def language_references(documents: DataFrame, text_col: str, lang_col: str, rules: DivergenceRules) -> dict:
    """Character shares, common-word buckets and their shares for each language, over all sound documents."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}

        def flush() -> pa.RecordBatch:
            rows = [(lang, int(b), int(c[b])) for lang, c in held.items() for b in np.flatnonzero(c)]
            held.clear()
            columns = list(zip(*rows)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.int64()))],
                                              ["lang", "bin", "n"])

        for batch in batches:
            langs, batch_lang = np.unique(np.array(batch.column(1).to_pylist(), object), return_inverse=True)
            for texts in text_chunks(batch.column(0)):
                sound = ~base_failures(texts, rules)[2]
                lang = batch_lang[texts.first:texts.stop]
                classes, buckets = statistics.class_counts(texts), _word_buckets(texts)
                for k in np.unique(lang[sound]):
                    chosen = sound & (lang == k)
                    counts = held.setdefault(langs[k], np.zeros(BUCKETS + len(statistics.CLASSES), np.int64))
                    counts[:BUCKETS] += np.bincount(buckets[chosen[texts.word_text]], minlength=BUCKETS)
                    counts[BUCKETS:] += classes[chosen].sum(0)
            if len(held) >= MAX_HELD_LANGUAGES:
                yield flush()
        yield flush()

    frame = documents.where(F.col(lang_col).isNotNull()).select(F.col(text_col), F.col(lang_col).cast("string"))
    counts = frame.mapInArrow(of_batches, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    counts = stage_table(counts, shared_dir(documents.sparkSession, "language-counts"))
    # One row per language with enough text, each with its classes and at most 1 / common_share words.
    words = F.when(F.col("bin") < BUCKETS, F.col("n")).otherwise(0)
    by_lang = counts.groupBy("lang").agg(F.sum(words).alias("words"), F.collect_list(F.when(
        F.col("bin") >= BUCKETS, F.struct("bin", "n"))).alias("classes"), F.sort_array(F.collect_list(F.when(
            F.col("bin") < BUCKETS, F.struct("n", "bin"))), asc=False).alias("buckets"))
    common = F.filter("buckets", lambda b: b.n >= rules.common_share * F.col("words"))
    by_lang = by_lang.select("lang", "words", "classes", common.alias("buckets"))
    out = {}
    for r in by_lang.where(F.col("words") >= max(1, rules.min_language_words)).collect():
        classes = np.zeros(len(statistics.CLASSES))
        classes[[b.bin - BUCKETS for b in r.classes]] = [b.n for b in r.classes]
        out[r.lang] = (classes / classes.sum(), np.array([b.bin for b in r.buckets], np.int64),
                       np.array([b.n for b in r.buckets]) / r.words)
    return out


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of each row of ``p`` to the distribution ``q``."""
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        ratio = np.divide(a, middle, out=np.ones_like(middle), where=a > 0)
        return (a * np.log2(ratio)).sum(-1)

    return np.sqrt(np.maximum(divergence(p) + divergence(np.broadcast_to(q, p.shape)), 0) / 2)


def _limit(limit: tuple[float, float], length: np.ndarray) -> np.ndarray:
    return limit[0] + limit[1] / np.sqrt(np.maximum(length, 1))


def distances(texts: Texts, references: dict, own: np.ndarray, rules: DivergenceRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the distance to the nearest language by characters, and by common words, and whether the latter counts.

    It counts if the text's language has enough common words. That is the language at ``own`` among the references
    (-1 for none) if the text's characters are within the limit of it, and otherwise the nearest by characters.
    """
    characters = statistics.class_counts(texts)
    characters = characters / np.maximum(characters.sum(1, keepdims=True), 1)
    within = _limit(rules.character_limit, statistics.word_characters(texts))
    words = np.maximum(np.diff(texts.word_first), 1)
    buckets = _word_buckets(texts)
    nearest = np.ones((2, texts.n))
    by_nearest, by_own, fits = np.zeros((3, texts.n), bool)
    for k, (classes, common, shares) in enumerate(references.values()):
        distance = jensen_shannon(characters, classes)
        telling = shares.sum() >= rules.min_common
        by_nearest[distance < nearest[0]] = telling
        nearest[0] = np.minimum(nearest[0], distance)
        at_home = (own == k) & (distance <= within)
        fits |= at_home
        by_own |= at_home & telling
        if not telling:
            continue
        place = np.full(BUCKETS, len(common))
        place[common] = np.arange(len(common))
        counts = np.bincount(texts.word_text * (len(common) + 1) + place[buckets], minlength=texts.n * (len(common) + 1))
        counts = counts.reshape(texts.n, -1) / words[:, None]
        nearest[1] = np.minimum(nearest[1], jensen_shannon(counts, np.append(shares, 1 - shares.sum())))
    return nearest[0], nearest[1], np.where(fits, by_own, by_nearest)


def judge_quality(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  rules: DivergenceRules = DivergenceRules()) -> DataFrame:
    """``documents`` with the statistics and verdict of the quality rules.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (long), ``base_failed``,
    ``character_distance``, ``word_distance`` and ``kept``, replacing columns of those names. A text
    that passes the base rules is kept unless a distance to its nearest language is above its limit. A null or empty
    text has no words and fails. Distances are null and not judged for documents of a language without a reference;
    those without a language are compared with all there are. ``word_distance`` is also null, and not judged, for texts
    of a language without enough common words. Repeated rows are judged alike.
    """
    references = language_references(documents, text_col, lang_col, rules)
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "base_failed": "boolean", "character_distance": "double",
             "word_distance": "double", "kept": "boolean"}
    names = [c for c in documents.columns if c not in added]
    place = names.index(text_col)

    known = pa.array(list(references), pa.string())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, lang = batch.columns
            own = pc.fill_null(pc.index_in(lang, known), -1).to_numpy()
            alone = (own < 0) & pc.is_valid(lang).to_numpy(zero_copy_only=False)
            for texts in text_chunks(batch.column(place)):
                words, repeated, failed = base_failures(texts, rules)
                length = statistics.word_characters(texts)
                by_class, by_word, telling = distances(texts, references, own[texts.first:texts.stop], rules)
                far = (length >= rules.min_chars) & (by_class > _limit(rules.character_limit, length))
                far |= telling & (by_word > _limit(rules.word_limit, words))
                left_out = alone[texts.first:texts.stop] | (not references)
                judged = [words, length, statistics.symbol_counts(texts), statistics.duplicate_lines(texts), repeated, failed]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(texts.first, texts.n) for c in columns), *map(pa.array, judged), pa.array(by_class, mask=left_out),
                     pa.array(by_word, mask=left_out | ~telling), pa.array(~failed & (left_out | ~far))], [*names, *added])

    schema = documents.select(*names).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return documents.select(*names, F.col(lang_col).cast("string").alias("own language")).mapInArrow(of_batches, schema)


def quality_verdicts(spark, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(documents).drop("text", "lang")
