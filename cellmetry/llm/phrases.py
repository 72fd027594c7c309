"""Phrases whose words belong together, found by Toivonen's sampling method.

A phrase can only be frequent if the phrases one word shorter within it are. A sample of the
documents proposes frequent phrases. One full pass then counts exactly every phrase whose shorter parts
are all proposed: the proposals themselves and their negative border, the phrases just beyond them. If
no phrase of the border turns out frequent, nothing was missed. Otherwise a second pass counts what the frequent
ones open up, and also what these phrases open up in turn, so that no third pass is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmetry.llm.textarrays import Texts, mix, text_chunks
from cellmetry.llm.xxh64 import xxh64_spans
from cellmetry.sources.sinks import shared_dir, stage_table

#: Share of the documents from which phrases are proposed. It changes the number of passes, not the result.
SAMPLE_SHARE = 1 / 8

#: Share of the documents that most phrases are spelled out from.
SPELLING_SHARE = 1 / 16

#: Texts are taken up so many at a time, as copying whole batches takes memory, and counted in smaller portions.
TEXTS_AT_ONCE = 500

#: Proposals go to every worker as a filter of at most 64 MB. If they outgrow it, more phrases than needed are counted.
MAX_FILTER_BITS = 1 << 29

#: A filter has this many bits at least (2 MB), so that a small one claims hardly any other phrase.
MIN_FILTER_BITS = 1 << 24

#: The best phrases of a language are first chosen within so many parts of them.
PARTS = 64

_U = np.uint64
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True


class Phrases:
    """The phrases of some texts: word spans of one flat text with single spaces, and a hash for every phrase."""

    def __init__(self, texts: Texts, langs: pa.Array):
        data = texts.data + ((texts.data >= 65) & (texts.data <= 90)) * np.uint8(32)
        broken = _BREAK[data]
        data[broken] = 32
        words = Texts(data, texts.offsets, texts.first)
        self.data, (self.start, self.end) = data, words.spans
        self.piece = np.cumsum(broken)[self.start] + words.word_text
        langs = langs.dictionary_encode()
        self.names, self.lang = langs.dictionary, np.asarray(langs.indices)[words.word_text]
        names = [n.encode() for n in self.names.to_pylist()]
        ends = np.cumsum([len(n) for n in names], dtype=np.int64)
        # With the words' seed, the word "es" in "en" and the word "en" in "es" would share a hash.
        self.salt = xxh64_spans(np.frombuffer(b"".join(names), np.uint8), ends - [len(n) for n in names], ends, seed=43)
        self.hashes = [mix(xxh64_spans(data, self.start, self.end) ^ self.salt[self.lang])]

    def of_length(self, n: int) -> np.ndarray:
        """A hash for the ``n`` words from each word on. Its last three bits are ``n``."""
        while len(self.hashes) < n:
            k = len(self.hashes)
            self.hashes.append(mix(self.hashes[-1][:-1] * _U(0x9E3779B97F4A7C15) + self.hashes[0][k:]))
        return (self.hashes[n - 1] & ~_U(7)) | _U(n)

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on are in one piece of text."""
        return self.piece[n - 1:] == self.piece[:max(len(self.piece) - n + 1, 0)]

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of words of each language, as count of the empty phrase, and that phrase's hash."""
        return self.salt & ~_U(7), np.bincount(self.lang, minlength=len(self.names))

    def spelled(self, at: np.ndarray, n: int) -> tuple[pa.Array, pa.Array]:
        """Language and text of the phrases of ``n`` words from the given words on."""
        parts = at[:, None] + np.arange(n)
        size = self.end[parts] - self.start[parts] + 1
        size[:, -1] -= 1
        begin, size = self.start[parts].ravel(), size.ravel()
        offsets = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])
        data = self.data[np.minimum(source, len(self.data) - 1)]
        data[offsets[1:].reshape(-1, n)[:, :-1].ravel() - 1] = 32
        phrase = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets[::n].astype(np.int32)), pa.py_buffer(data)])
        return self.names.take(pa.array(self.lang[at])), phrase


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
            langs, column = batch.slice(first, TEXTS_AT_ONCE).columns
            for texts in text_chunks(column):
                yield Phrases(texts, langs.slice(texts.first, texts.n))


class HashSet:
    """A set of phrases given by their hashes, as two bits each. It claims at most one in seventy others too, unless it is full."""

    def __init__(self, hashes: DataFrame):
        size = min(MAX_FILTER_BITS, max(MIN_FILTER_BITS, 1 << (16 * hashes.count()).bit_length()))
        self.shift = _U(65 - size.bit_length())
        place = F.explode(F.array(*[F.shiftrightunsigned(h, int(self.shift)) for h in _halves(F.col("hash"))]))
        found = (hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow())
        self.words = np.zeros(size // 64, _U)
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy().view(_U)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        held = np.ones(len(hashes), bool)
        for h in (hashes, (hashes << _U(32)) | (hashes >> _U(32))):
            place = h >> self.shift
            held &= (self.words[place >> _U(6)] >> (place & _U(63)) & _U(1)).astype(bool)
        return held


def _halves(h: Column) -> tuple[Column, Column]:
    """A hash, and with its halves exchanged."""
    return h, F.shiftleft(h, 32).bitwiseOR(F.shiftrightunsigned(h, 32))


def _words(hash_col: str = "hash") -> Column:
    """The number of words of a phrase, which its hash ends with."""
    return F.col(hash_col).bitwiseAND(F.lit(7))


def count_phrases(texts: DataFrame, longest: int, proposed: HashSet | None = None, missed: HashSet | None = None) -> DataFrame:
    """How often phrases occur in ``texts`` (``lang``, ``text``): ``hash`` and ``count``.

    Without ``proposed`` these are all phrases of up to ``longest`` words. With it they are those whose shorter parts are
    all proposed, all words, and their total as count of the empty phrase. With ``missed``, frequent phrases that weren't
    proposed, they are all others that could be frequent: each shorter part is proposed, missed or itself counted now.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _portions(batches):
            counts = []
            if missed is None:
                counts = [phrases.totals(), np.unique(phrases.of_length(1), return_counts=True)]
            wanted = np.zeros(len(phrases.start), bool)
            for n in range(2, min(longest, len(phrases.start)) + 1):
                shorter, counted = phrases.of_length(n - 1), wanted
                wanted = phrases.whole(n)
                if proposed is not None:
                    held = proposed.holds(shorter)
                    before = held[:-1] & held[1:]
                    if missed is None:
                        wanted &= before
                    else:
                        held |= missed.holds(shorter) | counted
                        wanted &= held[:-1] & held[1:] & ~before
                counts.append(np.unique(phrases.of_length(n)[wanted], return_counts=True))
            for hashes, count in counts:
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(count)], ["hash", "count"])

    return texts.mapInArrow(of_batches, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def _some(share: float, seed: int) -> Column:
    """Whether a text belongs to a sample of about this share of all."""
    return F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) < round(share * (1 << 20))


def spell_phrases(texts: DataFrame, hashes: DataFrame, longest: int, folder: str) -> DataFrame:
    """``lang``, ``phrase`` and ``words`` of phrases given by their ``hash``; other columns are kept.

    A few texts spell out most phrases. Only for the others are all texts gone through, since
    every task would otherwise spell out nearly every phrase.
    """
    first = stage_table(_spelled(texts.where(_some(SPELLING_SHARE, 12)), hashes, longest), f"{folder}/spelled")
    rest = stage_table(hashes.join(first, "hash", "left_anti"), f"{folder}/unspelled")
    each = first.unionByName(_spelled(texts, rest, longest))
    return hashes.join(each, "hash").select(*hashes.columns, "is.*", _words().cast("int").alias("words"))


def _spelled(texts: DataFrame, hashes: DataFrame, longest: int) -> DataFrame:
    """Language and phrase (``is``) of those hashes that occur in some texts, and of few others."""
    wanted = HashSet(hashes)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, _U)  # what this task has spelled already
        for phrases in _portions(batches):
            empty = [phrases.totals()[0], phrases.names, pa.array([""] * len(phrases.names), pa.string())]
            found = [empty]
            for n in range(1, min(longest, len(phrases.start)) + 1):
                at = np.flatnonzero(phrases.whole(n))
                at = at[wanted.holds(phrases.of_length(n)[at])]
                each, first = np.unique(phrases.of_length(n)[at], return_index=True)
                new = np.isin(each, known, assume_unique=True, invert=True)
                found.append([each[new], *phrases.spelled(at[first[new]], n)])
                known = np.concatenate([known, each[new]])
            for each, lang, phrase in found:
                yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64)), lang, phrase], ["hash", "lang", "phrase"])

    spelled = texts.mapInArrow(of_batches, "hash long, lang string, phrase string")
    each = spelled.groupBy("hash").agg(F.min(F.struct("lang", "phrase")).alias("is"))
    return each.join(hashes.select("hash"), "hash", "left_semi")


def frequent_phrases(texts: DataFrame, support: int, longest: int, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Every phrase of up to ``longest`` words (7 at most) that occurs ``support`` times or more, with its count.

    Returns ``lang``, ``phrase``, ``words`` and ``count``. Phrases are counted by hashes of 61 bits.
    """
    folder = shared_dir(texts.sparkSession, "phrases")
    lowered = max(2, int(support * sample_share / 2))
    sampled = count_phrases(texts.where(_some(sample_share, 11)), longest - 1).where((F.col("count") >= lowered) & (_words() > 0))
    proposed = stage_table(sampled.select("hash"), f"{folder}/sample")
    proposals = HashSet(proposed)
    found = stage_table(count_phrases(texts, longest, proposals).where(F.col("count") >= support), f"{folder}/found")
    # Frequent phrases that weren't proposed may open up longer ones that aren't counted yet.
    missed = found.where(_words().between(1, longest - 1)).select("hash").join(proposed, "hash", "left_anti")
    missed = stage_table(missed, f"{folder}/missed")
    if not missed.isEmpty():
        opened = count_phrases(texts, longest, proposals, HashSet(missed)).where(F.col("count") >= support)
        found = found.unionByName(stage_table(opened, f"{folder}/opened"))
    frequent = spell_phrases(texts, found, longest, folder)
    return stage_table(frequent.select("lang", "phrase", "words", "count"), f"{folder}/frequent")


def _within(words: Column, sizes: Column) -> Column:
    """All runs of words of the given lengths, as phrases."""
    return F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))


def collocations(documents: DataFrame, support: int = 30, longest: int = 4, top: int = 2000, absorbed_percent: int = 80,
                 text_col: str = "text", lang_col: str = "lang", sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """The phrases of each language whose words occur together more than apart.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line breaks, and these into words at
    spaces and tabs. A phrase has 2 to ``longest`` words of one piece and occurs ``support`` times or more. Its
    ``score`` is twice its count ``a`` over the sum of the counts ``l`` and ``r`` of its two parts, in whole
    millionths, at the cut where that is lowest (the first on a tie). Phrases within a longer one that
    accounts for ``absorbed_percent`` of their occurrences are left out.

    Returns the first ``top`` per language by score, count and phrase: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``. A null text is empty, a null language is ``und``,
    repeated rows count each time, and other columns are ignored. An empty table gives an empty result.
    """
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    frequent = frequent_phrases(texts, support, longest, sample_share)
    exact = "decimal(38,0)"
    words = F.split("phrase", " ")
    candidates = frequent.where("words > 1").withColumnRenamed("count", "a")

    part = frequent.select("lang", F.col("phrase").alias("part"), "count")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("right"))
    cuts = (cuts.join(part.withColumnsRenamed({"part": "left", "count": "l"}), ["lang", "left"])
            .join(part.withColumnsRenamed({"part": "right", "count": "r"}), ["lang", "right"]))
    score = F.expr("cast(cast(a AS decimal(20,0)) * 2000000 div (l + r) AS long)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    shorter = F.sequence(F.lit(2), F.col("words") - 1)
    longer = (candidates.where("words > 2").select("lang", "a", F.explode(_within(words, shorter)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    absorbed = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * absorbed_percent
    left = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_phrases(spark, data_dir: str) -> DataFrame:
    """The phrases of all documents by language."""
    return collocations(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
