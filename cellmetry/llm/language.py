"""Language identification of documents that may mix languages, by expectation-maximisation.

Each language is a distribution of byte 4-grams, counted over labelled documents. A text is cut
into segments of a few words; each segment has a likelihood under each language. The proportions of languages
that explain all segments best are found by expectation-maximisation, with a penalty on every
language in use: one that explains less than its cost loses its share and drops out.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.llm.textarrays import CHUNK_BYTES, SPACE, Texts, text_chunks

#: 4-grams are counted by hash in so many buckets.
BUCKETS = 1 << 16
UNKNOWN = "und"
#: A task passes its counts on when it holds this many languages.
MAX_HELD_LANGUAGES = 100
#: Beyond this many languages, fewer texts are scored at a time.
FULL_CHUNK_LANGUAGES = 100

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[SPACE] = 32
_FOLD[48:58] = 48
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def _grams(texts: Texts) -> np.ndarray:
    """The bucket of the 4-gram that begins at each byte."""
    data = np.concatenate([_FOLD[texts.data], np.full(3, 32, np.uint8)]).astype(np.uint32)
    n = len(texts.data)
    four = data[:n] | data[1:n + 1] << np.uint32(8) | data[2:n + 2] << np.uint32(16) | data[3:n + 3] << np.uint32(24)
    return (four * np.uint32(0x9E3779B1)) >> np.uint32(16)


class LanguageModel:
    """Log-probabilities of 4-gram buckets per language; ``names`` are the languages in order.

    They are in a file that Spark hands to every machine, one row per language at its place in ``rows``. Tasks map
    it into memory and read one language at a time, so a model can have any number of languages.
    """

    def __init__(self, names: list[str], rows: list[int], file: str):
        self.names, self.rows, self.file = names, rows, file

    def logs(self) -> list[np.ndarray]:
        """The log-probabilities of each language, read when they are used."""
        table = np.memmap(SparkFiles.get(self.file), np.float32, "r").reshape(-1, BUCKETS) if self.names else []
        return [table[k] for k in self.rows]


def train_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    smoothing: float = 0.5) -> LanguageModel:
    """Count the 4-grams of every document with a language; rows with a null language or text teach nothing."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}

        def flush() -> pa.RecordBatch:
            rows = [(lang, np.flatnonzero(c)) for lang, c in held.items()]
            columns = [pa.array([lang for lang, b in rows for _ in b], pa.string()),
                       pa.array(np.concatenate([b for _, b in rows] or [[]]), pa.int32()),
                       pa.array(np.concatenate([held[lang][b] for lang, b in rows] or [[]]), pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

        for batch in batches:
            langs, batch_lang = np.unique(np.array(batch.column(1).to_pylist(), object), return_inverse=True)
            for texts in text_chunks(batch.column(0)):
                lang = np.repeat(batch_lang[texts.first:texts.stop], np.diff(texts.offsets))
                grams = _grams(texts)
                for k in np.unique(lang):
                    counts = held.setdefault(langs[k], np.zeros(BUCKETS, np.int64))
                    counts += np.bincount(grams[lang == k], minlength=BUCKETS)
                    if len(held) >= MAX_HELD_LANGUAGES:
                        yield flush()
        yield flush()

    frame = documents.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = (frame.where("lang IS NOT NULL AND text IS NOT NULL").mapInArrow(of_batches, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    by_lang = counts.groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts"))
    context = documents.sparkSession.sparkContext
    # Spark deletes this folder when the session ends.
    handle, path = tempfile.mkstemp(prefix="languages-", dir=context._temp_dir)
    found = []
    with os.fdopen(handle, "wb") as out:
        for r in by_lang.toLocalIterator():
            row = np.full(BUCKETS, smoothing)
            row[r.buckets] += r.counts
            out.write(np.log(row / row.sum()).astype(np.float32).tobytes())
            found.append((-sum(r.counts), r.lang, len(found)))
    if found:
        context.addFile(path)
    found.sort()
    return LanguageModel([lang for _, lang, _ in found], [k for _, _, k in found], os.path.basename(path))


def mixture(texts: Texts, model_logs: list[np.ndarray], segment_words: int, penalty: float, turns: int = 30) -> np.ndarray:
    """Each text's share of each language, given their log-probabilities; rows of texts without words are even."""
    languages = len(model_logs)
    shares = np.full((texts.n, languages), 1 / languages)
    words = np.diff(texts.word_first)
    some = np.flatnonzero(words)
    if not len(some):
        return shares
    # Segments of whole words; each runs to the next one's first byte.
    segments = -(-words[some] // segment_words)
    first = np.cumsum(segments) - segments
    place = np.arange(int(segments.sum())) - np.repeat(first, segments)
    start = texts.spans[0][np.repeat(texts.word_first[some], segments) + place * segment_words]
    grams = _grams(texts)
    logs = np.stack([np.add.reduceat(row[grams], start, dtype=np.float64) for row in model_logs], axis=1)
    likelihood = np.exp(logs - logs.max(1, keepdims=True))

    part = shares[some]
    live = np.arange(len(some))
    for _ in range(turns):
        rows = np.repeat(np.arange(len(live)), segments[live])
        chosen = likelihood if len(live) == len(some) else likelihood[np.isin(np.repeat(np.arange(len(some)), segments), live)]
        weighted = chosen * part[live][rows] + 1e-300
        weighted /= weighted.sum(1, keepdims=True)
        starts = np.cumsum(segments[live]) - segments[live]
        counts = np.add.reduceat(weighted, starts, axis=0)
        paid = np.maximum(counts - penalty, 0)
        none = paid.sum(1) == 0  # too short for any to pay: the likeliest is taken
        paid[none, counts[none].argmax(1)] = 1
        new = paid / paid.sum(1, keepdims=True)
        moved = np.abs(new - part[live]).max(1) > 1e-4
        part[live] = new
        live = live[moved]
        if not len(live):
            break
    shares[some] = part
    return shares


def _has_letter(texts: Texts) -> np.ndarray:
    found = texts.sums(_ASCII_LETTER[texts.data]) > 0
    for i in np.flatnonzero(~found):
        raw = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode()
        found[i] = any(c.isalpha() for c in raw)
    return found


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       segment_words: int = 8, penalty: float = 0.8) -> DataFrame:
    """The languages of each text: the id, ``lang_pred``, ``score`` and ``languages`` with each one's share.

    ``lang_pred`` is the language with the largest share and ``score`` that share (0 to 1). A
    language is only in the set if it explains more than ``penalty`` segments of ``segment_words`` words, or if
    the text is too short for any to. A text that is null or has no letter, or a model without languages, gives
    ``und``, 0 and an empty set. One row per row; other columns are ignored.
    """
    names = np.array([*model.names, UNKNOWN], object)
    chunk_bytes = CHUNK_BYTES * FULL_CHUNK_LANGUAGES // max(len(model.names), FULL_CHUNK_LANGUAGES)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = model.logs()
        for batch in batches:
            for texts in text_chunks(batch.column(1), chunk_bytes):
                known = _has_letter(texts) if model.names else np.zeros(texts.n, bool)
                shares = mixture(texts, logs, segment_words, penalty) if model.names else np.zeros((texts.n, 1))
                shares[~known] = 0
                best = np.where(known, shares.argmax(1), len(model.names))
                mixed = [[(names[k], float(row[k])) for k in np.flatnonzero(row)] for row in shares]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.n), pa.array(names[best], pa.string()),
                     pa.array(shares.max(1)), pa.array(mixed, pa.map_(pa.string(), pa.float64()))],
                    [id_col, "lang_pred", "score", "languages"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(
        of_batches, f"`{id_col}` {kind}, lang_pred string, score double, languages map<string, double>")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is in one of ``folds`` parts, by a checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def predicted_languages(spark, data_dir: str) -> DataFrame:
    """Every document's language by a model of three quarters of the labelled documents."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    model = train_languages(documents.where(~in_fold("doc_id", 4, 2)))
    return identify_languages(documents, model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "languages")
