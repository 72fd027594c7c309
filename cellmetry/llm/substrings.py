"""Exact removal of long passages that earlier documents already hold, by level-wise doubling.

A passage is a window of ``window`` consecutive words. Counting every window of a corpus costs a
hash per word in a shuffle, so short windows are counted first, and only those that more than one
document has are extended to twice their length. On a level shorter than the full window, each
full window is represented by the one of its parts with the smallest hash: equal windows choose equal parts, so
a window can only repeat if its part does, and neighbouring windows mostly share one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.llm.textarrays import Texts, mix, ragged, sliding_min, text_chunks
from cellmetry.sources.sinks import shared_dir, stage_table

#: The shortest windows counted first; shorter ones repeat by chance in ordinary prose.
SHORTEST = 16


def levels(window: int) -> list[int]:
    """Window lengths from the first level to the full one, each at most twice the one before."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _parts(texts: Texts, window: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each full window: its text, its first word, and the hash of its part of ``length`` words."""
    _, inside = texts.windows(window)
    hashes, _ = texts.windows(length)
    at = np.flatnonzero(inside)
    part = sliding_min(hashes, window - length + 1)[at] if len(at) else np.zeros(0, np.uint64)
    return texts.word_text[at], at, part


def _keyed(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    return mix(values ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _listed(texts: Texts, column: pa.Array, text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the list that ``column`` holds for its text."""
    lists = column.slice(texts.first, texts.n)
    sizes = np.asarray(lists.value_lengths().fill_null(0))
    if not sizes.sum() or not len(values):
        return np.zeros(len(values), bool)
    wanted = np.asarray(lists.flatten()).view(np.uint64)
    wanted = np.sort(_keyed(np.repeat(np.arange(texts.n), sizes), wanted))
    some = np.flatnonzero((sizes > 0)[text])
    found = np.zeros(len(values), bool)
    keys = _keyed(text[some], values[some])
    found[some] = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
    return found


def _windows_of(frame: DataFrame, window: int, length: int, before: int | None) -> DataFrame:
    """Per document the distinct parts of ``length`` words whose windows passed the level before.

    ``frame`` has ``id``, ``digest`` and ``text``, and ``parts`` with what passed if there was such
    a level. Documents without such windows are left out.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(2)):
                text, at, part = _parts(texts, window, length)
                if before:
                    passed = _listed(texts, batch.column(3), text, _parts(texts, window, before)[2])
                    text, part = text[passed], part[passed]
                new = np.ones(len(part), bool)
                new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
                sizes = np.bincount(text[new], minlength=texts.n)
                some = np.flatnonzero(sizes)
                rows = pa.array(some + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     ragged(part[new].view(np.int64), sizes[some], pa.int64())], ["id", "digest", "parts"])

    kind = frame.schema["id"].dataType.simpleString()
    return frame.mapInArrow(of_batches, f"id {kind}, digest binary, parts array<long>")


def _copies(each: DataFrame, path: str) -> DataFrame:
    """Texts that a document with a smaller id has in full: ``id`` and the text's digest."""
    first = each.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    first = stage_table(first, path)  # so that Spark can split a text with very many copies in the join
    return each.select("id", "digest").join(first, "digest").where("id > first").select("id", "digest").distinct()


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 50) -> DataFrame:
    """``documents`` without the passages that a document with a smaller id holds too.

    Every word covered by a window of ``window`` words is cut from the text if the same words also
    start in a document with a smaller id. All windows are judged on the input. Cut words go with
    the white space behind them; the rest of the text stays as it was. Adds ``n_words`` and
    ``n_removed`` (long), replacing columns of those names.

    A null text stays null and has no words. Repetition within one document, or between rows that
    share an id, removes nothing; rows with a null id stay as they are. A text with fewer words than
    a window stays whole, and one that is removed in full becomes empty. Other columns are kept.
    """
    spark = documents.sparkSession
    folder = shared_dir(spark, "passages")
    source = documents.select(F.col(id_col).alias("id"), F.unhex(F.md5(text_col)).alias("digest"),
                              F.col(text_col).alias("text")).where("id IS NOT NULL")
    copies, passed, before = None, None, None
    for length in levels(window):
        frame = source if passed is None else source.join(passed, "id")
        parts = stage_table(_windows_of(frame, window, length, before), f"{folder}/parts-{length}")
        if copies is None:
            # Copies of a whole earlier text are settled by its digest: their windows all start there.
            copies = stage_table(_copies(parts, f"{folder}/first-copies"), f"{folder}/copies")
            parts = parts.join(copies, ["id", "digest"], "left_anti")
        each = parts.select("id", F.explode("parts").alias("part"))
        shared = (each.groupBy("part").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .where("first < last").select("part", "first"))
        # Written, so that the join reads both sides from shuffles of its own and Spark can split a frequent passage.
        shared = stage_table(shared, f"{folder}/shared-{length}")
        hits = each.join(shared, "part")
        if length == window:
            hits = hits.where("id > first")
        passed, before = hits.groupBy("id").agg(F.collect_set("part").alias("parts")), length
    marks = stage_table(passed.join(copies.groupBy("id").agg(F.collect_set("digest").alias("copied")), "id", "full")
                        .select(F.col("id").alias("marked_id"), "parts", "copied"), f"{folder}/marks")
    return _cut(documents, marks, id_col, text_col, window)


def _cut(documents: DataFrame, marks: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    names = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    place = names.index(text_col)
    whole = F.array_contains(marks.copied, F.unhex(F.md5(F.col(text_col))))
    frame = documents.join(marks, documents[id_col] == marks.marked_id, "left").select(
        *[documents[c] for c in names], marks.parts.alias("__parts"), F.coalesce(whole, F.lit(False)).alias("__whole"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(place)):
                rows = batch.slice(texts.first, texts.n)
                words = np.diff(texts.word_first)
                text, at, part = _parts(texts, window, window)
                hit = at[_listed(texts, batch.column(len(names)), text, part)]
                edge = np.zeros(int(words.sum()) + 1, np.int64)
                np.add.at(edge, hit, 1)
                np.add.at(edge, hit + window, -1)
                gone = np.cumsum(edge[:-1]) > 0
                whole = np.asarray(rows.column(len(names) + 1)) & (words >= window)
                gone |= whole[texts.word_text]
                columns = rows.columns[:len(names)]
                columns[place] = _without(texts, gone, rows.column(place))
                removed = np.bincount(texts.word_text[gone], minlength=texts.n)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words), pa.array(removed)],
                                                 [*names, "n_words", "n_removed"])

    schema = documents.select(*names).schema.add("n_words", "long").add("n_removed", "long")
    return frame.mapInArrow(of_batches, schema)


def _without(texts: Texts, gone: np.ndarray, column: pa.Array) -> pa.Array:
    """The texts without the given words and the white space behind each."""
    if not gone.any():
        return column
    start, _ = texts.spans
    lengths = np.empty(len(start), np.int64)
    lengths[:-1] = start[1:] - start[:-1]
    lengths[-1] = len(texts.data) - start[-1]
    stop = texts.offsets[1:][texts.word_text]
    lengths = np.minimum(start + lengths, stop) - start
    edge = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(edge, start[gone], 1)
    np.add.at(edge, (start + lengths)[gone], -1)
    keep = np.cumsum(edge[:-1]) == 0
    offsets = np.zeros(texts.n + 1, np.int32)
    np.cumsum(texts.sums(keep), out=offsets[1:])
    valid = None if not column.null_count else pa.array(np.asarray(column.is_valid())).buffers()[1]
    return pa.Array.from_buffers(pa.string(), texts.n, [valid, pa.py_buffer(offsets), pa.py_buffer(texts.data[keep])])


def deduplicated_passages(spark, data_dir: str) -> DataFrame:
    """Per document how many words repeat earlier documents, and a digest of the words that stay."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
