"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint bit is set if it is set in more than half of the hashes of the document's word
shingles, so texts that share most shingles get fingerprints that differ in few bits. To find all
fingerprints within ``max_distance`` bits without comparing all pairs, the 64 bits are cut into
segments. Two fingerprints that close must differ in at most ``max_distance // segments`` bits in
one of them, so every fingerprint looks up the small Hamming ball around each of its segments in
the table of segment values, and the matches are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.llm.components import connected_components
from cellmetry.llm.textarrays import Texts, text_chunks
from cellmetry.llm.xxh64 import xxh64_spans
from cellmetry.sources.sinks import shared_dir, stage_table

SEGMENTS = 2
SEED = 42

#: A segment value that more fingerprints share is looked up together with a part of the other bits.
OFTEN = 1000

#: For each byte, its eight bits as eight counters of one byte each.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()
#: So many one-byte counters can be added before they overflow.
_RUN = 255


def _lower(texts: Texts) -> Texts:
    """A-Z in lower case, words apart by one space."""
    start, end = texts.spans
    keep = np.zeros(len(texts.data) + 1, np.int8)
    keep[start] += 1
    keep[end] -= 1
    inside = np.cumsum(keep[:-1]).astype(bool)
    lengths = end - start
    data = np.full(int(lengths.sum()) + len(start), 32, np.uint8)
    new_start = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]) if len(start) else start
    target = np.ones(len(data), bool)
    target[new_start + lengths] = False
    data[target] = texts.data[inside]
    upper = (data >= 65) & (data <= 90)
    data[upper] += 32
    out = Texts(data, texts.offsets, texts.first)
    out.spans = (new_start, new_start + lengths)
    out.word_first = texts.word_first
    return out


def fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text; zero for a text without words."""
    words = np.diff(texts.word_first)
    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    total = int(shingles.sum())
    if not total:
        return np.zeros(texts.n, np.uint64)
    texts = _lower(texts)
    first = np.cumsum(shingles) - shingles
    place = np.arange(total) - np.repeat(first, shingles)
    begin = np.repeat(texts.word_first[:-1], shingles) + place
    last = np.minimum(begin + shingle_words, np.repeat(texts.word_first[1:], shingles)) - 1
    start, end = texts.spans
    hashes = xxh64_spans(texts.data, start[begin], end[last], SEED)

    runs = np.flatnonzero(place % _RUN == 0)
    run_text = np.repeat(np.arange(texts.n), shingles)[runs]
    bits = np.zeros((texts.n, 64), bool)
    some = np.flatnonzero(shingles)
    by_text = np.searchsorted(run_text, some)
    for k, lane in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.add.reduceat(_SPREAD[lane], runs).view(np.uint8).reshape(-1, 8).astype(np.int64)
        bits[some, 8 * k:8 * k + 8] = 2 * np.add.reduceat(counts, by_text, axis=0) > shingles[some, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def with_fingerprint(documents: DataFrame, text_col: str, id_col: str, shingle_words: int) -> DataFrame:
    """One row (``id``, ``fingerprint``) per document; the fingerprint's bits as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(t, shingle_words) for t in text_chunks(batch.column(1))]
            values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "fingerprint"])

    frame = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return frame.mapInArrow(of_batches, f"id {frame.schema['id'].dataType.simpleString()}, fingerprint long")


def _segment(value: Column, k: int, segments: int) -> Column:
    width = 64 // segments
    return F.shiftrightunsigned(value, k * width).bitwiseAND(F.lit((1 << width) - 1))


def near_links(values: DataFrame, max_distance: int, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``values`` holds distinct fingerprints. A ball is enumerated only towards set bits, from the side that has the
    bit clear, so each difference of one bit in a segment is looked up once; wider balls are enumerated in full.
    """
    radius, width = max_distance // segments, 64 // segments
    table = values.select("fingerprint", F.posexplode(F.array(*[_segment(F.col("fingerprint"), k, segments)
                                                               for k in range(segments)])).alias("segment", "value"))
    if radius == 1:
        flips = F.filter(F.array(*[F.lit(1 << i) for i in range(width)]),
                         lambda bit: F.col("value").bitwiseAND(bit) == 0)
        flips = F.concat(F.array(F.lit(0)).cast("array<long>"), flips)
    else:
        flips = F.array(*[F.lit(sum(1 << i for i in c)).cast("long")
                          for r in range(radius + 1) for c in combinations(range(width), r)])
    queries = table.select(F.col("fingerprint").alias("other"), "segment", F.col("value").alias("own"),
                           F.explode(flips).alias("flip"))
    queries = queries.select("other", "segment", "flip", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
    often = table.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > OFTEN)
    often = stage_table(often.select("segment", "value"), shared_dir(values.sparkSession, "frequent-segments"))
    key = ["segment", "value"]
    if often.isEmpty():
        return _verified(queries.join(table, key), max_distance)
    links = _verified(queries.join(table.join(often, key, "left_anti"), key), max_distance)
    # Close fingerprints have one of max_distance + 1 parts of their bits in common, so these split a frequent value.
    hot = [_with_parts(side.join(often, key, "left_semi"), name, max_distance + 1) for side, name in ((queries, "other"), (table, "fingerprint"))]
    return links.unionByName(_verified(hot[0].join(hot[1], [*key, "part", "bits"]), max_distance).distinct())


def _with_parts(side: DataFrame, fingerprint: str, parts: int) -> DataFrame:
    """Each row once per part of its fingerprint, with the bits of that part; these lie apart, so that no part is a segment."""
    masks = [sum(1 << i for i in range(k, 64, parts)) for k in range(parts)]
    bits = F.array(*[F.col(fingerprint).bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])
    return side.select("*", F.posexplode(bits).alias("part", "bits"))


def _verified(matches: DataFrame, max_distance: int) -> DataFrame:
    """The matches whose fingerprints are close on all 64 bits, once per pair where no bit of the segment was changed."""
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    once = (F.col("flip") != 0) | (F.col("fingerprint") < F.col("other"))
    return (matches.where(close & once & (F.col("fingerprint") != F.col("other")))
            .select(F.col("other").alias("a"), F.col("fingerprint").alias("b")))


def simhash_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Each document's fingerprint and group of near duplicates.

    Returns one row (id, ``fingerprint`` long, ``component_id``) per row of ``documents``.
    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own included. Shingles
    are taken from the whole text with A-Z lower-cased; a text with fewer words is one shingle,
    a null, empty or blank text has the fingerprint zero and is linked like any other. Repeated
    rows keep their number, null ids count as the largest, other columns are ignored.
    """
    spark = documents.sparkSession
    folder = shared_dir(spark, "simhash")
    each = stage_table(with_fingerprint(documents, text_col, id_col, shingle_words), f"{folder}/each")
    smallest = stage_table(each.groupBy("fingerprint").agg(F.min("id").alias("low")), f"{folder}/distinct")
    roots = connected_components(near_links(smallest.select("fingerprint"), max_distance))
    member = smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    component = member.groupBy("root").agg(F.min("low").alias("component_id"))
    of_value = member.join(component, "root").select("fingerprint", "component_id")
    return each.join(of_value, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, fingerprints as 16 hexadecimal digits."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    groups = simhash_groups(documents)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
