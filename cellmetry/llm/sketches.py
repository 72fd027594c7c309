"""Document fingerprints as bottom-k sketches of word shingles, in DataFrame functions alone.

A sketch is the sorted array of the ``k`` smallest different 64-bit hashes of a text's shingles. Two
sketches merge into that of both texts together, and estimate how much the texts resemble or contain
each other and how many different shingles there are. Below ``k`` different shingles all of these are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 64
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = K, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text; a text of fewer words than a shingle is one, and no words give an empty sketch.

    Words are separated by ASCII white space and count as they are written. A null text has no words.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(a: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(a) - shingle_words, F.lit(0)))
        each = F.transform(starts, lambda i: F.xxhash64(*[F.get(a, i + n) for n in range(shingle_words)]))
        smallest = F.slice(F.sort_array(F.array_distinct(each)), 1, k)
        return F.when(F.size(a) > 0, smallest).otherwise(F.array().cast("array<long>"))

    # Wrapped in an array, so that the word hashes are bound once and not computed for each shingle.
    return F.transform(F.array(hashes), shingles)[0]


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both (0 to 1); 1 for two empty sketches."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of different shingles."""
    share = (F.element_at(a, k).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too (0 to 1); 1 if the first has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def merge_by(sketches: DataFrame, key_col: str, sketch_col: str = "sketch", k: int = K) -> DataFrame:
    """One sketch per key over all its rows, empty if theirs are. Every task passes on only the ``k`` smallest hashes of a key."""
    each = sketches.select(F.col(key_col), F.explode_outer(sketch_col).alias("hash"))
    rank = F.dense_rank().over(Window.partitionBy(key_col).orderBy(F.asc_nulls_last("hash")))
    return (each.withColumn("rank", rank).where(F.col("rank") <= k)
            .groupBy(key_col).agg(F.sort_array(F.collect_set("hash")).alias(sketch_col)))


def as_text(a: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def compare_versions(texts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Fingerprints of documents, and their likeness to an edited version and to another document.

    ``texts`` has the id, ``text`` and ``edited_text``, and ``sketch`` and ``other_sketch``: the
    sketches of the text and of the document to compare with. Returns the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text counts as empty.
    """
    each = texts.withColumn("edited", sketch(F.col("edited_text")))
    return each.select(
        id_col, F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("other_sketch")).alias("near_next"))
