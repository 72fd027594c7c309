"""Exact copies of documents by two passes with a Bloom filter, in DataFrame functions alone.

Nearly all documents of a corpus have no copy, and need not meet any other. The first pass counts how
often each slot of a filter is hit by the documents' hashes and keeps the slots hit more than once. The
second looks up every document: one whose slot was hit once has no copy and passes straight through.
Only the others are shuffled, by their full hash, which settles them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.sources.sinks import shared_dir, stage_table

#: So many slots per document let about 6 % of the documents without a copy through to the exact comparison.
SLOTS_PER_ROW = 16

#: The filter goes to every executor as one 64-bit word per 64 slots, at most 4 million words (about 200 MB).
#: With over 17 million documents a slot is hit by chance more often, and more rows take the exact way.
MAX_SLOTS = 1 << 28


def normalised(text: Column) -> Column:
    """A text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def repeated_slots(slots: DataFrame) -> DataFrame:
    """The slots that occur more than once, as bits of 64-bit words (``word``, ``bits``)."""
    often = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1")
    return often.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits"))


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_slots: int = MAX_SLOTS) -> DataFrame:
    """Which documents are copies of another, up to white space.

    Returns one row per row of ``documents``: its id, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_hash``, the SHA-256 of the normalised text. One row of each group
    is kept: that with the smallest id, and any one if rows share it. Null ids count as the largest; null texts are empty texts and
    equal to each other. Other columns are ignored, and an empty table gives an empty result.

    The result doesn't depend on ``max_slots``, which bounds the filter that every executor holds.
    """
    folder = shared_dir(documents.sparkSession, "exact-copies")
    row = F.struct(F.isnull(id_col).alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("at"))
    each = stage_table(documents.select(row.alias("row"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest")),
                       f"{folder}/each")
    slots = min(max_slots, 64 << (each.count() * SLOTS_PER_ROW // 64).bit_length())
    each = each.withColumn("slot", F.pmod(F.xxhash64("digest"), F.lit(slots)))
    words = stage_table(repeated_slots(each.select("slot")), f"{folder}/filter")
    looked_up = each.withColumn("word", F.shiftright("slot", 6)).join(F.broadcast(words), "word", "left")
    hit = F.coalesce(F.expr("shiftright(bits, int(slot & 63)) & 1"), F.lit(0)) == 1

    possible = looked_up.where(hit).select("row", "digest")
    # Written, so that Spark can split a text with very many copies in the join.
    groups = stage_table(possible.groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("group_size")),
                         f"{folder}/groups")
    alone = looked_up.where(~hit).select("row", "digest", F.col("row").alias("first"), F.lit(1).cast("long").alias("group_size"))
    return alone.unionByName(possible.join(groups, "digest")).select(
        F.col("row.id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first")).alias("kept"), F.lower(F.hex("digest")).alias("text_hash"))


def exact_copy_groups(spark, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return exact_copies(documents).withColumnRenamed("text_hash", "text_sha256")


#: The same groups in DuckDB.
EXACT_COPY_GROUPS_SQL = r"""
WITH each AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM each WINDOW same AS (PARTITION BY text_sha256)
"""
