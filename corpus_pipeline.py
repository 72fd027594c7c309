"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes the rows that the one before kept and returns them in the columns of the
documents table; the last returns packed token sequences. ``run`` writes every stage's result to the shared
checkpoint folder, so a lost machine costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmetry.llm.divergence import judge_quality
from cellmetry.llm.mixing import mix_sources
from cellmetry.llm.packing import pack_documents
from cellmetry.llm.simhash import simhash_groups
from cellmetry.llm.substrings import remove_repeated_passages
from cellmetry.sources.sinks import shared_dir, stage_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, and repeated rows once.

    Rows without an id come last; among rows of one id, a hash of all columns decides.
    """
    # The hash skips nulls, so where they are is hashed too.
    content = F.xxhash64(*docs.columns, *[F.isnull(c) for c in docs.columns])
    keyed = docs.withColumn("row_key", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", content.alias("content")))
    first = simhash_groups(keyed, "row_key").select(F.col("component_id").alias("row_key")).distinct()
    return keyed.dropDuplicates(["row_key"]).join(first, "row_key", "left_semi").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document cut in full stays with an empty text."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, and shuffle them."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = shared_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage_table(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
