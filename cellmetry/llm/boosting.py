"""A quality classifier: gradient-boosted trees over histograms of document statistics.

Features are cut into at most ``BINS`` bins, so a tree's best split is found from sums per bin. The
trained trees are complete and stored as flat arrays, level by level; a batch of texts walks down
all of them at once with array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.llm import statistics
from cellmetry.llm.language import in_fold
from cellmetry.llm.textarrays import Texts, text_chunks
from cellmetry.sources.sinks import shared_dir, stage_table

BINS = 64


def document_features(texts: Texts) -> np.ndarray:
    """Statistics of each text as one row of numbers."""
    words = np.diff(texts.word_first)
    n = np.maximum(words, 1)
    start, end = texts.spans
    classes = statistics.class_counts(texts)
    characters = np.maximum(classes.sum(1), 1)
    lines = 1 + texts.sums(texts.data == 10)
    keys = texts.word_hashes
    same = np.zeros(len(keys), bool)
    same[1:] = (keys[1:] == keys[:-1]) & (texts.word_text[1:] == texts.word_text[:-1])
    again = statistics.seen_before(texts.word_text, keys)
    per_word = lambda flags: np.bincount(texts.word_text[flags], minlength=texts.n) / n
    last = texts.data[end - 1] if len(end) else np.zeros(0, np.uint8)
    first = texts.data[start] if len(start) else np.zeros(0, np.uint8)
    return np.column_stack([
        np.log1p(words), statistics.word_characters(texts) / n, classes / characters[:, None],
        statistics.symbol_counts(texts) / n, statistics.duplicate_lines(texts) / lines,
        statistics.repeated_words(texts) / n, words / lines, per_word(same), per_word(again),
        per_word((first >= 65) & (first <= 90)), per_word(np.isin(last, list(b".!?"))), per_word(end - start == 1),
        per_word(end - start > 20)])


@dataclass
class Trees:
    """Complete trees of one depth: node k's children are 2k + 1 and 2k + 2, leaves follow the nodes."""

    feature: np.ndarray  # tree x node
    threshold: np.ndarray  # tree x node; larger values go right
    leaf: np.ndarray  # tree x leaf, in log-odds
    start: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        trees, nodes = self.feature.shape
        rows, each = np.arange(len(features))[:, None], np.arange(trees)
        at = np.zeros((len(features), trees), np.int64)
        for _ in range((nodes + 1).bit_length() - 1):
            at = 2 * at + 1 + (features[rows, self.feature[each, at]] > self.threshold[each, at])
        return 1 / (1 + np.exp(-self.start - self.leaf[each, at - nodes].sum(1)))


def fit_trees(features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              smoothing: float = 5.0) -> Trees:
    """Boost trees on the logistic loss. Without both labels present the score is their (smoothed) mean."""
    nodes = 2 ** depth - 1
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Trees(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes + 1)),
                  float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return model
    columns = features.shape[1]
    edges = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, features[:, k]) for k, e in enumerate(edges)], axis=1)
    raw = np.full(len(labels), model.start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, weight = labels - p, p * (1 - p)
        at = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = (((at - first)[:, None] * columns + np.arange(columns)) * BINS + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, columns), width * columns * BINS).reshape(width, columns, BINS).cumsum(2)
                    for v in (slope, weight)]
            total = [s[:, :, -1:] for s in sums]
            gain = (sums[0] ** 2 / (sums[1] + smoothing) + (total[0] - sums[0]) ** 2 / (total[1] - sums[1] + smoothing)
                    - total[0] ** 2 / (total[1] + smoothing))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            useful = gain.max(1) > 1e-6
            feature, cut = np.where(useful, best // (BINS - 1), 0), best % (BINS - 1)
            model.feature[tree, first:first + width] = feature
            model.threshold[tree, first:first + width] = np.where(useful, edges[feature, cut], np.inf)
            own = at - first
            at = 2 * at + 1 + (features[np.arange(len(at)), feature[own]] > model.threshold[tree, at])
        leaf = at - nodes
        sums = [np.bincount(leaf, v, nodes + 1) for v in (slope, weight)]
        model.leaf[tree] = rate * sums[0] / (sums[1] + smoothing)
        raw += model.leaf[tree, leaf]
    return model


def with_features(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row (id, ``features``) per document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                rows = document_features(texts)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.n),
                                                  lists.cast(pa.list_(pa.float64()))], [id_col, "features"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(of_batches, f"`{id_col}` {kind}, features array<double>")


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_training_rows: int = 30_000) -> DataFrame:
    """Each document's id and ``score``: how likely its label is 1, from 0 to 1.

    ``labels`` has ids and labels 0 or 1; rows with a null in either teach nothing. Trees are fitted on at most
    ``max_training_rows`` labelled documents, those first by a hash of the id, and score every
    document. A null text is scored as an empty one. One row per row of ``documents``; without any labels the
    score is 0.5 throughout.
    """
    spark = documents.sparkSession
    each = stage_table(with_features(documents, id_col, text_col), shared_dir(spark, "quality-features"))
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    sample = (each.join(known, id_col).orderBy(F.xxhash64(id_col), "label", "features").limit(max_training_rows)
              .select("features", "label").collect())
    features = np.array([r.features for r in sample]) if sample else np.zeros((0, 1))
    model = fit_trees(features, np.array([r.label for r in sample], float))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], [id_col, "score"])

    kind = documents.schema[id_col].dataType.simpleString()
    return each.mapInArrow(of_batches, f"`{id_col}` {kind}, score double")


def scored_documents(spark, data_dir: str) -> DataFrame:
    """Every document's quality score by trees fitted on four fifths of the labelled documents."""
    folder = data_dir.rstrip("/")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
