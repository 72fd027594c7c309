"""Exact allow and block lists for URLs by a cascade of Bloom filters.

A rule names a host and the start of a path. A page's possible rules are the ends of its host
joined to the starts of its path, so judging it is a question of set membership. The list itself
would need a join with every page. A Bloom filter of the list needs none but has false positives.
Since all keys that the pages can ask for are known, these can be listed: the second filter holds
them, the third holds listed keys that the second wrongly claims, and so on until a filter makes no
mistake. Asking the levels in turn is then exact. Their size follows the list, not the pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.sources.sinks import shared_dir, stage_table

#: Filters go to every worker. A list whose first filter would be larger is judged in parts, one after the other.
MAX_FILTER_BYTES = 64 << 20

_U = np.uint64


def filter_bits(keys: int, false_positives: float) -> int:
    return math.ceil(keys * -math.log2(false_positives) / math.log(2))


def first_rate(keys: int, others: int) -> float:
    """The share of false positives at which the first filter leaves about as many mistakes as it holds keys."""
    return min(0.5, keys / max(others, 1) / math.sqrt(2))


class BloomFilter:
    """Bits for keys given as two 64-bit hashes; each level spreads them anew."""

    def __init__(self, keys: int, false_positives: float, level: int):
        self.probes = max(1, round(-math.log2(false_positives)))
        self.size = max(64, filter_bits(keys, false_positives))
        self.level = level
        self.words = np.zeros(self.size // 64 + 1, _U)

    def positions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The bits of each key, one row per probe."""
        odd = _U(2 * self.level + 1)
        a, b = (a ^ (a >> _U(29))) * odd + b, (b ^ (b >> _U(31))) * odd | _U(1)
        return np.stack([((a + _U(k) * b) ^ ((a + _U(k) * b) >> _U(33))) % _U(self.size) for k in range(self.probes)])

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.positions(a, b)
        return ((self.words[at >> _U(6)] >> (at & _U(63))) & _U(1)).all(0)


class Cascade:
    """Exact membership for every key of the universe it was built for."""

    def __init__(self, levels: list[BloomFilter]):
        self.levels = levels

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        listed = np.zeros(len(a), bool)
        asked = np.arange(len(a))
        for k, level in enumerate(self.levels):
            asked = asked[level.contains(a[asked], b[asked])]
            listed[asked] = k % 2 == 0
        return listed


def hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit(1)).alias("b")]


def _fill(level: BloomFilter, keys: DataFrame) -> None:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(level.positions(*(np.asarray(c).view(_U) for c in batch.columns)))
            yield pa.RecordBatch.from_arrays([pa.array((at >> _U(6)).astype(np.int64)),
                                              pa.array((_U(1) << (at & _U(63))).view(np.int64))], ["word", "bits"])

    words = (keys.select("a", "b").mapInArrow(of_batches, "word long, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits"))).toArrow()  # no more rows than the filter has words
    level.words[words["word"].to_numpy()] = words["bits"].to_numpy().view(_U)


def _claimed(keys: DataFrame, level: BloomFilter) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.contains(*(np.asarray(c).view(_U) for c in batch.columns))))

    return keys.select("a", "b").mapInArrow(of_batches, "a long, b long")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade for the ``listed`` keys over all keys that will be asked for (both ``a``, ``b``)."""
    folder = shared_dir(universe.sparkSession, "filter-cascade")
    inside = stage_table(listed.select("a", "b").distinct(), f"{folder}/listed")
    outside, levels = universe, []
    count, others = inside.count(), universe.count()
    while count:
        rate = first_rate(count, others) if not levels else 0.5  # the later filters halve the mistakes
        level = BloomFilter(count, rate, len(levels))
        _fill(level, inside)
        claimed = _claimed(outside, level)
        if not levels:
            claimed = claimed.join(inside, ["a", "b"], "left_anti")
        levels.append(level)
        claimed = stage_table(claimed, f"{folder}/{len(levels)}")
        inside, outside, others, count = claimed, inside, count, claimed.count()
    return Cascade(levels)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z in lower case, and the path; both empty without one."""
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _possible_rules(host: Column, path: Column, host_lengths: list[int], path_lengths: list[int]) -> Column:
    """Every rule that would fit and has the lengths of some rule, longest first; of equally long ones that with the longer host."""
    def some(lengths: list[int], fits) -> Column:
        return F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), fits)

    whole = F.length(host)
    ends = some(host_lengths, lambda n: (n == whole) | ((n < whole) & (F.substring(host, whole - n, F.lit(1)) == ".")))
    starts = some(path_lengths, lambda n: n <= F.length(path))
    both = F.flatten(F.transform(ends, lambda m: F.transform(starts, lambda n: F.struct(
        (m + n).alias("size"), m.alias("host"), F.concat(F.right(host, m), F.substring(path, F.lit(1), n)).alias("key")))))
    return F.transform(F.sort_array(both, asc=False), lambda x: x.key)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Each page's id, ``host``, ``path``, the ``rule`` that decides on it and the ``verdict``.

    ``rules`` has ``rule`` (a host, then a path that starts with ``/``) and ``action`` (``allow`` or
    ``block``). A rule fits its host and all subdomains if the url's path starts with the rule's; the
    longest one decides, and a rule that is both allowed and blocked blocks. Pages without a fitting
    rule are allowed, among them null urls and texts without ``://``.
    One row per row of ``pages``; other columns are ignored.

    A list whose filter would exceed ``max_filter_bytes`` is split by the rules' hashes, and the pages go through its parts in turn.
    """
    spark = pages.sparkSession
    folder = shared_dir(spark, "url-keys")
    rules = rules.where("rule IS NOT NULL").select(
        F.concat(F.lower(F.substring_index("rule", "/", 1)), F.expr("substring(rule, instr(rule, '/'))")).alias("rule"), "action")
    name = F.instr("rule", "/") - 1
    lengths = [sorted(r[0] for r in rules.select(n).distinct().collect()) for n in (name, F.length("rule") - name)]
    host, path = host_and_path(F.col(url_col))
    keyed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    keyed = keyed.withColumn("keys", _possible_rules(F.col("host"), F.col("path"), *lengths))
    universe = keyed.select(F.explode("keys").alias("key")).select(*hashed(F.col("key"))).distinct()
    universe = stage_table(universe, f"{folder}/universe")
    listed = {a: stage_table(rules.where(F.col("action") == a).select(*hashed(F.col("rule"))).distinct(), f"{folder}/{a}")
              for a in ("block", "allow")}
    others = universe.count()
    sizes = [filter_bits(n, first_rate(n, others)) / 8 for n in (keys.count() for keys in listed.values()) if n]
    parts = max(1, math.ceil(max(sizes, default=0) / max_filter_bytes))

    a, b = F.transform("keys", lambda k: hashed(k)[0]), F.transform("keys", lambda k: hashed(k)[1])
    judged = keyed.select("*", a.alias("a"), b.alias("b"), F.lit(None).cast("int").alias("at"), F.lit("allow").alias("verdict"))
    for part in range(parts):
        mine = F.pmod("a", F.lit(parts)) == part
        cascades = {k: build_cascade(keys.where(mine), universe.where(mine)) for k, keys in listed.items()}
        judged = _judged(judged, cascades, parts, part)
        if parts > 1:
            judged = stage_table(judged, f"{folder}/part-{part}")
    return judged.select(id_col, "host", "path", F.get("keys", F.col("at")).alias("rule"), "verdict")


def _judged(frame: DataFrame, cascades: dict[str, Cascade], parts: int, part: int) -> DataFrame:
    """``frame`` with ``at``, the place of the first listed key, and its ``verdict`` as far as this part of the rules changes them."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed, b = (np.asarray(batch.column(k).flatten()) for k in (4, 5))
            asked = np.flatnonzero(signed % parts == part)
            keys = signed[asked].view(_U), b[asked].view(_U)
            blocked, allowed = (cascades[k].contains(*keys) for k in ("block", "allow"))
            sizes = np.asarray(batch.column(3).value_lengths()).astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hits = np.flatnonzero(blocked | allowed)
            rows, first = np.unique(row[asked[hits]], return_index=True)
            at = np.asarray(batch.column(6).fill_null(1 << 30)).copy()
            verdict = np.asarray(batch.column(7)).astype(object)
            better = place[asked[hits[first]]] < at[rows]
            rows, first = rows[better], hits[first[better]]
            at[rows] = place[asked[first]]
            verdict[rows] = np.where(blocked[first], "block", "allow")
            columns = [*batch.columns[:6], pa.array(at, pa.int32(), mask=at == 1 << 30), pa.array(verdict, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return frame.mapInArrow(of_batches, frame.schema)


#: Whole top-level domains and language sections of sites.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]


def judged_pages(spark, data_dir: str) -> DataFrame:
    """The verdict of the site rules on every page."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, action string")
    return judge_urls(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), rules)
