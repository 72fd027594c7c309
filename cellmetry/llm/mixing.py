"""Mixing sources to target weights by Poisson replication, in DataFrame functions alone.

Each document is repeated a random number of times whose mean is the rate that brings its source
to its target share. The number is read off the Poisson distribution at a point between 0 and 1
that a seeded hash of the document gives, so a rerun or a retried task draws the same numbers and
no draw needs to know another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmetry.sources.sinks import shared_dir, stage_table

#: Up to so many sources the rates are written into the plan; beyond, they are joined.
MAX_INLINE_SOURCES = 200


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) with 53 random bits from a hash of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson distribution: P(count <= k) for k = 0, 1, ... to where it ends in doubles.

    Terms are built in logarithms, so large rates don't underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_term"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_term = state.log_term + F.log(rate) - F.log(k)
        total = state.total + F.exp(log_term)
        return F.struct(log_term.alias("log_term"), total.alias("total"),
                        F.concat(state.steps, F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state.steps)
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def source_rates(documents: DataFrame, weights: dict | None, source_col: str, size: Column,
                 total: float | None, flatten: float) -> DataFrame:
    """Mean number of copies per source (``source``, ``rate``) that gives each its target share.

    The rate is null for a source without text. Without ``weights``, a source's target is its own share to the power ``flatten``. ``total`` is
    the size to reach, by default the present one.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).cast("double").alias("size"))
    sizes = stage_table(sizes, shared_dir(documents.sparkSession, "source-sizes"))
    if weights is None:
        target = F.pow("size", F.lit(flatten))
    else:
        pairs = [x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))]
        target = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    sizes = sizes.withColumn("target", target)
    totals = sizes.agg(F.sum("size").alias("all"), F.sum("target").alias("targets")).first()
    goal = (totals["all"] or 0.0) if total is None else float(total)
    rate = F.lit(goal) * F.col("target") / F.lit(totals["targets"] or 1.0) / F.col("size")
    unwanted = (F.col("target") == 0) & F.lit(weights is not None)
    return sizes.select("source", F.when(unwanted, 0.0).when(F.col("size") > 0, rate).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict | None = None, total: float | None = None,
                flatten: float = 0.7, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = 17) -> DataFrame:
    """``documents`` repeated so that each source reaches its target share of the text, in random order.

    ``weights`` gives the target share of each source (scaled to sum to one; a source that it
    lacks gets none). Without it a source's target is its present share to the power ``flatten``,
    which lifts small sources. Size is counted in characters. ``total`` is the number of characters to
    reach, by default the present one. A document appears 0, 1 or more times; the same call on the same rows
    gives the same copies.

    The columns stay as they are. A null source is a source of its own (only named by ``weights`` of None).
    A source without any text keeps each row once, as no number of copies changes its
    share. Repeated rows draw the same number. An empty table gives an empty result.
    """
    rates = source_rates(documents, weights, source_col, F.coalesce(F.char_length(text_col), F.lit(0)), total, flatten)
    once = F.array(F.lit(0.0))
    rates = rates.withColumn("steps", F.when(F.col("rate").isNull(), once).otherwise(poisson_steps(F.col("rate"))))
    known = rates.limit(MAX_INLINE_SOURCES + 1).collect()
    if len(known) <= MAX_INLINE_SOURCES:
        steps = F.array(F.lit(1.0))
        named = [r for r in known if r.source is not None]
        if named:
            pairs = [x for r in named for x in (F.lit(r.source), F.array(*map(F.lit, r.steps)))]
            steps = F.create_map(*pairs)[documents[source_col]]
        for r in known:
            if r.source is None:
                steps = F.when(documents[source_col].isNull(), F.array(*map(F.lit, r.steps))).otherwise(steps)
        drawn = documents.select("*", steps.alias("__steps"))
    else:
        drawn = documents.join(rates.select(F.col("source").alias("__source"), F.col("steps").alias("__steps")),
                               documents[source_col].eqNullSafe(F.col("__source"))).drop("__source")
    # The hash covers the text too, so that rows without an id draw numbers of their own.
    drawn = drawn.withColumn("__point", _uniform(F.lit(seed), F.col(id_col), F.col(text_col)))
    copies = F.size(F.filter("__steps", lambda step: step <= F.col("__point")))
    place = F.xxhash64(F.lit(seed), F.col("__point"), F.col("__copy"))
    each_copy = F.posexplode(F.array_repeat(F.lit(0), copies)).alias("__copy", "__0")
    return (drawn.select(*documents.columns, "__point", each_copy)
            .select(*documents.columns, place.alias("__place"))
            .repartition("__place").sortWithinPartitions("__place").select(*documents.columns))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """All documents repeated so that small sources gain weight, in random order."""
    return mix_sources(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
