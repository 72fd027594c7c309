"""Connected components of a link table, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.sources.sinks import shared_dir, stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``, comparable, not null).

    Returns one row (``node``, ``root``) per node that has a link to another node; ``root`` is the
    smallest node of its component. Each turn joins all neighbours of a node to the smallest one
    (first the larger, then the smaller neighbours), which takes a number of turns that grows with
    the logarithm of the component size. A node with very many links is only ever a join or
    grouping key whose rows Spark can split and pre-aggregate. An empty table gives an empty result.
    """
    spark = links.sparkSession
    folder = shared_dir(spark, "components")

    def smallest_neighbour(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = stage_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), f"{folder}/0")
    turn, before = 0, None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest_neighbour(both).withColumn("low", F.least("a", "low"))
        larger = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a != b").distinct())
        larger = stage_table(larger, f"{folder}/{turn}-larger")
        low = smallest_neighbour(larger)
        smaller = (larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(low.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        turn += 1
        edges = stage_table(smaller, f"{folder}/{turn}")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
