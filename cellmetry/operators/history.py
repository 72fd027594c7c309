"""Every published version of the run statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from cellmetry.sources.sinks import path_exists

#: Distances that differ by no more than this share count as equal: the order of summing may change their last digits.
SAME_SHARE = 1e-9


def _same(a: Column, b: Column, kind: T.DataType) -> Column:
    if not isinstance(kind, T.DoubleType):
        return a.eqNullSafe(b)
    near = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * SAME_SHARE
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def _stored(spark: SparkSession, path: str, statistics: T.StructType) -> DataFrame:
    schema = T.StructType([*statistics.fields, T.StructField("version", T.IntegerType()), T.StructField("delivery", T.IntegerType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def record_versions(statistics: DataFrame, delivery: int, path: str) -> None:
    """Add a version of each run whose statistics are new or have changed since its last one.

    ``statistics`` has one row per run (``run_uuid``), as published after the delivery. Versions are only ever added, in a
    folder per delivery. A delivery that was recorded in full is not recorded again; one that was interrupted is.
    """
    spark, folder = statistics.sparkSession, f"{path}/delivery={int(delivery)}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return
    values = [f for f in statistics.schema.fields if f.name != "run_uuid"]
    before = _stored(spark, path, statistics.schema).where(F.col("delivery") != delivery)
    last = before.groupBy("run_uuid").agg(F.max_by(F.struct("version", *[f.name for f in values]), "version").alias("last"))
    unchanged = reduce(Column.__and__, [_same(F.col(f.name), F.col("last")[f.name], f.dataType) for f in values])
    fresh = statistics.join(last, "run_uuid", "left").where(F.col("last").isNull() | ~unchanged)
    version = (F.coalesce(F.col("last.version"), F.lit(0)) + 1).cast("int").alias("version")
    fresh.select(*statistics.columns, version).write.mode("overwrite").parquet(folder)


def read_versions(spark: SparkSession, path: str, statistics: T.StructType) -> DataFrame:
    """All versions of the run statistics: ``version`` counts from 1 in each run, and its last one ``is_current``."""
    latest = F.max("version").over(Window.partitionBy("run_uuid"))
    return _stored(spark, path, statistics).select(
        "run_uuid", "version", "delivery", (F.col("version") == latest).alias("is_current"),
        *[c for c in statistics.names if c != "run_uuid"])
