"""Publishing results: catalog tables, CSV copies and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def shared_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the cluster's shared checkpoint location.

    The base is ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a session on one machine gets a new temporary folder, which
    becomes its checkpoint folder; on a cluster this raises, as machines would not see each
    other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    name = "/".join(parts)
    if unique:
        name = f"{name}-{uuid.uuid4().hex[:12]}"
    return f"{base.rstrip('/')}/{name}"


def publish_table(df: DataFrame, name: str, path: str, partition_by: list | None = None) -> None:
    """Replace a named result table, schema included, stored at ``path``.

    The new rows are computed and written to the shared checkpoint folder first, so that a failure
    there leaves the earlier table as it was.
    """
    spark = df.sparkSession
    folder = shared_dir(spark, "publish")
    writer = stage_table(df, folder).write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    delete_folder(spark, folder)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder: header row, empty nulls, UTC millisecond timestamps, overwrite."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", "")
       .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
       .option("timeZone", "UTC")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv` with a declared schema (ids stay text)."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "")
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("timeZone", "UTC")
            .option("mode", "FAILFAST")
            .csv(path))


def list_result_tables(spark: SparkSession, names: tuple = ("features", "statistics")) -> DataFrame:
    """Row counts of the published result tables, one row per table that exists."""
    existing = {t.name for t in spark.catalog.listTables() if not t.isTemporary}
    dfs = [spark.table(f"`{n}`").groupBy().count().selectExpr(f"'{n}' AS table_name", "count AS n_rows")
           for n in names if n in existing]
    if not dfs:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself, on any Hadoop-supported file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and read it back with its own schema.

    Cuts the lineage at a written table and works for empty results too.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
