"""Late readings: classify them against the main batch and merge them into published results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellmetry.operators.quality import render_ids
from cellmetry.operators.reshape import PIVOTED_COLUMNS, sparse_wide
from cellmetry.operators.runs import chunk_partials, statistics_from_partials
from cellmetry.operators.sequence import chunk_id
from cellmetry.sources.readers import broadcast_if_small, in_folders
from cellmetry.sources.sinks import path_exists, stage_table
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

#: Folders of a table of per-run results.
RUN_BUCKETS = 64

#: Stored readings are kept in folders of so much time.
GROUP_SECONDS = 3600.0

KEY = ["run_uuid", "time", "field", "robot_id"]


def classify_late_readings(main_clean: DataFrame, late_clean: DataFrame) -> DataFrame:
    """Each distinct (key, value) of the late batch as 'repeat', 'correction' or 'new'.

    Only main readings of the runs and minutes that the late batch touches go on
    to the join, so readings elsewhere in a long run are never shuffled.
    """
    late = late_clean.groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("n_late"))
    minute = F.floor(F.unix_seconds("time") / 60).alias("minute")
    near = broadcast_if_small(late.select("run_uuid", minute).distinct())
    main = main_clean.select(*KEY, F.col("value").alias("main_value"), minute) \
                     .join(near, ["run_uuid", "minute"], "left_semi").drop("minute").distinct()
    j = late.join(main, KEY, "left")
    g = j.groupBy(*KEY, "value", "n_late").agg(
        F.count("main_value").alias("n_main"),
        F.max(F.coalesce(F.col("main_value") == F.col("value"), F.lit(False))).alias("same"))
    status = F.when(F.col("same"), "repeat").when(F.col("n_main") > 0, "correction").otherwise("new")
    return g.select(*KEY, "value", status.alias("status"), "n_late")


def run_bucket(run: Column) -> Column:
    """The folder that keeps a run's results: one of ``RUN_BUCKETS``, however many runs there are."""
    return F.pmod(F.xxhash64(run), F.lit(RUN_BUCKETS)).cast("int")


def store_batch(rows: DataFrame, path: str, batch: object, spec: TelemetrySpec = DEFAULT_SPEC,
                group_seconds: float = GROUP_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Add rows with ``run_uuid`` and ``time`` to a stored table.

    Returns the time chunks they touch (``run_uuid``, ``chunk``, ``time_group``) and all rows stored for these chunks so far.
    The table has a folder per batch, in which one per ``group_seconds`` of time holds the rows; only those of
    the touched times are read again. Storing a batch again under its name replaces it.
    """
    spark, columns = rows.sparkSession, rows.columns
    rows = rows.withColumn("chunk", chunk_id(F.col("time"), spec.chunk_seconds)) \
               .withColumn("time_group", chunk_id(F.col("time"), group_seconds))
    folder = f"{path}/batch_id={batch}"
    rows.hint("rebalance", "time_group").write.mode("overwrite").partitionBy("time_group").parquet(folder)
    # Read with the batch's schema: a batch without rows leaves no file to infer one from.
    touched = spark.read.schema(rows.schema).parquet(folder).select("run_uuid", "chunk", "time_group").distinct()
    # Written, as it is small and each further step needs it: else every one would go through the batch again.
    touched = stage_table(touched, f"{path}_touched/batch_id={batch}")
    stored = in_folders(spark.read.schema(rows.schema).parquet(path), touched, "time_group")
    mine = stored.join(broadcast_if_small(touched.drop("time_group")), ["run_uuid", "chunk"], "left_semi")
    return touched, mine.select(*columns)


def replace_rows(path: str, staging: str, fresh: DataFrame, replaced: DataFrame, keys: list, group: str) -> None:
    """Replace the rows of a stored table whose ``keys`` are in ``replaced`` by ``fresh``; other rows stay.

    The table has one folder per value of ``group``, a column of both frames, and only
    the folders that ``replaced`` names are read and rewritten. Their new
    content is staged first, since a folder can't be overwritten while it is read; a new table needs no such copy. A folder for which
    no row is left keeps its old ones, so ``fresh`` must have a row for each that it replaces.
    """
    spark = fresh.sparkSession
    if path_exists(spark, path):
        old = in_folders(spark.read.schema(fresh.schema).parquet(path), replaced, group) \
            .join(broadcast_if_small(replaced.select(*keys).distinct()), keys, "left_anti")
        fresh = stage_table(fresh.unionByName(old.select(*fresh.columns)), staging)
    # Few files per folder, while Spark still splits a large folder among tasks.
    (fresh.hint("rebalance", group).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(group).parquet(path))


def stored_runs(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of a table with a folder per run bucket that belong to the given runs (``run_uuid``, ``bucket``)."""
    return in_folders(stored, runs, "bucket").join(broadcast_if_small(runs.select("run_uuid").distinct()), "run_uuid", "left_semi")


def update_statistics(readings: DataFrame, touched: DataFrame, partials_path: str, stats_path: str, staging: str,
                      spec: TelemetrySpec = DEFAULT_SPEC) -> None:
    """Bring stored run statistics up to date after new readings in some chunks.

    ``readings`` holds every clean reading of the ``touched`` (run_uuid, chunk)
    pairs. Their partial statistics are rebuilt, and each touched run's row is
    combined anew from its partials. Repeating a call gives the same tables.
    """
    spark = readings.sparkSession
    bucket = run_bucket(F.col("run_uuid"))
    touched = touched.select("run_uuid", "chunk").withColumn("bucket", bucket)
    fresh = chunk_partials(sparse_wide(readings, spec), spec).withColumn("bucket", bucket)
    replace_rows(partials_path, f"{staging}/partials", fresh, touched, ["run_uuid", "chunk"], "bucket")
    mine = stored_runs(spark.read.schema(fresh.schema).parquet(partials_path), touched)
    statistics = render_ids(statistics_from_partials(mine, spec)).withColumn("bucket", bucket)
    statistics = stage_table(statistics, f"{staging}/statistics")
    replace_rows(stats_path, f"{staging}/merged", statistics, statistics, ["run_uuid"], "bucket")


def add_to_statistics(clean: DataFrame, batch: object, state_path: str, stats_path: str,
                      spec: TelemetrySpec = DEFAULT_SPEC, group_seconds: float = GROUP_SECONDS) -> None:
    """Bring published run statistics up to date with a batch of clean readings.

    ``state_path`` keeps the readings of all batches and the partial statistics of each time chunk. Only the chunks that the batch
    touches are worked out anew, from the stored readings of these chunks, so the effort follows the batch and not the runs.
    Adding a batch again, under its own or another name, changes nothing.
    """
    touched, mine = store_batch(clean.select(*PIVOTED_COLUMNS), f"{state_path}/readings", batch, spec, group_seconds)
    if not touched.isEmpty():
        update_statistics(mine, touched, f"{state_path}/partials", stats_path, f"{state_path}/staging/batch_id={batch}", spec)
