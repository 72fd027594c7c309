"""Streaming jobs over readings that arrive as files.

Every query checkpoints its progress, so a stop and restart resumes where it
left off. Row-level jobs use the exactly-once file sink. Jobs that maintain
per-run results use ``foreachBatch`` with idempotent writes keyed by batch id:
each batch's clean readings go to their own folder (rewritten if the batch is
replayed), then only the runs the batch touches are recomputed from all
stored readings of those runs and replaced in the output table. Ordered work
per run therefore always sees the complete data, in time order, whatever order
the readings arrived in; a late reading that falls between two earlier points
is placed correctly.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cellmetry.operators import quality
from cellmetry.operators.kinematics import run_features
from cellmetry.operators.late import GROUP_SECONDS, add_to_statistics, replace_rows, run_bucket, store_batch, stored_runs
from cellmetry.operators.reshape import PIVOTED_COLUMNS, align_bins, sparse_wide
from cellmetry.operators.sequence import CHUNK_KEY, chunk_id, deal_by_chunk
from cellmetry.operators.silence import chunk_silences, joined_silences, slot_activity
from cellmetry.sources.readers import broadcast_if_small, in_folders
from cellmetry.sources.sinks import path_exists, stage_table
from cellmetry.spec import DEFAULT_SPEC, RAW_SCHEMA, TelemetrySpec


def read_reading_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings arriving as Parquet files in ``source_dir`` (a folder or a pattern), read with the declared schema."""
    r = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(source_dir)


def _run(writer, checkpoint: str, available_now: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w


def start_clean_stream(raw_stream: DataFrame, bounds: dict, out_path: str, checkpoint: str,
                       spec: TelemetrySpec = DEFAULT_SPEC, available_now: bool = True):
    """Append the clean rows of a reading stream to a Parquet table (exactly-once file sink)."""
    flagged = quality.flag_readings(raw_stream, spec, bounds)
    clean = quality.render_ids(quality.clean_flagged(flagged))
    writer = clean.writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, available_now).start(out_path)


def start_quarantine_stream(raw_stream: DataFrame, bounds: dict, out_path: str, checkpoint: str,
                            spec: TelemetrySpec = DEFAULT_SPEC, available_now: bool = True):
    """Append the rejected raw rows of a reading stream, with their reason, to a quarantine table."""
    rejected = quality.with_reject_reason(raw_stream, None, replace(spec, bounds=dict(bounds)))
    writer = rejected.filter(F.col("reason").isNotNull()).writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, available_now).start(out_path)


def start_gate_monitor(raw_stream: DataFrame, bounds: dict, out_path: str, checkpoint: str,
                       spec: TelemetrySpec = DEFAULT_SPEC, available_now: bool = True):
    """Running gate counts over the whole stream; each trigger rewrites the eight-row report."""
    counts = quality.gate_counts(quality.flag_readings(raw_stream, spec, bounds), spec)

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = quality.gate_report_from_counts(batch, spec.gate_threshold).drop("i")
        report.coalesce(1).write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, available_now).start()


def read_gate_report(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("check", "column", "n_bad", "n_rows", "bad_ratio", "passed")


def update_bins(spark: SparkSession, new_clean: DataFrame, batch_id: int, state_path: str, aligned_path: str,
                spec: TelemetrySpec = DEFAULT_SPEC, group_seconds: float = GROUP_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Add clean readings (raw double run id) to the stored ones and align the time chunks they touch anew.

    Bins never cross a chunk's border, so a chunk's bins follow from its own readings. Returns the touched chunks and their new bins.
    """
    if int(round(spec.chunk_seconds * 1000)) % int(spec.bin_width_ms):
        raise ValueError("the chunk width must be a multiple of the bin width")
    bid = int(batch_id)
    touched, mine = store_batch(new_clean.select(*PIVOTED_COLUMNS), f"{state_path}/readings", bid, spec, group_seconds)
    # Dealt out by chunk, all rows of a bin meet in one task, which then holds a row per bin and not one per reading time.
    fresh = align_bins(deal_by_chunk(sparse_wide(mine, spec), spec.chunk_seconds), spec).drop(CHUNK_KEY) \
        .withColumn("chunk", chunk_id(F.col("time"), spec.chunk_seconds)) \
        .withColumn("time_group", chunk_id(F.col("time"), group_seconds))
    fresh = stage_table(fresh, f"{state_path}/fresh/batch_id={bid}")
    if not touched.isEmpty():
        replace_rows(aligned_path, f"{state_path}/aligned_staging/batch_id={bid}", fresh, touched, ["run_uuid", "chunk"], "time_group")
    return touched, fresh


def start_bin_alignment(raw_stream: DataFrame, bounds: dict, state_path: str, out_path: str, checkpoint: str,
                        spec: TelemetrySpec = DEFAULT_SPEC, available_now: bool = True):
    """Keep a table of complete aligned bins current while readings stream in, in whatever order.

    Nothing is held in streaming state: each batch goes through :func:`update_bins`, whose effort follows the time chunks touched.
    """
    clean = quality.clean_flagged(quality.flag_readings(raw_stream, spec, bounds))
    spark = raw_stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        update_bins(spark, batch, batch_id, state_path, out_path, spec)

    return _run(clean.writeStream.outputMode("append").foreachBatch(publish), checkpoint, available_now).start()


def read_aligned_bins(spark: SparkSession, out_path: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """The streamed table of bins in the columns of the aligned table."""
    return quality.render_ids(spark.read.parquet(out_path).select("time", "run_uuid", *spec.channels))


def start_run_statistics_incremental(raw_stream: DataFrame, bounds: dict, state_path: str, out_path: str,
                                     checkpoint: str, spec: TelemetrySpec = DEFAULT_SPEC,
                                     available_now: bool = True, group_seconds: float = GROUP_SECONDS):
    """Keep run statistics current; each batch goes through :func:`add_to_statistics`."""
    clean = quality.clean_flagged(quality.flag_readings(raw_stream, spec, bounds))

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_to_statistics(batch, int(batch_id), state_path, out_path, spec, group_seconds)

    return _run(clean.writeStream.outputMode("append").foreachBatch(publish), checkpoint, available_now).start()


def update_features(spark: SparkSession, new_clean: DataFrame, batch_id: int, state_path: str, out_path: str,
                    spec: TelemetrySpec = DEFAULT_SPEC, group_seconds: float = GROUP_SECONDS) -> None:
    """Fold new clean readings into the features state, recomputing only the chunks they touch.

    ``new_clean`` has the clean-reading columns (raw double run id). Bins never
    cross a chunk boundary (the chunk width is a multiple of the bin width), so
    the aligned bins of the touched (run, chunk) pairs are rebuilt from the
    stored readings of those chunks. A small index keeps, per (run, chunk), the
    chunk's last two bins. Features change only in the touched chunks and in
    the first rows of the next non-empty chunk of each run, so those chunks are
    recomputed, each with the two bins before it carried in from the index.
    State and output are stored by time group and rewritten one group at a time;
    every write is keyed by ``batch_id`` or replaces whole partitions, so
    repeating a call with the same id gives the same state.
    """
    chunk_us, group_us = int(round(spec.chunk_seconds * 1e6)), int(round(group_seconds * 1e6))
    if group_us % chunk_us:
        raise ValueError("the group width must be a multiple of the chunk width")
    per_group = group_us // chunk_us
    pos = [f"{a}_{r}" for a in ("x", "y", "z") for r in (1, 2)]
    forces = [c for c in spec.channels if c not in pos]
    tail_cols = ["time"] + pos
    aligned_path, index_path = f"{state_path}/aligned", f"{state_path}/index"
    by_run_chunk = Window.partitionBy("run_uuid", "chunk")
    bid = int(batch_id)
    touched, fresh = update_bins(spark, new_clean, bid, state_path, aligned_path, spec, group_seconds)
    if touched.isEmpty():
        return

    # Index of the touched runs: the last two bins of every non-empty chunk.
    rn = F.row_number().over(by_run_chunk.orderBy(F.col("time").desc()))
    bucket = run_bucket(F.col("run_uuid"))
    tails = fresh.select("run_uuid", "chunk", *tail_cols, rn.alias("rn"), bucket.alias("bucket")).filter(F.col("rn") <= 2)
    replace_rows(index_path, f"{state_path}/index_staging/batch_id={bid}", tails,
                 touched.withColumn("bucket", bucket), ["run_uuid", "chunk"], "bucket")
    index = stored_runs(spark.read.schema(tails.schema).parquet(index_path), touched.select("run_uuid", bucket.alias("bucket")))

    # Affected chunks: the touched ones and, per run, the next non-empty chunk after each.
    markers = touched.select("run_uuid", "chunk", F.lit(1).alias("marker"), F.lit(None).cast("long").alias("ic"))
    firsts = index.filter(F.col("rn") == 1).select("run_uuid", "chunk", F.lit(0).alias("marker"),
                                                   F.col("chunk").alias("ic"))
    after = Window.partitionBy("run_uuid").orderBy(F.col("chunk").desc(), F.col("marker").desc()) \
                  .rowsBetween(Window.unboundedPreceding, -1)
    nxt = markers.unionByName(firsts).select(
        "run_uuid", "marker", F.last("ic", ignorenulls=True).over(after).alias("next_chunk")) \
        .filter((F.col("marker") == 1) & F.col("next_chunk").isNotNull()) \
        .select("run_uuid", F.col("next_chunk").alias("chunk"))
    affected = touched.select("run_uuid", "chunk").unionByName(nxt).distinct()
    affected = stage_table(affected, f"{state_path}/affected/batch_id={bid}") \
                    .withColumn("time_group", F.floor(F.col("chunk") / F.lit(per_group)).cast("long"))
    affected_rc = broadcast_if_small(affected.select("run_uuid", "chunk"))

    # Two carried bins before each affected chunk: the latest index rows of earlier chunks.
    tail = F.struct(*tail_cols)
    ordered = Window.partitionBy("run_uuid").orderBy("time")
    pairs = index.select("run_uuid", "chunk", F.lit(0).alias("marker"), "time",
                         F.struct(tail.alias("c1"), F.lag(tail).over(ordered).alias("c2")).alias("pair"))
    amarks = affected.select("run_uuid", "chunk", F.lit(1).alias("marker"), F.lit(None).cast("timestamp")
                             .alias("time"), F.lit(None).cast(pairs.schema["pair"].dataType).alias("pair"))
    before = Window.partitionBy("run_uuid").orderBy("chunk", F.col("marker").desc(), "time") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    carry = pairs.unionByName(amarks).select(
        "run_uuid", "chunk", "marker", F.last("pair", ignorenulls=True).over(before).alias("p")) \
        .filter(F.col("marker") == 1)
    carried = carry.select("run_uuid", F.col("chunk").alias("seg"), F.explode(F.array("p.c1", "p.c2")).alias("t")) \
                   .filter(F.col("t").isNotNull()) \
                   .select("run_uuid", "seg", "t.*", *[F.lit(None).cast("double").alias(c) for c in forces],
                           F.lit(True).alias("is_carry"))

    if not path_exists(spark, aligned_path):  # no chunk has had a complete bin so far
        return
    rows = in_folders(spark.read.schema(fresh.schema).parquet(aligned_path), affected, "time_group") \
                .join(affected_rc, ["run_uuid", "chunk"], "left_semi") \
                .select("run_uuid", F.col("chunk").alias("seg"), "time", *pos, *forces,
                        F.lit(False).alias("is_carry"))
    series = rows.unionByName(carried.select(*rows.columns))
    feats = run_features(series, spec, chunk_seconds=None, keys=("run_uuid", "seg")) \
        .filter(~F.col("is_carry")) \
        .withColumn("chunk", F.col("seg")) \
        .withColumn("time_group", chunk_id(F.col("time"), group_seconds)) \
        .drop("seg", "is_carry")
    replace_rows(out_path, f"{state_path}/out_staging/batch_id={bid}", feats, affected, ["run_uuid", "chunk"],
                 "time_group")


def start_run_features_incremental(raw_stream: DataFrame, bounds: dict, state_path: str, out_path: str,
                                   checkpoint: str, spec: TelemetrySpec = DEFAULT_SPEC,
                                   available_now: bool = True, group_seconds: float = GROUP_SECONDS):
    """Keep run features current while readings stream in; each batch goes through :func:`update_features`."""
    clean = quality.clean_flagged(quality.flag_readings(raw_stream, spec, bounds))
    spark = raw_stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        update_features(spark, batch, batch_id, state_path, out_path, spec, group_seconds)

    writer = clean.writeStream.outputMode("append").foreachBatch(publish)
    return _run(writer, checkpoint, available_now).start()


def read_features(spark: SparkSession, out_path: str, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """The streamed features table in the column order of the batch features."""
    from cellmetry.operators.kinematics import FEATURE_COLUMNS
    cols = ["time", "run_uuid", *spec.channels, *FEATURE_COLUMNS]
    return quality.render_ids(spark.read.parquet(out_path).select(*cols))


def start_silent_channels(raw_stream: DataFrame, bounds: dict, state_path: str, out_path: str, checkpoint: str,
                          spec: TelemetrySpec = DEFAULT_SPEC, available_now: bool = True):
    """Keep a table of the times at which channels are silent current while readings stream in, in whatever order.

    A reading may arrive far later than its time and end an alarm, or tell two apart, so no alarm can ever be closed for
    good. Each batch therefore works out the alarms of the time chunks it touches anew, from two bit masks stored per
    tenth of a second, and joins them with those of the same runs' other chunks.
    """
    clean = quality.clean_flagged(quality.flag_readings(raw_stream, spec, bounds))
    spark = raw_stream.sparkSession
    bucket = run_bucket(F.col("run_uuid"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched, slots = store_batch(slot_activity(batch, spec), f"{state_path}/slots", int(batch_id), spec)
        if touched.isEmpty():
            return
        staging = f"{state_path}/staging/batch_id={int(batch_id)}"
        runs = stage_table(touched.select("run_uuid", "chunk").withColumn("bucket", bucket), f"{staging}/touched")
        fresh = chunk_silences(slots, spec).withColumn("bucket", bucket)
        replace_rows(f"{state_path}/chunks", f"{staging}/chunks", fresh, runs, ["run_uuid", "chunk"], "bucket")
        mine = stored_runs(spark.read.schema(fresh.schema).parquet(f"{state_path}/chunks"), runs)
        # A row without a channel for each run, so that its folder is written even if its last alarm is gone.
        alarms = joined_silences(mine).unionByName(runs.select("run_uuid").distinct(), allowMissingColumns=True)
        replace_rows(out_path, f"{staging}/alarms", alarms.withColumn("bucket", bucket), runs, ["run_uuid"], "bucket")

    return _run(clean.writeStream.outputMode("append").foreachBatch(publish), checkpoint, available_now).start()


def read_silent_channels(spark: SparkSession, out_path: str) -> DataFrame:
    """The alarms of a stream: ``run_uuid``, ``channel``, ``silent_from``, ``silent_to`` and ``n_slots``."""
    alarms = "run_uuid double, channel string, silent_from timestamp, silent_to timestamp, n_slots bigint"
    return quality.render_ids(spark.read.schema(alarms).parquet(out_path).where("channel IS NOT NULL").drop("bucket"))


def start_watermarked_alignment(raw_stream: DataFrame, bounds: dict, out_path: str, checkpoint: str,
                                watermark: str = "10 seconds", spec: TelemetrySpec = DEFAULT_SPEC,
                                available_now: bool = True):
    """Bins emitted once the event-time watermark passes them; readings later than that are dropped.

    Uses a tumbling event-time window of the bin width (aligned to the epoch,
    so it equals flooring), bounded state, and the append-mode file sink.
    Only complete bins are written.
    """
    flagged = quality.flag_readings(raw_stream, spec, bounds)
    clean = quality.clean_flagged(flagged).withWatermark("time", watermark)
    aggs = [F.min(F.when((F.col("field") == f) & (F.col("robot_id") == r), F.struct("time", "value"))).alias(ch)
            for ch, f, r in spec.channel_parts()]
    binned = clean.groupBy(F.window("time", f"{int(spec.bin_width_ms)} milliseconds"), "run_uuid").agg(*aggs)
    chans = list(spec.channels)
    out = binned.select(F.col("window.start").alias("time"), "run_uuid",
                        *[F.col(c)["value"].alias(c) for c in chans]).dropna(subset=chans)
    writer = quality.render_ids(out).writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, available_now).start(out_path)
