"""Data-quality diagnostics: rejects, domain and range violations, conflicts, stuck and missing channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellmetry.functions import channel_key, floor_to_bin
from cellmetry.functions.ids import render_run_id_frame
from cellmetry.sources.readers import broadcast_if_small
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec


def run_quality_summary(with_reason: DataFrame) -> DataFrame:
    """Per run: raw rows, clean rows and rejected rows by reason group (from :func:`with_reject_reason`)."""
    r = F.col("reason")
    missing = r.isin("null_value", "nan_value", "null_field", "null_robot", "null_sensor")
    g = with_reason.filter(F.col("run_uuid").isNotNull()).groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(r.isNull()).alias("n_clean"),
        F.count_if(r == "bad_time").alias("n_bad_time"), F.count_if(missing).alias("n_missing"),
        F.count_if(r == "out_of_range").alias("n_out_of_range"))
    return render_run_id_frame(g)


def duplicate_reading_conflicts(clean: DataFrame) -> DataFrame:
    """Reading keys (run, time, field, robot) reported with two or more distinct values."""
    g = clean.groupBy("run_uuid", "time", "field", "robot_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return g.filter(F.col("n_values") >= 2)


def domain_violations(flagged: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Values outside the allowed robot, field and sensor lists among complete rows, with counts."""
    c = flagged.filter(F.col("complete"))
    checks = [("robot_id", F.col("robot_id").cast("string"), ~F.col("robot_id").isin(*spec.robots)),
              ("field", F.col("field"), ~F.col("field").isin(*spec.fields)),
              ("sensor_type", F.col("sensor_type"), ~F.col("sensor_type").isin(*spec.sensors))]
    found = F.array_compact(F.array(*[F.when(bad, F.struct(F.lit(name).alias("column"), text.alias("value")))
                                      for name, text, bad in checks]))
    return (c.select(F.explode(found).alias("v")).groupBy("v.column", "v.value")
            .agg(F.count(F.lit(1)).alias("n")))


def range_violations_by_field(flagged: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per bounded field: complete rows below, within and above the inclusive range (all fields listed)."""
    b = bounds.select("field", "min_value", "max_value")
    v = F.col("value")
    counts = flagged.filter(F.col("complete")).join(broadcast_if_small(b), "field", "inner").groupBy("field").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v < F.col("min_value")).alias("n_below"),
        F.count_if(v > F.col("max_value")).alias("n_above"))
    out = b.select("field").join(counts, "field", "left")
    z = F.lit(0).cast("long")
    n, lo, hi = (F.coalesce(F.col(c), z) for c in ("n_rows", "n_below", "n_above"))
    return out.select("field", n.alias("n_rows"), lo.alias("n_below"), (n - lo - hi).alias("n_within"),
                      hi.alias("n_above"))


def unlisted_runs(clean: DataFrame, widths: DataFrame) -> DataFrame:
    """Runs of the clean readings without a configured bin width, with their clean row counts."""
    per_run = clean.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n_readings"))
    listed = broadcast_if_small(widths.select("run_uuid"))
    return per_run.join(listed, "run_uuid", "left_anti")


def stuck_channels(clean: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Channels with two or more readings in a run that all carry one value."""
    c = clean.filter(F.col("robot_id").isin(*spec.robots))
    g = c.groupBy("run_uuid", channel_key(F.col("field"), F.col("robot_id")).alias("channel")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return g.filter((F.col("n_readings") >= 2) & (F.col("lo") == F.col("hi"))).select(
        "run_uuid", "channel", "n_readings", F.col("lo").alias("value"), "first_time", "last_time")


def channel_completeness(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Per run and channel: bins holding the channel, out of the run's bins holding any sparse row."""
    chans = list(spec.channels)
    per_bin = sparse.groupBy("run_uuid", floor_to_bin(F.col("time"), spec.bin_width_ms).alias("bin")).agg(
        *[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in chans])
    per_run = per_bin.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n_bins"),
                                              *[F.sum(c).cast("long").alias(c) for c in chans])
    rows = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("k")) for c in chans])
    return per_run.select("run_uuid", "n_bins", F.explode(rows).alias("r")).select(
        "run_uuid", "r.channel", "n_bins", F.col("r.k").alias("n_bins_with_value"),
        (F.col("r.k") / F.col("n_bins")).alias("share"))


def run_exclusions(sparse: DataFrame, aligned: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Runs with sparse rows but no complete aligned bin, with the channels they never report."""
    chans = list(spec.channels)
    per_run = sparse.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n_sparse_rows"),
                                             *[F.count(c).alias(c) for c in chans])
    kept = broadcast_if_small(aligned.select("run_uuid").distinct())
    out = per_run.join(kept, "run_uuid", "left_anti")
    missing = F.array_sort(F.filter(
        F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in chans]), lambda x: x.isNotNull()))
    return out.select("run_uuid", "n_sparse_rows", missing.alias("missing_channels"))


def run_chunk_profile(clean: DataFrame, chunk_seconds: float = 60.0) -> DataFrame:
    """Per run and time chunk: clean readings and distinct times.

    Ordered jobs split each run into chunks of this width; the largest chunks
    show how much one task handles, which guides the chunk width on skewed runs.
    """
    width_us = int(round(chunk_seconds * 1_000_000))
    us = F.unix_micros("time")
    start = F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))
    return clean.groupBy("run_uuid", start.alias("chunk_start")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("time").alias("n_times"))
