"""Streams resume from their checkpoint without losing or doubling rows."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from cellmetry.operators import quality
from cellmetry.operators.late import replace_rows, store_batch
from cellmetry.operators.reshape import align_bins, sparse_wide
from cellmetry.plans import common, streams
from cellmetry.sources.readers import bounds_from_table, read_channel_bounds
from cellmetry.sources.sinks import path_exists
from cellmetry.spec import DEFAULT_SPEC
from cellmetry.streaming import jobs as S
from tests.reference import duckdb_rows, same_rows, spark_rows


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    """The readings landed as four files in one folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    spark.read.parquet(f"{small_dir}/readings.parquet").repartition(4, "time", "field").write.parquet(folder)
    return folder


@pytest.fixture(scope="module")
def bounds(spark, small_dir):
    return bounds_from_table(read_channel_bounds(spark, small_dir), DEFAULT_SPEC.bounds)


def stop_after_first_batch(query):
    deadline = time.time() + 120
    while time.time() < deadline:
        p = query.lastProgress
        if p is not None and p.get("numInputRows", 0) > 0:
            break
        time.sleep(0.2)
    query.stop()


def run_with_restart(spark, landing, start):
    first = start(S.read_reading_stream(spark, landing, "*.parquet", max_files_per_trigger=1), False)
    stop_after_first_batch(first)
    again = start(S.read_reading_stream(spark, landing, "*.parquet", max_files_per_trigger=1), True)
    again.awaitTermination()


def test_clean_stream_survives_restart(spark, small_dir, landing, bounds, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_with_restart(spark, landing, lambda s, now: S.start_clean_stream(s, bounds, out, ck, available_now=now))
    _, got = spark_rows(spark.read.parquet(out))
    _, expected = spark_rows(quality.render_ids(common.clean_internal(spark, small_dir, enforce=False)))
    assert len(got) == len(expected) and same_rows(got, expected)


def test_aligned_stream_matches_batch(spark, small_dir, landing, bounds, scratch):
    out, ck, state = f"{scratch}/out", f"{scratch}/ck", f"{scratch}/state"
    run_with_restart(spark, landing, lambda s, now: S.start_bin_alignment(s, bounds, state, out, ck, available_now=now))
    _, got = spark_rows(S.read_aligned_bins(spark, out))
    _, expected = spark_rows(quality.render_ids(common.aligned_internal(spark, small_dir, enforce=False)))
    assert len(got) > 0 and same_rows(got, expected)


def test_silent_channels_survive_restart(spark, small_dir, landing, bounds, scratch):
    out, ck, state = f"{scratch}/out", f"{scratch}/ck", f"{scratch}/state"
    run_with_restart(spark, landing, lambda s, now: S.start_silent_channels(s, bounds, state, out, ck, available_now=now))
    _, got = spark_rows(S.read_silent_channels(spark, out))
    _, expected = duckdb_rows(streams.SILENT_CHANNEL_ALARM_SQL, small_dir)
    assert len(got) > 0 and same_rows(got, expected)


def test_gate_monitor_matches_report(spark, small_dir, landing, bounds, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_with_restart(spark, landing, lambda s, now: S.start_gate_monitor(s, bounds, out, ck, available_now=now))
    _, got = spark_rows(S.read_gate_report(spark, out))
    _, expected = spark_rows(quality.gate_report(common.flagged_internal(spark, small_dir)))
    assert same_rows(got, expected)


def test_watermark_drops_only_late_bins(spark, small_dir, landing, bounds, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    S.start_watermarked_alignment(S.read_reading_stream(spark, landing, "*.parquet"), bounds, out, ck,
                                  watermark="1 hour").awaitTermination()
    got = {(r.time, r.run_uuid) for r in spark.read.parquet(out).collect()}
    batch = {(r.time, r.run_uuid) for r in
             quality.render_ids(common.aligned_internal(spark, small_dir, enforce=False)).collect()}
    assert got and got <= batch
    assert all(r.time is not None for r in spark.read.parquet(out).select(F.col("time")).collect())


def test_features_stream_survives_restart(spark, small_dir, landing, bounds, scratch):
    out, ck, state = f"{scratch}/out", f"{scratch}/ck", f"{scratch}/state"
    run_with_restart(spark, landing, lambda s, now: S.start_run_features_incremental(
        s, bounds, state, out, ck, available_now=now))
    _, got_rows = spark_rows(S.read_features(spark, out))
    _, expected = spark_rows(quality.render_ids(common.features_internal(spark, small_dir, enforce=False)))
    assert len(got_rows) > 0 and same_rows(got_rows, expected)


def test_stored_readings_hold_what_bins_need(spark, small_dir, scratch):
    clean = common.clean_internal(spark, small_dir, enforce=False)
    # Made up for the test: each reading comes twice, in a run whose id is one zero or the other.
    zeros = [clean.withColumn("run_uuid", F.lit(z) * F.pmod("robot_id", F.lit(2))) for z in (0.0, -0.0)]
    clean = clean.unionByName(zeros[0]).unionByName(zeros[1])
    _, bins = S.update_bins(spark, clean, 0, f"{scratch}/state", f"{scratch}/bins")
    got, expected = (sorted(map(tuple, b.select("time", "run_uuid", *DEFAULT_SPEC.channels).collect()))
                     for b in (bins, align_bins(sparse_wide(clean))))
    assert len(got) > 0 and got == expected
    stored = spark.read.parquet(f"{scratch}/state/readings")
    assert {*stored.columns} == {"time", "run_uuid", "field", "robot_id", "value", "chunk", "time_group", "batch_id"}


def test_touched_chunks_are_found_once(spark, small_dir, scratch):
    clean = common.clean_internal(spark, small_dir, enforce=False)
    touched, mine = store_batch(clean, f"{scratch}/readings", 0)
    assert touched.count() > 0 and mine.count() == clean.count()
    assert not any("/readings/" in f for f in touched.inputFiles())
    assert store_batch(clean.limit(0), f"{scratch}/readings", 1)[0].isEmpty()


def test_new_table_is_written_without_a_copy(spark, scratch):
    rows = [spark.createDataFrame(r, "k int, v int, g int") for r in ([(1, 1, 0), (2, 1, 0), (3, 1, 1)], [(1, 2, 0)])]
    replace_rows(f"{scratch}/table", f"{scratch}/first", rows[0], rows[0], ["k"], "g")
    assert not path_exists(spark, f"{scratch}/first")
    replace_rows(f"{scratch}/table", f"{scratch}/second", rows[1], rows[1], ["k"], "g")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/table").select("k", "v").collect())) == [(1, 2), (2, 1), (3, 1)]


@pytest.fixture(scope="module")
def in_folders(spark, small_dir):
    """The tables stored as folders of several files each, as larger tables are."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("readings", "late_readings", "channel_bounds"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "silent_channel_alarm",
    "streaming_aligned_bins",
    "streaming_clean_readings",
    "streaming_gate_monitor",
    "streaming_late_merge",
    "streaming_run_features",
    "streaming_quarantine",
    "streaming_run_statistics",
])
def test_stream_of_a_folder(spark, small_dir, in_folders, job):
    _, got = spark_rows(getattr(streams, f"{job}_query")(spark, in_folders))
    _, expected = duckdb_rows(getattr(streams, f"{job.upper()}_SQL"), small_dir)
    assert len(got) > 0 and same_rows(got, expected)


def test_watermarked_stream_of_a_folder(spark, small_dir, in_folders):
    _, got = spark_rows(streams.watermarked_bin_alignment_query(spark, in_folders))
    _, expected = spark_rows(streams.watermarked_bin_alignment_query(spark, small_dir))
    assert len(got) > 0 and same_rows(got, expected)
