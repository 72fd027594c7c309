"""Unusual input: other schemas, NaN and very large ids, files without a clean row, several late batches."""

import subprocess
import pytest
from pyspark.sql import functions as F

from cellmetry import __main__ as command
from cellmetry.functions import render_run_id
from cellmetry.operators import quality
from cellmetry.operators.anomaly import score_bins
from cellmetry.operators.runs import run_statistics
from cellmetry.operators.reshape import sparse_wide
from cellmetry.plans import late
from cellmetry.sources.readers import read_readings
from cellmetry.spec import DEFAULT_SPEC, RAW_SCHEMA
from cellmetry.streaming import jobs


def readings(spark, places, run=1.0e18):
    """Made-up positions of robot 1: one (second, x) each, with y and z fixed."""
    rows = [(f"2030-06-18T00:00:{s:06.3f}Z", v, f, 1, run, "encoder")
            for s, x in places for f, v in (("x", float(x)), ("y", 300.0), ("z", -5.0))]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.mark.parametrize("change, position", [
    (lambda d: d.drop("sensor_type"), 6),
    (lambda d: d.withColumn("extra", F.lit(1)), 7),
    (lambda d: d.select("value", "time", "field", "robot_id", "run_uuid", "sensor_type"), 1),
    (lambda d: d.withColumn("value", F.lit("x")), 2),
])
def test_other_schemas_are_reported_and_stop_the_job(spark, scratch, change, position):
    change(readings(spark, [(1, 600)])).write.parquet(f"{scratch}/r")
    raw = read_readings(spark, f"{scratch}/r")
    wrong = [r.position for r in quality.raw_schema_report(raw).collect() if not r.ok]
    assert position in wrong
    with pytest.raises(ValueError, match="schema mismatch"):
        quality.clean_readings(raw)


def test_nan_run_ids_are_rejected_and_large_ids_keep_their_digits(spark):
    raw = readings(spark, [(1, 600)], float("nan")).unionByName(readings(spark, [(1, 600)], 5e25))
    assert {r.run_uuid for r in quality.clean_readings(raw).collect()} == {"5" + "0" * 25}
    assert {r.reason for r in quality.quarantine(raw).collect()} == {"null_run"}
    ids = spark.createDataFrame([(1.5e300,), (-5e25,), (float("inf"),)], "d double").select(render_run_id(F.col("d")))
    assert [r[0] for r in ids.collect()] == ["15" + "0" * 299, "-5" + "0" * 25, None]


def test_stream_goes_on_after_a_file_without_clean_rows(spark, scratch):
    good, more = readings(spark, [(1, 600), (2, 610)]), readings(spark, [(3, 630)])
    bad = good.withColumn("time", F.lit("unreadable"))
    start = lambda: jobs.start_run_statistics_incremental(
        jobs.read_reading_stream(spark, f"{scratch}/in/*"), DEFAULT_SPEC.bounds, f"{scratch}/state", f"{scratch}/out", f"{scratch}/ck")
    for k, batch in enumerate((bad, good, bad, more)):
        batch.coalesce(1).write.parquet(f"{scratch}/in/{k}")
        start().awaitTermination()
    row = spark.read.parquet(f"{scratch}/out").first()
    assert row.total_distance_robot_1 == 30 and row.total_runtime_seconds == 2


def test_late_batches_add_up(spark, scratch):
    clean = lambda df: quality.clean_readings(df, render=False)
    main, one, two = (readings(spark, p) for p in ([(1, 600), (5, 700)], [(2, 690)], [(3, 600)]))
    for batch in (main, one, two, one):
        got = late.merge_statistics(spark, clean(batch), f"{scratch}/p", f"{scratch}/s")
    whole = run_statistics(sparse_wide(clean(main.unionByName(one).unionByName(two)))).first()
    assert got.first().total_distance_robot_1 == whole.total_distance_robot_1 == 280


def test_departure_from_a_constant_feature_is_anomalous(spark):
    bins = spark.createDataFrame([(None, "r", 5.0), (None, "r", 6.0)], "time timestamp, run_uuid string, v1 double")
    scored = score_bins(bins.withColumn("time", F.lit("2030-01-01").cast("timestamp")), {"v1": (5.0, 0.0)})
    assert sorted(r.is_anomalous for r in scored.collect()) == [False, True]


def test_command_replaces_its_outputs(spark, small_dir, scratch):
    arguments = [f"{small_dir}/readings.parquet", f"{small_dir}/channel_bounds.parquet", f"{scratch}/out"]
    command.main(arguments)
    before = spark.table("statistics").count()
    command.main(arguments)
    copies = spark.read.option("header", True).csv(f"{scratch}/out/csv/statistics")
    assert copies.count() == spark.table("statistics").count() == before > 0
    readings(spark, [(1, 600)]).drop("field").write.parquet(f"{scratch}/wrong")
    with pytest.raises(ValueError):
        command.main([f"{scratch}/wrong", *arguments[1:]])
    assert spark.table("statistics").count() == before
