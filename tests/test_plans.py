"""Physical plans: JVM-only expressions, partitioned windows, one pass for the gates, pruned scans."""

import re

import pytest

from cellmetry.operators import quality
from cellmetry.operators.late import run_bucket, store_batch, stored_runs
from cellmetry.operators.reshape import sparse_wide
from cellmetry.operators.runs import chunk_partials
from cellmetry.operators.sequence import CHUNK_KEY, deal_by_chunk
from cellmetry.plans import batch, common, context, diagnostics, profiling
from cellmetry.sources.sinks import stage_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["clean_readings", "sparse_wide", "aligned_wide", "run_features",
                                 "run_statistics", "fill_neighbor_mean", "robot_path_steps"])
def test_core_jobs_stay_in_the_jvm_and_partition_windows(spark, small_dir, job):
    plan = physical(getattr(batch, f"{job}_query")(spark, small_dir))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    for spec in re.findall(r"Window \[[^\n]*", plan):
        assert "SinglePartition" not in spec
    assert "Exchange SinglePartition" not in plan


def test_windows_over_readings_are_split_by_chunk(spark, small_dir):
    plan = physical(batch.run_features_query(spark, small_dir))
    assert "__chunk" in plan


def test_gates_are_one_aggregate(spark, small_dir):
    plan = physical(quality.gate_report(common.flagged_internal(spark, small_dir)))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"HashAggregate\(keys=\[\]", plan)) == 2


def test_profile_scans_read_only_needed_columns(spark, small_dir):
    plan = physical(profiling.channel_values_query(spark, small_dir))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert "time" not in schema and "sensor_type" not in schema


def test_features_shuffle_readings_once(spark, small_dir):
    """Pivot, alignment and lags follow from one deal by run and chunk; what else moves is one row or two per chunk."""
    df = common.features_internal(spark, small_dir, enforce=False)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^\n]*)", physical(df))
    others = [x for x in shuffles if "REPARTITION_BY_COL" not in x]
    assert len(shuffles) - len(others) == 2 and len(others) <= 2
    df.collect()
    assert "ReusedExchange" in physical(df)  # the lags' second look at the dealt readings


def test_features_shuffle_a_written_table_once(spark, small_dir, scratch):
    sparse = stage_table(common.sparse_internal(spark, small_dir, enforce=False), f"{scratch}/sparse")
    df = common.features_of_sparse(sparse)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^\n]*)", physical(df))
    others = [x for x in shuffles if "REPARTITION_BY_COL" not in x]
    assert len(shuffles) - len(others) == 2 and len(others) <= 2
    assert sorted(df.collect()) == sorted(common.features_internal(spark, small_dir, enforce=False).collect())
    assert "ReusedExchange" in physical(df)


def test_both_zeros_are_dealt_out_as_one_run(spark):
    rows = spark.sql("SELECT timestamp'2024-01-01' AS time, explode(array(0.0D, -0.0D)) AS run_uuid")
    assert deal_by_chunk(rows, 60.0).select(CHUNK_KEY).distinct().count() == 1


def test_statistics_sort_rows_once(spark, small_dir, scratch):
    sparse = stage_table(common.sparse_internal(spark, small_dir, enforce=False), f"{scratch}/sparse")
    assert len(re.findall(r"\bSort \[", physical(chunk_partials(sparse)))) == 1


def test_statistics_of_dealt_rows_need_no_other_shuffle(spark, small_dir):
    sparse = sparse_wide(common.dealt_for_bins(common.clean_internal(spark, small_dir, enforce=False)))
    assert physical(chunk_partials(sparse)).count("Exchange hashpartitioning") == 1


def test_spikes_are_looked_for_once(spark, small_dir):
    """Only the features around the spikes still read the readings when the job returns."""
    def scans(df):
        return physical(df).count("/readings.parquet")

    assert scans(context.spike_context_query(spark, small_dir)) == scans(common.features_internal(spark, small_dir)) > 0


@pytest.mark.parametrize("module,job", [(batch, "clean_readings"), (batch, "sparse_wide"), (batch, "run_features"),
                                        (batch, "run_statistics"), (batch, "robot_path_steps"),
                                        (diagnostics, "run_peak_kinematics"), (diagnostics, "domain_violations")])
def test_jobs_scan_the_readings_once(spark, small_dir, module, job):
    df = getattr(module, f"{job}_query")(spark, small_dir)
    df.collect()
    executed = physical(df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bfield#", executed)) == 1


def test_stored_tables_are_read_by_folder(spark, scratch):
    """Updates of stored results open only the folders of the times or runs that a batch touches."""
    rows = spark.range(5).selectExpr("cast(id % 2 AS double) AS run_uuid", "timestamp_seconds(id * 7200) AS time")
    store_batch(rows, f"{scratch}/stored", 0)
    touched, mine = store_batch(rows.where("id = 3"), f"{scratch}/stored", 1)
    assert re.search(r"PartitionFilters: \[[^\]]*time_group#\d+L? = 6", physical(mine)) and mine.count() == 2
    runs = touched.select("run_uuid", run_bucket(touched.run_uuid).alias("bucket"))
    runs.write.partitionBy("bucket").parquet(f"{scratch}/runs")
    stored = spark.read.schema("run_uuid double, bucket int").parquet(f"{scratch}/runs")
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ = ", physical(stored_runs(stored, runs)))
