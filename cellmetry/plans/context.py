"""Runs next to each other, channels over time, and motion: smoothed, and around impossible values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellmetry.functions import parse_time
from cellmetry.operators import context, quality, smoothing
from cellmetry.operators.paths import simplified_paths
from cellmetry.operators.reshape import sparse_wide
from cellmetry.operators.runs import run_statistics
from cellmetry.operators.similarity import run_outlines, run_similarity
from cellmetry.plans import common
from cellmetry.plans.batch import RUN_FEATURES_SQL, RUN_STATISTICS_SQL
from cellmetry.plans.diagnostics import REJECT_QUARANTINE_SQL
from cellmetry.plans.sql_fragments import CHANNELS, clean_cte, parsed_time, run_text, sparse_cte
from cellmetry.sources.readers import bounds_from_table, read_channel_bounds
from cellmetry.sources.sinks import shared_dir, stage_table
from cellmetry.spec import DEFAULT_SPEC


def overlapping_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which runs were recorded at the same time, and for how long."""
    statistics = common.with_run_text(spark, data_dir, lambda clean: run_statistics(sparse_wide(clean)))
    return context.overlapping_runs(stage_table(statistics, shared_dir(spark, "overlaps")))  # it is read three times


def run_similarity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every run the three runs whose motion has the most similar shape."""
    return run_similarity(quality.render_ids(run_outlines(common.aligned_internal(spark, data_dir))))


def channel_rollups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel of every run by second, minute and hour."""
    return common.with_run_text(spark, data_dir, lambda clean: context.channel_rollups(sparse_wide(clean)))


def smoothed_kinematics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each robot's speed and acceleration along the smooth path nearest to its noisy positions."""
    return common.with_run_text(spark, data_dir, lambda clean: smoothing.smoothed_kinematics(sparse_wide(clean)))


def simplified_paths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each robot's path reduced to few points, from which no other point is further off than 1."""
    return common.with_run_text(spark, data_dir, lambda clean: simplified_paths(sparse_wide(clean)))


def spike_context_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the robot was doing whenever a sensor reported an impossible value."""
    bounds = read_channel_bounds(spark, data_dir)
    # A look at the values alone leaves few rows whose other columns have to be checked.
    within = quality.range_flag(F.col("value"), F.col("field"), bounds_from_table(bounds, DEFAULT_SPEC.bounds))
    out_of_range = quality.quarantine(common.raw_readings(spark, data_dir).where(~within), bounds).where("reason = 'out_of_range'")
    spikes = out_of_range.join(bounds.select("field").distinct(), "field", "left_semi").where(F.col("robot_id").isin(*DEFAULT_SPEC.robots))
    spikes = spikes.select("run_uuid", parse_time(F.col("time")).alias("time"), "field", F.col("robot_id").cast("int").alias("robot_id"), "value")
    spikes = stage_table(spikes, shared_dir(spark, "spikes"))  # they are read twice
    return quality.render_ids(context.spike_context(spikes, common.features_internal(spark, data_dir)))


# ------------------------------------------------------------------ reference SQL (DuckDB)

OVERLAPPING_RUNS_SQL = f"""
WITH runs AS ({RUN_STATISTICS_SQL}),
pairs AS (SELECT a.run_uuid, b.run_uuid AS other_run_uuid, greatest(a.run_start_time, b.run_start_time) AS overlap_start,
            least(a.run_stop_time, b.run_stop_time) AS overlap_end
          FROM runs a JOIN runs b ON a.run_uuid <> b.run_uuid AND a.run_start_time <= b.run_stop_time AND b.run_start_time <= a.run_stop_time)
SELECT run_uuid, other_run_uuid, overlap_start, overlap_end,
  coalesce((epoch_us(overlap_end) - epoch_us(overlap_start)) / 1e6, 0) AS overlap_seconds
FROM runs LEFT JOIN pairs USING (run_uuid)
"""

CHANNEL_ROLLUPS_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}),
long AS ({" UNION ALL ".join(f"SELECT run_key, '{c}' AS channel, time, {c} AS v FROM sparse WHERE {c} IS NOT NULL" for c in CHANNELS)}),
windows AS ({" UNION ALL ".join(f"SELECT *, '{r}' AS resolution, date_trunc('{r}', time) AS w FROM long" for r in context.RESOLUTIONS)})
SELECT {run_text('run_key')} AS run_uuid, channel, resolution, w AS window_start, count(*) AS n_values, min(v) AS min_value,
  max(v) AS max_value, avg(v) AS mean_value, arg_min(v, time) AS first_value, arg_max(v, time) AS last_value
FROM windows GROUP BY run_key, channel, resolution, w
"""

SPIKE_CONTEXT_SQL = f"""
WITH features AS ({RUN_FEATURES_SQL}),
spikes AS (SELECT {run_text('run_uuid')} AS run_uuid, {parsed_time('time')} AS time, field, CAST(robot_id AS INTEGER) AS robot_id, value
           FROM ({REJECT_QUARANTINE_SQL}) WHERE reason = 'out_of_range' AND robot_id IN (1, 2) AND field IN (SELECT field FROM channel_bounds)),
near AS (SELECT s.*, f.time AS bin_time, v1, a1, f1, v2, a2, f2, f.time >= s.time - INTERVAL 1 SECOND AS ok
         FROM spikes s ASOF LEFT JOIN features f ON s.run_uuid = f.run_uuid AND s.time >= f.time)
SELECT run_uuid, time, field, robot_id, value, CASE WHEN ok THEN bin_time END AS bin_time,
  CASE WHEN ok THEN if(robot_id = 1, v1, v2) END AS speed, CASE WHEN ok THEN if(robot_id = 1, a1, a2) END AS acceleration,
  CASE WHEN ok THEN if(robot_id = 1, f1, f2) END AS force
FROM near
"""
