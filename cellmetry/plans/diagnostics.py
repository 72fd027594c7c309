"""Data-quality diagnostics and run-level roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmetry.operators import diagnostics as D
from cellmetry.operators import quality
from cellmetry.operators.reshape import align_bins
from cellmetry.operators.runs import daily_run_summary, run_dropouts, run_peak_kinematics
from cellmetry.plans import common
from cellmetry.plans.batch import RUN_FEATURES_SQL, RUN_STATISTICS_SQL
from cellmetry.plans.sql_fragments import (
    CHANNELS, aligned_cte, clean_cte, flagged_cte, parsed_time, run_text, sparse_cte,
)
from cellmetry.sources.readers import read_bin_widths, read_channel_bounds

render = quality.render_ids


def reject_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings the cleaning drops, unchanged, with the first rule each breaks."""
    return quality.quarantine(common.raw_readings(spark, data_dir), read_channel_bounds(spark, data_dir))


def run_quality_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: raw, clean and rejected reading counts by reason."""
    wr = quality.with_reject_reason(common.raw_readings(spark, data_dir), read_channel_bounds(spark, data_dir))
    return D.run_quality_summary(wr)


def duplicate_reading_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys reported with different values, and the smallest value kept."""
    return render(D.duplicate_reading_conflicts(common.clean_internal(spark, data_dir, enforce=False)))


def domain_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed robot, field and sensor lists, with counts."""
    return D.domain_violations(common.flagged_internal(spark, data_dir))


def range_violations_by_field_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bounded field: readings below, within and above the allowed range."""
    return D.range_violations_by_field(common.flagged_internal(spark, data_dir),
                                       read_channel_bounds(spark, data_dir))


def unlisted_runs_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the clean readings that have no configured bin width."""
    return render(D.unlisted_runs(common.clean_internal(spark, data_dir), read_bin_widths(spark, data_dir)))


def stuck_channels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels that report one unchanging value throughout a run."""
    return render(D.stuck_channels(common.clean_internal(spark, data_dir)))


def channel_completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and channel, the share of the run's 10 ms bins that carry a value."""
    return render(D.channel_completeness(common.sparse_internal(spark, data_dir)))


def run_exclusions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with clean readings but no complete aligned bin, and the channels they never report."""
    sparse = common.sparse_internal(spark, data_dir)
    return render(D.run_exclusions(sparse, align_bins(sparse)))


def run_peak_kinematics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and robot: bins, mean and peak speed, peak acceleration and force."""
    return render(run_peak_kinematics(common.features_internal(spark, data_dir)))


def run_dropouts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches over one second without a complete aligned bin."""
    return render(run_dropouts(common.aligned_internal(spark, data_dir)))


def daily_run_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics rolled up by UTC start date."""
    return daily_run_summary(common.statistics_internal(spark, data_dir))


def run_chunk_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings and distinct times per run and 60 s chunk, to size the chunks of ordered jobs."""
    return render(D.run_chunk_profile(common.clean_internal(spark, data_dir, enforce=False)))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_BOUNDED = f"""
  SELECT r.*, {parsed_time('r.time')} AS parsed,
         coalesce(r.value BETWEEN b.min_value AND b.max_value, false) AS in_range
  FROM readings r LEFT JOIN channel_bounds b ON r.field = b.field"""

_REASON = """CASE WHEN value IS NULL THEN 'null_value' WHEN isnan(value) THEN 'nan_value'
  WHEN field IS NULL THEN 'null_field' WHEN TRY_CAST(robot_id AS INTEGER) IS NULL THEN 'null_robot'
  WHEN run_uuid IS NULL THEN 'null_run' WHEN parsed IS NULL THEN 'bad_time'
  WHEN sensor_type IS NULL THEN 'null_sensor' WHEN NOT in_range THEN 'out_of_range' END"""

REJECT_QUARANTINE_SQL = f"""
SELECT time, value, field, robot_id, run_uuid, sensor_type, reason
FROM (SELECT *, {_REASON} AS reason FROM ({_BOUNDED})) WHERE reason IS NOT NULL
"""

RUN_QUALITY_SUMMARY_SQL = f"""
SELECT {run_text('run_uuid')} AS run_uuid, count(*) AS n_raw, count(*) FILTER (WHERE reason IS NULL) AS n_clean,
  count(*) FILTER (WHERE reason = 'bad_time') AS n_bad_time,
  count(*) FILTER (WHERE reason IN ('null_value', 'nan_value', 'null_field', 'null_robot', 'null_sensor'))
    AS n_missing,
  count(*) FILTER (WHERE reason = 'out_of_range') AS n_out_of_range
FROM (SELECT *, {_REASON} AS reason FROM ({_BOUNDED})) WHERE run_uuid IS NOT NULL GROUP BY run_uuid
"""

DUPLICATE_READING_CONFLICTS_SQL = f"""
WITH clean AS ({clean_cte()})
SELECT {run_text('run_key')} AS run_uuid, time, field, robot_id, count(*) AS n_readings,
  count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM clean GROUP BY run_key, time, field, robot_id HAVING count(DISTINCT value) >= 2
"""

_COMPLETE = f"""
  SELECT * FROM ({flagged_cte()}) f
  WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND field IS NOT NULL
    AND robot_id IS NOT NULL AND run_key IS NOT NULL AND sensor_type IS NOT NULL"""

DOMAIN_VIOLATIONS_SQL = f"""
WITH c AS ({_COMPLETE})
SELECT 'robot_id' AS "column", CAST(robot_id AS VARCHAR) AS value, count(*) AS n FROM c
  WHERE robot_id NOT IN (1, 2) GROUP BY robot_id
UNION ALL SELECT 'field', field, count(*) FROM c
  WHERE field NOT IN ('x', 'y', 'z', 'fx', 'fy', 'fz') GROUP BY field
UNION ALL SELECT 'sensor_type', sensor_type, count(*) FROM c
  WHERE sensor_type NOT IN ('encoder', 'load_cell') GROUP BY sensor_type
"""

RANGE_VIOLATIONS_BY_FIELD_SQL = f"""
WITH c AS ({_COMPLETE})
SELECT b.field, count(c.value) AS n_rows,
  count(*) FILTER (WHERE c.value < b.min_value) AS n_below,
  count(*) FILTER (WHERE c.value BETWEEN b.min_value AND b.max_value) AS n_within,
  count(*) FILTER (WHERE c.value > b.max_value) AS n_above
FROM channel_bounds b LEFT JOIN c ON c.field = b.field GROUP BY b.field
"""

UNLISTED_RUNS_CHECK_SQL = f"""
WITH clean AS ({clean_cte()})
SELECT {run_text('run_key')} AS run_uuid, count(*) AS n_readings FROM clean
WHERE run_key NOT IN (SELECT run_uuid FROM bin_widths) GROUP BY run_key
"""

STUCK_CHANNELS_SQL = f"""
WITH clean AS ({clean_cte()})
SELECT {run_text('run_key')} AS run_uuid, field || '_' || CAST(robot_id AS VARCHAR) AS channel,
  count(*) AS n_readings, min(value) AS value, min(time) AS first_time, max(time) AS last_time
FROM clean WHERE robot_id IN (1, 2) GROUP BY run_key, field, robot_id
HAVING count(*) >= 2 AND min(value) = max(value)
"""

_CH_ROWS = " UNION ALL ".join(
    f"SELECT run_key, n_bins, '{c}' AS channel, {c} AS k FROM per_run" for c in CHANNELS)

CHANNEL_COMPLETENESS_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}),
per_bin AS (SELECT run_key, epoch_us(time) - (epoch_us(time) % 10000) AS b,
  {', '.join(f'max(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END) AS {c}' for c in CHANNELS)}
  FROM sparse GROUP BY run_key, b),
per_run AS (SELECT run_key, count(*) AS n_bins, {', '.join(f'sum({c}) AS {c}' for c in CHANNELS)}
  FROM per_bin GROUP BY run_key)
SELECT {run_text('run_key')} AS run_uuid, channel, n_bins, CAST(k AS BIGINT) AS n_bins_with_value,
  k / n_bins AS share FROM ({_CH_ROWS})
"""

RUN_EXCLUSIONS_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}), aligned AS ({aligned_cte()}),
per_run AS (SELECT run_key, count(*) AS n_sparse_rows, {', '.join(f'count({c}) AS {c}' for c in CHANNELS)}
  FROM sparse GROUP BY run_key)
SELECT {run_text('run_key')} AS run_uuid, n_sparse_rows,
  list_sort(list_filter([{', '.join(f"CASE WHEN {c} = 0 THEN '{c}' END" for c in CHANNELS)}],
                        lambda x: x IS NOT NULL)) AS missing_channels
FROM per_run WHERE run_key NOT IN (SELECT run_key FROM aligned)
"""

RUN_PEAK_KINEMATICS_SQL = f"""
WITH f AS ({RUN_FEATURES_SQL})
SELECT run_uuid, 1 AS robot_id, count(*) AS n_bins, avg(v1) AS mean_speed, max(v1) AS max_speed,
  max(a1) AS max_acceleration, max(f1) AS max_force FROM f GROUP BY run_uuid
UNION ALL
SELECT run_uuid, 2, count(*), avg(v2), max(v2), max(a2), max(f2) FROM f GROUP BY run_uuid
"""

RUN_DROPOUTS_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}), aligned AS ({aligned_cte()}),
g AS (SELECT run_key, lag(time) OVER (PARTITION BY run_key ORDER BY time) AS gap_start, time AS gap_end
      FROM aligned)
SELECT {run_text('run_key')} AS run_uuid, gap_start, gap_end,
  (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 1000000
"""

DAILY_RUN_SUMMARY_SQL = f"""
WITH s AS ({RUN_STATISTICS_SQL})
SELECT CAST(run_start_time AS DATE) AS start_date, count(*) AS n_runs,
  CAST(sum(total_runtime_seconds) AS BIGINT) AS runtime_seconds,
  sum(total_distance_robot_1) AS distance_robot_1, sum(total_distance_robot_2) AS distance_robot_2
FROM s GROUP BY 1
"""

RUN_CHUNK_PROFILE_SQL = f"""
WITH clean AS ({clean_cte()})
SELECT {run_text('run_key')} AS run_uuid, make_timestamp(epoch_us(time) - (epoch_us(time) % 60000000)) AS chunk_start,
  count(*) AS n_readings, count(DISTINCT time) AS n_times
FROM clean GROUP BY run_key, 2
"""
