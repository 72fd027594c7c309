"""The batch pipeline jobs: cleaning, pivot, alignment, features and run statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmetry.operators import quality
from cellmetry.operators.reshape import align_bins, fill_neighbor_mean, sparse_wide
from cellmetry.operators.runs import path_steps
from cellmetry.plans import common
from cellmetry.plans.sql_fragments import CHANNELS, aligned_cte, clean_cte, flagged_cte, run_text, sparse_cte
from cellmetry.sources.readers import read_bin_widths

render = quality.render_ids


def clean_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings: schema check, all gates (raising on failure), complete in-range rows."""
    return common.with_run_text(spark, data_dir, lambda clean: clean)


def clean_readings_repaired_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with repair: default sensor types and times filled, out-of-list readings dropped."""
    return common.with_run_text(spark, data_dir, lambda clean: clean, repair=True)


def quality_gate_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight quality gates with their counts and verdicts, without raising."""
    return quality.gate_report(common.flagged_internal(spark, data_dir))


def schema_check_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cast readings schema compared with the expected six-column schema."""
    return quality.raw_schema_report(common.raw_readings(spark, data_dir))


def sparse_wide_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings pivoted to one row per (time, run) and one column per channel."""
    return common.with_run_text(spark, data_dir, sparse_wide)


def aligned_wide_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse rows aligned to 10 ms bins; only bins holding all twelve channels."""
    return common.with_run_text(spark, data_dir, lambda clean: align_bins(sparse_wide(clean)))


def aligned_wide_custom_widths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment with each run's configured bin width (default 10 ms)."""
    widths = read_bin_widths(spark, data_dir)
    return common.with_run_text(spark, data_dir, lambda clean: align_bins(sparse_wide(clean), widths=widths))


def run_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time gaps, velocities, accelerations and magnitudes for each aligned bin."""
    return common.with_run_text(spark, data_dir, common.features_of)


def run_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: first and last time, runtime in whole seconds, path length of each robot."""
    return render(common.statistics_internal(spark, data_dir))


def robot_path_steps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each robot's step distances between consecutive complete position points."""
    return common.with_run_text(spark, data_dir, lambda clean: path_steps(sparse_wide(clean)))


def fill_neighbor_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse rows with each missing channel value filled from its nearest neighbours in the run."""
    return common.with_run_text(spark, data_dir, lambda clean: fill_neighbor_mean(sparse_wide(clean)))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_RUN = run_text("run_key")
_CH = ", ".join(CHANNELS)

CLEAN_READINGS_SQL = f"""
WITH clean AS ({clean_cte()})
SELECT time, value, field, robot_id, {_RUN} AS run_uuid, sensor_type, time_is_valid, is_valid_range
FROM clean
"""

SPARSE_WIDE_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()})
SELECT time, {_RUN} AS run_uuid, {_CH} FROM sparse
"""

ALIGNED_WIDE_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}), aligned AS ({aligned_cte()})
SELECT time, {_RUN} AS run_uuid, {_CH} FROM aligned
"""

ALIGNED_WIDE_CUSTOM_WIDTHS_SQL = f"""
WITH clean AS ({clean_cte()}), sparse0 AS ({sparse_cte()}),
sparse AS (SELECT s.*, coalesce(w.bin_width_ms, 10) AS width
           FROM sparse0 s LEFT JOIN bin_widths w ON s.run_key = w.run_uuid),
aligned AS ({aligned_cte('sparse', 'width')})
SELECT time, {_RUN} AS run_uuid, {_CH} FROM aligned
"""

_VEL = ",\n  ".join(
    f"CASE WHEN dt IS NOT NULL AND dt <> 0 THEN ({a}_{r} - p1_{a}_{r}) / dt ELSE 0 END AS v{a}_{r}, "
    f"CASE WHEN dt2 IS NOT NULL AND dt2 <> 0 THEN (p1_{a}_{r} - p2_{a}_{r}) / dt2 ELSE 0 END AS vp{a}_{r}"
    for a in "xyz" for r in (1, 2))
_LAGS = ",\n  ".join(
    f"lag({a}_{r}, 1) OVER w AS p1_{a}_{r}, lag({a}_{r}, 2) OVER w AS p2_{a}_{r}"
    for a in "xyz" for r in (1, 2))
_ACC = ", ".join(
    f"v{a}_{r}, CASE WHEN dt IS NOT NULL AND dt <> 0 THEN (v{a}_{r} - vp{a}_{r}) / dt ELSE 0 END AS a{a}_{r}"
    for a in "xyz" for r in (1, 2))

RUN_FEATURES_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}), aligned AS ({aligned_cte()}),
lagged AS (
  SELECT *, lag(time, 1) OVER w AS prev_time, lag(time, 2) OVER w AS prev_time2,
  {_LAGS}
  FROM aligned WINDOW w AS (PARTITION BY run_key ORDER BY time)),
gaps AS (
  SELECT *, (epoch_us(time) - epoch_us(prev_time)) / 1e6 AS dt,
            (epoch_us(prev_time) - epoch_us(prev_time2)) / 1e6 AS dt2 FROM lagged),
vel AS (SELECT *, {_VEL} FROM gaps),
acc AS (SELECT time, run_key, {_CH}, prev_time, dt AS time_diff, {_ACC} FROM vel)
SELECT time, {_RUN} AS run_uuid, {_CH}, prev_time, time_diff,
  vx_1, ax_1, vx_2, ax_2, vy_1, ay_1, vy_2, ay_2, vz_1, az_1, vz_2, az_2,
  sqrt(vx_1*vx_1 + vy_1*vy_1 + vz_1*vz_1) AS v1, sqrt(ax_1*ax_1 + ay_1*ay_1 + az_1*az_1) AS a1,
  sqrt(fx_1*fx_1 + fy_1*fy_1 + fz_1*fz_1) AS f1,
  sqrt(vx_2*vx_2 + vy_2*vy_2 + vz_2*vz_2) AS v2, sqrt(ax_2*ax_2 + ay_2*ay_2 + az_2*az_2) AS a2,
  sqrt(fx_2*fx_2 + fy_2*fy_2 + fz_2*fz_2) AS f2
FROM acc
"""

_STEPS_CTE = f"""
points AS (
  SELECT run_key, 1 AS robot_id, time, x_1 AS x, y_1 AS y, z_1 AS z FROM sparse
  WHERE x_1 IS NOT NULL AND y_1 IS NOT NULL AND z_1 IS NOT NULL
  UNION ALL
  SELECT run_key, 2, time, x_2, y_2, z_2 FROM sparse
  WHERE x_2 IS NOT NULL AND y_2 IS NOT NULL AND z_2 IS NOT NULL),
steps AS (
  SELECT run_key, robot_id, time, prev_time,
         sqrt((x - px)*(x - px) + (y - py)*(y - py) + (z - pz)*(z - pz)) AS step_distance
  FROM (SELECT *, lag(time) OVER w AS prev_time, lag(x) OVER w AS px, lag(y) OVER w AS py,
               lag(z) OVER w AS pz
        FROM points WINDOW w AS (PARTITION BY run_key, robot_id ORDER BY time))
  WHERE prev_time IS NOT NULL)"""

RUN_STATISTICS_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}), {_STEPS_CTE},
bounds AS (SELECT run_key, min(time) AS s, max(time) AS e FROM sparse GROUP BY run_key),
dist AS (SELECT run_key, sum(CASE WHEN robot_id = 1 THEN step_distance END) AS d1,
                sum(CASE WHEN robot_id = 2 THEN step_distance END) AS d2 FROM steps GROUP BY run_key)
SELECT {run_text('b.run_key')} AS run_uuid, s AS run_start_time, e AS run_stop_time,
       CAST(floor(epoch_us(e) / 1e6) - floor(epoch_us(s) / 1e6) AS BIGINT) AS total_runtime_seconds,
       d1 AS total_distance_robot_1, d2 AS total_distance_robot_2
FROM bounds b LEFT JOIN dist d ON b.run_key = d.run_key
"""

ROBOT_PATH_STEPS_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}), {_STEPS_CTE}
SELECT {_RUN} AS run_uuid, robot_id, time, prev_time, step_distance FROM steps
"""

_FILL = ", ".join(
    f"coalesce({c}, (last({c} IGNORE NULLS) OVER wb + first({c} IGNORE NULLS) OVER wa) / 2) AS {c}"
    for c in CHANNELS)

FILL_NEIGHBOR_MEAN_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}),
filled AS (
  SELECT time, run_key, {_FILL} FROM sparse
  WINDOW wb AS (PARTITION BY run_key ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wa AS (PARTITION BY run_key ORDER BY time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT time, {_RUN} AS run_uuid, {_CH} FROM filled
"""

_GATE_FLAGS = """
flagged AS ({flagged}),
agg AS (
  SELECT count(*) AS n_all,
    count(*) FILTER (WHERE value IS NULL) AS null_value,
    count(*) FILTER (WHERE field IS NULL) AS null_field,
    count(*) FILTER (WHERE robot_id IS NULL) AS null_robot_id,
    count(*) FILTER (WHERE run_key IS NULL) AS null_run_uuid,
    count(*) FILTER (WHERE c) AS n_complete,
    count(*) FILTER (WHERE c AND robot_id NOT IN (1, 2)) AS domain_robot_id,
    count(*) FILTER (WHERE c AND field NOT IN ('x', 'y', 'z', 'fx', 'fy', 'fz')) AS domain_field,
    count(*) FILTER (WHERE c AND sensor_type NOT IN ('encoder', 'load_cell')) AS domain_sensor_type,
    count(*) FILTER (WHERE c AND NOT is_valid_range) AS range_value
  FROM (SELECT *, (time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND field IS NOT NULL
                   AND robot_id IS NOT NULL AND run_key IS NOT NULL AND sensor_type IS NOT NULL) AS c
        FROM flagged)),
rep AS (
  SELECT 'null' AS "check", 'value' AS "column", null_value AS n_bad, n_all AS n_rows FROM agg
  UNION ALL SELECT 'null', 'field', null_field, n_all FROM agg
  UNION ALL SELECT 'null', 'robot_id', null_robot_id, n_all FROM agg
  UNION ALL SELECT 'null', 'run_uuid', null_run_uuid, n_all FROM agg
  UNION ALL SELECT 'domain', 'robot_id', domain_robot_id, n_complete FROM agg
  UNION ALL SELECT 'domain', 'field', domain_field, n_complete FROM agg
  UNION ALL SELECT 'domain', 'sensor_type', domain_sensor_type, n_complete FROM agg
  UNION ALL SELECT 'range', 'value', range_value, n_complete FROM agg)
SELECT "check", "column", n_bad, n_rows,
       CASE WHEN n_rows > 0 THEN n_bad / n_rows END AS bad_ratio,
       coalesce(CASE WHEN n_rows > 0 THEN n_bad / n_rows END <= 0.1, true) AS passed
FROM rep
"""

QUALITY_GATE_REPORT_SQL = "WITH " + _GATE_FLAGS.replace("{flagged}", flagged_cte())

_REPAIRED = f"""
  SELECT coalesce(parsed, TIMESTAMP '2022-11-23 00:00:00') AS time, parsed IS NOT NULL AS time_is_valid,
         value, field, robot_id, run_key,
         coalesce(sensor_type, CASE WHEN field IN ('x', 'y', 'z') THEN 'encoder'
                                    WHEN field IN ('fx', 'fy', 'fz') THEN 'load_cell' END) AS sensor_type,
         is_valid_range
  FROM (SELECT f.*, f.time AS parsed FROM ({flagged_cte()}) f)"""

CLEAN_READINGS_REPAIRED_SQL = f"""
SELECT time, value, field, robot_id, {_RUN} AS run_uuid, sensor_type, time_is_valid, is_valid_range
FROM ({_REPAIRED})
WHERE value IS NOT NULL AND NOT isnan(value) AND field IS NOT NULL AND robot_id IS NOT NULL
  AND run_key IS NOT NULL AND sensor_type IS NOT NULL AND is_valid_range
  AND robot_id IN (1, 2) AND field IN ('x', 'y', 'z', 'fx', 'fy', 'fz')
  AND sensor_type IN ('encoder', 'load_cell')
"""
