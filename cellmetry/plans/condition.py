"""Machine condition: evenly spaced channels, vibration, and the forces that motion and place explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellmetry.operators import quality
from cellmetry.operators.clocks import sensor_clock_offsets
from cellmetry.operators.fatigue import force_load_cycles
from cellmetry.operators.health import run_health_report, run_measures
from cellmetry.operators.interpolation import force_vibration, interpolate_grid
from cellmetry.operators.load import force_motion_model, workspace_load_map
from cellmetry.operators.recovery import recover_readings
from cellmetry.operators.regimes import regime_segments
from cellmetry.operators.reshape import sparse_wide
from cellmetry.operators.runs import run_bounds, run_peak_kinematics
from cellmetry.plans import common
from cellmetry.plans.batch import RUN_FEATURES_SQL
from cellmetry.plans.diagnostics import REJECT_QUARANTINE_SQL
from cellmetry.plans.sql_fragments import CHANNELS, aligned_cte, clean_cte, run_text, sparse_cte
from cellmetry.sources.readers import read_channel_bounds
from cellmetry.sources.sinks import shared_dir, stage_table

render = quality.render_ids


def _grid(clean: DataFrame) -> DataFrame:
    return interpolate_grid(sparse_wide(clean))


def interpolated_alignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run on an even 10 ms grid, so that a missing packet no longer costs a whole bin."""
    return common.with_run_text(spark, data_dir, _grid)


def force_vibration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest vibration of each force channel in every whole second of a run."""
    return common.with_run_text(spark, data_dir, lambda clean: force_vibration(_grid(clean)))


def sensor_clock_offsets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much each robot's load cell reports late or early in every run."""
    return common.with_run_text(spark, data_dir, lambda clean: sensor_clock_offsets(_grid(clean)))


def force_load_cycles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many load cycles of each size every force channel of a run goes through."""
    return common.with_run_text(spark, data_dir, lambda clean: force_load_cycles(sparse_wide(clean)))


def regime_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run split where the force on a robot changes its level."""
    return common.with_run_text(spark, data_dir, lambda clean: regime_segments(common.features_of(clean)))


def run_health_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's motion, load and vibration next to those of the runs before it, with the runs that depart flagged."""
    def report(clean: DataFrame) -> DataFrame:
        sparse = stage_table(sparse_wide(clean), shared_dir(spark, "sparse"))  # it is read several times
        measures = run_measures(run_peak_kinematics(common.features_of_sparse(sparse)), force_vibration(interpolate_grid(sparse)))
        return run_health_report(measures, sparse.groupBy("run_uuid").agg(F.min("time").alias("run_start_time")))

    return common.with_run_text(spark, data_dir, report)


def force_motion_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each robot's force depends on its speed and acceleration in every run."""
    return render(force_motion_model(common.features_internal(spark, data_dir)))


def workspace_load_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in its workspace each robot meets the highest forces."""
    return workspace_load_map(common.aligned_internal(spark, data_dir))


def quarantine_recovery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined readings whose only fault is notation. Gates don't apply: they would stop it when it is needed most."""
    bounds = read_channel_bounds(spark, data_dir)
    quarantined = quality.quarantine(common.raw_readings(spark, data_dir), bounds)
    runs = run_bounds(common.clean_internal(spark, data_dir, enforce=False))
    return render(recover_readings(quarantined, bounds, runs))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_POINTS = " UNION ALL ".join(f"SELECT run_key, '{c}' AS ch, time, {c} AS v FROM sparse WHERE {c} IS NOT NULL"
                             for c in CHANNELS)

INTERPOLATED_ALIGNMENT_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}),
points AS (SELECT run_key, ch, epoch_us(time) AS t, v FROM ({_POINTS})),
spans AS (SELECT *, lead(t) OVER w AS t1, lead(v) OVER w AS v1 FROM points WINDOW w AS (PARTITION BY run_key, ch ORDER BY t)),
inside AS (SELECT *, unnest(range((t // 10000 + 1) * 10000, t1, 10000)) AS g FROM spans WHERE t1 - t <= 1000000),
filled AS (SELECT run_key, ch, t AS g, v FROM points WHERE t % 10000 = 0
           UNION ALL SELECT run_key, ch, g, v + (v1 - v) * ((g - t) / (t1 - t)) FROM inside)
SELECT make_timestamp(g) AS time, {run_text('run_key')} AS run_uuid,
  {", ".join(f"max(v) FILTER (WHERE ch = '{c}') AS {c}" for c in CHANNELS)}
FROM filled GROUP BY g, run_key HAVING count(*) = {len(CHANNELS)}
"""

_SLOPES = """SELECT run_uuid, robot_id, count(*) AS n, min(f) < max(f) AS varies, avg(v) AS mv, avg(a) AS ma, avg(f) AS mf,
  var_pop(v) AS vv, var_pop(a) AS aa, var_pop(f) AS ff, covar_pop(v, a) AS va, covar_pop(v, f) AS vf,
  covar_pop(a, f) AS af FROM motion GROUP BY ALL"""

FORCE_MOTION_MODEL_SQL = f"""
WITH features AS ({RUN_FEATURES_SQL}),
motion AS (SELECT run_uuid, 1 AS robot_id, v1 AS v, a1 AS a, f1 AS f FROM features
           UNION ALL SELECT run_uuid, 2, v2, a2, f2 FROM features),
sums AS ({_SLOPES}),
fits AS (SELECT *, n >= 4 AND varies AND vv * aa - va * va > 1e-12 * vv * aa AS ok, vv * aa - va * va AS det FROM sums),
weights AS (SELECT *, CASE WHEN ok THEN (vf * aa - af * va) / det END AS b,
                   CASE WHEN ok THEN (af * vv - vf * va) / det END AS c FROM fits)
SELECT run_uuid, robot_id, n AS n_bins, mf - b * mv - c * ma AS intercept, b AS speed_weight, c AS acceleration_weight,
  sqrt(ff - b * vf - c * af) AS rmse, (b * vf + c * af) / ff AS r_squared
FROM weights
"""

WORKSPACE_LOAD_MAP_SQL = f"""
WITH clean AS ({clean_cte()}), sparse AS ({sparse_cte()}), aligned AS ({aligned_cte()}),
places AS ({" UNION ALL ".join(
    f"SELECT {r} AS robot_id, x_{r} AS x, y_{r} AS y, z_{r} AS z, run_key, "
    f"sqrt(fx_{r} ** 2 + fy_{r} ** 2 + fz_{r} ** 2) AS force FROM aligned" for r in (1, 2))})
SELECT robot_id, CAST(floor(x / 100) * 100 AS INTEGER) AS x_from, CAST(floor(y / 100) * 100 AS INTEGER) AS y_from,
  CAST(floor(z / 100) * 100 AS INTEGER) AS z_from, count(*) AS n_bins, count(DISTINCT run_key) AS n_runs,
  avg(force) AS mean_force, max(force) AS max_force
FROM places GROUP BY ALL
"""

QUARANTINE_RECOVERY_SQL = rf"""
WITH clean AS ({clean_cte()}), runs AS (SELECT run_key, min(time) AS t0, max(time) AS t1 FROM clean GROUP BY run_key),
parts AS (SELECT *, regexp_extract(time,
    '^(\d{{4}}-\d{{2}}-\d{{2}})[T ](\d{{2}}:\d{{2}}:\d{{2}})(?:\.(\d{{1,9}}))?(Z|[+-]\d{{2}}:\d{{2}})?$',
    ['day', 'clock', 'fraction', 'zone']) AS p FROM ({REJECT_QUARANTINE_SQL})),
reread AS (SELECT * EXCLUDE (time, field), lower(trim(field, E' \t\r\n')) AS field,
    try_strptime(p.day || ' ' || p.clock, '%Y-%m-%d %H:%M:%S')
    + to_milliseconds(CAST(rpad(left(p.fraction, 3), 3, '0') AS INTEGER))
    - CASE WHEN p.zone IN ('', 'Z') THEN INTERVAL 0 SECOND ELSE to_minutes(CAST(
        CAST(left(p.zone, 1) || '1' AS INTEGER) * (CAST(p.zone[2:3] AS INTEGER) * 60 + CAST(p.zone[5:6] AS INTEGER))
        AS INTEGER)) END AS time
    FROM parts WHERE p.day <> '')
SELECT r.time, r.value, r.field, CAST(r.robot_id AS INTEGER) AS robot_id, {run_text('r.run_uuid')} AS run_uuid,
  b.sensor_type, r.reason
FROM reread r JOIN channel_bounds b ON r.field = b.field JOIN runs ON r.run_uuid = runs.run_key
WHERE r.value BETWEEN b.min_value AND b.max_value AND r.robot_id IS NOT NULL AND r.time BETWEEN t0 AND t1
"""

SENSOR_CLOCK_OFFSETS_SQL = f"""
WITH grid AS ({INTERPOLATED_ALIGNMENT_SQL}),
robots AS ({" UNION ALL ".join(f"SELECT run_uuid, {r} AS robot_id, epoch_ms(time) AS t, x_{r} AS x, y_{r} AS y, z_{r} AS z, "
                               f"sqrt(fx_{r} ** 2 + fy_{r} ** 2 + fz_{r} ** 2) AS load FROM grid" for r in (1, 2))}),
motions AS (SELECT run_uuid, robot_id, b.t,
              sqrt((a.x - 2 * b.x + c.x) ** 2 + (a.y - 2 * b.y + c.y) ** 2 + (a.z - 2 * b.z + c.z) ** 2) AS motion
            FROM robots b JOIN (SELECT * REPLACE (t + 50 AS t) FROM robots) a USING (run_uuid, robot_id, t)
            JOIN (SELECT * REPLACE (t - 50 AS t) FROM robots) c USING (run_uuid, robot_id, t)),
shifted AS (SELECT run_uuid, robot_id, t + d AS t, d, motion FROM motions, range(-500, 501, 10) AS offsets(d)),
fits AS (SELECT run_uuid, robot_id, d, corr(motion, load) AS correlation, count(*) AS n_points
         FROM shifted JOIN robots USING (run_uuid, robot_id, t) GROUP BY ALL
         HAVING count(*) >= 100 AND min(motion) < max(motion) AND min(load) < max(load))
SELECT run_uuid, CAST(robot_id AS INTEGER) AS robot_id, CAST(d AS INTEGER) AS offset_ms, correlation, n_points
FROM fits QUALIFY row_number() OVER (PARTITION BY run_uuid, robot_id ORDER BY correlation DESC, abs(d), d) = 1
"""
