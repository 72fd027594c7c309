"""Profiling jobs over the raw readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmetry.operators import profile as P
from cellmetry.plans.common import raw_readings
from cellmetry.plans.sql_fragments import parsed_time, run_text


def profile_shape_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw readings."""
    return P.profile_shape(raw_readings(spark, data_dir))


def profile_nulls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column (NaN counts as missing)."""
    return P.profile_nulls(raw_readings(spark, data_dir))


def profile_distinct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, null included, of the categorical raw columns with counts."""
    return P.profile_distinct(raw_readings(spark, data_dir))


def sensor_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value distribution per sensor type."""
    return P.value_stats(raw_readings(spark, data_dir), ["sensor_type"])


def sensor_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings beyond three standard deviations of their sensor type."""
    return P.value_outliers(raw_readings(spark, data_dir), ["sensor_type"])


def field_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value distribution per (sensor type, field) pair."""
    return P.value_stats(raw_readings(spark, data_dir), ["sensor_type", "field"])


def field_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings beyond three standard deviations of their (sensor type, field) pair."""
    return P.value_outliers(raw_readings(spark, data_dir), ["sensor_type", "field"])


def invalid_time_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of unusable and whole-second times."""
    return P.invalid_time_count(raw_readings(spark, data_dir))


def invalid_time_lengths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lengths of unparseable time texts."""
    return P.invalid_time_lengths(raw_readings(spark, data_dir))


def date_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest UTC date of valid times."""
    return P.date_range(raw_readings(spark, data_dir))


def normalize_run_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw run id with its digit text."""
    return P.normalize_run_ids(raw_readings(spark, data_dir))


def parse_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text parsed, with a validity flag."""
    return P.parse_times(raw_readings(spark, data_dir))


def mean_row_gap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap between consecutive valid raw times, repeats included."""
    return P.mean_row_gap(raw_readings(spark, data_dir))


def distinct_per_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the other columns per timestamp."""
    return P.distinct_per_time(raw_readings(spark, data_dir))


def distinct_per_run_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the other columns per run and timestamp."""
    return P.distinct_per_time(raw_readings(spark, data_dir), by_run=True)


def distinct_time_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of gaps between distinct timestamps of all runs."""
    return P.distinct_time_gaps(raw_readings(spark, data_dir))


def run_sampling_gap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's mean gap between distinct reading times."""
    return P.run_sampling_gap(raw_readings(spark, data_dir))


def run_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and robots reported by each run."""
    return P.run_coverage(raw_readings(spark, data_dir))


def channel_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of robot 2's z channel per run."""
    return P.channel_values(raw_readings(spark, data_dir))


def invalid_time_samples_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five readings with unusable times, in a fixed order."""
    return P.invalid_time_samples(raw_readings(spark, data_dir))


def run_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 earliest times of every run as a time-by-field table."""
    return P.run_preview(raw_readings(spark, data_dir))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_P = parsed_time("time")
_PARSED = f"(SELECT *, {_P} AS parsed FROM readings)"

PROFILE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns FROM readings"

PROFILE_NULLS_SQL = """
WITH a AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE time IS NULL) AS t, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS v,
  count(*) FILTER (WHERE field IS NULL) AS f, count(*) FILTER (WHERE robot_id IS NULL) AS r,
  count(*) FILTER (WHERE run_uuid IS NULL) AS u, count(*) FILTER (WHERE sensor_type IS NULL) AS s
  FROM readings)
SELECT c AS "column", k AS n_null, n AS n_rows, CASE WHEN n > 0 THEN k / n END AS null_share FROM (
  SELECT 'time' AS c, t AS k, n FROM a UNION ALL SELECT 'value', v, n FROM a
  UNION ALL SELECT 'field', f, n FROM a UNION ALL SELECT 'robot_id', r, n FROM a
  UNION ALL SELECT 'run_uuid', u, n FROM a UNION ALL SELECT 'sensor_type', s, n FROM a)
"""

PROFILE_DISTINCT_SQL = f"""
SELECT 'field' AS "column", field AS value, count(*) AS n FROM readings GROUP BY field
UNION ALL SELECT 'robot_id', CAST(robot_id AS VARCHAR), count(*) FROM readings GROUP BY robot_id
UNION ALL SELECT 'run_uuid', {run_text('run_uuid')}, count(*) FROM readings GROUP BY run_uuid
UNION ALL SELECT 'sensor_type', sensor_type, count(*) FROM readings GROUP BY sensor_type
"""

_V = "CASE WHEN NOT isnan(value) THEN value END"

SENSOR_STATS_SQL = f"""
SELECT sensor_type, count({_V}) AS n, avg({_V}) AS mean, stddev_samp({_V}) AS stddev,
       min({_V}) AS min_value, max({_V}) AS max_value
FROM readings WHERE sensor_type IS NOT NULL GROUP BY sensor_type
"""

FIELD_STATS_SQL = f"""
SELECT sensor_type, field, count({_V}) AS n, avg({_V}) AS mean, stddev_samp({_V}) AS stddev,
       min({_V}) AS min_value, max({_V}) AS max_value
FROM readings WHERE sensor_type IS NOT NULL AND field IS NOT NULL GROUP BY sensor_type, field
"""


def _outliers_sql(keys: list) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"r.{c} = s.{c}" for c in keys)
    return f"""
WITH s AS (SELECT {k}, avg({_V}) AS m, stddev_samp({_V}) AS sd FROM readings
           WHERE {' AND '.join(f'{c} IS NOT NULL' for c in keys)} GROUP BY {k})
SELECT r.time, r.value, r.field, r.robot_id, r.run_uuid, r.sensor_type
FROM readings r JOIN s ON {on}
WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND s.sd IS NOT NULL
  AND (r.value < s.m - 3 * s.sd OR r.value > s.m + 3 * s.sd)
"""


SENSOR_OUTLIERS_SQL = _outliers_sql(["sensor_type"])
FIELD_OUTLIERS_SQL = _outliers_sql(["sensor_type", "field"])

INVALID_TIME_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE parsed IS NULL) AS n_invalid,
       count(*) FILTER (WHERE parsed IS NOT NULL AND NOT contains(time, '.')) AS n_whole_second,
       count(*) AS n_rows
FROM {_PARSED}
"""

INVALID_TIME_LENGTHS_SQL = f"""
SELECT CAST(length(time) AS INTEGER) AS length, count(*) AS n FROM {_PARSED}
WHERE time IS NOT NULL AND parsed IS NULL GROUP BY 1
"""

DATE_RANGE_SQL = f"""
SELECT min(CAST(parsed AS DATE)) AS first_date, max(CAST(parsed AS DATE)) AS last_date,
       count(DISTINCT CAST(parsed AS DATE)) AS n_dates
FROM {_PARSED} WHERE parsed IS NOT NULL
"""

NORMALIZE_RUN_IDS_SQL = f"""
SELECT run_uuid, {run_text('run_uuid')} AS run_uuid_text, count(*) AS n_readings
FROM readings GROUP BY run_uuid
"""

PARSE_TIMES_SQL = f"""
SELECT time AS time_text, {_P} AS parsed, ({_P}) IS NOT NULL AS time_is_valid, count(*) AS n_readings
FROM readings GROUP BY time
"""

MEAN_ROW_GAP_SQL = f"""
SELECT count(*) AS n_rows,
  CASE WHEN count(*) >= 2 THEN (max(epoch_us(parsed)) - min(epoch_us(parsed))) / (count(*) - 1) / 1e6 END
    AS mean_gap_seconds,
  CASE WHEN count(*) >= 2 THEN (max(epoch_us(parsed)) - min(epoch_us(parsed))) / (count(*) - 1) / 1e3 END
    AS mean_gap_ms
FROM {_PARSED} WHERE parsed IS NOT NULL
"""

DISTINCT_PER_TIME_SQL = f"""
SELECT parsed AS time, count(DISTINCT {_V}) AS n_value, count(DISTINCT field) AS n_field,
  count(DISTINCT robot_id) AS n_robot_id, count(DISTINCT run_uuid) AS n_run_uuid,
  count(DISTINCT sensor_type) AS n_sensor_type
FROM {_PARSED} WHERE parsed IS NOT NULL GROUP BY parsed
"""

DISTINCT_PER_RUN_TIME_SQL = f"""
SELECT {run_text('run_uuid')} AS run_uuid, parsed AS time, count(DISTINCT {_V}) AS n_value,
  count(DISTINCT field) AS n_field, count(DISTINCT robot_id) AS n_robot_id,
  count(DISTINCT sensor_type) AS n_sensor_type
FROM {_PARSED} WHERE parsed IS NOT NULL AND run_uuid IS NOT NULL GROUP BY run_uuid, parsed
"""

DISTINCT_TIME_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT parsed FROM {_PARSED} WHERE parsed IS NOT NULL),
g AS (SELECT (epoch_us(parsed) - epoch_us(lag(parsed) OVER (ORDER BY parsed))) / 1e6 AS gap FROM t)
SELECT count(*) AS n_times, avg(gap) AS mean_gap_seconds, stddev_samp(gap) AS stddev_gap_seconds FROM g
"""

RUN_SAMPLING_GAP_SQL = f"""
SELECT {run_text('run_uuid')} AS run_uuid, count(DISTINCT parsed) AS n_times,
  CASE WHEN count(DISTINCT parsed) > 1
       THEN (max(epoch_us(parsed)) - min(epoch_us(parsed))) / (count(DISTINCT parsed) - 1) / 1e6 END
    AS mean_gap_seconds
FROM {_PARSED} WHERE parsed IS NOT NULL AND run_uuid IS NOT NULL GROUP BY run_uuid
"""

RUN_COVERAGE_SQL = f"""
SELECT {run_text('run_uuid')} AS run_uuid,
  list_sort(list_distinct(list(field) FILTER (WHERE field IS NOT NULL))) AS fields,
  list_sort(list_distinct(list(robot_id) FILTER (WHERE robot_id IS NOT NULL))) AS robots
FROM readings WHERE run_uuid IS NOT NULL GROUP BY run_uuid
"""

CHANNEL_VALUES_SQL = f"""
SELECT {run_text('run_uuid')} AS run_uuid, value, count(*) AS n FROM readings
WHERE field = 'z' AND robot_id = 2 AND run_uuid IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY run_uuid, value
"""

INVALID_TIME_SAMPLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY time NULLS FIRST, value NULLS FIRST, field NULLS FIRST,
         robot_id NULLS FIRST, run_uuid NULLS FIRST, sensor_type NULLS FIRST) AS INTEGER) AS rank,
       time, value, field, robot_id, run_uuid, sensor_type
FROM {_PARSED} WHERE parsed IS NULL
ORDER BY rank LIMIT 5
"""

RUN_PREVIEW_SQL = f"""
WITH w AS (
  SELECT run_uuid AS k, parsed AS time,
    min(CASE WHEN field = 'x' THEN value END) AS x, min(CASE WHEN field = 'y' THEN value END) AS y,
    min(CASE WHEN field = 'z' THEN value END) AS z, min(CASE WHEN field = 'fx' THEN value END) AS fx,
    min(CASE WHEN field = 'fy' THEN value END) AS fy, min(CASE WHEN field = 'fz' THEN value END) AS fz
  FROM {_PARSED}
  WHERE parsed IS NOT NULL AND run_uuid IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    AND field IN ('x', 'y', 'z', 'fx', 'fy', 'fz')
  GROUP BY run_uuid, parsed)
SELECT {run_text('k')} AS run_uuid, time, x, y, z, fx, fy, fz
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY time) AS rn FROM w) WHERE rn <= 50
"""
