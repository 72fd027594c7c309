"""Jobs over the late batch: classification and merging into the published results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, types as T

from cellmetry.operators import quality
from cellmetry.operators.history import read_versions, record_versions
from cellmetry.operators.late import add_to_statistics, classify_late_readings
from cellmetry.plans import common
from cellmetry.plans.batch import RUN_FEATURES_SQL, RUN_STATISTICS_SQL
from cellmetry.plans.etl import STATISTICS_SCHEMA
from cellmetry.plans.sql_fragments import clean_cte, run_text
from cellmetry.sources.sinks import shared_dir
from cellmetry.streaming.jobs import read_features, update_features
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec


def late_readings_classification_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean late reading classified as a repeat, a correction or new."""
    main = common.clean_internal(spark, data_dir, enforce=False)
    late = common.clean_internal(spark, data_dir, table="late_readings", enforce=False)
    return quality.render_ids(classify_late_readings(main, late))


def _read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def merge_statistics(spark: SparkSession, clean: DataFrame, state_path: str, stats_path: str,
                     spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Publish the run statistics of a first batch of clean readings, or merge a later one into them."""
    add_to_statistics(clean, uuid.uuid4().hex[:12], state_path, stats_path, spec)
    return _read_table(spark, stats_path, STATISTICS_SCHEMA)


def merge_late_features(spark: SparkSession, state_path: str, out_path: str, late_clean: DataFrame,
                        batch_id: int, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Merge a late batch into a features table kept by :func:`update_features`.

    Only the time chunks holding late readings (and the next non-empty chunk of
    each run) are recomputed. Repeating the same batch id gives the same table.
    """
    update_features(spark, late_clean, batch_id, state_path, out_path, spec)
    return read_features(spark, out_path, spec)


def statistics_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish run statistics of the main batch, then merge the late batch (gated on its own) into them."""
    base = shared_dir(spark, "statistics_upsert")
    state, out = f"{base}/state", f"{base}/statistics"
    merge_statistics(spark, common.clean_internal(spark, data_dir), state, out)
    return merge_statistics(spark, common.clean_internal(spark, data_dir, table="late_readings"), state, out)


def statistics_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each run's statistics, as published after the main batch and after the late batch."""
    base = shared_dir(spark, "statistics_history")
    for delivery, table in enumerate(("readings", "late_readings"), 1):
        clean = common.clean_internal(spark, data_dir, table=table)
        record_versions(merge_statistics(spark, clean, f"{base}/state", f"{base}/statistics"), delivery, f"{base}/versions")
    return read_versions(spark, f"{base}/versions", STATISTICS_SCHEMA)


def features_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish features of the main batch, then merge the late batch (gated on its own) into them."""
    base = shared_dir(spark, "features_upsert")
    state, out = f"{base}/state", f"{base}/features"
    update_features(spark, common.clean_internal(spark, data_dir), 0, state, out)
    late = common.clean_internal(spark, data_dir, table="late_readings")
    return merge_late_features(spark, state, out, late, 1)


# ------------------------------------------------------------------ reference SQL (DuckDB)

LATE_READINGS_CLASSIFICATION_SQL = f"""
WITH m AS ({clean_cte('readings')}), l AS ({clean_cte('late_readings')}),
lg AS (SELECT run_key, time, field, robot_id, value, count(*) AS n_late FROM l
       GROUP BY run_key, time, field, robot_id, value),
mk AS (SELECT DISTINCT run_key, time, field, robot_id FROM m),
mv AS (SELECT DISTINCT run_key, time, field, robot_id, value FROM m)
SELECT {run_text('lg.run_key')} AS run_uuid, lg.time, lg.field, lg.robot_id, lg.value,
  CASE WHEN mv.run_key IS NOT NULL THEN 'repeat' WHEN mk.run_key IS NOT NULL THEN 'correction'
       ELSE 'new' END AS status, lg.n_late
FROM lg
LEFT JOIN mv ON lg.run_key = mv.run_key AND lg.time = mv.time AND lg.field = mv.field
            AND lg.robot_id = mv.robot_id AND lg.value = mv.value
LEFT JOIN mk ON lg.run_key = mk.run_key AND lg.time = mk.time AND lg.field = mk.field
            AND lg.robot_id = mk.robot_id
"""


def _union_readings_sql(sql: str) -> str:
    """Reference SQL over the union of both batches' raw readings (row rules apply to each)."""
    return sql.replace("FROM readings r", "FROM (SELECT * FROM readings UNION ALL SELECT * FROM late_readings) r")


STATISTICS_UPSERT_SQL = _union_readings_sql(RUN_STATISTICS_SQL)
FEATURES_UPSERT_SQL = _union_readings_sql(RUN_FEATURES_SQL)

_DISTANCES = ("total_distance_robot_1", "total_distance_robot_2")

STATISTICS_HISTORY_SQL = f"""
WITH first AS ({RUN_STATISTICS_SQL}), second AS ({STATISTICS_UPSERT_SQL}),
later AS (SELECT s.*, f.run_uuid IS NOT NULL AS known FROM second s LEFT JOIN first f ON s.run_uuid = f.run_uuid
          WHERE f.run_uuid IS NULL OR s.run_start_time <> f.run_start_time OR s.run_stop_time <> f.run_stop_time
            OR {" OR ".join(f"(s.{d} IS NULL) <> (f.{d} IS NULL) OR abs(s.{d} - f.{d}) > 1e-9 * greatest(s.{d}, f.{d})" for d in _DISTANCES)})
SELECT run_uuid, 1 AS version, 1 AS delivery, run_uuid NOT IN (SELECT run_uuid FROM later) AS is_current,
  run_start_time, run_stop_time, total_runtime_seconds, {", ".join(_DISTANCES)} FROM first
UNION ALL SELECT run_uuid, if(known, 2, 1), 2, true,
  run_start_time, run_stop_time, total_runtime_seconds, {", ".join(_DISTANCES)} FROM later
"""
