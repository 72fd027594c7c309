"""Streaming jobs over a data folder, each run until all present input is processed.

Each call uses fresh output and checkpoint folders under the session's shared
checkpoint location. Restarting a stopped query with the same folders
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmetry.plans.batch import ALIGNED_WIDE_SQL, CLEAN_READINGS_SQL, QUALITY_GATE_REPORT_SQL, RUN_FEATURES_SQL, \
    RUN_STATISTICS_SQL
from cellmetry.plans.diagnostics import REJECT_QUARANTINE_SQL
from cellmetry.plans.etl import STATISTICS_SCHEMA
from cellmetry.plans.late import STATISTICS_UPSERT_SQL
from cellmetry.plans.sql_fragments import CHANNELS, clean_cte, run_text
from cellmetry.sources.readers import bounds_from_table, read_channel_bounds
from cellmetry.sources.sinks import shared_dir
from cellmetry.spec import DEFAULT_SPEC
from cellmetry.streaming import jobs as S


def _bounds(spark: SparkSession, data_dir: str) -> dict:
    return bounds_from_table(read_channel_bounds(spark, data_dir), DEFAULT_SPEC.bounds)


def _stream(spark: SparkSession, data_dir: str, table: str = "readings") -> DataFrame:
    # A pattern, since a stream takes a single file only by one; it finds a folder of files as well.
    return S.read_reading_stream(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]")


def _folders(spark: SparkSession, name: str) -> tuple:
    base = shared_dir(spark, f"streams/{name}")
    return f"{base}/out", f"{base}/checkpoint", f"{base}/state"


def streaming_clean_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of a reading stream appended to a clean table."""
    out, ck, _ = _folders(spark, "clean")
    S.start_clean_stream(_stream(spark, data_dir), _bounds(spark, data_dir), out, ck).awaitTermination()
    return spark.read.parquet(out)


def streaming_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows of a reading stream appended to a quarantine table with their reason."""
    out, ck, _ = _folders(spark, "quarantine")
    S.start_quarantine_stream(_stream(spark, data_dir), _bounds(spark, data_dir), out, ck).awaitTermination()
    return spark.read.parquet(out)


def streaming_gate_monitor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running quality-gate counts of a reading stream."""
    out, ck, _ = _folders(spark, "gates")
    S.start_gate_monitor(_stream(spark, data_dir), _bounds(spark, data_dir), out, ck).awaitTermination()
    return S.read_gate_report(spark, out)


def streaming_aligned_bins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 10 ms bins of a reading stream, the same as the batch alignment."""
    out, ck, state = _folders(spark, "aligned")
    S.start_bin_alignment(_stream(spark, data_dir), _bounds(spark, data_dir), state, out, ck).awaitTermination()
    return S.read_aligned_bins(spark, out)


def silent_channel_alarm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """When which channel of a run was silent although the run's other channels went on."""
    out, ck, state = _folders(spark, "silence")
    S.start_silent_channels(_stream(spark, data_dir), _bounds(spark, data_dir), state, out, ck).awaitTermination()
    return S.read_silent_channels(spark, out)


def _run_results(spark: SparkSession, data_dir: str, kind: str, tables: tuple = ("readings",)) -> DataFrame:
    out, ck, state = _folders(spark, kind)
    stream = _stream(spark, data_dir, tables[0])
    for t in tables[1:]:
        stream = stream.unionByName(_stream(spark, data_dir, t))
    if kind == "statistics":
        S.start_run_statistics_incremental(stream, _bounds(spark, data_dir), state, out, ck).awaitTermination()
        return spark.read.schema(STATISTICS_SCHEMA).parquet(out).select(*STATISTICS_SCHEMA.names)
    S.start_run_features_incremental(stream, _bounds(spark, data_dir), state, out, ck).awaitTermination()
    return S.read_features(spark, out)


def streaming_run_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinematic features kept current while readings stream in."""
    return _run_results(spark, data_dir, "features")


def streaming_run_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics kept current while readings stream in."""
    return _run_results(spark, data_dir, "statistics")


def streaming_late_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and late readings streamed into one set of run statistics."""
    return _run_results(spark, data_dir, "statistics", ("readings", "late_readings"))


def watermarked_bin_alignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins emitted once the event-time watermark passes them; too-late readings dropped."""
    out, ck, _ = _folders(spark, "watermarked")
    S.start_watermarked_alignment(_stream(spark, data_dir), _bounds(spark, data_dir), out, ck).awaitTermination()
    return spark.read.parquet(out)


# ------------------------------------------------------------------ reference SQL (DuckDB)

STREAMING_CLEAN_READINGS_SQL = CLEAN_READINGS_SQL
STREAMING_QUARANTINE_SQL = REJECT_QUARANTINE_SQL
STREAMING_GATE_MONITOR_SQL = QUALITY_GATE_REPORT_SQL
STREAMING_ALIGNED_BINS_SQL = ALIGNED_WIDE_SQL
STREAMING_RUN_FEATURES_SQL = RUN_FEATURES_SQL
STREAMING_RUN_STATISTICS_SQL = RUN_STATISTICS_SQL
STREAMING_LATE_MERGE_SQL = STATISTICS_UPSERT_SQL

SILENT_CHANNEL_ALARM_SQL = f"""
WITH clean AS ({clean_cte()}),
heard AS (SELECT DISTINCT run_key, epoch_us(time) // 100000 AS slot, epoch_us(time) // 10000 AS bin, field || '_' || robot_id AS channel
          FROM clean WHERE robot_id IN (1, 2)),
live AS (SELECT run_key, slot, row_number() OVER (PARTITION BY run_key ORDER BY slot) AS nth
         FROM heard GROUP BY run_key, slot HAVING count(DISTINCT bin) >= 5),
silent AS (SELECT run_key, slot, nth, channel FROM live, (SELECT unnest({list(CHANNELS)}) AS channel)
           WHERE (run_key, slot, channel) NOT IN (SELECT run_key, slot, channel FROM heard)),
stretches AS (SELECT *, nth - row_number() OVER (PARTITION BY run_key, channel ORDER BY slot) AS stretch FROM silent)
SELECT {run_text('run_key')} AS run_uuid, channel, make_timestamp(min(slot) * 100000) AS silent_from,
  make_timestamp((max(slot) + 1) * 100000) AS silent_to, count(*) AS n_slots
FROM stretches GROUP BY run_key, channel, stretch
"""
