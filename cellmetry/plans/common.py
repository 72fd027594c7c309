"""Shared loading steps of the named jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellmetry.operators import quality
from cellmetry.operators.kinematics import run_features
from cellmetry.operators.reshape import align_bins, sparse_wide
from cellmetry.operators.runs import run_statistics
from cellmetry.operators.sequence import CHUNK_KEY, deal_by_chunk
from cellmetry.sources.readers import read_channel_bounds, read_readings
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec


def raw_readings(spark: SparkSession, data_dir: str, table: str = "readings") -> DataFrame:
    return read_readings(spark, f"{data_dir.rstrip('/')}/{table}.parquet")


def clean_internal(spark: SparkSession, data_dir: str, table: str = "readings", enforce: bool = True,
                   repair: bool = False, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Clean readings with the raw double run id (gates enforced unless ``enforce`` is false)."""
    return quality.clean_readings(raw_readings(spark, data_dir, table), read_channel_bounds(spark, data_dir),
                                  spec, repair=repair, enforce=enforce, render=False)


def flagged_internal(spark: SparkSession, data_dir: str, table: str = "readings",
                     spec: TelemetrySpec = DEFAULT_SPEC, repair: bool = False) -> DataFrame:
    from cellmetry.sources.readers import bounds_from_table
    bounds = bounds_from_table(read_channel_bounds(spark, data_dir), spec.bounds)
    return quality.flag_readings(raw_readings(spark, data_dir, table), spec, bounds, repair)


def sparse_internal(spark, data_dir, enforce=True, spec=DEFAULT_SPEC):
    return sparse_wide(clean_internal(spark, data_dir, enforce=enforce, spec=spec), spec)


def aligned_internal(spark, data_dir, enforce=True, spec=DEFAULT_SPEC):
    return align_bins(sparse_internal(spark, data_dir, enforce, spec), spec)


def features_of(clean: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Features from clean readings, which are dealt out once by run and time chunk."""
    return run_features(align_bins(sparse_wide(dealt_for_bins(clean, spec), spec), spec), spec).drop(CHUNK_KEY)


def features_of_sparse(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Features from a written sparse wide table, whose rows are dealt out once by run and time chunk."""
    return run_features(align_bins(dealt_for_bins(sparse, spec), spec), spec).drop(CHUNK_KEY)


def dealt_for_bins(rows: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows dealt out by run and time chunk, if no bin crosses the border of a chunk."""
    bins_stay = int(spec.chunk_seconds * 1000) % spec.bin_width_ms == 0  # else they cross chunks
    return deal_by_chunk(rows, spec.chunk_seconds) if bins_stay else rows


def features_internal(spark, data_dir, enforce=True, spec=DEFAULT_SPEC):
    return features_of(clean_internal(spark, data_dir, enforce=enforce, spec=spec), spec)


def statistics_internal(spark, data_dir, enforce=True, spec=DEFAULT_SPEC):
    return run_statistics(sparse_internal(spark, data_dir, enforce, spec), spec)


def with_run_text(spark: SparkSession, data_dir: str, job: Callable[[DataFrame], DataFrame],
                  repair: bool = False) -> DataFrame:
    """What ``job`` makes of the clean readings, with run ids as text.

    Meant for large results: each id is rendered once, from the run ids that the quality gates' pass found.
    """
    clean, runs = quality.clean_with_runs(raw_readings(spark, data_dir), read_channel_bounds(spark, data_dir), repair=repair)
    return quality.render_ids(job(clean), ids=runs)
