"""Approximate summaries and derived value bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmetry.operators import approx as A
from cellmetry.plans import common


def approx_value_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of clean values per sensor type and field."""
    return A.approx_value_quantiles(common.clean_internal(spark, data_dir))


def approx_run_time_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reading times and sampling period per run."""
    return A.approx_run_time_counts(common.clean_internal(spark, data_dir))


def approx_profile_distinct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact null counts and estimated distinct counts per raw column."""
    return A.approx_profile_distinct(common.raw_readings(spark, data_dir))


def sigma_clipped_bounds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value bounds per sensor and field from iterative three-sigma clipping of raw values."""
    return A.sigma_clipped_bounds(A.clip_candidates(common.raw_readings(spark, data_dir)), ["sensor_type", "field"])
