"""Anomaly scoring of aligned bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellmetry.operators import quality
from cellmetry.operators.anomaly import fit_robust_model, score_bins
from cellmetry.plans import common
from cellmetry.sources.readers import read_channel_bounds
from cellmetry.sources.sinks import shared_dir, stage_table


def normal_runs(with_reason: DataFrame, max_reject_share: float = 0.1) -> DataFrame:
    """Runs whose share of rejected raw readings is at most ``max_reject_share``: the training runs."""
    g = with_reason.filter(F.col("run_uuid").isNotNull()).groupBy("run_uuid").agg(
        (F.count_if(F.col("reason").isNotNull()) / F.count(F.lit(1))).alias("share"))
    return g.filter(F.col("share") <= max_reject_share).select("run_uuid")


def anomalous_bin_detection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every aligned bin against a model fitted on the features of the normal runs."""
    # Written once, as medians, deviations and scores each read it.
    features = stage_table(common.features_internal(spark, data_dir), shared_dir(spark, "features"))
    raw = common.raw_readings(spark, data_dir)
    train = normal_runs(quality.with_reject_reason(raw, read_channel_bounds(spark, data_dir)))
    model = fit_robust_model(features, train_runs=train)
    if not model:
        raise ValueError("no run with aligned bins has few enough rejected readings to train on")
    return quality.render_ids(score_bins(features, model))
