"""Scoring aligned bins for anomalous motion or load with a robust per-feature model.

The model holds, for each feature, the median and the median absolute
deviation (MAD) over the bins of the training runs, both from Spark's
mergeable quantile sketch, so fitting is two distributed aggregates whatever
the data size. A bin's score is its largest robust z-score
``|x - median| / (1.4826 * MAD)`` across the features; robust statistics keep
the few anomalous bins in the training runs from masking themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellmetry.sources.readers import bounded_collect

MAGNITUDE_FEATURES = ("v1", "a1", "f1", "v2", "a2", "f2")
_MAD_TO_SIGMA = 1.4826


def fit_robust_model(features: DataFrame, cols: tuple = MAGNITUDE_FEATURES, train_runs: DataFrame | None = None,
                     accuracy: int = 10_000) -> dict:
    """Median and MAD of each feature over the training runs (all runs when none are given)."""
    train = features if train_runs is None else features.join(train_runs.select("run_uuid"), "run_uuid",
                                                              "left_semi")
    med_row = bounded_collect(train.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]), 1,
                              "model medians")[0]
    med = {c: med_row[c] for c in cols}
    mad_row = bounded_collect(train.agg(*[F.percentile_approx(F.abs(F.col(c) - F.lit(med[c])), 0.5, accuracy)
                                          .alias(c) for c in cols]), 1, "model deviations")[0]
    return {c: (med[c], mad_row[c]) for c in cols if med[c] is not None}


def score_bins(features: DataFrame, model: dict, threshold: float = 6.0) -> DataFrame:
    """Each bin with its score, the feature that drives it, and whether it exceeds ``threshold``."""
    zs = []
    for c, (median, mad) in model.items():
        away = F.abs(F.col(c) - F.lit(median))
        # Any departure from a feature that hardly ever changes is as anomalous as can be.
        z = away / F.lit(_MAD_TO_SIGMA * mad) if mad else F.when(away > 0, float("inf")).otherwise(0.0)
        zs.append(F.struct(z.alias("z"), F.lit(c).alias("feature")))
    top = F.array_max(F.array(*zs)) if zs else F.struct(F.lit(0.0).alias("z"), F.lit(None).cast("string").alias("feature"))
    return features.select("time", "run_uuid", top.alias("__top")).select(
        "time", "run_uuid", F.col("__top.z").alias("score"), F.col("__top.feature").alias("top_feature"),
        (F.col("__top.z") > F.lit(float(threshold))).alias("is_anomalous"))
