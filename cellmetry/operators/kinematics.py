"""Velocity, acceleration and magnitudes over aligned bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellmetry.functions import magnitude, seconds_between
from cellmetry.operators.sequence import with_lags
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

FEATURE_COLUMNS = (
    "prev_time", "time_diff",
    "vx_1", "ax_1", "vx_2", "ax_2", "vy_1", "ay_1", "vy_2", "ay_2", "vz_1", "az_1", "vz_2", "az_2",
    "v1", "a1", "f1", "v2", "a2", "f2",
)


def _rate(delta: Column, dt: Column) -> Column:
    """delta / dt, and 0 when dt is null or 0."""
    return F.when(dt.isNotNull() & (dt != 0), delta / dt).otherwise(F.lit(0.0))


def run_features(aligned: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC,
                 chunk_seconds: float | None = None, keys: tuple = ("run_uuid",)) -> DataFrame:
    """Time gaps, per-axis velocity and acceleration, and magnitudes for each aligned row.

    Within each run in time order: ``time_diff`` is the gap to the previous row;
    velocity is the backward difference of position over that gap; acceleration
    the backward difference of velocity. The first row has velocity and
    acceleration 0, so the second row's acceleration is its velocity over its
    gap. Both need the two previous rows, taken by one chunked lag pass, so all
    derived columns come out of a single window sort. ``keys`` partitions the
    rows into independent series (a run, or a run segment with its carried rows).
    """
    cs = spec.chunk_seconds if chunk_seconds is None else chunk_seconds
    pos = [f"{a}_{r}" for a in ("x", "y", "z") for r in (1, 2)]
    lagged = with_lags(aligned, list(keys), "time", pos, n=2, chunk_seconds=cs)
    t, t1, t2 = F.col("time"), F.col("time__lag1"), F.col("time__lag2")
    dt = seconds_between(t, t1)
    dt_prev = seconds_between(t1, t2)
    derived = {"prev_time": t1, "time_diff": dt}
    for a in ("x", "y", "z"):
        for r in (1, 2):
            c = f"{a}_{r}"
            v = _rate(F.col(c) - F.col(f"{c}__lag1"), dt)
            v_prev = _rate(F.col(f"{c}__lag1") - F.col(f"{c}__lag2"), dt_prev)
            derived[f"v{a}_{r}"] = v
            derived[f"a{a}_{r}"] = _rate(v - v_prev, dt)
    for r in (1, 2):
        derived[f"v{r}"] = magnitude(derived[f"vx_{r}"], derived[f"vy_{r}"], derived[f"vz_{r}"])
        derived[f"a{r}"] = magnitude(derived[f"ax_{r}"], derived[f"ay_{r}"], derived[f"az_{r}"])
        derived[f"f{r}"] = magnitude(F.col(f"fx_{r}"), F.col(f"fy_{r}"), F.col(f"fz_{r}"))
    return lagged.select(*aligned.columns, *[derived[name].alias(name) for name in FEATURE_COLUMNS])
