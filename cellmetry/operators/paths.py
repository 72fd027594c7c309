"""Robot paths reduced to few points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cellmetry.operators.runs import robot_points
from cellmetry.operators.series import microseconds
from cellmetry.operators.stretches import KEYS, search_stretches
from cellmetry.sources.sinks import shared_dir
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

#: Runs are first cut into stretches of this length, each simplified alone.
STRETCH_SECONDS = 300.0


def within(points: np.ndarray, end: int, limit: float) -> bool:
    """Whether even motion from the first point to that at ``end`` stays within ``limit`` of all points between, each at its time."""
    time = points[1:end, :1] - points[0, 0]
    line = points[0, 1:] + (points[end, 1:] - points[0, 1:]) * (time / (points[end, 0] - points[0, 0]))
    return bool((((points[1:end, 1:] - line) ** 2).sum(axis=1) <= limit * limit).all())


def reach(points: np.ndarray, limit: float) -> int:
    """A point up to which even motion from the first stays within the limit, though not up to the next; or the last point.

    It is tried ever further away, then by halves between the last success and the failure.
    """
    good, step, last = min(1, len(points) - 1), 1, len(points) - 1
    while good < last:
        bad = min(good + step, last)
        if not within(points, bad, limit):
            break
        good, step = bad, step * 2
    else:
        return last
    while bad - good > 1:
        middle = (good + bad) // 2
        if within(points, middle, limit):
            good = middle
        else:
            bad = middle
    return good


def _simplified(stretch: pa.Table, state: list | None, limit: float) -> tuple[list, tuple]:
    """The points kept in one stretch. The state holds the last point kept before and all points since."""
    points = np.stack([microseconds(stretch["time"]).astype(float), *(stretch[c].to_numpy() for c in "xyz")], axis=1)
    kept = [] if state else [points[0]]
    if state:
        points = np.concatenate([np.reshape(state, (-1, 4)), points])
    at = 0
    while (next_one := at + reach(points[at:], limit)) < len(points) - 1:
        at = next_one
        kept.append(points[at])
    return points[at:].ravel().tolist(), (np.ravel(kept).tolist(), points[-1].tolist())


def simplified_paths(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, limit: float = 1.0,
                     stretch_seconds: float = STRETCH_SECONDS) -> DataFrame:
    """Few of each robot's complete position points, such that even motion between them passes all others within ``limit``.

    The first and last point of a run always stay. From each point kept the next is as far away as the limit allows. If
    some choice of points stayed within half the limit, even motion between any two points of one of its lines would stay within
    the whole limit; so each point kept lies as far along as in that choice, and there are never more of them.

    Stretches of a run are simplified side by side, as the points kept soon no longer depend on where one began; see
    :func:`search_stretches`.
    """
    found = search_stretches(robot_points(sparse, spec), lambda t, state: _simplified(t, state, limit), lambda state: int(state[0]),
                             "kept array<double>, last array<double>", stretch_seconds, shared_dir(sparse.sparkSession, "paths"))
    ends = F.lead("chunk").over(Window.partitionBy(*KEYS).orderBy("chunk")).isNull()
    place = F.explode(F.sequence(F.lit(0), F.size("numbers") - 4, F.lit(4)))
    # The last point of a run may also be one that was kept.
    missing = ends & (F.coalesce(F.try_element_at("kept", F.lit(-4)), F.lit(0.0)) != F.col("last")[0])
    numbers = F.when(missing, F.concat("kept", "last")).otherwise(F.col("kept"))
    points = found.withColumn("numbers", numbers).where(F.size("numbers") > 0).select(*KEYS, "numbers", place.alias("i"))
    return points.select(*KEYS, F.timestamp_micros(F.col("numbers")[F.col("i")].cast("long")).alias("time"),
                         *[F.col("numbers")[F.col("i") + k].alias(c) for k, c in enumerate("xyz", 1)])
