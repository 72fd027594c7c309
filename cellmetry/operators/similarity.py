"""Runs whose motion has the most similar shape."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cellmetry.operators.series import map_series
from cellmetry.sources.sinks import shared_dir, stage_table

AXES = tuple(f"{axis}_{robot}" for robot in (1, 2) for axis in "xyz")

#: An outline has this many steps, and one point more.
STEPS = 100

#: A task compares two blocks of so many runs.
BLOCK_RUNS = 2_000

#: So many outlines are compared at once with another.
AT_ONCE = 16


def run_outlines(aligned: DataFrame) -> DataFrame:
    """Each run's motion as 101 evenly spaced points: ``outline`` holds both robots' positions, less their means, point by point.

    A point has the positions of the latest row at its time. Runs with a single row have no outline.
    """
    bounds = aligned.groupBy("run_uuid").agg(*[F.unix_micros(f("time")).alias(n) for f, n in ((F.min, "first"), (F.max, "last"))])
    # The first point of the outline at or after a row's time, in whole numbers: only the latest row before each point counts.
    step = F.expr(f"((unix_micros(time) - first) * {STEPS} + last - first - 1) div (last - first)")
    latest = aligned.join(bounds.where("first < last"), "run_uuid").groupBy("run_uuid", step.cast("int").alias("step")) \
        .agg(F.max_by(F.array(*AXES), "time").alias("position"))
    by_step = F.array_sort(F.collect_list(F.struct("step", "position")))
    runs = latest.groupBy("run_uuid").agg(by_step.alias("points"))

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for points in batch.column("points").to_pylist():
                steps = np.array([p["step"] for p in points])
                positions = np.array([p["position"] for p in points])
                outline = positions[np.searchsorted(steps, np.arange(STEPS + 1), "right") - 1]
                found.append((outline - outline.mean(axis=0)).ravel())
            yield pa.RecordBatch.from_pydict({"run_uuid": batch.column("run_uuid"), "outline": pa.array(found, pa.list_(pa.float64()))})

    return runs.mapInArrow(outlines, f"run_uuid {aligned.schema['run_uuid'].dataType.simpleString()}, outline array<double>")


def warped_distances(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of an outline to each of several: the least sum of point distances over all walks through both, start to end."""
    size = len(one)
    apart = np.sqrt(((one[None, :, None] - others[:, None]) ** 2).sum(-1))
    # The pairs (i, j) with the same i + j depend only on the two diagonals before; column i + 1 holds the pair of i.
    before, last = np.full((2, len(others), size + 1), np.inf)
    last[:, 1] = apart[:, 0, 0]
    for diagonal in range(1, 2 * size - 1):
        i = np.arange(max(0, diagonal - size + 1), min(diagonal, size - 1) + 1)
        now = np.full_like(last, np.inf)
        now[:, i + 1] = apart[:, i, diagonal - i] + np.minimum(np.minimum(last[:, i], last[:, i + 1]), before[:, i])
        before, last = last, now
    return last[:, size]


def least_distances(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A quick lower bound of :func:`warped_distances`: the ends meet, and every other point meets one within the other's extent."""
    ends = np.sqrt(((one[[0, -1]] - others[:, [0, -1]]) ** 2).sum(-1)).sum(-1)

    def outside(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        off = np.maximum(np.maximum(low - points, points - high), 0)
        return np.sqrt((off ** 2).sum(-1)).sum(-1)

    low, high = others.min(axis=1, keepdims=True), others.max(axis=1, keepdims=True)
    return ends + np.maximum(outside(one[None, 1:-1], low, high), outside(others[:, 1:-1], one.min(axis=0), one.max(axis=0)))


def nearest(one: np.ndarray, others: np.ndarray, names: np.ndarray, n: int) -> list[tuple[float, str]]:
    """Distance and name of the ``n`` nearest outlines, ties by name; most others are ruled out by their lower bound."""
    least = least_distances(one, others) * (1 - 1e-9)  # rounding must not rule out a tie
    order, best = np.argsort(least), []
    for at in range(0, len(order), AT_ONCE):
        some = order[at:at + AT_ONCE]
        if len(best) == n:
            some = some[least[some] <= best[-1][0]]
            if not len(some):
                break
        best = sorted(best + list(zip(warped_distances(one, others[some]).tolist(), names[some].tolist())))[:n]
    return best


def _compared(table: pa.Table, starts: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    asks = table["asks"].to_numpy()
    names = np.array(table["run_uuid"].to_pylist(), dtype=object)
    outlines = table["outline"].combine_chunks().flatten().to_numpy().reshape(len(names), STEPS + 1, len(AXES))
    rows = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        middle = a + int((~asks[a:b]).sum())  # first those that are compared with, then those that ask
        for i in range(middle, b):
            others = a + np.flatnonzero(names[a:middle] != names[i])
            rows += [(names[i], name, distance) for distance, name in nearest(outlines[i], outlines[others], names[others], n)]
    yield pa.RecordBatch.from_pydict({"run_uuid": pa.array([r[0] for r in rows], pa.string()),
                                      "other_run_uuid": pa.array([r[1] for r in rows], pa.string()),
                                      "distance": pa.array([r[2] for r in rows], pa.float64())})


def run_similarity(outlines: DataFrame, n: int = 3, block_runs: int = BLOCK_RUNS) -> DataFrame:
    """The ``n`` runs nearest to each run by the shape of their motion, with ``rank`` from 1; ties by run id.

    ``outlines`` has one row per run, its id as text. The distance of two runs lets time stretch: it is the least sum of distances
    between their points over all walks through both from start to end. Runs are compared in blocks, and the nearest of all
    blocks are then the nearest of all runs.
    """
    outlines = stage_table(outlines, shared_dir(outlines.sparkSession, "outlines"))
    blocks = max(1, -(-outlines.count() // block_runs))
    own, every = F.pmod(F.xxhash64("run_uuid"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = outlines.select("run_uuid", "outline", F.lit(True).alias("asks"), own.alias("block"), every.alias("other_block"))
    asked = outlines.select("run_uuid", "outline", F.lit(False).alias("asks"), own.alias("other_block"), every.alias("block"))
    found = map_series(asking.unionByName(asked), ["block", "other_block"], ["asks"], lambda t, s: _compared(t, s, n),
                       "run_uuid string, other_run_uuid string, distance double", rows_at_once=2 * block_runs)
    place = F.row_number().over(Window.partitionBy("run_uuid").orderBy("distance", "other_run_uuid"))
    return found.withColumn("rank", place).where(F.col("rank") <= n).select("run_uuid", "rank", "other_run_uuid", "distance")
