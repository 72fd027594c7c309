"""Speed and acceleration along smooth paths through noisy positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellmetry.operators.runs import robot_points
from cellmetry.operators.sequence import chunk_id
from cellmetry.operators.series import map_series, microseconds
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

#: Points at most this far apart belong to one piece of a path.
MAX_GAP_SECONDS = 1.0

#: Paths are cut into stretches of this length, each worked on alone together with the points around it.
STRETCH_SECONDS = 300.0

#: A position's influence more than halves from one point to the next where points are a second apart, and fades
#: faster in time elsewhere. Points further away than this change a result by less than rounding does.
MARGIN_SECONDS = 40

#: Series are solved together while they take no more than so many numbers.
PADDED = 2_000_000

_NODES = np.array([0.5 - np.sqrt(0.15), 0.5, 0.5 + np.sqrt(0.15)])
_WEIGHTS = np.array([5, 8, 5]) / 18


class Spline:
    """The path p nearest to the values ``y`` at times ``t`` with the least change of acceleration.

    p minimises the sum of (p(t) - y) squared plus ``stiffness`` times the integral of its squared third derivative. That derivative
    is a sum of quadratic B-splines, so it follows from a banded system of equations: ``bands`` holds its matrix, diagonal first,
    and ``target`` its right side, one column per axis.
    """

    def __init__(self, t: np.ndarray, y: np.ndarray, stiffness: float):
        self.t, self.y, self.stiffness = t, y, stiffness
        self.h = np.diff(t)
        n = len(t) - 3  # number of B-splines
        self.n = max(n, 0)
        # Values of the B-splines (each with integral 1) at three nodes of each interval: that which begins there, one and two before.
        self.basis = np.zeros((len(self.h), 3, 3))
        if n <= 0:
            self.bands, self.target = np.zeros((0, 4)), np.zeros((0, y.shape[1]))
            return
        t0, t1, t2, t3 = t[:-3], t[1:-2], t[2:-1], t[3:]
        scale = (3 / (t3 - t0))[:, None]
        at = [t[k:k + n, None] + self.h[k:k + n, None] * _NODES for k in range(3)]
        t0, t1, t2, t3 = (x[:, None] for x in (t0, t1, t2, t3))
        rise, fall = (t2 - t0) * (t1 - t0), (t3 - t1) * (t3 - t2)
        self.basis[:n, 0] = scale * (at[0] - t0) ** 2 / rise
        self.basis[1:n + 1, 1] = scale * ((at[1] - t0) * (t2 - at[1]) / ((t2 - t0) * (t2 - t1))
                                          + (t3 - at[1]) * (at[1] - t1) / ((t3 - t1) * (t2 - t1)))
        self.basis[2:n + 2, 2] = scale * (t3 - at[2]) ** 2 / fall
        # Third differences: 6 times the divided difference over four neighbouring points.
        points = np.stack([t[k:k + n] for k in range(4)], 1)
        gaps = points[:, :, None] - points[:, None, :]
        gaps[:, range(4), range(4)] = 1
        self.difference = 6 / gaps.prod(2)
        self.bands = np.zeros((n, 4))
        for k in range(4):
            size = n - k
            if size <= 0:
                break
            products = (self.difference[:size, k:] * self.difference[k:k + size, :4 - k]).sum(1)
            self.bands[:size, k] = stiffness * products
            for own in range(k, 3):  # the B-spline begins `own` intervals before, its neighbour `own - k`
                both = self.basis[own:own + size, own] * self.basis[own:own + size, own - k]
                self.bands[:size, k] += self.h[own:own + size] * (both @ _WEIGHTS)
        self.target = (self.difference[:, :, None] * np.stack([y[k:k + n] for k in range(4)], 1)).sum(1)

    def derivatives(self, solution: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and second derivative of the path at each time, given the solved system."""
        h, position, third = self.h[:, None], self.y.copy(), np.zeros((len(self.h), 3, self.y.shape[1]))
        if self.n:
            for k in range(4):
                position[k:k + self.n] -= self.stiffness * self.difference[:, k, None] * solution
            for k in range(3):
                third[k:k + self.n] += self.basis[k:k + self.n, k, :, None] * solution[:, None, :]
        # What the third derivative adds to acceleration, speed and position within each interval.
        rest = 1 - _NODES
        jump, speed_up, shift = (h ** (k + 1) * np.einsum("j,ijk->ik", _WEIGHTS * rest ** k / f, third)
                                 for k, f in ((0, 1), (1, 1), (2, 2)))
        since = np.zeros_like(position)  # acceleration less that at the first time
        np.cumsum(jump, axis=0, out=since[1:])
        mean_speed = (np.diff(position, axis=0) - shift) / h
        between = (h[:-1] + h[1:]) / 2
        known = since[:-2] * between + speed_up[:-1] + jump[:-1] * h[1:] / 2
        acceleration = since + (mean_speed[-1] - mean_speed[0] - known.sum(0)) / between.sum()
        speed = np.empty_like(position)
        speed[:-1] = mean_speed - acceleration[:-1] * h / 2
        speed[-1] = speed[-2] + acceleration[-2] * h[-1] + speed_up[-1]
        return speed, acceleration


def solve_banded(bands: list[np.ndarray], targets: list[np.ndarray]) -> list[np.ndarray]:
    """Solutions of many positive definite systems with three bands beside the diagonal, all worked on in step."""
    n, m = max(map(len, bands)), len(bands)
    a = np.zeros((n + 3, 4, m))
    a[:, 0] = 1
    b = np.zeros((n + 3, targets[0].shape[1], m))
    for i, (band, target) in enumerate(zip(bands, targets)):
        a[:len(band), :, i], b[:len(band), :, i] = band, target
    for i in range(n):
        factor = a[i, 1:] / a[i, 0]
        for k in range(3):
            a[i + 1 + k, :3 - k] -= factor[k] * a[i, k + 1:]
            b[i + 1 + k] -= factor[k] * b[i]
        a[i, 1:] = factor
        b[i] /= a[i, 0]
    for i in range(n - 1, -1, -1):
        b[i] -= a[i, 1] * b[i + 1] + a[i, 2] * b[i + 2] + a[i, 3] * b[i + 3]
    return [b[:len(band), :, i] for i, band in enumerate(bands)]


def _smoothed(table: pa.Table, starts: np.ndarray, stiffness: float, max_gap_us: int) -> Iterator[pa.RecordBatch]:
    us = microseconds(table["time"])
    positions = np.stack([table[c].to_numpy() for c in "xyz"], 1)
    broken = np.diff(us) > max_gap_us
    borders = np.union1d(starts, np.flatnonzero(broken) + 1)
    pieces = [(a, b) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()) if b - a >= 3]
    pieces.sort(key=lambda piece: piece[1] - piece[0])  # those of like length are solved together
    speed, acceleration = np.full((2, len(us)), np.nan)
    while pieces:
        some = [pieces.pop()]
        while pieces and (len(some) + 1) * (some[0][1] - some[0][0]) * 7 <= PADDED:
            some.append(pieces.pop())
        splines = [Spline((us[a:b] - us[a]) / 1e6, positions[a:b] - positions[a], stiffness) for a, b in some]
        solved = solve_banded([s.bands for s in splines], [s.target for s in splines])
        for (a, b), spline, solution in zip(some, splines, solved):
            for out, d in zip((speed, acceleration), spline.derivatives(solution)):
                out[a:b] = np.sqrt((d ** 2).sum(1))
    mine = np.flatnonzero(table["own"].to_numpy(zero_copy_only=False) & ~np.isnan(speed))
    found = table.select(["run_uuid", "robot_id", "time"]).take(pa.array(mine)).combine_chunks()
    yield pa.RecordBatch.from_arrays([*[c.combine_chunks() for c in found.columns], pa.array(speed[mine]), pa.array(acceleration[mine])],
                                     ["run_uuid", "robot_id", "time", "speed", "acceleration"])


def smoothed_kinematics(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, stiffness: float = 1e-6,
                        stretch_seconds: float = STRETCH_SECONDS) -> DataFrame:
    """Each robot's speed and acceleration at its complete position points, without the spikes of plain differences.

    Both are derivatives of the path that lies near the measured positions and changes its acceleration least: it minimises
    the sum of squared distances to them plus ``stiffness`` times the integral of its squared third derivative (time
    in seconds). Where points are more than a second apart a new piece of path begins; pieces of fewer than three points are left out.

    Each stretch of ``stretch_seconds`` is worked on alone, with the points of ``MARGIN_SECONDS`` before and after it,
    beyond which a point has no influence that shows in the result.
    """
    kind = sparse.schema["run_uuid"].dataType.simpleString()
    points = robot_points(sparse, spec)
    # A point belongs to its own stretch and to those whose margins it lies in.
    near = [F.col("time") + F.expr(f"INTERVAL {s} SECONDS") for s in (-MARGIN_SECONDS, 0, MARGIN_SECONDS)]
    first, own, last = (chunk_id(t, stretch_seconds) for t in near)
    spread = points.select("*", own.alias("home"), F.explode(F.sequence(first, last)).alias("chunk")) \
        .select("run_uuid", "robot_id", "chunk", "time", "x", "y", "z", (F.col("home") == F.col("chunk")).alias("own"))
    gap = int(MAX_GAP_SECONDS * 1e6)
    return map_series(spread, ["run_uuid", "robot_id", "chunk"], ["time"], lambda t, s: _smoothed(t, s, stiffness, gap),
                      f"run_uuid {kind}, robot_id int, time timestamp, speed double, acceleration double")
