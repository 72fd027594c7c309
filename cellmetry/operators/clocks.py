"""By how much the load cell's clock differs from the encoder's."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellmetry.operators.interpolation import GRID_MS
from cellmetry.operators.sequence import chunk_id
from cellmetry.operators.series import map_series, microseconds
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

#: Steps of the grid between the positions whose bend measures the motion.
BEND = 5

_SUMS = ("n", "m", "l", "mm", "ll", "ml")
_ENDS = ("m_min", "l_min", "m_max", "l_max")


def offset_sums(motion: np.ndarray, load: np.ndarray, reach: int) -> dict[str, np.ndarray]:
    """Sums and extremes over the pairs ``motion[t]``, ``load[t + d]`` for every ``d`` from ``-reach`` to ``reach``.

    Missing values are NaN; ``load`` has ``reach`` more values than ``motion`` at either end.
    """
    has_m, has_l = ~np.isnan(motion), ~np.isnan(load)
    m, l = np.where(has_m, motion, 0.0), np.where(has_l, load, 0.0)

    def at(values: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(values, len(motion))

    there, loads, squares = at(has_l.astype(float)), at(l), at(l * l)
    one = has_m.astype(float)
    sums = {"n": there @ one, "m": there @ m, "l": loads @ one, "mm": there @ (m * m), "ll": squares @ one, "ml": loads @ m}
    both = at(has_l) & has_m
    for name, pick, none in (("min", np.min, np.inf), ("max", np.max, -np.inf)):
        sums[f"m_{name}"] = pick(np.where(both, motion, none), axis=1)
        sums[f"l_{name}"] = pick(np.where(both, at(load), none), axis=1)
    return sums


def _summed(table: pa.Table, starts: np.ndarray, robots: tuple, reach: int, chunk_us: int) -> Iterator[pa.RecordBatch]:
    step = GRID_MS * 1000
    slots, edge = -(-chunk_us // step), reach + BEND
    place = (microseconds(table["time"]) - table["chunk"].to_numpy() * chunk_us + step - 1) // step + edge
    runs = table["run_uuid"].take(pa.array(starts[:-1])).to_pylist()
    for robot in robots:
        values = np.stack([table[f"{c}_{robot}"].to_numpy() for c in ("x", "y", "z", "fx", "fy", "fz")], 1)
        for run, a, b in zip(runs, starts[:-1], starts[1:]):
            inside = slice(a, b)
            grid = np.full((slots + 2 * edge, 6), np.nan)
            held = (place[inside] >= 0) & (place[inside] < len(grid))
            grid[place[inside][held]] = values[inside][held]
            position, load = grid[reach:len(grid) - reach, :3], np.sqrt((grid[BEND:-BEND, 3:] ** 2).sum(1))
            bend = position[:-2 * BEND] - 2 * position[BEND:-BEND] + position[2 * BEND:]
            sums = offset_sums(np.sqrt((bend ** 2).sum(1)), load, reach)
            found = np.flatnonzero(sums["n"])
            yield pa.RecordBatch.from_pydict({
                "run_uuid": pa.array([run] * len(found), table.schema.field("run_uuid").type),
                "robot_id": pa.array(np.full(len(found), robot, np.int32)),
                "offset_ms": pa.array(((found - reach) * GRID_MS).astype(np.int32)),
                **{name: sums[name][found] for name in _SUMS + _ENDS}})


def sensor_clock_offsets(grid: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, max_offset_ms: int = 500,
                         min_points: int = 100) -> DataFrame:
    """By how many milliseconds each robot's load cell reports late (negative: early) in every run.

    A robot that changes its motion feels a force at once. So the offset is that at which the size of the force
    correlates best with the bend of the path, which is the size of ``p(t - 50 ms) - 2 p(t) + p(t + 50 ms)``. On a tie
    the offset nearest to 0 counts, then the negative one. Offsets with fewer than ``min_points`` pairs or with
    a side that never changes are left out, and so are robots with no offset left.

    Takes the rows of :func:`interpolate_grid`. Each time chunk of a run is summed up alone, with the forces
    and positions shortly before and after it, and leaves one row of sums per robot and offset.
    """
    kind = grid.schema["run_uuid"].dataType.simpleString()
    reach, robots = max_offset_ms // GRID_MS, tuple(int(r) for r in spec.robots)
    margin = F.expr(f"INTERVAL {-(-(max_offset_ms + BEND * GRID_MS) // 1000)} SECONDS")
    chunks = F.sequence(*(chunk_id(t, spec.chunk_seconds) for t in (F.col("time") - margin, F.col("time") + margin)))
    channels = [f"{c}_{r}" for r in robots for c in ("x", "y", "z", "fx", "fy", "fz")]
    spread = grid.select("run_uuid", F.explode(chunks).alias("chunk"), "time", *channels)
    chunk_us = int(round(spec.chunk_seconds * 1e6))
    sums = map_series(spread, ["run_uuid", "chunk"], ["time"], lambda t, s: _summed(t, s, robots, reach, chunk_us),
                      f"run_uuid {kind}, robot_id int, offset_ms int, " + ", ".join(f"{c} double" for c in _SUMS + _ENDS))
    whole = sums.groupBy("run_uuid", "robot_id", "offset_ms").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[(F.min if c.endswith("min") else F.max)(c).alias(c) for c in _ENDS])
    whole = whole.where((F.col("n") >= min_points) & (F.col("m_min") < F.col("m_max")) & (F.col("l_min") < F.col("l_max")))
    n, m, l = F.col("n"), F.col("m"), F.col("l")
    spreads = (n * F.col("mm") - m * m) * (n * F.col("ll") - l * l)
    whole = whole.withColumn("correlation", (n * F.col("ml") - m * l) / F.sqrt(F.when(spreads > 0, spreads)))
    offset = F.col("offset_ms")
    best = F.max_by(F.struct("offset_ms", "correlation", n.cast("long").alias("n_points")),
                    F.struct("correlation", -F.abs(offset), -offset))
    return whole.where("correlation IS NOT NULL").groupBy("run_uuid", "robot_id").agg(best.alias("best")) \
        .select("run_uuid", "robot_id", "best.*")
