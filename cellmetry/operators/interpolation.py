"""Channels on an even time grid, and the vibration that shows there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

GRID_MS = 10
POINTS_PER_SECOND = 1000 // GRID_MS
FORCE_CHANNELS = tuple(f"{f}_{r}" for r in (1, 2) for f in ("fx", "fy", "fz"))

#: A window whose values stay this close to a straight line does not vibrate.
STILL = 1e-9


def _second(time: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(time))


def values_between(points: np.ndarray, times: np.ndarray, values: np.ndarray, max_gap_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Values at ``points`` on the lines between measured ones, which are in time order, and whether each point has one.

    A point at exactly the time of a measured value takes that. All times are in microseconds.
    """
    if not len(times):
        return np.zeros(len(points)), np.zeros(len(points), dtype=bool)
    before = np.searchsorted(times, points, side="right") - 1
    after = np.minimum(before + 1, len(times) - 1)
    t0, t1, v0, v1 = times[before], times[after], values[before], values[after]
    line = v0 + (v1 - v0) * ((points - t0) / np.maximum(t1 - t0, 1))
    measured = (before >= 0) & (t0 == points)
    known = measured | ((before >= 0) & (after > before) & (t1 - t0 <= max_gap_us))
    return np.where(measured, v0, np.clip(line, np.minimum(v0, v1), np.maximum(v0, v1))), known


def interpolate_grid(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, max_gap_seconds: float = 1.0) -> DataFrame:
    """Every run on an even 10 ms grid, each channel interpolated in time; only points with all channels.

    A channel is interpolated between its nearest values before and after the
    point if they are at most ``max_gap_seconds`` (up to 1) apart. Such values lie in
    the same second or in adjacent ones, so the grid covers just the seconds in
    which a run has readings. For the same reason each stretch of a run is worked out
    alone, from its own rows and those up to a second away, and rows are dealt out once.
    """
    if max_gap_seconds > 1:
        raise ValueError("breaks of over a second are not bridged")
    chans, gap = list(spec.channels), int(max_gap_seconds * 1_000_000)
    at, length = F.unix_micros("time"), max(1, int(spec.chunk_seconds)) * 1_000_000
    stretch = F.floor(at / length)
    near = F.array_distinct(F.array(stretch, *[F.floor((at + F.lit(d)) / length) for d in (-1_000_000, 1_000_000)]))
    rows = sparse.select("run_uuid", at.alias("time"), *chans, F.explode(near).alias("stretch"))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by("time")
        times, number = table["time"].to_numpy(), table["stretch"][0].as_py()
        seconds = np.unique(times[times // length == number] // 1_000_000)
        points = (seconds[:, None] * 1_000_000 + np.arange(0, 1_000_000, GRID_MS * 1000)).ravel()
        complete, columns = np.ones(len(points), dtype=bool), {}
        for c in chans:
            there = table[c].is_valid().to_numpy()
            columns[c], known = values_between(points, times[there], table[c].to_numpy()[there], gap)
            complete &= known
        run = pa.repeat(table["run_uuid"][0], int(complete.sum()))
        return pa.table({"time": points[complete], "run_uuid": run, **{c: v[complete] for c, v in columns.items()}})

    schema = f"time long, run_uuid {sparse.schema['run_uuid'].dataType.simpleString()}, " + ", ".join(f"{c} double" for c in chans)
    return rows.groupBy("run_uuid", "stretch").applyInArrow(fill, schema).withColumn("time", F.timestamp_micros("time"))


def strongest_vibration(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mean, rms, strongest frequency in Hz (0: none) and its amplitude of each row, one second of values long.

    All but the mean describe what is left after taking away the row's least-squares line.
    """
    n = values.shape[1]
    mean = values.mean(axis=1)
    steps = np.arange(n) - (n - 1) / 2
    rest = values - mean[:, None]
    rest -= np.outer(rest @ steps / (steps @ steps), steps)
    amplitudes = np.abs(np.fft.rfft(rest, axis=1))[:, 1:n // 2] * 2 / n
    top = amplitudes.argmax(axis=1)
    moves = np.abs(rest).max(axis=1) > STILL
    return (mean, np.where(moves, np.sqrt((rest ** 2).mean(axis=1)), 0.0), np.where(moves, top + 1, 0),
            np.where(moves, amplitudes[np.arange(len(top)), top], 0.0))


def force_vibration(grid: DataFrame) -> DataFrame:
    """Per run, whole second and force channel: mean force and the strongest vibration.

    Takes the rows of :func:`interpolate_grid`; seconds that miss a grid point
    are left out. A group is one second of one run, which bounds its size.
    """
    points = F.array_sort(F.collect_list(F.struct("time", *FORCE_CHANNELS)))
    seconds = (grid.groupBy("run_uuid", _second(F.col("time")).alias("second")).agg(points.alias("points"))
               .filter(F.size("points") == POINTS_PER_SECOND)
               .select("run_uuid", "second", *[F.col("points")[c].alias(c) for c in FORCE_CHANNELS]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for channel in FORCE_CHANNELS:
                values = batch.column(channel).flatten().to_numpy(zero_copy_only=False)
                mean, rms, hz, amplitude = strongest_vibration(values.reshape(-1, POINTS_PER_SECOND))
                yield pa.RecordBatch.from_pydict({
                    "run_uuid": batch.column("run_uuid"), "second": batch.column("second"),
                    "channel": pa.array([channel] * batch.num_rows, pa.string()), "mean_force": mean, "rms": rms,
                    "dominant_hz": pa.array(hz, pa.int32(), mask=hz == 0), "amplitude": amplitude})

    return seconds.mapInArrow(measure, f"run_uuid {grid.schema['run_uuid'].dataType.simpleString()}, second timestamp, "
                                       "channel string, mean_force double, rms double, dominant_hz int, amplitude double")
