"""Load cycles of the force channels by rainflow counting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellmetry.operators.sequence import chunk_id
from cellmetry.operators.series import map_series
from cellmetry.sources.sinks import shared_dir, stage_table
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

FORCES = tuple(f"{f}_{r}" for r in (1, 2) for f in ("fx", "fy", "fz"))

#: What is left of so many stretches of time is joined into one, until one is left of each run.
JOINED = 64


def turning_points(values: np.ndarray, series: np.ndarray) -> np.ndarray:
    """Positions of the first and last value of every series and of those where its direction changes."""
    kept = np.arange(len(values))
    if not len(kept):
        return kept
    new = np.append(True, (np.diff(values) != 0) | (np.diff(series) != 0))  # equal neighbours count once
    kept = kept[new]
    rises, other = np.diff(values[kept]) > 0, np.diff(series[kept]) != 0
    turns = np.ones(len(kept), bool)
    turns[1:-1] = (rises[1:] != rises[:-1]) | other[1:] | other[:-1]
    return kept[turns]


def take_cycles(values: np.ndarray, series: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the values left when all full cycles are taken out, and the cycles' ranges and series.

    Two neighbours form a cycle if they are no further apart than either is from its other neighbour. The
    order of taking them out doesn't matter, so each turn takes all that don't touch, in every series at once.
    """
    left = turning_points(values, series)
    ranges, owners = [], []
    while len(left) > 3:
        gap = np.abs(np.diff(values[left]))
        gap[np.diff(series[left]) != 0] = -1  # the ends of a series are never taken
        inner = np.zeros(len(gap), bool)
        inner[1:-1] = (gap[1:-1] >= 0) & (gap[1:-1] <= gap[:-2]) & (gap[1:-1] <= gap[2:])
        place = np.arange(len(gap))
        since = place - np.maximum.accumulate(np.where(inner, -1, place))
        cycles = np.flatnonzero(inner & (since % 2 == 1))  # of equal neighbours every other one
        if not len(cycles):
            break
        ranges.append(gap[cycles])
        owners.append(series[left[cycles]])
        left = np.delete(left, np.concatenate([cycles, cycles + 1]))
    none = np.zeros(0)
    return left, np.concatenate([none, *ranges]), np.concatenate([none, *owners]).astype(np.int64)


def _counted(table: pa.Table, starts: np.ndarray, channels: dict, width: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Per series and channel, ``points`` left over and the number of cycles of each range class.

    ``channels`` maps each channel number to the values' column; ``last`` counts what is left as half cycles.
    """
    each = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    first = table.take(pa.array(starts[:-1]))
    for number, column in channels.items():
        there = np.flatnonzero(np.asarray(table[column].is_valid()))
        values, series = table[column].to_numpy()[there], each[there]
        left, ranges, owners = take_cycles(values, series)
        weights = np.ones(len(ranges))
        if last:
            pairs = np.flatnonzero(np.diff(series[left]) == 0)
            ranges = np.append(ranges, np.abs(np.diff(values[left]))[pairs])
            owners, weights = np.append(owners, series[left[pairs]]), np.append(weights, np.full(len(pairs), 0.5))
            left = left[:0]
        classes = np.floor(ranges / width).astype(np.int64) * width
        found, which = np.unique(np.stack([owners, classes]), axis=1, return_inverse=True)
        count = np.bincount(which.ravel(), weights, found.shape[1])
        # Points and counts of a channel as rows of one kind; a point's place keeps its order.
        row = np.concatenate([series[left], found[0]])
        n, m = len(left), len(count)
        yield pa.RecordBatch.from_arrays([
            first["run_uuid"].take(pa.array(row)).combine_chunks(), first["part"].take(pa.array(row)).combine_chunks(),
            pa.array(np.full(n + m, number, np.int32)) if number >= 0 else first["channel"].take(pa.array(row)).combine_chunks(),
            pa.array(np.append(np.arange(n), np.zeros(m, np.int64))),
            pa.array(np.append(values[left], np.zeros(m)), mask=np.arange(n + m) >= n),
            pa.array(np.append(np.zeros(n, np.int32), found[1]).astype(np.int32), mask=np.arange(n + m) < n),
            pa.array(np.append(np.zeros(n), count))], ["run_uuid", "part", "channel", "place", "value", "range_from", "n_cycles"])


def force_load_cycles(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, width: int = 10) -> DataFrame:
    """How many load cycles of each size every force channel of a run goes through: ``n_cycles`` by ``range_from``.

    Rainflow counting: two neighbouring turning points no further apart than either is from its other neighbour are one
    cycle and are taken out; in the end each two neighbours left are half a cycle. ``range_from`` is the cycle's size
    rounded down to a multiple of ``width``. A channel that never changes has no rows.

    Each time chunk of a run is counted alone and leaves a few points, as small cycles close within it. These
    are joined with their neighbours' and counted on, over ever longer stretches, which gives the same cycles as the whole run.
    """
    kind = sparse.schema["run_uuid"].dataType.simpleString()
    schema = f"run_uuid {kind}, part long, channel int, place long, value double, range_from int, n_cycles double"
    folder = shared_dir(sparse.sparkSession, "load-cycles")
    numbers = {i: c for i, c in enumerate(FORCES)}
    rows = sparse.select("run_uuid", chunk_id(F.col("time"), spec.chunk_seconds).alias("part"), "time", *FORCES)
    counted = map_series(rows, ["run_uuid", "part"], ["time"], lambda t, s: _counted(t, s, numbers, width, False), schema)
    found = [stage_table(counted, f"{folder}/0")]
    parts = found[0].agg(F.max("part") - F.min("part")).first()[0] or 0
    last = False
    while not last:
        last = parts < JOINED
        joined = F.lit(0).cast("long") if last else F.floor(F.col("part") / JOINED)
        left = found[-1].where("value IS NOT NULL").select("run_uuid", joined.alias("joined"), "channel", "part", "place", "value") \
            .withColumnsRenamed({"part": "before", "joined": "part"})
        counted = map_series(left, ["run_uuid", "channel", "part"], ["before", "place"],
                             lambda t, s, end=last: _counted(t, s, {-1: "value"}, width, end), schema)
        found.append(stage_table(counted, f"{folder}/{len(found)}"))
        parts //= JOINED
    cycles = found[0]
    for more in found[1:]:
        cycles = cycles.unionByName(more)
    name = F.element_at(F.array(*map(F.lit, FORCES)), F.col("channel") + 1)
    return (cycles.where("range_from IS NOT NULL").groupBy("run_uuid", name.alias("channel"), "range_from")
            .agg(F.sum("n_cycles").alias("n_cycles")))
