"""Runs compared with the runs before them, to find those that depart from what is usual."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cellmetry.operators.interpolation import FORCE_CHANNELS
from cellmetry.operators.series import map_series
from cellmetry.sources.sinks import shared_dir, stage_table

MEASURES = ("mean_speed", "max_force", "vibration")

#: A task compares so many runs with all before them.
BLOCK_RUNS = 10_000

#: With fewer earlier runs there is no score.
MIN_EARLIER = 5

#: Scores beyond this, either way, are flagged.
LIMIT = 3.0

#: Makes the median distance from the median comparable with a standard deviation.
TO_DEVIATION = 1.4826


def run_measures(peaks: DataFrame, vibration: DataFrame) -> DataFrame:
    """One row per run, robot and measure with a value.

    ``peaks`` has the mean speed and peak force of each run and robot, ``vibration`` the strongest vibration of each second
    and force channel, of which the largest counts.
    """
    robot = F.create_map(*[F.lit(x) for c in FORCE_CHANNELS for x in (c, int(c[-1]))])
    shaken = vibration.groupBy("run_uuid", robot[F.col("channel")].alias("robot_id")).agg(F.max("amplitude").alias("value")) \
        .select("run_uuid", "robot_id", F.lit("vibration").alias("measure"), "value")
    moved = peaks.select("run_uuid", "robot_id", F.explode(F.create_map(*[x for m in MEASURES[:2] for x in (F.lit(m), F.col(m))]))
                         .alias("measure", "value"))
    return moved.unionByName(shaken).where("value IS NOT NULL")


def _distance_at(values: np.ndarray, centre: float, k: int) -> float:
    """The k-th smallest distance (from 0) of sorted ``values`` from ``centre``."""
    split = int(np.searchsorted(values, centre))
    # Of the k + 1 nearest values, `low` lie below the centre: the fewest for which the next below is no nearer than the last above.
    low, high = max(0, k + 1 - (len(values) - split)), min(split, k + 1)
    while low < high:
        some = (low + high) // 2
        if centre - values[split - 1 - some] < values[split + k - some] - centre:
            low = some + 1
        else:
            high = some
    below = centre - values[split - low] if low else -np.inf
    above = values[split + k - low] - centre if k + 1 > low else -np.inf
    return float(max(below, above))


def usual_and_spread(values: np.ndarray) -> tuple[float, float]:
    """Median of sorted values, and the median of their distances from it."""
    middle = ((len(values) - 1) // 2, len(values) // 2)
    usual = float(values[middle[0]] + values[middle[1]]) / 2
    return usual, (_distance_at(values, usual, middle[0]) + _distance_at(values, usual, middle[1])) / 2


def _compared(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    times, values = table["start_us"].to_numpy(), table["value"].to_numpy()
    own = np.asarray(table["start_us"].is_valid())
    n_earlier, usual, spread = np.zeros(len(own), np.int64), np.full(len(own), np.nan), np.full(len(own), np.nan)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        first = a + int((~own[a:b]).sum())  # before it are the values of earlier blocks
        before = table["earlier"].slice(a, first - a).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        seen = np.empty(len(before) + b - first)
        seen[:len(before)] = np.sort(before)
        n, waiting = len(before), first
        for i in range(first, b):
            while times[waiting] < times[i]:  # runs that began at the same time are not earlier
                at = bisect_left(seen, values[waiting], 0, n)
                seen[at + 1:n + 1] = seen[at:n]
                seen[at] = values[waiting]
                n, waiting = n + 1, waiting + 1
            n_earlier[i] = n
            if n:
                usual[i], spread[i] = usual_and_spread(seen[:n])
    kept = pa.array(np.flatnonzero(own))
    found = table.select(["run_uuid", "robot_id", "measure", "value"]).take(kept).combine_chunks()
    none = n_earlier[own] == 0
    yield pa.RecordBatch.from_arrays([*[c.combine_chunks() for c in found.columns], pa.array(n_earlier[own]),
                                      pa.array(usual[own], mask=none), pa.array(spread[own], mask=none)],
                                     [*found.column_names, "n_earlier", "usual", "spread"])


def run_health_report(measures: DataFrame, runs: DataFrame, block_runs: int = BLOCK_RUNS) -> DataFrame:
    """Each measure of each run next to the same measure of all runs that began before it.

    ``usual`` is the median of the earlier values and ``spread`` the median of their distances from it; ``score`` tells how many
    deviations the run is off, and is null with fewer than five earlier runs or no spread. Scores beyond 3 either way
    are flagged. Later runs never change a row.

    ``measures`` has one row per run, robot and measure, ``runs`` each run's ``run_start_time``. Readings are long summed up by
    then: a task takes ``block_runs`` runs of one measure, and of the runs before them just the values.
    """
    kind = measures.schema["run_uuid"].dataType.simpleString()
    series = ["robot_id", "measure"]
    place = F.rank().over(Window.partitionBy(*series).orderBy("start_us"))  # equal times share a block
    number = F.array_position(F.array(*map(F.lit, MEASURES)), F.col("measure")).cast("int")
    rows = measures.withColumn("measure", number).join(runs.select("run_uuid", F.unix_micros("run_start_time").alias("start_us")), "run_uuid") \
        .withColumn("block", F.floor((place - 1) / block_runs))
    rows = stage_table(rows, shared_dir(measures.sparkSession, "health"))
    blocks = rows.groupBy(*series, "block").agg(F.collect_list("value").alias("earlier"))
    later = rows.select(*series, F.col("block").alias("later")).distinct()
    before = blocks.join(later, series).where("block < later").drop("block").withColumnRenamed("later", "block")
    both = rows.unionByName(before, allowMissingColumns=True)
    found = map_series(both, [*series, "block"], ["start_us"], _compared, f"run_uuid {kind}, robot_id int, measure int, value double, "
                                                                          "n_earlier long, usual double, spread double")
    score = F.when((F.col("n_earlier") >= MIN_EARLIER) & (F.col("spread") > 0),
                   (F.col("value") - F.col("usual")) / (TO_DEVIATION * F.col("spread")))
    return found.withColumns({"measure": F.element_at(F.array(*map(F.lit, MEASURES)), F.col("measure")), "score": score}) \
        .withColumn("flagged", F.coalesce(F.abs("score") > LIMIT, F.lit(False)))
