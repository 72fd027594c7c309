"""Searches that go through a run in order, done on many stretches of it at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cellmetry.operators.sequence import chunk_id
from cellmetry.operators.series import map_series
from cellmetry.sources.sinks import stage_table

KEYS = ["run_uuid", "robot_id"]

#: Stretches that depend on those before them are searched again, so many together, then so many times more.
JOINED = 4

#: What a search finds in a stretch takes up the rest of these rows.
_FOUND = "chunk long, mark_in long, mark_out long, state array<double>"


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    return spark.createDataFrame([], schema).toArrow().schema


def _searched(table: pa.Table, starts: np.ndarray, search: Callable, mark: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each group of stretches in order; a row without a time brings the state to start from."""
    chunk = table["chunk"].to_numpy()
    runs, robots = table["run_uuid"].to_numpy(), table["robot_id"].to_numpy()
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        state = None
        if not table["time"][a].is_valid:
            state = table["state"][a].as_py()
            a += 1
        borders = [a, *(np.flatnonzero(np.diff(chunk[a:b])) + a + 1).tolist(), b]
        rows = []
        for i, j in zip(borders[:-1], borders[1:]):
            if i < j:
                after, found = search(table.slice(i, j - i), state)
                rows.append((runs[i], robots[i], chunk[i], mark(state) if state else 0, mark(after), after, *found))
                state = after
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def search_stretches(rows: DataFrame, search: Callable[[pa.Table, list | None], tuple[list, tuple]], mark: Callable[[list], int],
                     found: str, stretch_seconds: float, folder: str) -> DataFrame:
    """What ``search`` finds in each stretch of each run and robot, as if it had gone through the whole run in order.

    ``search`` takes the rows of a stretch by time and the state that the stretch before it ended in (none: the run begins).
    It returns the state after them, a list of numbers, and the values of the columns ``found``. States with the same ``mark``, a number
    other than 0, must lead to the same results. Tables go to ``folder``.

    Each stretch is first searched as if the run began there, then on from where the stretch before it ended. Mostly it ends in
    the same state both times, so that what comes after it stands. Only where it doesn't are the following
    stretches searched again, ever more of them together. A task holds a few stretches, and more only of runs
    in which the beginning matters for long.
    """
    kind = rows.schema["run_uuid"].dataType.simpleString()
    rows = stage_table(rows.withColumn("chunk", chunk_id(F.col("time"), stretch_seconds)), f"{folder}/rows")
    no_state = F.lit(None).cast("array<double>")
    schema = f"run_uuid {kind}, robot_id int, {_FOUND}, {found}"
    arrow = arrow_schema(rows.sparkSession, schema)

    def searched(some: DataFrame, width: int, name: str) -> DataFrame:
        grouped = some.withColumn("part", F.floor(F.col("chunk") / width))
        return stage_table(map_series(grouped, [*KEYS, "part"], ["time"], lambda t, s: _searched(t, s, search, mark, arrow), schema),
                           f"{folder}/{name}")

    results = searched(rows.withColumn("state", no_state), 1, "0")
    width, turn = 1, 0
    by_time = Window.partitionBy(*KEYS).orderBy("chunk")
    while True:
        turn += 1
        part = F.floor(F.col("chunk") / width)
        linked = results.select(*KEYS, "chunk", part.alias("part"), "mark_in", F.lag("mark_out", 1, 0).over(by_time).alias("mark"),
                                F.lag("state").over(by_time).alias("state"))
        stale = stage_table(linked.where("mark_in <> mark").select(*KEYS, "part").distinct(), f"{folder}/stale-{turn}")
        if stale.isEmpty():
            return results
        # The first stretch of each such group brings the state that the one before it ended in.
        first = linked.groupBy(*KEYS, "part").agg(F.min_by(F.struct("chunk", "state"), "chunk").alias("first"))
        entry = first.select(*KEYS, "part", "first.*").where("state IS NOT NULL")
        again = rows.withColumns({"state": no_state, "part": part}).unionByName(entry, allowMissingColumns=True)
        new = searched(again.join(stale, [*KEYS, "part"], "left_semi").drop("part"), width, str(turn))
        kept = results.withColumn("part", part).join(stale, [*KEYS, "part"], "left_anti").drop("part")
        results = stage_table(kept.unionByName(new), f"{folder}/found-{turn}")
        width *= JOINED
