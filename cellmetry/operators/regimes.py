"""Runs split where the force on a robot changes its level."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellmetry.operators.series import map_series, microseconds
from cellmetry.operators.stretches import KEYS, arrow_schema, search_stretches
from cellmetry.sources.sinks import shared_dir
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

#: What a further segment costs, in squared force.
PENALTY = 10_000.0

#: Runs are first cut into stretches of this length, each searched alone.
STRETCH_SECONDS = 300.0

#: Costs that differ by less count as equal; the fewest segments then win.
TIE = 1e-6

# A candidate for the start of the last segment: its time, the cost of all before it, and count, mean, squared deviations
# of the values since, and the number of segments up to it.
_START, _BEFORE, _N, _MEAN, _SQUARES, _SEGMENTS = range(6)


class LevelSearch:
    """The cheapest division of a growing series into segments of steady level.

    ``pieces`` cuts the line of all levels the last segment could have into intervals, each with the candidate start that is
    cheapest there. A start that is cheapest nowhere can never win later and is forgotten, so few are left at any time.
    The search can stop after any value and go on elsewhere from its ``state``.
    """

    def __init__(self, penalty: float, state: list | None = None):
        self.penalty = penalty
        self.best = None
        first = [math.nan, penalty, 0, 0.0, 0.0, 1]
        self.pieces = [(-math.inf, math.inf, first)]
        if state:
            n = int(state[1])
            starts = [state[2 + 6 * i:8 + 6 * i] for i in range(n)]
            rest = state[2 + 6 * n:]
            self.best = state[0]
            self.pieces = [(a, b, starts[int(i)]) for a, b, i in zip(rest[::3], rest[1::3], rest[2::3])]

    def add(self, time: float, value: float) -> float | None:
        """Take up the next value; returns the start of the last segment of the best division before it."""
        before, penalty = self.best, self.penalty
        low, best, seen = math.inf, None, set()
        for _, _, c in self.pieces:
            if id(c) in seen:
                continue
            seen.add(id(c))
            if not c[_N]:
                c[_START] = time
            c[_N] += 1
            off = value - c[_MEAN]
            c[_MEAN] += off / c[_N]
            c[_SQUARES] += off * (value - c[_MEAN])
            cost = c[_BEFORE] + c[_SQUARES]
            if cost < low - TIE or (cost <= low + TIE and c[_SEGMENTS] < best[_SEGMENTS]):
                low, best = cost, c
        self.best = best[_START]
        level = low + penalty
        new = [math.nan, level, 0, 0.0, 0.0, best[_SEGMENTS] + 1]
        pieces = []
        open_from = None  # where an interval begins in which a new segment is cheapest
        for a, b, c in self.pieces:
            room = level + TIE - c[_BEFORE] - c[_SQUARES]
            if room > 0:
                reach = math.sqrt(room / c[_N])
                left, right = max(a, c[_MEAN] - reach), min(b, c[_MEAN] + reach)
                if left < right:
                    if open_from is None and left > a:
                        open_from = a
                    if open_from is not None:
                        pieces.append((open_from, left, new))
                    pieces.append((left, right, c))
                    open_from = right if right < b else None
                    continue
            if open_from is None:
                open_from = a
        if open_from is not None:
            pieces.append((open_from, math.inf, new))
        self.pieces = pieces
        return before

    def starts(self) -> list[list]:
        return list({id(c): c for _, _, c in self.pieces}.values())

    def state(self) -> list[float]:
        """All that the search goes on from, as numbers; costs and segments are counted from the best division's."""
        starts = self.starts()
        place = {id(c): i for i, c in enumerate(starts)}
        new = next(c for c in starts if not c[_N])  # no start that has values is cheapest at all levels
        cost, segments = new[_BEFORE] - self.penalty, new[_SEGMENTS] - 1
        flat = [self.best, float(len(starts))]
        for c in starts:
            flat += [c[_START], round(c[_BEFORE] - cost, 6), c[_N], c[_MEAN], c[_SQUARES], c[_SEGMENTS] - segments]
        for a, b, c in self.pieces:
            flat += [a, b, place[id(c)]]
        return [float(x) for x in flat]


def _mark(state: list) -> int:
    """A number that tells states apart by their candidate starts and costs, from which all else follows."""
    n = int(state[1])
    kept = sorted((str(state[2 + 6 * i]), state[3 + 6 * i], state[7 + 6 * i]) for i in range(n))
    return int.from_bytes(hashlib.blake2b(repr((state[0], kept)).encode(), digest_size=8).digest(), "little", signed=True)


_FOUND = ("n long, total double, last_time long, starts array<long>, parents array<long>, n_before array<long>, "
          "total_before array<double>, time_before array<long>")


def _search(stretch: pa.Table, state: list | None, penalty: float) -> tuple[list, tuple]:
    """Search one stretch on from ``state``: the state after it, and the starts within it that may still matter."""
    times, values = microseconds(stretch["time"]).tolist(), stretch["force"].to_pylist()
    search = LevelSearch(penalty, state)
    parents = [search.add(t, v) for t, v in zip(times, values)]
    place = {t: i for i, t in enumerate(times)}
    kept, todo = set(), [search.best, *(c[_START] for c in search.starts() if c[_N])]
    while todo:
        at = place.get(todo.pop())
        if at is not None and at not in kept:
            kept.add(at)
            todo.append(parents[at])
    kept = sorted(kept)
    totals = np.append(0.0, np.cumsum(values))
    after = search.state()
    return after, (len(times), float(totals[-1]), times[-1], [times[i] for i in kept],
                   [None if parents[i] is None else int(parents[i]) for i in kept], kept, totals[kept].tolist(),
                   [times[i - 1] if i else None for i in kept])


def _divided(table: pa.Table, starts: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The segments of each series, from its last stretch back to its first."""
    rows = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        stretches = table.slice(a, b - a).to_pylist()
        wanted, end, n, total = int(stretches[0]["state"][0]), None, 0, 0.0
        for s in stretches:
            end = s["last_time"] if end is None else end
            upper_n, upper_total = s["n"], s["total"]
            place = {t: i for i, t in enumerate(s["starts"])}
            while wanted in place:
                i = place[wanted]
                n, total = n + upper_n - s["n_before"][i], total + upper_total - s["total_before"][i]
                rows.append((s["run_uuid"], s["robot_id"], wanted, end, n, total / n))
                upper_n, upper_total, end, n, total = s["n_before"][i], s["total_before"][i], s["time_before"][i], 0, 0.0
                wanted = s["parents"][i]
            n, total = n + upper_n, total + upper_total
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def regime_segments(features: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, penalty: float = PENALTY,
                    stretch_seconds: float = STRETCH_SECONDS) -> DataFrame:
    """Each run and robot divided into segments of steady force, with the least cost of all divisions.

    The cost is the sum of squared differences between each row's force (``f1``, ``f2``) and its segment's mean, plus ``penalty``
    for every segment; of equal costs the fewest segments win. Rows whose force is null are left out.

    Stretches of a run are searched side by side, as a change of level makes what lies before it irrelevant; see
    :func:`search_stretches`. The result is that of one search through the whole run.
    """
    kind = features.schema["run_uuid"].dataType.simpleString()
    forces = F.explode(F.array(*[F.struct(F.lit(r).alias("robot_id"), F.col(f"f{r}").alias("force")) for r in spec.robots]))
    rows = features.select("run_uuid", "time", forces.alias("_")).select("run_uuid", "_.*", "time").where("force IS NOT NULL")
    found = search_stretches(rows, lambda t, state: _search(t, state, penalty), _mark, _FOUND, stretch_seconds,
                             shared_dir(features.sparkSession, "regimes"))
    result = f"run_uuid {kind}, robot_id int, start_time long, end_time long, n_bins long, mean_force double"
    schema = arrow_schema(features.sparkSession, result)
    back = found.withColumn("back", -F.col("chunk"))
    segments = map_series(back, KEYS, ["back"], lambda t, s: _divided(t, s, schema), result)
    return segments.withColumns({c: F.timestamp_micros(c) for c in ("start_time", "end_time")})

