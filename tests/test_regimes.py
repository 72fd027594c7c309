"""Segments of steady force against all possible divisions, and against one search through the whole run."""

import datetime as dt
import random

import numpy as np
import pytest

from cellmetry.operators.regimes import PENALTY, LevelSearch, regime_segments


def cheapest_division(values):
    """First positions of the segments with the least cost, then the fewest, found by trying every last segment."""
    best = [(0.0, 0, None)]
    for end in range(1, len(values) + 1):
        tried = []
        for start in range(end):
            part = np.array(values[start:end])
            cost = best[start][0] + ((part - part.mean()) ** 2).sum() + PENALTY
            tried.append((round(cost, 5), best[start][1] + 1, start))
        best.append(min(tried))
    starts, at = [], len(values)
    while at:
        at = best[at][2]
        starts.insert(0, at)
    return starts


def searched(values):
    search = LevelSearch(PENALTY)
    parents = [search.add(i, v) for i, v in enumerate(values)]
    starts, at = [], search.best
    while at is not None:
        starts.insert(0, at)
        at = parents[at]
    return starts


def some_forces(rng, n, noise):
    level, forces = 1000, []
    for _ in range(n):
        if rng.random() < 0.1:
            level = rng.randrange(0, 40) * 50
        forces.append(float(level) + (rng.gauss(0, noise) if noise else 0.0))
    return forces


def test_search_finds_the_cheapest_division():
    rng = random.Random(3)
    for k in range(150):
        values = some_forces(rng, rng.randrange(1, 40), (0, 20, 80)[k % 3])
        assert searched(values) == cheapest_division(values)
        assert searched([v + 512 for v in values]) == searched(values)


def test_equal_costs_give_the_fewest_segments():
    assert searched([0.0, 0.0, 100.0, 100.0]) == [0]
    assert searched([0.0, 0.0, 101.0, 101.0]) == [0, 2]


@pytest.mark.parametrize("stretch_seconds", [0.05, 0.3, 300.0])
def test_stretches_give_the_division_of_the_whole_run(spark, stretch_seconds):
    rng = random.Random(5)
    start = dt.datetime(2030, 6, 18, 10)
    rows, expected = [], set()
    for run, n in ((1.0, 150), (2.0, 1), (3e19, 90), (4.0, 120)):
        forces = [some_forces(rng, n, 30), [700.0 + rng.gauss(0, 5) for _ in range(n)]]  # the second robot keeps its level
        times = [start + dt.timedelta(milliseconds=10 * i + (2000 if i > 70 else 0)) for i in range(n)]
        rows += [(run, *r) for r in zip(times, *forces)]
        for robot, values in enumerate(forces, 1):
            starts = cheapest_division(values)
            for a, b in zip(starts, [*starts[1:], n]):
                expected.add((run, robot, times[a], times[b - 1], b - a, round(sum(values[a:b]) / (b - a), 6)))
    rows += [(5.0, start, None, 3.0)]
    expected.add((5.0, 2, start, start, 1, 3.0))
    rng.shuffle(rows)
    features = spark.createDataFrame(rows, "run_uuid double, time timestamp, f1 double, f2 double")
    got = regime_segments(features, stretch_seconds=stretch_seconds).collect()
    assert {(*tuple(r)[:5], round(r.mean_force, 6)) for r in got} == expected
    assert len(got) == len(expected)


def test_no_rows_give_no_segments(spark):
    assert regime_segments(spark.createDataFrame([], "run_uuid double, time timestamp, f1 double, f2 double")).count() == 0
