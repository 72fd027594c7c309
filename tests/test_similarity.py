"""Nearest runs by shape of motion against plain comparison of all pairs."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from cellmetry.operators.similarity import AXES, least_distances, run_outlines, run_similarity, warped_distances


def plain_outline(rows):
    rows = sorted(rows)
    first, last = rows[0][0], rows[-1][0]
    points = [max(r for r in rows if (r[0] - first) * 100 <= j * (last - first))[1] for j in range(101)]
    means = [sum(p[k] for p in points) / 101 for k in range(6)]
    return [[v - m for v, m in zip(p, means)] for p in points]


def plain_distance(a, b):
    cost = {(-1, -1): 0.0}
    for i in range(len(a)):
        for j in range(len(b)):
            before = min(cost.get(p, math.inf) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
            cost[i, j] = before + math.dist(a[i], b[j])
    return cost[len(a) - 1, len(b) - 1]


def some_run(rng, n):
    at, rows, time = [rng.uniform(-100, 100) for _ in AXES], [], 0
    for _ in range(n):
        time += rng.choice([10_000, 10_000, 700_000])
        at = [v + rng.gauss(0, 5) for v in at]
        rows.append((time, at))
    return rows


def test_lower_bound_never_exceeds_the_distance():
    rng = np.random.default_rng(1)
    outlines = rng.normal(0, 10, (30, 101, 6)).cumsum(axis=1)
    for one in outlines[:5]:
        distances = warped_distances(one, outlines)
        assert (least_distances(one, outlines) <= distances + 1e-9).all()
    assert distances[7] == pytest.approx(plain_distance(one.tolist(), outlines[7].tolist()))


@pytest.mark.parametrize("block_runs", [3, 1000])
def test_nearest_runs_equal_those_of_all_pairs(spark, block_runs):
    rng = random.Random(6)
    runs = {str(i): some_run(rng, rng.randrange(2, 150)) for i in range(9)}
    runs["9"] = [(t + 5_000_000, [v + 3 for v in p]) for t, p in runs["4"]]  # the same motion elsewhere, and once more
    runs["10"] = runs["9"]
    outlines = {run: plain_outline(rows) for run, rows in runs.items()}
    start = dt.datetime(2030, 6, 18)
    rows = [(run, start + dt.timedelta(microseconds=t), *p) for run, points in runs.items() for t, p in points]
    rows.append(("single", start, *[0.0] * 6))
    rng.shuffle(rows)
    aligned = spark.createDataFrame(rows, "run_uuid string, time timestamp, " + ", ".join(f"{a} double" for a in AXES))
    got = {}
    for r in run_similarity(run_outlines(aligned), block_runs=block_runs).orderBy("run_uuid", "rank").collect():
        got.setdefault(r.run_uuid, []).append((r.rank, r.other_run_uuid, r.distance))
    assert set(got) == set(runs)
    for run, found in got.items():
        distances = {other: plain_distance(outlines[run], outlines[other]) for other in runs if other != run}
        assert [f[0] for f in found] == [1, 2, 3]
        assert [f[2] for f in found] == pytest.approx(sorted(distances.values())[:3], abs=1e-6)
        assert all(f[2] == pytest.approx(distances[f[1]], abs=1e-6) for f in found)


def test_equal_runs_rank_by_id_and_few_runs_give_few_rows(spark):
    start = dt.datetime(2030, 6, 18)
    rows = [(run, start + dt.timedelta(seconds=s), *[float(s * k) for k in range(6)]) for run in ("7", "10", "8") for s in range(4)]
    outlines = run_outlines(spark.createDataFrame(rows, "run_uuid string, time timestamp, " + ", ".join(f"{a} double" for a in AXES)))
    got = {tuple(r) for r in run_similarity(outlines).collect()}
    assert got == {("7", 1, "10", 0.0), ("7", 2, "8", 0.0), ("10", 1, "7", 0.0), ("10", 2, "8", 0.0), ("8", 1, "10", 0.0), ("8", 2, "7", 0.0)}
    assert run_similarity(outlines.limit(0)).count() == 0
