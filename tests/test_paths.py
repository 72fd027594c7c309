"""Simplified paths: nothing left out is too far off, and there are no more points than the smallest stricter choice."""

import datetime as dt
import math
import random

import pytest

from cellmetry.operators.paths import simplified_paths

START = dt.datetime(2030, 6, 18, 10)


def farthest(points, a, b):
    """How far the points between a and b are from even motion between these two."""
    (t0, *p0), (t1, *p1) = points[a], points[b]
    return max((math.dist(p, [u + (v - u) * (t - t0) / (t1 - t0) for u, v in zip(p0, p1)]) for t, *p in points[a + 1:b]), default=0.0)


def smallest_choice(points, limit):
    best = [1]
    for b in range(1, len(points)):
        best.append(min(best[a] + 1 for a in range(b) if farthest(points, a, b) <= limit))
    return best[-1]


def some_path(rng, n, noise):
    at, speed, time, points = [600.0, 500.0, -500.0], [0.0] * 3, 0, []
    for _ in range(n):
        time += rng.choice([9, 10, 11, 10, 400])
        if rng.random() < 0.1:
            speed = [rng.choice([0.0, rng.uniform(-2, 2)]) for _ in range(3)]
        at = [a + s for a, s in zip(at, speed)]
        points.append((time, *[a + rng.gauss(0, noise) for a in at]))
    return points


@pytest.mark.parametrize("stretch_seconds", [0.05, 1.0, 300.0])
def test_paths_stay_within_the_limit_with_few_points(spark, stretch_seconds):
    rng = random.Random(8)
    paths = {(run, robot): some_path(rng, n, noise) for run, n in ((1.0, 90), (2.0, 70), (3e19, 2), (4.0, 1))
             for robot, noise in ((1, 0.3), (2, 0.0))}
    rows = [(run, START + dt.timedelta(milliseconds=t), *([None] * 3 * (robot - 1)), *p, *([None] * 3 * (2 - robot)))
            for (run, robot), points in paths.items() for t, *p in points]
    rows.append((1.0, START, 1.0, None, 1.0, None, None, None))  # an incomplete point doesn't count
    rng.shuffle(rows)
    sparse = spark.createDataFrame(rows, "run_uuid double, time timestamp, " + ", ".join(f"{c}_{r} double" for r in (1, 2) for c in "xyz"))
    got = {}
    for r in simplified_paths(sparse, stretch_seconds=stretch_seconds).orderBy("time").collect():
        got.setdefault((r.run_uuid, r.robot_id), []).append((round((r.time - START).total_seconds() * 1000), r.x, r.y, r.z))
    assert set(got) == set(paths)
    for key, points in paths.items():
        kept = [points.index(p) for p in got[key]]
        assert kept[0] == 0 and kept[-1] == len(points) - 1 and len(set(kept)) == len(kept)
        assert all(farthest(points, a, b) <= 1 + 1e-9 for a, b in zip(kept, kept[1:]))
        assert len(kept) <= smallest_choice(points, 0.5)
    assert simplified_paths(sparse.limit(0)).count() == 0
