"""Smoothed motion against the least-squares problem solved as one dense system."""

import datetime as dt

import numpy as np
import pytest

from cellmetry.operators import smoothing


def slow_derivatives(t, y, stiffness):
    """Position, speed and acceleration at every time as unknowns; the path between two times is the smoothest one."""
    n = len(t)
    rows, right = [np.eye(3 * n)[0::3]], [y]
    for i, h in enumerate(np.diff(t)):
        drift = np.array([[1, h, h * h / 2], [0, 1, h], [0, 0, 1]])
        spread = np.array([[h**5 / 20, h**4 / 8, h**3 / 6], [h**4 / 8, h**3 / 3, h**2 / 2], [h**3 / 6, h**2 / 2, h]])
        part = np.zeros((3, 3 * n))
        part[:, 3 * i:3 * i + 3], part[:, 3 * i + 3:3 * i + 6] = -drift, np.eye(3)
        rows.append(np.sqrt(stiffness) * np.linalg.inv(np.linalg.cholesky(spread)) @ part)
        right.append(np.zeros((3, y.shape[1])))
    found = np.linalg.lstsq(np.vstack(rows), np.vstack(right), rcond=None)[0]
    return found[1::3], found[2::3]


@pytest.mark.parametrize("n", [3, 4, 5, 6, 40])
@pytest.mark.parametrize("stiffness", [1e-6, 1e-2])
def test_splines_equal_the_dense_solution(n, stiffness):
    rng = np.random.default_rng(n)
    t = np.cumsum(rng.choice([0.01, 0.02, 0.011, 0.3], n))
    t -= t[0]
    y = rng.normal(size=(n, 3)) + np.outer(t, [1, -2, 30])
    spline = smoothing.Spline(t, y, stiffness)
    got = spline.derivatives(smoothing.solve_banded([spline.bands], [spline.target])[0])
    for a, b in zip(got, slow_derivatives(t, y, stiffness)):
        assert np.allclose(a, b, rtol=1e-5, atol=1e-5 * np.abs(b).max())


def test_constant_acceleration_is_kept():
    t = np.sort(np.random.default_rng(1).uniform(0, 50, 3000).round(3))
    t = np.unique(t)
    y = np.stack([3 * t, 2 * t ** 2, 5 - t ** 2], 1)
    spline = smoothing.Spline(t, y, 1e-6)
    speed, acceleration = spline.derivatives(smoothing.solve_banded([spline.bands], [spline.target])[0])
    assert np.allclose(acceleration, [0, 4, -2], atol=1e-4)
    assert np.allclose(speed, np.stack([np.full_like(t, 3), 4 * t, -2 * t], 1), atol=1e-4)


def test_chunks_give_the_result_of_the_whole_path(spark):
    rng = np.random.default_rng(3)
    start = dt.datetime(2030, 6, 18, 10, 0, 7)
    at = np.cumsum(np.concatenate([rng.choice([1, 9, 10, 11, 20], 1500), [1500], rng.choice([800, 1000, 990], 80), [1001, 5], [4000]]))
    rows = []
    for i, ms in enumerate(at.tolist()):
        place = [1000 + 300 * np.sin(ms / 900), 500 + ms / 50, -100 + rng.normal()]
        rows.append((5.0, start + dt.timedelta(milliseconds=ms), *map(float, place), *([None] * 3 if i % 2 else map(float, place))))
    sparse = spark.createDataFrame(rows, "run_uuid double, time timestamp, " + ", ".join(f"{c}_{r} double" for r in (1, 2) for c in "xyz"))
    cut, whole = (smoothing.smoothed_kinematics(sparse, stretch_seconds=s).orderBy("robot_id", "time").collect()
                  for s in (7.0, 100_000.0))
    assert [r[:3] for r in cut] == [r[:3] for r in whole] and len(cut) > 2000
    for k in (3, 4):
        a, b = np.array([r[k] for r in cut]), np.array([r[k] for r in whole])
        assert np.abs(a - b).max() < 1e-7 * b.max()
    assert smoothing.smoothed_kinematics(sparse.limit(0)).count() == 0
