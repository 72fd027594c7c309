"""Clock offsets between encoder and load cell against plain correlations."""

import datetime as dt

import numpy as np

from cellmetry.operators.clocks import offset_sums, sensor_clock_offsets

CHANNELS = [f"{c}_{r}" for r in (1, 2) for c in ("x", "y", "z", "fx", "fy", "fz")]


def test_sums_equal_those_over_each_pair():
    rng = np.random.default_rng(2)
    motion, load = rng.normal(size=40), rng.normal(size=46)
    motion[[3, 17]], load[[0, 9, 10, 45]] = np.nan, np.nan
    got = offset_sums(motion, load, 3)
    for d in range(-3, 4):
        pairs = np.array([(m, load[t + d + 3]) for t, m in enumerate(motion) if not np.isnan(m + load[t + d + 3])])
        m, l = pairs.T
        plain = {"n": len(m), "m": m.sum(), "l": l.sum(), "mm": m @ m, "ll": l @ l, "ml": m @ l,
                 "m_min": m.min(), "m_max": m.max(), "l_min": l.min(), "l_max": l.max()}
        for name, value in plain.items():
            assert np.isclose(got[name][d + 3], value), (name, d)


def test_planted_delays_are_found_across_chunks(spark):
    rng = np.random.default_rng(4)
    n, start = 9000, dt.datetime(2030, 6, 18, 10, 0, 31)
    rows = []
    for run, delays in ((1.0, (12, -30)), (2.0, (0, 50))):
        path = np.cumsum(np.cumsum(rng.normal(size=(2, n + 200, 3)), axis=1), axis=1) / 100
        bend = np.zeros((2, n + 200))
        bend[:, 5:-5] = np.sqrt(((path[:, :-10] - 2 * path[:, 5:-5] + path[:, 10:]) ** 2).sum(2))
        for i in range(100, n + 100):
            if i % 1000 < 990:  # some grid points are missing
                values = [v for r in (0, 1) for v in (*path[r, i], 300 + bend[r, i - delays[r]], 0.0, 0.0)]
                rows.append((run, start + dt.timedelta(milliseconds=10 * i), *map(float, values)))
    # A robot at rest, and a run too short to tell.
    rows += [(3.0, start + dt.timedelta(milliseconds=10 * i), *[5.0] * 12) for i in range(500)]
    rows += [(4.0, *row[1:]) for row in rows[:60]]
    grid = spark.createDataFrame(rows, ["run_uuid", "time", *CHANNELS])
    got = {(r.run_uuid, r.robot_id): r for r in sensor_clock_offsets(grid).collect()}
    assert {k: r.offset_ms for k, r in got.items()} == {(1.0, 1): 120, (1.0, 2): -300, (2.0, 1): 0, (2.0, 2): 500}
    assert all(r.correlation > 0.999 and r.n_points > 8000 for r in got.values())
    assert sensor_clock_offsets(grid.limit(0)).count() == 0
