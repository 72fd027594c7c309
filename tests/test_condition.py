"""Vibration, force models and lenient reading of quarantined rows against plain computations."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cellmetry.operators.interpolation import FORCE_CHANNELS, force_vibration, interpolate_grid, strongest_vibration
from cellmetry.operators.load import force_motion_model
from cellmetry.operators.recovery import parse_lenient_time
from cellmetry.spec import CHANNELS


def test_vibration_matches_the_plain_sums():
    rng = np.random.default_rng(5)
    n = np.arange(100)
    waves = [3 * np.sin(2 * np.pi * 7 * n / 100) + 0.2 * n + 40, rng.normal(size=100), np.full(100, 0.1), 5.0 - n / 7]
    mean, rms, hz, amplitude = strongest_vibration(np.array(waves))
    for i, x in enumerate(waves):
        u = x - np.polyval(np.polyfit(n, x, 1), n)
        a = [abs((u * np.exp(-2j * np.pi * k * n / 100)).sum()) / 50 for k in range(1, 50)]
        assert np.isclose(mean[i], x.mean())
        if i < 2:
            assert hz[i] == np.argmax(a) + 1 and np.isclose(amplitude[i], max(a))
            assert np.isclose(rms[i], np.sqrt((u ** 2).mean()))
        else:
            assert (rms[i], hz[i], amplitude[i]) == (0, 0, 0)


def test_grid_takes_values_across_stretches(spark):
    """Gaps of up to a second are bridged, also where a run is split to be worked on side by side; rows are dealt out once."""
    start = dt.datetime(2030, 6, 18, 10)
    at = [58_995, 59_500, 60_400, 61_401]  # the last gap is a millisecond too long
    rows = [(start + dt.timedelta(milliseconds=ms), 5.0, *[float(ms)] * len(CHANNELS)) for ms in at]
    sparse = spark.createDataFrame(rows, f"time timestamp, run_uuid double, {', '.join(f'{c} double' for c in CHANNELS)}")
    grid = interpolate_grid(sparse)
    got = {round((r.time - start).total_seconds() * 1000): r.x_1 for r in grid.collect()}
    assert sorted(got) == list(range(59_000, 60_401, 10)) and all(abs(ms - x) < 1e-6 for ms, x in got.items())
    assert grid._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_vibration_needs_a_whole_second(spark):
    start = dt.datetime(2030, 6, 18, 10)
    rows = [(start + dt.timedelta(milliseconds=10 * i), 5.0, *[float(i % 4 + k) for k in range(6)]) for i in range(150)]
    grid = spark.createDataFrame(rows, ["time", "run_uuid", *FORCE_CHANNELS])
    got = force_vibration(grid.repartition(7)).collect()
    assert {(r.second, r.channel) for r in got} == {(start, c) for c in FORCE_CHANNELS}
    assert {r.dominant_hz for r in got} == {25}


def test_force_model_matches_least_squares(spark):
    rng = np.random.default_rng(6)
    v, a = rng.normal(size=(2, 50))
    f = 4 + 2 * v - 3 * a + rng.normal(size=50) / 10
    rows = [(1.0, *map(float, (v[i], a[i], f[i], 0, 0, f[i]))) for i in range(50)] + [(2.0, 1.0, 2.0, 3.0, 1.0, 5.0, 3.0)]
    got = {(r.run_uuid, r.robot_id): r for r in force_motion_model(
        spark.createDataFrame(rows, ["run_uuid", "v1", "a1", "f1", "v2", "a2", "f2"])).collect()}
    best, left = np.linalg.lstsq(np.column_stack([np.ones(50), v, a]), f, rcond=None)[:2]
    r = got[1.0, 1]
    assert np.allclose([r.intercept, r.speed_weight, r.acceleration_weight], best)
    assert np.isclose(r.rmse, np.sqrt(left[0] / 50)) and np.isclose(r.r_squared, 1 - left[0] / 50 / f.var())
    for key in ((1.0, 2), (2.0, 1), (2.0, 2)):  # a robot at rest, and a run of one row
        assert got[key][3:] == (None,) * 5


def test_lenient_times(spark):
    def at(*args):
        return dt.datetime(2030, 6, 18, *args)

    cases = {"2030-06-18 10:15:01": at(10, 15, 1), "2030-06-18T10:15:01.1239Z": at(10, 15, 1, 123000),
             "2030-06-18T10:15:01.5+02:00": at(8, 15, 1, 500000), "2030-06-18T00:15:01-18:00": at(18, 15, 1),
             "2030-06-18T10:15:01+18:01": None, "2030-06-18T10:15:01+02:60": None, "2030-06-18  10:15:01": None,
             "2030-02-30 10:15:01": None, "2030-06-18T24:00:00Z": None, "2030-06-18T10:15:01Z\n": None,
             "2030-06-18T10:15:01.Z": None, "": None, "junk": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.t for r in df.select("s", parse_lenient_time(F.col("s")).alias("t")).collect()} == cases
