import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cellmetry.operators.kinematics import run_features
from cellmetry.operators.reshape import align_bins, fill_neighbor_mean, sparse_wide
from cellmetry.operators.runs import path_steps, run_statistics
from cellmetry.operators.sequence import earliest_per_key, with_lags, with_neighbors
from cellmetry.spec import CHANNELS

T0 = dt.datetime(2030, 6, 18, 0, 0, 0)


def ms(n):
    return T0 + dt.timedelta(milliseconds=n)


def wide(spark, rows):
    cols = ["time", "run_uuid"] + list(CHANNELS)
    schema = "time timestamp, run_uuid double, " + ", ".join(f"{c} double" for c in CHANNELS)
    full = []
    for t, run, vals in rows:
        full.append((t, run, *[None if vals.get(c) is None else float(vals[c]) for c in CHANNELS]))
    return spark.createDataFrame(full, schema).select(*cols)


def const_others(pos1, force1=(-3.0, 4.0, -12.0)):
    v = {"x_1": pos1[0], "y_1": pos1[1], "z_1": pos1[2], "x_2": 1000.0, "y_2": 500.0, "z_2": -500.0,
         "fx_1": force1[0], "fy_1": force1[1], "fz_1": force1[2], "fx_2": 1.0, "fy_2": 1.0, "fz_2": 1.0}
    return v


@pytest.mark.parametrize("chunk", [None, 0.005, 60.0])
def test_hand_computed_kinematics(spark, chunk):
    aligned = wide(spark, [(ms(0), 1.0, const_others((1000, 500, -500))),
                           (ms(10), 1.0, const_others((1003, 504, -500))),
                           (ms(30), 1.0, const_others((1003, 504, -488)))])
    out = sorted(run_features(aligned, chunk_seconds=chunk).collect(), key=lambda r: r.time)
    assert out[0].prev_time is None and out[0].time_diff is None
    assert (out[0].vx_1, out[0].ax_1, out[0].v1, out[0].a1) == (0.0, 0.0, 0.0, 0.0)
    assert out[1].time_diff == pytest.approx(0.01)
    assert (out[1].vx_1, out[1].vy_1, out[1].vz_1) == pytest.approx((300, 400, 0))
    assert out[1].v1 == pytest.approx(500) and out[1].a1 == pytest.approx(50000)
    assert out[2].time_diff == pytest.approx(0.02) and out[2].v1 == pytest.approx(600)
    assert (out[2].ax_1, out[2].ay_1, out[2].az_1) == pytest.approx((-15000, -20000, 30000))
    assert out[2].a1 == pytest.approx(39051.248, rel=1e-6)
    assert out[0].f1 == pytest.approx(13)


def test_statistics_distance_and_runtime(spark):
    sparse = wide(spark, [(ms(900), 1.0, {"x_1": 0.0, "y_1": 0.0, "z_1": 0.0}),
                          (ms(1000), 1.0, {"x_1": 3.0, "y_1": 4.0}),
                          (ms(1050), 1.0, {"x_1": 3.0, "y_1": 4.0, "z_1": 0.0}),
                          (ms(1100), 1.0, {"x_1": 3.0, "y_1": 4.0, "z_1": 12.0, "x_2": 1.0, "y_2": 1.0,
                                           "z_2": 1.0}),
                          (ms(1000), 2.0, {"x_2": 1.0, "y_2": 1.0, "z_2": 1.0}),
                          (ms(1005), 2.0, {"x_2": 1.0, "y_2": 1.0, "z_2": 1.0})])
    stats = {r.run_uuid: r for r in run_statistics(sparse, chunk_seconds=0.01).collect()}
    assert stats[1.0].total_runtime_seconds == 1
    assert stats[1.0].total_distance_robot_1 == pytest.approx(17.0)
    assert stats[1.0].total_distance_robot_2 is None
    assert stats[2.0].total_distance_robot_1 is None
    assert stats[2.0].total_distance_robot_2 == 0.0


def test_fill_neighbor_mean_example(spark):
    vals = [None, 2.0, None, None, 8.0, None]
    sparse = wide(spark, [(ms(i * 7), 1.0, {"x_1": v}) for i, v in enumerate(vals)])
    for chunk in (None, 0.01, 60.0):
        got = [r.x_1 for r in sorted(fill_neighbor_mean(sparse, chunk_seconds=chunk).collect(),
                                     key=lambda r: r.time)]
        assert got == [None, 2.0, 5.0, 5.0, 8.0, None]


def test_alignment_first_value_and_min(spark):
    clean_schema = "time timestamp, value double, field string, robot_id int, run_uuid double, sensor_type string"
    rows = []
    for c in CHANNELS:
        f, r = c.rsplit("_", 1)
        rows.append((ms(1), 5.0, f, int(r), 1.0, "encoder"))
    rows += [(ms(2), 700.0, "x", 1, 1.0, "encoder"), (ms(3), 600.0, "x", 1, 1.0, "encoder"),
             (ms(2), 650.0, "y", 1, 1.0, "encoder"), (ms(2), 640.0, "y", 1, 1.0, "encoder")]
    clean = spark.createDataFrame(rows, clean_schema)
    sparse = sparse_wide(clean)
    y_at_2 = sparse.filter(F.col("time") == ms(2)).first().y_1
    assert y_at_2 == 640.0
    aligned = align_bins(sparse).collect()
    assert len(aligned) == 1 and aligned[0].x_1 == 5.0
    assert align_bins(sparse.filter(F.col("time") != ms(1))).count() == 0
    no_x = clean.filter(F.col("time") != ms(1)).unionByName(
        clean.filter((F.col("time") == ms(1)) & (F.col("field") != "x")))
    assert align_bins(sparse_wide(no_x)).count() == 0


def _random_series(spark, seed, n_runs=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for run in range(n_runs):
        t = 0
        for _ in range(n):
            t += rnd.choice([1, 2, 7, 10, 10, 10, 900, 5000])
            rows.append((ms(t), float(run), rnd.choice([None, rnd.uniform(-5, 5)]), rnd.uniform(0, 10)))
    return spark.createDataFrame(rows, "time timestamp, run double, a double, b double")


@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_windows_equal_plain(spark, seed):
    df = _random_series(spark, seed)
    plain = with_lags(df, ["run"], "time", ["a", "b"], n=2, chunk_seconds=None)
    key = lambda r: (r.run, r.time)
    expected = sorted(plain.collect(), key=key)
    for chunk in (0.003, 0.05, 1.0, 3600.0):
        got = sorted(with_lags(df, ["run"], "time", ["a", "b"], n=2, chunk_seconds=chunk).collect(), key=key)
        assert got == expected, chunk
    nb_plain = sorted(with_neighbors(df, ["run"], "time", ["a"], chunk_seconds=None).collect(), key=key)
    for chunk in (0.003, 0.5):
        assert sorted(with_neighbors(df, ["run"], "time", ["a"], chunk_seconds=chunk).collect(),
                      key=key) == nb_plain
    glob = with_lags(df.select("time").distinct(), [], "time", [], n=1, chunk_seconds=0.02).collect()
    times = sorted({r.time for r in df.collect()})
    prev = {t: p for p, t in zip([None] + times[:-1], times)}
    assert all(prev[r.time] == r.time__lag1 for r in glob)


def test_earliest_per_key(spark):
    df = _random_series(spark, 3)
    got = earliest_per_key(df, ["run"], "time", 50, chunk_seconds=0.01)
    for run, rows in ((r, [x for x in got.collect() if x.run == r]) for r in (0.0, 1.0, 2.0)):
        times = sorted(x.time for x in df.filter(F.col("run") == run).collect())[:50]
        assert sorted(x.time for x in rows) == times


def test_path_is_at_least_displacement(spark):
    rnd = random.Random(5)
    rows = [(ms(i * 3), 1.0, {"x_1": rnd.uniform(0, 9), "y_1": rnd.uniform(0, 9), "z_1": rnd.choice([None, 1.0])})
            for i in range(200)]
    sparse = wide(spark, rows)
    steps = path_steps(sparse, chunk_seconds=0.05).collect()
    pts = sorted([(t, v) for t, _, v in rows if v["z_1"] is not None], key=lambda p: p[0])
    first, last = pts[0][1], pts[-1][1]
    disp = math.dist((first["x_1"], first["y_1"], first["z_1"]), (last["x_1"], last["y_1"], last["z_1"]))
    assert len(steps) == len(pts) - 1
    assert sum(s.step_distance for s in steps) >= disp - 1e-9


@pytest.mark.parametrize("chunk", [0.004, 0.05, 3600.0])
def test_chunk_partials_combine_to_run_statistics(spark, chunk):
    from cellmetry.operators.runs import chunk_partials, statistics_from_partials
    rnd = random.Random(11)
    rows = []
    for run in (1.0, 2.0, 3.0):
        t = 0
        for i in range(150):
            t += rnd.choice([1, 3, 10, 40])
            vals = {}
            for r in (1, 2):
                if rnd.random() < 0.7 and not (run == 3.0 and r == 2):
                    vals.update({f"x_{r}": rnd.uniform(0, 9), f"y_{r}": rnd.uniform(0, 9),
                                 f"z_{r}": rnd.choice([None, rnd.uniform(0, 9)])})
            rows.append((ms(t), run, vals))
    rows.append((ms(5), 4.0, {"x_1": 1.0, "y_1": 1.0, "z_1": 1.0}))
    sparse = wide(spark, rows)
    direct = {r.run_uuid: r for r in run_statistics(sparse, chunk_seconds=None).collect()}
    combined = {r.run_uuid: r for r in statistics_from_partials(chunk_partials(sparse, chunk_seconds=chunk)).collect()}
    assert set(direct) == set(combined)
    for k, d in direct.items():
        c = combined[k]
        assert (c.run_start_time, c.run_stop_time, c.total_runtime_seconds) == \
               (d.run_start_time, d.run_stop_time, d.total_runtime_seconds)
        for f in ("total_distance_robot_1", "total_distance_robot_2"):
            assert (getattr(c, f) is None) == (getattr(d, f) is None)
            if getattr(d, f) is not None:
                assert getattr(c, f) == pytest.approx(getattr(d, f))
