"""Runs compared with earlier ones, against plain medians."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from cellmetry.operators.health import run_health_report, run_measures, usual_and_spread


def plain(values):
    usual = statistics.median(values)
    return usual, statistics.median([abs(v - usual) for v in values])


def test_median_and_spread_of_sorted_values():
    rng = random.Random(2)
    for n in range(1, 120):
        values = sorted(rng.choice([float(rng.randrange(8)), rng.gauss(0, 5)]) for _ in range(n))
        assert usual_and_spread(np.array(values)) == pytest.approx(plain(values), abs=1e-12)


@pytest.mark.parametrize("block_runs", [1, 4, 1000])
def test_each_run_is_compared_with_those_that_began_before_it(spark, block_runs):
    rng = random.Random(4)
    start = dt.datetime(2030, 6, 18)
    runs = [(float(i), start + dt.timedelta(seconds=rng.randrange(20))) for i in range(30)]
    measures = [(run, robot, m, rng.gauss(100, 10) if run % 9 else 900.0) for run, _ in runs for robot in (1, 2)
                for m in ("mean_speed", "max_force", "vibration") if rng.random() < 0.9]
    measures = [(*m[:3], 5.0) if m[1:3] == (2, "vibration") else m for m in measures]  # never any spread
    began = dict(runs)
    expected = {}
    for run, robot, m, value in measures:
        earlier = [v for r, o, n, v in measures if (o, n) == (robot, m) and began[r] < began[run]]
        usual, spread = plain(earlier) if earlier else (None, None)
        score = (value - usual) / (1.4826 * spread) if len(earlier) >= 5 and spread else None
        expected[run, robot, m] = (value, len(earlier), usual, spread, score, score is not None and abs(score) > 3)
    got = run_health_report(spark.createDataFrame(measures, "run_uuid double, robot_id int, measure string, value double"),
                            spark.createDataFrame(runs, "run_uuid double, run_start_time timestamp"), block_runs).collect()
    assert len(got) == len(expected) and any(r.flagged for r in got)
    for r in got:
        assert tuple(r)[3:] == pytest.approx(expected[tuple(r)[:3]])


def test_measures_without_a_value_have_no_row(spark):
    peaks = spark.createDataFrame([(1.0, 1, None, 7.0), (1.0, 2, 3.0, 8.0)], "run_uuid double, robot_id int, mean_speed double, max_force double")
    vibration = spark.createDataFrame([(1.0, "fx_1", 2.0), (1.0, "fz_1", 4.0), (1.0, "fz_1", 3.0)], "run_uuid double, channel string, amplitude double")
    assert {tuple(r) for r in run_measures(peaks, vibration).collect()} == {
        (1.0, 1, "max_force", 7.0), (1.0, 2, "mean_speed", 3.0), (1.0, 2, "max_force", 8.0), (1.0, 1, "vibration", 4.0)}
