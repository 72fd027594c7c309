import bisect
import os
import random

import pytest
from pyspark.sql import functions as F

from cellmetry.operators import approx as A
from cellmetry.operators.anomaly import fit_robust_model, score_bins
from cellmetry.plans import common
from cellmetry.operators import quality
from cellmetry.operators.reshape import sparse_wide
from cellmetry.operators.runs import run_statistics
from cellmetry.sources.sinks import publish_table


def test_publish_replaces_schema(spark, scratch):
    publish_table(spark.range(5).withColumn("b", F.lit(1)), "replaced_t", f"{scratch}/t")
    publish_table(spark.range(3), "replaced_t", f"{scratch}/t")
    t = spark.table("replaced_t")
    assert t.columns == ["id"] and t.count() == 3


def test_statistics_merge_is_idempotent(spark, small_dir, scratch):
    from cellmetry.plans.late import merge_statistics
    state, stats = f"{scratch}/state", f"{scratch}/stats"
    main = common.clean_internal(spark, small_dir, enforce=False)
    late = common.clean_internal(spark, small_dir, table="late_readings", enforce=False)
    merge_statistics(spark, main, state, stats)
    once = sorted(merge_statistics(spark, late, state, stats).collect())
    twice = sorted(merge_statistics(spark, late, state, stats).collect())
    together = sorted(quality.render_ids(run_statistics(sparse_wide(main.unionByName(late)))).collect())
    assert len(once) == len(together) > 0
    for a, b, c in zip(once, twice, together):
        assert a == b
        assert a[:4] == c[:4]
        for x, y in zip(a[4:], c[4:]):
            assert (x is None) == (y is None) and (x is None or x == pytest.approx(y))


def test_quantiles_meet_rank_bound(spark, small_dir):
    clean = common.clean_internal(spark, small_dir, enforce=False)
    got = A.approx_value_quantiles(clean).collect()
    groups = {}
    for r in clean.select("sensor_type", "field", "value").collect():
        groups.setdefault((r.sensor_type, r.field), []).append(r.value)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.sensor_type, r.field)])
        n = len(vals)
        assert r.n == n
        qs = [r.p01, r.p25, r.p50, r.p75, r.p99]
        assert qs == sorted(qs)
        for q, v in zip((0.01, 0.25, 0.5, 0.75, 0.99), qs):
            below, at_or_below = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_approx_distinct_within_bounds(spark, small_dir):
    raw = common.raw_readings(spark, small_dir)
    got = {r.column: r for r in A.approx_profile_distinct(raw).collect()}
    for c in raw.columns:
        col = F.col(c)
        present = raw.filter(col.isNotNull() & (~F.isnan(col) if c == "value" else F.lit(True)))
        exact = present.select(c).distinct().count()
        est = got[c].n_distinct_approx
        assert est == exact if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_anomaly_flags_held_out_spikes(spark):
    rnd = random.Random(7)
    normal = [(float(i), "1", rnd.gauss(100, 5), rnd.gauss(50, 3)) for i in range(2000)]
    held_out = [(float(i), "2", rnd.gauss(100, 5), rnd.gauss(50, 3)) for i in range(500)]
    spikes = {10, 77, 300}
    held_out = [(t, r, v * (8 if int(t) in spikes else 1), a) for t, r, v, a in held_out]
    df = spark.createDataFrame(normal + held_out, "time double, run_uuid string, v1 double, a1 double")
    model = fit_robust_model(df, ("v1", "a1"), train_runs=spark.createDataFrame([("1",)], "run_uuid string"))
    flagged = {int(r.time) for r in score_bins(df.filter("run_uuid = '2'"), model).collect() if r.is_anomalous}
    assert flagged == spikes


def test_anomaly_model_without_training_runs_is_empty(spark):
    df = spark.createDataFrame([(1.0, "1", 1.0, 1.0)], "time double, run_uuid string, v1 double, a1 double")
    none = spark.createDataFrame([], "run_uuid string")
    assert fit_robust_model(df, ("v1", "a1"), train_runs=none) == {}
    scored = score_bins(df, {}).collect()
    assert scored[0].score == 0.0 and scored[0].is_anomalous is False


def test_sigma_clipping_matches_brute_force(spark, small_dir):
    import numpy as np
    raw = common.raw_readings(spark, small_dir)
    values = A.clip_candidates(raw)
    got = {(r.sensor_type, r.field): r for r in A.sigma_clipped_bounds(values, ["sensor_type", "field"]).collect()}
    groups = {}
    for r in values.collect():
        groups.setdefault((r.sensor_type, r.field), []).append(r.value)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        v, rounds = np.array(vals), 0
        while True:
            rounds += 1
            if len(v) < 2:
                break
            m, sd = v.mean(), v.std(ddof=1)
            keep = v[(v >= m - 3 * sd) & (v <= m + 3 * sd)]
            if len(keep) == len(v):
                break
            v = keep
            if len(v) < 2:
                break
        r = got[key]
        assert (r.rounds, r.n_kept) == (rounds, len(v))
        assert r.mean == pytest.approx(v.mean())


def test_sigma_clipping_single_value_group(spark):
    df = spark.createDataFrame([("encoder", "x", 5.0)], "sensor_type string, field string, value double")
    r = A.sigma_clipped_bounds(df, ["sensor_type", "field"]).first()
    assert (r.rounds, r.n_kept, r.mean, r.stddev, r.lower) == (1, 1, 5.0, None, None)
