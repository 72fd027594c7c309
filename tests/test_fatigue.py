"""Load cycles against plain rainflow counting, value by value."""

import datetime as dt
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from cellmetry.operators import fatigue
from cellmetry.spec import DEFAULT_SPEC


def slow_cycles(values, width=10):
    kept = []
    for v in values:
        if kept and kept[-1] == v:
            continue
        if len(kept) > 1 and (kept[-1] > kept[-2]) == (v > kept[-1]):
            kept.pop()
        kept.append(v)
    counts = Counter()
    k = 0
    while k + 3 < len(kept):
        a, b, c, d = kept[k:k + 4]
        if abs(b - c) <= abs(a - b) and abs(b - c) <= abs(c - d):
            counts[math.floor(abs(b - c) / width) * width] += 1
            del kept[k + 1:k + 3]
            k = 0
        else:
            k += 1
    for a, b in zip(kept, kept[1:]):
        counts[math.floor(abs(a - b) / width) * width] += 0.5
    return counts


def some_series(rng, n):
    kind = rng.randrange(4)
    if kind == 0:
        return [float(rng.randrange(-4, 5) * 10) for _ in range(n)]
    if kind == 1:
        return [rng.gauss(0, 100) for _ in range(n)]
    if kind == 2:
        return [(-1) ** i * float(i if i < n / 2 else n - i) * 7 for i in range(n)]
    return [5.0] * n


def test_cycles_of_many_series_equal_plain_counting():
    rng = random.Random(1)
    each = [some_series(rng, rng.randrange(1, 60)) for _ in range(300)]
    values, series = np.concatenate(each), np.repeat(np.arange(len(each)), [len(s) for s in each])
    left, ranges, owners = fatigue.take_cycles(values, series)
    for i, s in enumerate(each):
        got = Counter((np.floor(ranges[owners == i] / 10) * 10).astype(int).tolist())
        rest = values[left[series[left] == i]]
        for gap in np.abs(np.diff(rest)):
            got[math.floor(gap / 10) * 10] += 0.5
        assert got == slow_cycles(s)


@pytest.mark.parametrize("chunk_seconds,joined", [(0.05, 2), (0.7, 3), (60.0, 64)])
def test_chunks_give_the_cycles_of_the_whole_run(spark, monkeypatch, chunk_seconds, joined):
    monkeypatch.setattr(fatigue, "JOINED", joined)
    rng = random.Random(7)
    start = dt.datetime(2030, 6, 18, 10)
    rows, expected = [], {}
    for run in (1.0, 2.0, 3e19):
        columns = [some_series(rng, 200) for _ in fatigue.FORCES]
        columns = [[None if rng.random() < 0.1 else v for v in c] for c in columns]
        times, at = [], 0
        for _ in range(200):
            at += rng.choice([1, 10, 10, 10, 900])
            times.append(start + dt.timedelta(milliseconds=at))
        rows += [(run, t, *v) for t, v in zip(times, zip(*columns))]
        for name, c in zip(fatigue.FORCES, columns):
            expected |= {(run, name, k): n for k, n in slow_cycles([v for v in c if v is not None]).items()}
    rng.shuffle(rows)
    sparse = spark.createDataFrame(rows, "run_uuid double, time timestamp, " + ", ".join(f"{c} double" for c in fatigue.FORCES))
    got = fatigue.force_load_cycles(sparse, replace(DEFAULT_SPEC, chunk_seconds=chunk_seconds))
    assert {tuple(r)[:3]: r.n_cycles for r in got.collect()} == expected
    assert fatigue.force_load_cycles(sparse.limit(0)).count() == 0
