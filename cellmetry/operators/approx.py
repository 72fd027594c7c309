"""Approximate summaries for very large inputs, and iterative sigma clipping of value bounds.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx`` and HyperLogLog++), so partial aggregates combine on
the map side and a single hot group never has to be gathered in one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, functions as F

from cellmetry.functions.ids import render_run_id_frame
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

#: Distinct counts estimated below this are counted exactly.
FEW_VALUES = 40

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_value_quantiles(clean: DataFrame, quantiles: tuple = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per (sensor type, field): exact count and approximate quantiles (rank error about 1/accuracy)."""
    g = clean.groupBy("sensor_type", "field").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("__q"))
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return g.select("sensor_type", "field", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_run_time_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: exact first and last time and an estimated count of distinct times."""
    g = clean.groupBy("run_uuid").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.approx_count_distinct("time", rsd).alias("n_times_approx"))
    gap = F.when(F.col("n_times_approx") > 1,
                 (F.unix_micros("last_time") - F.unix_micros("first_time")) / F.lit(1e6)
                 / (F.col("n_times_approx") - 1))
    return render_run_id_frame(g).select("run_uuid", "first_time", "last_time",
                    "n_times_approx", gap.alias("mean_gap_seconds"))


def approx_profile_distinct(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw column: exact null count (NaN counts as null) and estimated distinct non-null values.

    Columns that are estimated to hold few values are counted exactly in a second pass.
    """
    aggs = []
    for c, t in raw.dtypes:
        col = F.col(c)
        missing = col.isNull() | F.isnan(col) if t in ("double", "float") else col.isNull()
        present = F.when(~F.isnan(col), col) if t in ("double", "float") else col
        aggs += [F.count_if(missing).alias(f"{c}__null"), F.approx_count_distinct(present, rsd).alias(f"{c}__nd")]
    counts = raw.agg(*aggs).first().asDict()
    few = [c for c in raw.columns if counts[f"{c}__nd"] < FEW_VALUES]
    if few:
        exact = raw.agg(*[F.count_distinct(F.when(~F.isnan(c), F.col(c)) if t in ("double", "float") else F.col(c))
                          .alias(f"{c}__nd") for c, t in raw.dtypes if c in few])
        counts |= exact.first().asDict()
    rows = [(c, counts[f"{c}__null"], counts[f"{c}__nd"]) for c in raw.columns]
    return raw.sparkSession.createDataFrame(rows, "column string, n_null bigint, n_distinct_approx bigint")


def sigma_clipped_bounds(values: DataFrame, by: list, k: float = 3.0) -> DataFrame:
    """Iterative k-sigma clipping per group, as a loop of distributed aggregates.

    Each round computes count, mean and sample deviation of the values still
    kept, for the groups still active, in one aggregate whose result has one
    row per group. A group stops after the first round that drops nothing, or
    when fewer than two values remain. Every round reads ``values`` anew, so they
    should come from a table, with little work before them.
    """
    spark = values.sparkSession
    v = F.col("value")
    state = {}
    active = None
    history = {}
    for rnd in itertools.count(1):  # every round but a group's last drops a value, so this ends
        keep = F.lit(True)
        for key, (lo, hi) in history.items():
            match = F.lit(True)
            for c, x in zip(by, key):
                match = match & (F.col(c) == F.lit(x))
            keep = keep & (~match | ((v >= F.lit(lo)) & (v <= F.lit(hi))))
        kept = values.filter(keep)
        if active is not None:
            cond = F.lit(False)
            for key in active:
                m = F.lit(True)
                for c, x in zip(by, key):
                    m = m & (F.col(c) == F.lit(x))
                cond = cond | m
            kept = kept.filter(cond)
        rows = kept.groupBy(*by).agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                                     F.stddev_samp(v).alias("sd")).collect()
        nxt = []
        for r in rows:
            key = tuple(r[c] for c in by)
            prev = state.get(key)
            if prev is not None and (r["n"] == prev["n_kept"] or r["n"] < 2):
                if r["n"] < 2 and r["n"] != prev["n_kept"]:
                    state[key] = dict(rounds=prev["rounds"], n_kept=r["n"], mean=r["mean"], stddev=r["sd"])
                state[key]["done"] = True
                continue
            state[key] = dict(rounds=rnd, n_kept=r["n"], mean=r["mean"], stddev=r["sd"], done=False)
            if r["sd"] is None:
                state[key]["done"] = True
                continue
            lo, hi = history.get(key, (float("-inf"), float("inf")))
            history[key] = max(lo, r["mean"] - k * r["sd"]), min(hi, r["mean"] + k * r["sd"])
            nxt.append(key)
        active = nxt
        if not active:
            break
    schema = ", ".join(f"{c} string" for c in by) + \
        ", rounds int, n_kept bigint, mean double, stddev double, lower double, upper double"
    out = []
    for key, s in state.items():
        sd = s["stddev"]
        out.append((*key, s["rounds"], s["n_kept"], s["mean"], sd,
                    None if sd is None else s["mean"] - k * sd, None if sd is None else s["mean"] + k * sd))
    return spark.createDataFrame(out, schema)


def clip_candidates(raw: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Raw values eligible for clipping: known sensor and field texts, value neither null nor NaN."""
    return raw.filter(F.col("sensor_type").isin(*spec.sensors) & F.col("field").isin(*spec.fields)
                      & F.col("value").isNotNull() & ~F.isnan("value")) \
              .select("sensor_type", "field", "value")
