"""Per-run summaries: bounds, runtime, path length, dropouts and roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cellmetry.functions import distance3, seconds_between, utc_date
from cellmetry.operators.sequence import CHUNK_KEY, chunk_id, chunk_key, dealt_keys, with_lags
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec


def robot_points(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Complete position points (x, y, z all present) of each robot: run_uuid, robot_id, time, x, y, z."""
    each = F.array(*[F.struct(F.lit(int(r)).alias("robot_id"), *[F.col(f"{c}_{r}").alias(c) for c in "xyz"])
                     for r in spec.robots])
    return (sparse.select("run_uuid", "time", F.explode(each).alias("p"))
            .select("run_uuid", "p.robot_id", "time", "p.x", "p.y", "p.z").dropna(subset=["x", "y", "z"]))


def path_steps(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC,
               chunk_seconds: float | None = None) -> DataFrame:
    """Each robot's steps: distance from every point to the previous point of the same run and robot."""
    cs = spec.chunk_seconds if chunk_seconds is None else chunk_seconds
    pts = robot_points(sparse, spec)
    lagged = with_lags(pts, ["run_uuid", "robot_id"], "time", ["x", "y", "z"], n=1, chunk_seconds=cs)
    return lagged.filter(F.col("time__lag1").isNotNull()).select(
        "run_uuid", "robot_id", "time", F.col("time__lag1").alias("prev_time"),
        distance3(F.col("x__lag1"), F.col("y__lag1"), F.col("z__lag1"),
                  F.col("x"), F.col("y"), F.col("z")).alias("step_distance"))


def run_bounds(df: DataFrame, key: str = "run_uuid", time: str = "time") -> DataFrame:
    """Earliest and latest time of each run."""
    return df.groupBy(key).agg(F.min(time).alias("run_start_time"), F.max(time).alias("run_stop_time"))


def run_duration(start: Column, stop: Column) -> Column:
    """Runtime in whole seconds: both ends cut to the second before subtracting (0.9 s to 1.1 s gives 1)."""
    return (F.unix_seconds(stop) - F.unix_seconds(start)).cast("long")


def run_statistics(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC,
                   chunk_seconds: float | None = None) -> DataFrame:
    """One row per run: start and stop time, runtime in whole seconds, path length of each robot.

    Runtime cuts both ends to the whole second before subtracting. A robot's
    path length is null when the run has fewer than two complete points.
    """
    return statistics_from_partials(chunk_partials(sparse, spec, chunk_seconds), spec)


def run_dropouts(aligned: DataFrame, min_gap_seconds: float = 1.0,
                 chunk_seconds: float | None = 60.0) -> DataFrame:
    """Consecutive aligned bins of a run more than ``min_gap_seconds`` apart."""
    lagged = with_lags(aligned.select("run_uuid", "time"), ["run_uuid"], "time", [], n=1,
                       chunk_seconds=chunk_seconds)
    gap = seconds_between(F.col("time"), F.col("time__lag1"))
    return lagged.filter(gap > F.lit(float(min_gap_seconds))).select(
        "run_uuid", F.col("time__lag1").alias("gap_start"), F.col("time").alias("gap_end"),
        gap.alias("gap_seconds"))


def run_peak_kinematics(features: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Per run and robot: number of bins, mean and peak speed, peak acceleration and peak force."""
    each = F.array(*[F.struct(F.lit(int(r)).alias("robot_id"), F.col(f"v{r}").alias("speed"),
                              F.col(f"a{r}").alias("acc"), F.col(f"f{r}").alias("force")) for r in spec.robots])
    long = features.select("run_uuid", F.explode(each).alias("p")).select("run_uuid", "p.*")
    return long.groupBy("run_uuid", "robot_id").agg(
        F.count(F.lit(1)).alias("n_bins"), F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"), F.max("acc").alias("max_acceleration"),
        F.max("force").alias("max_force"))


def daily_run_summary(statistics: DataFrame) -> DataFrame:
    """Run statistics rolled up by the UTC date of each run's start."""
    return statistics.groupBy(utc_date(F.col("run_start_time")).alias("start_date")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("total_runtime_seconds").cast("long").alias("runtime_seconds"),
        F.sum("total_distance_robot_1").alias("distance_robot_1"),
        F.sum("total_distance_robot_2").alias("distance_robot_2"))


def chunk_partials(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC,
                   chunk_seconds: float | None = None) -> DataFrame:
    """Run statistics of each (run, time chunk), from which whole-run statistics are combined.

    Per chunk: earliest and latest sparse time and, for each robot, its number
    of complete points, first and last point, and the path length between the
    points inside the chunk. A chunk only needs its own rows, so new readings
    require recomputing just the chunks they fall into.
    """
    cs = spec.chunk_seconds if chunk_seconds is None else chunk_seconds
    robots = [str(r) for r in spec.robots]
    complete = {r: F.when(F.col(f"x_{r}").isNotNull() & F.col(f"y_{r}").isNotNull() & F.col(f"z_{r}").isNotNull(),
                          F.struct("time", *[F.col(f"{c}_{r}").alias(c) for c in "xyz"])) for r in robots}
    dealt = dealt_keys(sparse) if cs == spec.chunk_seconds else []
    rows = sparse.select("run_uuid", chunk_id(F.col("time"), cs).alias("chunk"), "time", *dealt,
                         *[point.alias(f"at{r}") for r, point in complete.items()])
    # By one text key, rows stay in the window's order for the sums; a floating-point run id would have them sorted again.
    rows = rows if dealt else rows.withColumn(CHUNK_KEY, chunk_key(F.col("chunk")))
    earlier = Window.partitionBy(CHUNK_KEY).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", *[F.last(f"at{r}", ignorenulls=True).over(earlier).alias(f"from{r}") for r in robots])
    per_robot = []
    for r in robots:
        at, step = F.col(f"at{r}"), distance3(*[F.col(f"{p}{r}")[c] for p in ("from", "at") for c in "xyz"])
        per_robot += [F.count(at).alias(f"r{r}_n"), F.min_by(at, at["time"]).alias(f"r{r}_first"),
                      F.max_by(at, at["time"]).alias(f"r{r}_last"), F.coalesce(F.sum(step), F.lit(0.0)).alias(f"r{r}_inner")]
    return rows.groupBy(CHUNK_KEY).agg(F.first("run_uuid").alias("run_uuid"), F.first("chunk").alias("chunk"),
                                       F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                                       *per_robot).drop(CHUNK_KEY)


def statistics_from_partials(partials: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Combine per-chunk partials into one statistics row per run.

    A robot's path is the sum of its in-chunk path lengths plus the bridges
    from the last point of the previous chunk that has points to the first
    point of the next; the window runs over one small row per chunk.
    """
    w = Window.partitionBy("run_uuid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bridges = []
    for r in spec.robots:
        prev = F.last(f"r{r}_last", ignorenulls=True).over(w)
        first = F.col(f"r{r}_first")
        bridges.append(distance3(prev["x"], prev["y"], prev["z"], first["x"], first["y"], first["z"])
                       .alias(f"r{r}_bridge"))
    with_bridges = partials.select("*", *bridges)
    agg = with_bridges.groupBy("run_uuid").agg(
        F.min("first_time").alias("run_start_time"), F.max("last_time").alias("run_stop_time"),
        *[F.sum(f"r{r}_n").alias(f"n{r}") for r in spec.robots],
        *[(F.coalesce(F.sum(f"r{r}_inner"), F.lit(0.0)) + F.coalesce(F.sum(f"r{r}_bridge"), F.lit(0.0)))
          .alias(f"d{r}") for r in spec.robots])
    return agg.select(
        "run_uuid", "run_start_time", "run_stop_time",
        run_duration(F.col("run_start_time"), F.col("run_stop_time")).alias("total_runtime_seconds"),
        *[F.when(F.col(f"n{r}") >= 2, F.col(f"d{r}")).cast("double").alias(f"total_distance_robot_{r}")
          for r in spec.robots])
