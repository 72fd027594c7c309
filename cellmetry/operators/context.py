"""What surrounds runs and readings: runs recorded at the same time, channel roll-ups, motion around spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellmetry.functions import seconds_between
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

#: Runs are compared within stretches of this length.
STRETCH_SECONDS = 600

RESOLUTIONS = ("second", "minute", "hour")


def overlapping_runs(statistics: DataFrame) -> DataFrame:
    """Which runs were recorded at the same time, from one row per run with its start and stop time.

    One row per run and other run that shares at least an instant with it, and one with nulls and 0 seconds for a run that
    overlaps no other. Of two overlapping runs one starts during the other, so each run is looked up only in the stretch
    of time in which it starts, among the runs that are going on there.
    """
    runs = statistics.select("run_uuid", F.col("run_start_time").alias("start"), F.col("run_stop_time").alias("stop"))
    stretch = [F.floor(F.unix_seconds(t) / STRETCH_SECONDS) for t in ("start", "stop")]
    going_on = runs.select(*[F.col(c).alias(f"other_{c}") for c in runs.columns], F.explode(F.sequence(*stretch)).alias("stretch"))
    starts = runs.withColumn("stretch", stretch[0])
    earlier = (F.col("other_start") < F.col("start")) | ((F.col("other_start") == F.col("start")) & (F.col("other_run_uuid") < F.col("run_uuid")))
    pairs = starts.join(going_on, "stretch").where(earlier & (F.col("other_stop") >= F.col("start"))).select(
        "run_uuid", "other_run_uuid", F.col("start").alias("overlap_start"), F.least("stop", "other_stop").alias("overlap_end"))
    swapped = pairs.select(F.col("other_run_uuid").alias("run_uuid"), F.col("run_uuid").alias("other_run_uuid"), "overlap_start", "overlap_end")
    seconds = F.coalesce(seconds_between(F.col("overlap_end"), F.col("overlap_start")), F.lit(0.0))
    return runs.select("run_uuid").join(pairs.unionByName(swapped), "run_uuid", "left").withColumn("overlap_seconds", seconds)


def channel_rollups(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Count, extremes, mean, first and last value of each channel per whole second, minute and hour.

    Minutes and hours are put together from the seconds, so the readings are gone through once.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in spec.channels])).alias("c")
    at = F.struct("time", "value")
    seconds = (sparse.select("run_uuid", "time", each).select("run_uuid", "time", "c.*").where("value IS NOT NULL")
               .groupBy("run_uuid", "channel", F.date_trunc("second", "time").alias("second"))
               .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.sum("value").alias("total"),
                    F.min(at).alias("first"), F.max(at).alias("last")))
    windows = F.array(*[F.struct(F.lit(r).alias("resolution"), F.date_trunc(r, "second").alias("window_start")) for r in RESOLUTIONS])
    rolled = seconds.withColumn("w", F.explode(windows)).select("*", "w.*")
    return (rolled.groupBy("run_uuid", "channel", "resolution", "window_start")
            .agg(F.sum("n").alias("n_values"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
                 (F.sum("total") / F.sum("n")).alias("mean_value"), F.min("first")["value"].alias("first_value"),
                 F.max("last")["value"].alias("last_value")))


def spike_context(spikes: DataFrame, features: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """What each robot was doing when a sensor reported an impossible value.

    ``spikes`` has ``run_uuid``, ``time``, ``field``, ``robot_id`` and ``value``. Each of its rows gets the time, speed, acceleration
    and force of its robot from the latest row of ``features`` in the second before it, or nulls. Both are matched by run and whole
    second, so only the features around spikes are looked at.
    """
    second = F.unix_seconds("time")
    asked = spikes.select("run_uuid", "time").distinct()
    robots = F.create_map(*[x for r in spec.robots for x in (F.lit(int(r)), F.struct(
        F.col(f"v{r}").alias("speed"), F.col(f"a{r}").alias("acceleration"), F.col(f"f{r}").alias("force")))])
    bins = features.select("run_uuid", F.col("time").alias("bin_time"), robots.alias("robots"), second.alias("second"))
    before = F.unix_micros("time") - F.unix_micros("bin_time")
    found = (asked.withColumn("second", F.explode(F.array(second, second - 1))).join(bins, ["run_uuid", "second"])
             .where(before.between(0, 1_000_000)).groupBy("run_uuid", "time").agg(F.max_by(F.struct("bin_time", "robots"), "bin_time").alias("near")))
    mine = F.col("near.robots")[F.col("robot_id")]
    return spikes.join(found, ["run_uuid", "time"], "left").select(
        "run_uuid", "time", "field", "robot_id", "value", F.col("near.bin_time").alias("bin_time"),
        *[mine[c].alias(c) for c in ("speed", "acceleration", "force")])
