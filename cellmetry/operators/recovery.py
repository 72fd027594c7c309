"""Winning back quarantined readings whose only fault is notation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellmetry.sources.readers import broadcast_if_small

#: Date and time apart by 'T' or a space; any fraction; 'Z', an offset, or nothing for UTC.
LENIENT_TIME_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?"
                        r"(?:Z|([+-])([0-9]{2}):([0-9]{2}))?\z")
_MAX_OFFSET_MINUTES = 18 * 60


def parse_lenient_time(text: Column) -> Column:
    """The instant a time text names, cut to milliseconds; null for other forms, impossible dates and offsets."""
    def part(group: int) -> Column:
        return F.regexp_extract(text, LENIENT_TIME_PATTERN, group)

    second = F.concat(part(1), F.lit("T"), part(2), F.lit("Z")).try_cast("timestamp")
    millis = F.rpad(F.substring(part(3), 1, 3), 3, "0").try_cast("long")
    minutes = F.when(part(4) == "", 0).when(part(6) < "60", part(5).try_cast("long") * 60 + part(6).try_cast("long"))
    offset = F.when(minutes <= _MAX_OFFSET_MINUTES, F.when(part(4) == "-", -minutes).otherwise(minutes))
    return F.when(text.rlike(LENIENT_TIME_PATTERN),
                  F.timestamp_micros(F.unix_micros(second) + millis * 1000 - offset * 60_000_000))


def recover_readings(quarantined: DataFrame, bounds: DataFrame, run_bounds: DataFrame) -> DataFrame:
    """Quarantined readings that make sense once their notation is read leniently.

    The field loses white space at its ends and upper case, and the sensor is
    the one that reports the field. Values must lie within the field's bounds
    and times between the first and last clean reading of the run
    (``run_bounds``), so a recovered reading never lengthens a run. Keeps the
    raw double run id and the reason for the quarantine.
    """
    reread = quarantined.select(
        parse_lenient_time(F.col("time")).alias("time"), "value",
        F.lower(F.btrim("field", F.lit(" \t\r\n"))).alias("field"),
        F.col("robot_id").try_cast("int").alias("robot_id"), "run_uuid", "reason")
    usable = reread.filter(F.col("time").isNotNull() & F.col("robot_id").isNotNull() & ~F.isnan("value")
                           & F.col("run_uuid").isNotNull() & ~F.isnan("run_uuid"))
    sensors = broadcast_if_small(bounds.select("field", "sensor_type", "min_value", "max_value"))
    return (usable.join(sensors, "field").filter(F.col("value").between(F.col("min_value"), F.col("max_value")))
            .join(broadcast_if_small(run_bounds), "run_uuid")
            .filter(F.col("time").between(F.col("run_start_time"), F.col("run_stop_time")))
            .select("time", "value", "field", "robot_id", "run_uuid", "sensor_type", "reason"))
