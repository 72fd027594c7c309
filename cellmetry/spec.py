"""Configuration of the telemetry model: robots, fields, sensors, bounds and gates."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Position fields come from the encoder, force fields from the load cell.
POSITION_FIELDS = ("x", "y", "z")
FORCE_FIELDS = ("fx", "fy", "fz")
FIELDS = POSITION_FIELDS + FORCE_FIELDS
ROBOTS = (1, 2)
SENSOR_OF_FIELD = {"x": "encoder", "y": "encoder", "z": "encoder",
                   "fx": "load_cell", "fy": "load_cell", "fz": "load_cell"}

# Inclusive value bounds per field, used when no bounds table is given.
DEFAULT_BOUNDS = {
    "x": (500.0, 3500.0),
    "y": (250.0, 1500.0),
    "z": (-1000.0, 0.0),
    "fx": (-1750.0, 750.0),
    "fy": (-1000.0, 1000.0),
    "fz": (-2000.0, 100.0),
}

# Wide channel order: positions of both robots, then forces of both robots.
CHANNELS = (
    "x_1", "y_1", "z_1", "x_2", "y_2", "z_2",
    "fx_1", "fy_1", "fz_1", "fx_2", "fy_2", "fz_2",
)

RAW_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("field", T.StringType()),
    T.StructField("robot_id", T.LongType()),
    T.StructField("run_uuid", T.DoubleType()),
    T.StructField("sensor_type", T.StringType()),
])

# Schema the cleaning job expects after its casts (names, order and types).
CAST_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("field", T.StringType()),
    T.StructField("robot_id", T.IntegerType()),
    T.StructField("run_uuid", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
])

CLEAN_COLUMNS = ("time", "value", "field", "robot_id", "run_uuid", "sensor_type",
                 "time_is_valid", "is_valid_range")


@dataclass(frozen=True)
class TelemetrySpec:
    """Everything the pipeline treats as configuration.

    ``bin_width_ms`` is the default alignment width; ``chunk_seconds`` is the
    width of the time chunks that split each run for ordered (window) work, so
    that one long run never lands in a single task.
    """

    fields: tuple = FIELDS
    robots: tuple = ROBOTS
    sensors: tuple = ("encoder", "load_cell")
    sensor_of_field: dict = field(default_factory=lambda: dict(SENSOR_OF_FIELD))
    bounds: dict = field(default_factory=lambda: dict(DEFAULT_BOUNDS))
    gate_threshold: float = 0.1
    bin_width_ms: int = 10
    default_time: str = "2022-11-23T00:00:00Z"
    chunk_seconds: float = 60.0

    @property
    def channels(self) -> tuple:
        return CHANNELS

    def channel_parts(self):
        """Yield (channel name, field, robot) in wide column order."""
        for ch in CHANNELS:
            f, r = ch.rsplit("_", 1)
            yield ch, f, int(r)


DEFAULT_SPEC = TelemetrySpec()
