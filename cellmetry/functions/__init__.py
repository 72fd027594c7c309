"""Column expressions shared by all operators (all JVM-side, codegen friendly)."""

from cellmetry.functions.ids import render_run_id
from cellmetry.functions.times import (
    parse_time, is_valid_time_text, floor_to_bin, epoch_micros, utc_date, seconds_between,
)
from cellmetry.functions.vectors import magnitude, distance3
from cellmetry.functions.keys import channel_key

__all__ = [
    "render_run_id", "parse_time", "is_valid_time_text", "floor_to_bin", "epoch_micros",
    "utc_date", "seconds_between", "magnitude", "distance3", "channel_key",
]
