"""Channel naming."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def channel_key(field: Column, robot: Column) -> Column:
    """Wide column name of a reading's channel: ``<field>_<robot_id>``, e.g. ``fx_2``."""
    return F.concat(field, F.lit("_"), robot.cast("string"))
