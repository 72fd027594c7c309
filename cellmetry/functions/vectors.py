"""Vector helpers for three-axis positions, velocities and forces."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def magnitude(x: Column, y: Column, z: Column) -> Column:
    """Euclidean norm of a three-component vector."""
    return F.sqrt(x * x + y * y + z * z)


def distance3(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    """Straight-line distance between two 3-D points."""
    return magnitude(x2 - x1, y2 - y1, z2 - z1)
