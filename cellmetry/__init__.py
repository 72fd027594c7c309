"""cellmetry: Spark-native cleaning, alignment and kinematics for robot-cell telemetry.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on a laptop session or a large cluster.
"""

from cellmetry.spec import TelemetrySpec, DEFAULT_SPEC

__all__ = ["TelemetrySpec", "DEFAULT_SPEC"]
