"""DataFrame operators of the telemetry pipeline."""
