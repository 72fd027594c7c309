"""Named jobs over a folder of telemetry tables: each takes (spark, data_dir) and returns a DataFrame."""
