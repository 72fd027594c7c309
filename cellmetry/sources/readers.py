"""Reading the telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw long-format readings with the file's own schema, which the cleaning job checks."""
    return spark.read.parquet(path)


def read_channel_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_bounds")


def read_bin_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bin_widths")


def bounded_collect(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a configuration table to the driver after checking its size.

    Used only for tables that describe the model (bounds, per-group limits), never for data.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def bounds_from_table(bounds: DataFrame | None, default: dict, max_rows: int = 10_000) -> dict:
    """Field -> (min, max) from a bounds table, or the default bounds."""
    if bounds is None:
        return dict(default)
    rows = bounded_collect(bounds.select("field", "min_value", "max_value"), max_rows, "channel bounds")
    return {r["field"]: (float(r["min_value"]), float(r["max_value"])) for r in rows}


def with_bin_width(df: DataFrame, widths: DataFrame | None, default_ms: int, key: str = "run_uuid",
                   broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach ``bin_width_ms`` to each row by exact run id; unlisted runs get the default.

    The width table grows with the number of runs, so it is broadcast only when
    its row count is under ``broadcast_rows``; beyond that it is a shuffle join.
    """
    if widths is None:
        return df.withColumn("bin_width_ms", F.lit(int(default_ms)))
    w = widths.select(F.col("run_uuid").alias("__w_run"), F.col("bin_width_ms").alias("__w_ms"))
    if w.limit(broadcast_rows + 1).count() <= broadcast_rows:
        w = F.broadcast(w)
    out = df.join(w, df[key] == w["__w_run"], "left")
    return out.withColumn("bin_width_ms", F.coalesce(F.col("__w_ms"), F.lit(int(default_ms)))) \
              .drop("__w_run", "__w_ms")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """A small join side, materialised and broadcast when it has at most ``max_rows`` rows.

    The rows are collected once under the size check and rebuilt as a local
    relation, so the side is computed only once; larger sides are returned
    unchanged for a shuffle join.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def in_folders(stored: DataFrame, wanted: DataFrame, column: str, max_folders: int = 10_000) -> DataFrame:
    """The rows of a stored table whose ``column``, after which its folders are named, occurs in ``wanted``.

    The values are collected under a size check and compared as literals, since Spark leaves out
    the other folders only then. With more values, a join finds the rows.
    """
    values = wanted.select(column).distinct()
    found = [r[0] for r in values.limit(max_folders + 1).collect()]
    return stored.where(F.col(column).isin(found)) if len(found) <= max_folders else stored.join(values, column, "left_semi")
