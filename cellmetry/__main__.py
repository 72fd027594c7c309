"""``python -m cellmetry READINGS BOUNDS OUTPUT``: run the whole batch job once."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cellmetry.plans.etl import run_telemetry_etl


def main(arguments: list[str] | None = None) -> None:
    """Publish features and statistics; a failing schema check or quality gate ends it with an error status."""
    parser = argparse.ArgumentParser(prog="cellmetry", description="Clean robot telemetry and publish features "
                                                                   "and run statistics as tables and CSV copies.")
    parser.add_argument("readings", help="Parquet file or folder with the raw readings")
    parser.add_argument("bounds", help="Parquet file or folder with the valid range of each field")
    parser.add_argument("output", help="folder for the tables and CSV copies, replaced on every run")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("cellmetry").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    run_telemetry_etl(spark, options.readings, spark.read.parquet(options.bounds), options.output).show(truncate=False)


if __name__ == "__main__":
    main()
