"""Every job that has DuckDB reference SQL returns exactly the rows of that SQL."""

import importlib

import pytest

from tests.reference import duckdb_rows, same_rows, spark_rows

MODULES = ("batch", "etl", "profiling", "diagnostics", "late", "streams", "condition", "context")

#: The smallest tables hold no runs long enough for these.
LONG_RUNS = ("sensor_clock_offsets",)


def cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"cellmetry.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_query") and hasattr(mod, name[:-6].upper() + "_SQL"):
                if getattr(mod, name).__module__ == mod.__name__:
                    out.append((m, name[:-6]))
    return out


@pytest.mark.parametrize("module,name", cases())
def test_job_matches_reference_sql(spark, small_dir, data_root, module, name):
    mod = importlib.import_module(f"cellmetry.plans.{module}")
    if name in LONG_RUNS:
        small_dir = f"{data_root.rstrip('/')}/sf0.01"
    cols, got = spark_rows(getattr(mod, f"{name}_query")(spark, small_dir))
    ecols, expected = duckdb_rows(getattr(mod, f"{name.upper()}_SQL"), small_dir)
    assert cols == ecols
    assert len(got) > 0 or name in ("invalid_time_samples",)
    assert same_rows(got, expected)


@pytest.mark.parametrize("name", ["clean_readings", "sparse_wide", "aligned_wide", "run_features", "run_statistics"])
def test_core_jobs_on_odd_rows(spark, data_root, name):
    """The copy with nulls, repeated rows and repeated keys gives the same rows as the SQL."""
    odd = f"{data_root.rstrip('/')}/odd"
    mod = importlib.import_module("cellmetry.plans.batch")
    cols, got = spark_rows(getattr(mod, f"{name}_query")(spark, odd))
    ecols, expected = duckdb_rows(getattr(mod, f"{name.upper()}_SQL"), odd)
    assert cols == ecols and same_rows(got, expected)
